"""Readers and writers for the raw feed, the directory and the warehouse."""

from promptmeter.sources import storage

from promptmeter.sources.readers import (
    read_employees,
    read_log_batches,
    read_malformed_lines,
    read_relay_batches,
    read_tool_groups,
    source_path,
)
from promptmeter.sources.writers import (
    read_back_employees_csv,
    read_back_log_batches_jsonl,
    write_employees_csv,
    write_log_batches_jsonl,
    write_table,
)

__all__ = [
    "storage",
    "read_employees", "read_log_batches", "read_malformed_lines", "read_relay_batches", "read_tool_groups", "source_path",
    "read_back_employees_csv", "read_back_log_batches_jsonl", "write_employees_csv",
    "write_log_batches_jsonl", "write_table",
]
