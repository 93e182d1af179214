"""Exports in the source formats, verified by reading them back.

``export_log_batches`` writes telemetry as JSON Lines batches and proves the
round trip with an order-independent fingerprint of the parsed content, so
the check is one aggregate over each side rather than a row-by-row diff. What
is exported is encoded and chosen once, into a working copy that both the packing
and the check read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter import session
from promptmeter.operators import encode, ingest
from promptmeter.sources import (
    storage,
    read_back_employees_csv,
    read_back_log_batches_jsonl,
    write_employees_csv,
    write_log_batches_jsonl,
)


class RoundTripError(AssertionError):
    """The written files do not read back to the exported content."""


def stage_log_events(spark: SparkSession, flat: DataFrame) -> DataFrame:
    """Encode flat rows and keep one log event per log id, as a working copy under the shared checkpoint folder."""
    path = session.work_dir(spark, "export-staging")
    encode.distinct_log_events(encode.encode_messages(flat)).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def export_log_batches(spark: SparkSession, flat: DataFrame, path: str, verify: bool = True) -> DataFrame:
    """Write batches as a new run under ``path`` and return them as read back.

    The newest committed run (``storage.latest_run(spark, path)``) is the
    current export, so a rerun replaces the earlier one for every reader.
    """
    out = storage.new_run(path)
    chosen = stage_log_events(spark, flat)
    write_log_batches_jsonl(encode.pack_log_batches(chosen), out)
    back = read_back_log_batches_jsonl(spark, out)
    if verify:
        got = ingest.flat_events(ingest.explode_log_events(back))
        a = encode.fingerprint(ingest.flat_events(chosen), encode.flat_content()).collect()[0]
        b = encode.fingerprint(got, encode.flat_content()).collect()[0]
        if tuple(a) != tuple(b):
            raise RoundTripError(f"exported {tuple(a)} but read back {tuple(b)}")
    storage.commit_run(spark, out)
    return back


def export_employees(spark: SparkSession, employees: DataFrame, path: str, verify: bool = True) -> DataFrame:
    """Write the directory as CSV in a new run under ``path`` and return it as read back."""
    out = storage.new_run(path)
    write_employees_csv(employees, out)
    back = read_back_employees_csv(spark, out)
    if verify:
        cols = [F.col(c) for c in back.columns]
        a = encode.fingerprint(employees, cols).collect()[0]
        b = encode.fingerprint(back, cols).collect()[0]
        if tuple(a) != tuple(b):
            raise RoundTripError(f"exported {tuple(a)} but read back {tuple(b)}")
    storage.commit_run(spark, out)
    return back
