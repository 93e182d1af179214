"""Readers: JSON Lines batches, strictness, and a missing warehouse."""

import json
import os
import tempfile

import pytest

from promptmeter import session
from promptmeter.__main__ import job_names, main
from promptmeter.operators import ingest
from promptmeter.plans.etl import run_etl
from promptmeter.plans.warehouse import Warehouse
from promptmeter.sources import read_log_batches, read_malformed_lines
from tests import builders as b


def _jsonl(lines):
    folder = tempfile.mkdtemp(prefix="jsonl-")
    path = os.path.join(folder, "batches.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_jsonl_batches_skip_blank_lines_and_empty_control_messages(spark):
    evs = [b.prompt("1", "2026-02-02T10:00:00.000Z"), b.prompt("2", "2026-02-02T10:00:01.000Z")]
    lines = [json.dumps(b.batch(evs)), "", "   ",
             json.dumps(b.batch([], day="2026-02-02", message_type="CONTROL_MESSAGE"))]
    batches = read_log_batches(spark, _jsonl(lines))
    assert batches.count() == 2
    assert ingest.explode_log_events(batches).count() == 2


def test_malformed_jsonl_line_fails_unless_lenient(spark):
    # made-up broken line: a batch cut off mid-object
    lines = [json.dumps(b.batch([b.prompt("1", "2026-02-02T10:00:00.000Z")])), '{"messageType": "DATA_MES']
    path = _jsonl(lines)
    with pytest.raises(Exception):
        read_log_batches(spark, path).count()
    (kept,) = read_log_batches(spark, path, strict=False).collect()
    assert kept == read_log_batches(spark, _jsonl(lines[:1])).first()
    assert [row["line"] for row in read_malformed_lines(spark, path).collect()] == lines[1:]


def test_reading_a_missing_warehouse_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        Warehouse.read(spark, tempfile.mkdtemp(prefix="empty-warehouse-"))


def test_command_line_lists_every_job():
    names = job_names()
    assert "model_scorecard" in names and "streaming_daily_activity" in names
    assert main(["--list"]) == 0


def test_sql_over_a_stored_warehouse(spark, sf0001):
    raw = Warehouse.from_source(spark, sf0001)
    root = session.work_dir(spark, "sql")
    run_etl(spark, raw.batches, raw.employees, root)
    Warehouse.read(spark, root).create_views()
    by_day = "SELECT count(*) AS n FROM events JOIN users USING (user_id) WHERE event_date >= DATE'2026-02-10'"
    expected = raw.events.where("event_date >= '2026-02-10'").join(raw.users, "user_id").count()
    assert spark.sql(by_day).first()["n"] == expected > 0
    out = f"{session.work_dir(spark, 'sql-result')}/rows"
    assert main(["--warehouse", root, "--sql", by_day, "--out", out]) == 0
    assert spark.read.parquet(out).first()["n"] == expected
    with pytest.raises(SystemExit):
        main(["--sql", by_day])
