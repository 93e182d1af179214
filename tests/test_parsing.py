"""Strict reading of messages, times and counts, with expected values written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from promptmeter.functions.values import count_value
from promptmeter.operators import ingest

# Deliberately damaged messages, made up for this test.
MESSAGES = [
    ('{"body": "x", "attributes": {}}', None),
    ('{"body": "x", "resource": "text"}', None),
    ('{"body": "x"} trailing', ingest.MALFORMED),
    ('{"body": "x"}{"a": 1}', ingest.MALFORMED),
    ('{"body": "x"},{"a": 1}', ingest.MALFORMED),
    ('{"body":"x"}]', ingest.MALFORMED),
    ('{"body":"x"} ]', ingest.MALFORMED),
    ('{"body":"x"}] [{"a":1}', ingest.MALFORMED),
    ("{'body': 'x'}", ingest.MALFORMED),
    ('{"body": "x"', ingest.MALFORMED),
    ('["x"]', ingest.MALFORMED),
    ("", ingest.MALFORMED),
    (None, ingest.MALFORMED),
    ('{"attributes": {"event.timestamp": "12:34:56"}}', ingest.BAD_TIMESTAMP),
]


def test_only_single_objects_are_well_formed(spark):
    rows = [(str(i), message) for i, (message, _) in enumerate(MESSAGES)]
    parsed = ingest.parse_log_events(spark.createDataFrame(rows, "log_id string, message string"))
    got = {int(r["log_id"]): r["reject_reason"] for r in parsed.collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(MESSAGES)}


@pytest.mark.parametrize("text, expected", [
    ("2026-02-03T04:05:06.789Z", dt.datetime(2026, 2, 3, 4, 5, 6, 789000)),
    ("2026-02-03T04:05:06+02:00", dt.datetime(2026, 2, 3, 2, 5, 6)),
    ("2026-02-03", dt.datetime(2026, 2, 3)),
    ("12:34:56", None), ("T10:00", None), ("2026-2-3", None), ("2026-02-03T04:05:06 Europe/Paris", None), ("", None)])
def test_times_are_iso_8601(spark, text, expected):
    got = spark.range(1).select(ingest.event_time(F.lit(text)).cast("string")).first()[0]
    assert got == (None if expected is None else expected.isoformat(" ").rstrip("0") if expected.microsecond else expected.isoformat(" "))


def test_counts_are_cut_toward_zero(spark):
    cases = {"12.7": 12, "12.9999999": 12, "0.9999999": 0, ".9999999": 0, "-3.99": -3, " 5 ": 5, "7.": 7, "1e3": 1000,
             "n/a": None, "NaN": None, "": None, "-": None, ".": None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", count_value(F.col("t")).alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == cases
