"""Gap sessions, retries, round trips of the exporters, and plan properties."""

import datetime as dt
import os
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from promptmeter import jobs, session
from promptmeter.operators import encode, ingest
from promptmeter.operators.sessionize import gap_sessions
from promptmeter.plans import export
from promptmeter.plans.warehouse import Warehouse
from promptmeter.sources import read_log_batches, storage
from tests import builders as b


def _brute_force_sessions(pdf: pd.DataFrame, gap_ms: int) -> set:
    out = set()
    for user, g in pdf.sort_values(["event_ts", "log_id"]).groupby("user_id"):
        cur = None
        for r in g.itertuples():
            t = r.event_ts
            if cur is None or (t - cur["end"]).total_seconds() * 1000 > gap_ms:
                if cur:
                    out.add((user, cur["start"], cur["end"], cur["n"], len(cur["s"])))
                cur = {"start": t, "end": t, "n": 0, "s": set()}
            cur["end"], cur["n"] = t, cur["n"] + 1
            if r.session_id is not None:
                cur["s"].add(r.session_id)
        out.add((user, cur["start"], cur["end"], cur["n"], len(cur["s"])))
    return out


@pytest.mark.parametrize("bucket_ms", [60_000, 600_000, 3_600_000])
def test_gap_sessions_match_a_single_pass_over_each_user(spark, bucket_ms):
    rnd = random.Random(7)
    base = dt.datetime(2026, 2, 2, 0, 0)
    data = []
    for i in range(400):
        user = f"u{rnd.randint(0, 4)}"
        t = base + dt.timedelta(milliseconds=rnd.randint(0, 6 * 3600 * 1000))
        data.append((str(i), f"s{rnd.randint(0, 3)}", user, t))
    # exact-gap and equal-timestamp edge rows
    data += [("e1", "s9", "edge", base), ("e2", "s9", "edge", base + dt.timedelta(minutes=30)),
             ("e3", "s9", "edge", base + dt.timedelta(minutes=60, milliseconds=1)),
             ("e4", None, "edge", base + dt.timedelta(minutes=60, milliseconds=1))]
    df = spark.createDataFrame(data, "log_id string, session_id string, user_id string, event_ts timestamp")
    got = {tuple(r) for r in gap_sessions(df, 30, bucket_ms=bucket_ms).collect()}
    assert got == _brute_force_sessions(df.toPandas(), 30 * 60_000)
    edge = sorted((r[1], r[3]) for r in got if r[0] == "edge")
    assert [n for _, n in edge] == [2, 2]


def test_gap_sessions_reduce_events_before_ordering_them(spark):
    events = spark.range(10).select(F.col("id").cast("string").alias("log_id"), F.lit("s").alias("session_id"),
                                    F.lit("u").alias("user_id"), F.timestamp_seconds("id").alias("event_ts"))
    plan = gap_sessions(events)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan
    assert not re.search(r"Window(?:(?!Aggregate)[\s\S])*?Range \(", plan)


def test_retry_links_error_to_next_request_before_next_prompt(spark):
    evs = [b.prompt("p1", "2026-02-02T10:00:00.000Z"),
           b.error("e1", "2026-02-02T10:00:01.000Z"),
           b.request("r1", "2026-02-02T10:00:03.000Z"),
           b.prompt("p2", "2026-02-02T10:20:00.000Z"),
           b.error("e2", "2026-02-02T10:20:01.000Z"),
           b.prompt("p3", "2026-02-02T10:40:00.000Z"),
           b.request("r2", "2026-02-02T10:40:01.000Z")]
    src = b.source(spark, [b.batch(evs)])
    got = {r["log_id"]: (r["retry_log_id"], r["outcome"], r["retry_delay_ms"])
           for r in jobs.retry_outcomes(spark, src).collect()}
    assert got == {"e1": ("r1", "succeeded", 2000), "e2": (None, "abandoned", None)}


def test_encoded_messages_parse_back_to_the_same_rows(spark, sf0001):
    wh = Warehouse.from_source(spark, sf0001)
    enc = encode.encode_messages(wh.flat)
    again = ingest.flat_events(enc)
    a = encode.fingerprint(wh.flat, encode.flat_content()).collect()[0]
    c = encode.fingerprint(again, encode.flat_content()).collect()[0]
    assert tuple(a) == tuple(c)


def test_exported_batches_obey_the_packing_laws_and_round_trip(spark, sf0001):
    back = jobs.export_log_batches(spark, sf0001)
    ev = back.select(F.posexplode("logEvents").alias("pos", "e"), "year", "month", "day")
    assert back.where(F.size("logEvents") > 10).count() == 0
    assert back.where(F.size("logEvents") < 1).count() == 0
    per = back.select(
        F.transform("logEvents", lambda e: F.date_trunc("hour", F.timestamp_millis(e["timestamp"]))).alias("h"),
        "logEvents", "year", "month", "day").collect()
    for r in per:
        assert len(set(r["h"])) == 1
        keys = [(e["timestamp"], e["id"]) for e in r["logEvents"]]
        assert keys == sorted(keys)
        first = dt.datetime.fromtimestamp(keys[0][0] / 1000, dt.timezone.utc).date()
        assert (r["year"], r["month"], r["day"]) == (first.year, first.month, first.day)
    ids = ev.select("e.id")
    assert ids.count() == ids.distinct().count() == Warehouse.from_source(spark, sf0001).flat.select(
        "log_id").distinct().count()


def test_exports_are_compressed_and_read_back_by_the_feed_reader(spark, sf0001):
    root = session.work_dir(spark, "compressed")
    back = export.export_log_batches(spark, Warehouse.from_source(spark, sf0001).flat, root)
    files = back.inputFiles()
    assert files and all(name.endswith(".json.gz") for name in files)
    again = read_log_batches(spark, storage.latest_run(spark, root), fmt="json")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, back.collect()))


def test_employee_csv_round_trip_keeps_awkward_values(spark):
    # made-up directory rows with commas, quotes, line breaks, spaces and non-ASCII letters
    rows = [("a@x.example", 'Ann "The" Smith, Jr.', "Web", None, "Norway"),
            (" b@x.example ", "Bø Ørsted\nSecond line", "", "L10", None),
            ("a@x.example", "Ann", "Web", "L1", "Norway"),
            ("c@x.example", "Ł" * 3000, None, None, None)]
    emp = spark.createDataFrame(rows, "email string, full_name string, practice string, level string, "
                                      "location string")
    back = export.export_employees(spark, emp, session.work_dir(spark, "csv-test"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_plans_have_no_python_udfs_and_date_filters_prune_partitions(spark, sf0001):
    from promptmeter.operators import filters as flt
    from promptmeter.plans import trends
    from promptmeter.plans.etl import run_etl
    for name in ("model_scorecard", "daily_activity", "gap_sessions", "retry_outcomes", "session_summary"):
        plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name
    wh = Warehouse.from_source(spark, sf0001)
    root = session.work_dir(spark, "prune")
    run_etl(spark, wh.batches, wh.employees, root)
    stored = Warehouse.read(spark, root, employees=wh.employees)
    f = flt.Filters(start="2026-02-10", end="2026-02-12")
    plan = trends.daily_activity(stored.events, f)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(event_date#\d+\), \(event_date#\d+ >= 2026-02-10\)", plan)
    got = {r["day"] for r in trends.daily_activity(stored.events, f).collect()}
    assert got <= {dt.date(2026, 2, 10), dt.date(2026, 2, 11), dt.date(2026, 2, 12)}


def test_batches_follow_each_other_in_time(spark, sf0001):
    distinct = encode.distinct_log_events(Warehouse.from_source(spark, sf0001).log_events)
    hours = {}
    for row in encode.pack_log_batches(distinct, max_events=3).collect():
        keys = [(e["timestamp"], e["id"]) for e in row["logEvents"]]
        assert len({ms // 3_600_000 for ms, _ in keys}) == 1
        hours.setdefault(keys[0][0] // 3_600_000, []).append(keys)
    assert max(map(len, hours.values())) > 1
    for batches in hours.values():
        batches.sort()
        in_order = [key for keys in batches for key in keys]
        assert in_order == sorted(set(in_order)) and {len(keys) for keys in batches[:-1]} <= {3}
    assert sum(len(keys) for batches in hours.values() for keys in batches) == distinct.count()


def test_messages_are_not_sorted_before_they_are_dealt_out(spark, sf0001):
    plan = jobs.pack_log_batches(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    reading = re.findall(r"Exchange(?:(?!Exchange)[\s\S])*?FileScan", plan)
    assert reading and not any("Sort" in part for part in reading)


def test_packing_fills_batches_across_minutes_and_keeps_events_without_a_time(spark):
    # made-up log events: 7 in one minute, 25 in the next, 4 in the next hour, 3 without a time
    times = [0] * 7 + [60_000] * 25 + [3_600_000] * 4 + [None] * 3
    rows = [(f"e{i:02}", ms, "{}") for i, ms in enumerate(times)]
    events = spark.createDataFrame(rows, "log_id string, ms long, message string").select("log_id", F.timestamp_millis("ms").alias("log_ts"), "message")
    packed = sorted([e["id"] for e in r["logEvents"]] for r in encode.pack_log_batches(events).collect())
    ids = [r[0] for r in rows]
    assert packed == [ids[:10], ids[10:20], ids[20:30], ids[30:32], ids[32:36], ids[36:]]


def test_events_clustered_by_day_are_still_distinct(spark, sf0001):
    from promptmeter.operators import tables
    wh = Warehouse.from_source(spark, sf0001)
    a = sorted(map(tuple, tables.build_events(wh.flat).collect()), key=repr)
    c = sorted(map(tuple, tables.build_events(wh.flat, rows_per_task=5).collect()), key=repr)
    assert a == c


def test_clustered_events_spread_many_short_days_evenly(spark):
    from promptmeter.operators import tables
    day = F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 60).cast("int"))
    flat = spark.range(6000).select(
        F.col("id").cast("string").alias("log_id"), F.lit("s").alias("session_id"), F.lit("u").alias("user_id"),
        day.cast("timestamp").alias("event_ts"), F.lit("user_prompt").alias("event_name"),
        F.lit("1.0").alias("scope_version"), day.alias("event_date"))
    parts = tables.build_events(flat, rows_per_task=200).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 6000
    assert max(r["count"] for r in parts) <= 400
