"""The streaming warehouse ends where the batch queries on the whole input end, across restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from promptmeter import jobs, schemas, session
from promptmeter.plans import usage
from promptmeter.plans.warehouse import TABLES, Warehouse
from promptmeter.sources import read_log_batches
from promptmeter.streaming import source, warehouse
from promptmeter.streaming.warehouse import DERIVED, DIMENSIONS, IncrementalWarehouse, run
from tests import builders


def _land(folder: str, out: str, parts: int, first: int, last: int) -> None:
    """Land files ``first``..``last - 1`` of the stored log batches split into ``parts`` in stored order."""
    table = pq.read_table(os.path.join(folder, "log_batches.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(first, last):
        path = os.path.join(out, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _same(a, b):
    ra = sorted(map(tuple, a.collect()), key=repr)
    rb = sorted(map(tuple, b.collect()), key=repr)
    assert ra == rb


@pytest.fixture(scope="module")
def streamed(spark, sf0001):
    from promptmeter.sources import read_employees, source_path
    landing = tempfile.mkdtemp(prefix="landing-")
    root = session.work_dir(spark, "stream-test")
    emp = read_employees(spark, source_path(sf0001, "employees"))
    wh = IncrementalWarehouse(spark, f"{root}/tables", employees=emp, derived=(*DERIVED, *DIMENSIONS))

    def stream():
        return source.read_log_batch_stream(spark, landing, max_files_per_trigger=1)

    # two files arrive, the job drains them and stops; three more arrive and it resumes
    _land(sf0001, landing, 5, 0, 2)
    run(spark, stream(), wh, f"{root}/checkpoint")
    _land(sf0001, landing, 5, 2, 5)
    run(spark, stream(), wh, f"{root}/checkpoint")
    # a micro-batch applied again (as after a crash before its commit) changes nothing
    wh.process(read_log_batches(spark, os.path.join(landing, "part-0004.parquet")), 4)
    return wh


def test_events_and_users_equal_the_batch_tables(spark, sf0001, streamed):
    _same(streamed.events(), jobs.events_table(spark, sf0001))
    _same(streamed.users(), jobs.users_table(spark, sf0001))


def test_sessions_and_resources_equal_the_batch_tables(spark, sf0001, streamed):
    _same(streamed.sessions(), jobs.sessions_table(spark, sf0001))
    batch = jobs.resources_table(spark, sf0001)
    assert set(streamed.resources().columns) == set(batch.columns)
    _same(streamed.resources().select(*batch.columns), batch)


def test_a_late_resource_key_adds_a_column(spark):
    root = session.work_dir(spark, "late-key")
    wh = IncrementalWarehouse(spark, root, derived=DIMENSIONS)
    seen = [{"session": "s1"}, {"session": "s2", "resource": {"host.id": "h2"}}, {"session": "s1"}]
    for i, given in enumerate(seen):
        ts = f"2026-02-03T10:00:0{i}.000Z"
        batch = builders.batch([builders.event(f"e{i}", ts, builders.message("user_prompt", ts, **given))])
        wh.process(spark.createDataFrame([batch], schemas.LOG_BATCH), i)
    rows = {r["session_id"]: r["resource_host_id"] for r in wh.resources().collect()}
    assert rows == {"s1": None, "s2": "h2"} and wh.resources().count() == 2


def test_stored_tables_are_as_large_and_full_as_the_batch_tables(spark, sf0001):
    batch = Warehouse.from_source(spark, sf0001)
    expected = [usage.table_profile(name, getattr(batch, name)).first() for name in (*TABLES, "rejects")]
    assert jobs.streaming_warehouse(spark, sf0001).collect() == expected


def test_kind_tables_keep_every_delivered_copy_once(spark, sf0001, streamed):
    for name in ("api_requests", "api_errors", "tool_results", "tool_decisions", "user_prompts"):
        _same(streamed.kind_table(name), getattr(jobs, f"{name}_table")(spark, sf0001))
    _same(streamed.rejects(), jobs.quarantined_log_events(spark, sf0001))


def test_derived_results_equal_the_batch_queries(spark, sf0001, streamed):
    _same(streamed.result("daily_activity").select("day", "events", "active_users", "active_sessions"),
          jobs.daily_activity(spark, sf0001))
    _same(streamed.result("gap_sessions").select("user_id", "start_ts", "end_ts", "events", "client_sessions"),
          jobs.gap_sessions(spark, sf0001))
    windows = streamed.result("model_cost_windows")
    assert windows.agg(F.sum("requests")).collect()[0][0] == (
        jobs.api_requests_table(spark, sf0001).where(F.col("model").isNotNull()).select("log_id").distinct().count())


def test_a_registered_stream_reads_a_file_or_a_folder_and_resumes(spark, sf0001):
    expected = sorted(map(tuple, jobs.daily_activity(spark, sf0001).collect()))
    whole = pq.read_table(os.path.join(sf0001, "log_batches.parquet"))
    folder = tempfile.mkdtemp(prefix="source-")
    table = os.path.join(folder, "log_batches.parquet")
    os.mkdir(table)
    half = whole.num_rows // 2
    pq.write_table(whole.slice(0, half), os.path.join(table, "part-0.parquet"))
    first = jobs.streaming_daily_activity(spark, folder).collect()
    assert 0 < sum(r["events"] for r in first) < sum(r[1] for r in expected)
    pq.write_table(whole.slice(half), os.path.join(table, "part-1.parquet"))
    assert sorted(map(tuple, jobs.streaming_daily_activity(spark, folder).collect())) == expected
    assert sorted(map(tuple, jobs.streaming_daily_activity(spark, sf0001).collect())) == expected


def test_a_late_event_merges_sessions_across_midnight(spark):
    from tests import builders as b
    wh = IncrementalWarehouse(spark, session.work_dir(spark, "gap-test"), derived=("gap_sessions",))
    times = ["2026-02-02T23:30:00.000Z", "2026-02-03T00:20:00.000Z", "2026-02-02T23:55:00.000Z"]
    for n, group in enumerate((times[:2], times[2:])):
        src = b.source(spark, [b.batch([b.prompt(f"p{n}{i}", t) for i, t in enumerate(group)])])
        wh.process(read_log_batches(spark, os.path.join(src, "log_batches.parquet")), n)
    rows = wh.result("gap_sessions").select(F.col("start_ts").cast("string"), F.col("end_ts").cast("string"), "events").collect()
    assert [tuple(r) for r in rows] == [("2026-02-02 23:30:00", "2026-02-03 00:20:00", 3)]


def test_a_micro_batch_builds_its_sessions_once(spark, monkeypatch):
    built = spark.sparkContext.accumulator(0)

    def count(start):
        built.add(1)
        return start

    counted = F.udf(count, "timestamp").asNondeterministic()
    build = warehouse.gap_sessions
    monkeypatch.setattr(warehouse, "gap_sessions", lambda *given: build(*given).withColumn("start_ts", counted("start_ts")))
    wh = IncrementalWarehouse(spark, session.work_dir(spark, "built-once"), derived=("gap_sessions",))
    for n, ts in enumerate(("2026-02-02T10:00:00.000Z", "2026-02-02T12:00:00.000Z")):
        wh.process(spark.createDataFrame([builders.batch([builders.prompt(f"p{n}", ts)])], schemas.LOG_BATCH), n)
    assert built.value == wh.result("gap_sessions").count() == 2


def test_one_scan_gives_the_rows_of_each_kind_table(spark, sf0001):
    from promptmeter.operators import tables
    flat = Warehouse.from_source(spark, sf0001).flat
    kinds = tables.build_kinds(flat).persist()
    for name, build in tables.KIND_TABLES.items():
        expected = build(flat)
        own = kinds.where(F.col("_kind") == name)
        assert own.select(*expected.columns).dtypes == expected.dtypes
        _same(own.select(*expected.columns), expected)
        others = [c for c in kinds.columns if c not in (*expected.columns, "_kind")]
        assert own.dropna("all", subset=others).count() == 0
    kinds.unpersist()
