"""Batch ingest counts and the users merge against the table queries."""

import pytest

from promptmeter import jobs, session
from promptmeter.operators import ingest
from promptmeter.operators.filters import Filters
from promptmeter.plans import users
from promptmeter.plans.etl import parse_once
from promptmeter.plans.users_merge import UsersTable, increments, merge_increments
from promptmeter.plans.warehouse import Warehouse


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_etl_counts_equal_the_table_queries(spark, sf001):
    counts = {r["table"]: r["rows"] for r in jobs.telemetry_etl(spark, sf001).collect()}
    for name in ("users", "sessions", "resources", "events", "user_prompts", "api_requests",
                 "tool_decisions", "tool_results", "api_errors"):
        assert counts[name] == getattr(jobs, f"{name}_table")(spark, sf001).count(), name
    assert counts["rejects"] == jobs.quarantined_log_events(spark, sf001).count()


def test_users_merge_is_order_free_and_idempotent(spark, sf0001):
    raw = Warehouse.from_source(spark, sf0001)
    parts = increments(raw.batches, 3)
    table = UsersTable(spark, session.work_dir(spark, "merge"))
    merge_increments(spark, table, list(reversed(parts)))
    first = _sorted(table.users(raw.employees))
    table.merge(ingest.flat_from_batches(parts[1]))
    assert _sorted(table.users(raw.employees)) == first == _sorted(raw.users)


def test_each_table_reads_its_part_of_the_staging_copy(spark, sf0001):
    parsed = parse_once(spark, Warehouse.from_source(spark, sf0001).batches)
    requests = parsed.where("part = 'api_requests'")
    assert 0 < len(requests.inputFiles()) and requests.count() == parsed.where("body LIKE '%api_request'").count()
    plan = requests._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan


def test_a_write_to_a_few_folders_does_not_sort_its_rows(spark):
    session.prepare(spark)
    spark.sql("CREATE TABLE IF NOT EXISTS folders_without_sort (body STRING, part STRING) USING parquet PARTITIONED BY (part)")
    plan = spark.sql("EXPLAIN INSERT INTO folders_without_sort SELECT 'b' || id, 'p' || (id % 7) FROM range(100)").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan
