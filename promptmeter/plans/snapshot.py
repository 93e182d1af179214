"""Dashboard snapshot: every dashboard statement for one filter state, stored together.

Runs against a stored warehouse (the batch ingest's output), where the day
partitioning of ``events`` turns the date filter into partition pruning.
Each result row is stored as JSON text with its statement name and position,
in one table partitioned by statement, so a whole dashboard state can be
served or compared from a single table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmeter.operators import filters as flt
from promptmeter.plans import errors, models, overview, tools, trends, users
from promptmeter.plans.warehouse import Warehouse
from promptmeter.sources import storage

Statement = Callable[[Warehouse, flt.Filters], DataFrame]

# The statements behind the dashboard's sidebar and six tabs, in display order.
STATEMENTS: dict[str, Statement] = {
    "date_bounds": lambda wh, f: flt.date_bounds(wh.events),
    "model_options": lambda wh, f: flt.model_options(wh.api_requests),
    "practice_options": lambda wh, f: flt.practice_options(wh.users),
    "request_kpis": lambda wh, f: overview.request_kpis(wh.api_requests, f),
    "error_rate": lambda wh, f: overview.error_rate(wh.calls, f),
    "active_counts": lambda wh, f: overview.active_counts(wh.events, f),
    "cost_share_by_model": lambda wh, f: overview.cost_share_by_model(wh.api_requests, f),
    "token_breakdown": lambda wh, f: overview.token_breakdown(wh.api_requests, f),
    "tool_decision_summary": lambda wh, f: overview.tool_decision_summary(wh.tool_decisions),
    "daily_activity": lambda wh, f: trends.daily_activity(wh.events, f),
    "activity_forecast": lambda wh, f: trends.activity_forecast(wh.events, f),
    "forecast_summary": lambda wh, f: trends.forecast_summary(wh.events, f),
    "actual_and_forecast": lambda wh, f: trends.actual_and_forecast(wh.events, f),
    "daily_requests": lambda wh, f: trends.daily_requests(wh.events, f),
    "daily_errors": lambda wh, f: trends.daily_errors(wh.events, f),
    "model_scorecard": lambda wh, f: models.model_scorecard(wh.calls, f),
    "model_rankings": lambda wh, f: models.model_rankings(models.model_scorecard(wh.calls, f)),
    "tool_stats": lambda wh, f: tools.tool_stats(wh.tool_results),
    "top_tools": lambda wh, f: tools.top_tools(tools.tool_stats(wh.tool_results)),
    "tool_success_ranking": lambda wh, f: tools.tool_success_ranking(tools.tool_stats(wh.tool_results)),
    "tool_latency_ranking": lambda wh, f: tools.tool_latency_ranking(tools.tool_stats(wh.tool_results)),
    "tool_size_ranking": lambda wh, f: tools.tool_size_ranking(tools.tool_stats(wh.tool_results)),
    "activity_by_practice": lambda wh, f: users.activity_by_practice(wh.events_per_user(f)),
    "activity_by_level": lambda wh, f: users.activity_by_level(wh.events_per_user(f)),
    "top_users": lambda wh, f: users.top_users(wh.events_per_user(f)),
    "user_share_by_practice": lambda wh, f: users.user_share_by_practice(
        users.activity_by_practice(wh.events_per_user(f))),
    "prompt_length_histogram": lambda wh, f: users.prompt_length_histogram(wh.user_prompts),
    "error_kpis": lambda wh, f: errors.error_kpis(wh.calls, f),
    "errors_by_status": lambda wh, f: errors.errors_by_status(wh.calls, f),
    "errors_by_model": lambda wh, f: errors.errors_by_model(wh.calls, f),
    "errors_by_attempt": lambda wh, f: errors.errors_by_attempt(wh.calls, f),
    "top_error_messages": lambda wh, f: errors.top_error_messages(wh.calls, f),
}


def statement_rows(name: str, result: DataFrame) -> DataFrame:
    """One statement's ordered result as ``statement, row_no, row`` (row as JSON text).

    Results are small aggregates; ``monotonically_increasing_id`` follows the
    sorted partitions, so ``row_no`` keeps the statement's own order.
    """
    tagged = result.select(F.monotonically_increasing_id().alias("_i"),
                           F.to_json(F.struct(*[F.col(c) for c in result.columns])).alias("row"))
    w = Window.partitionBy(F.lit(name)).orderBy("_i")
    return tagged.select(F.lit(name).alias("statement"), F.row_number().over(w).alias("row_no"), "row")


def dashboard_snapshot(wh: Warehouse, f: flt.Filters, path: str) -> DataFrame:
    """Write all statement results for filter state ``f`` as a new run under ``path``; return them."""
    parts = [statement_rows(name, stmt(wh, f)) for name, stmt in STATEMENTS.items()]
    snap = parts[0]
    for p in parts[1:]:
        snap = snap.unionByName(p)
    out = storage.new_run(path)
    snap.write.partitionBy("statement").parquet(out)
    storage.commit_run(wh.spark, out)
    return wh.spark.read.parquet(out).select("statement", "row_no", "row")
