"""Runnable jobs: one function per named query, each ``(spark, source_folder) -> DataFrame``.

A source folder holds ``log_batches.parquet``, ``employees.parquet`` and
``tool_groups.parquet``. Dashboard jobs use the default filter state unless
their docstring says otherwise. Jobs that write (ingest, exports, snapshots,
streams) put their output in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter import config, schemas, session
from promptmeter.operators import encode
from promptmeter.operators import filters as flt
from promptmeter.operators import tables
from promptmeter.operators.sessionize import gap_sessions as sessionize_by_gap
from promptmeter.plans import (arrivals, concurrency, cube, erasure, errors, export, models, overview, quality, retention, tools,
                               trends, turns, usage, users)
from promptmeter.plans.etl import run_etl
from promptmeter.plans.retries import retry_outcomes as link_retries
from promptmeter.plans.snapshot import dashboard_snapshot as store_snapshot
from promptmeter.plans.users_merge import UsersTable, increments, merge_increments
from promptmeter.plans.warehouse import TABLES, Warehouse
from promptmeter.sources import read_employees, read_log_batches, read_relay_batches, source_path, write_table
from promptmeter.streaming import source as stream_source
from promptmeter.streaming.budget import BudgetAlerts
from promptmeter.streaming.warehouse import DIMENSIONS, IncrementalWarehouse, run as run_stream


def _wh(spark: SparkSession, src: str) -> Warehouse:
    return Warehouse.from_source(session.prepare(spark), src)


# --- raw feed and warehouse tables -------------------------------------------------------

def log_events(spark: SparkSession, src: str) -> DataFrame:
    return _wh(spark, src).log_events


def flat_events(spark: SparkSession, src: str) -> DataFrame:
    return _wh(spark, src).flat


def users_table(spark: SparkSession, src: str) -> DataFrame:
    return _wh(spark, src).users


def sessions_table(spark: SparkSession, src: str) -> DataFrame:
    return _wh(spark, src).sessions


def resources_table(spark: SparkSession, src: str) -> DataFrame:
    return _wh(spark, src).resources


def events_table(spark: SparkSession, src: str) -> DataFrame:
    return _wh(spark, src).events


def user_prompts_table(spark: SparkSession, src: str) -> DataFrame:
    return _wh(spark, src).user_prompts


def api_requests_table(spark: SparkSession, src: str) -> DataFrame:
    return _wh(spark, src).api_requests


def tool_decisions_table(spark: SparkSession, src: str) -> DataFrame:
    return _wh(spark, src).tool_decisions


def tool_results_table(spark: SparkSession, src: str) -> DataFrame:
    return _wh(spark, src).tool_results


def api_errors_table(spark: SparkSession, src: str) -> DataFrame:
    return _wh(spark, src).api_errors


# --- filters --------------------------------------------------------------------------------

def date_bounds(spark: SparkSession, src: str) -> DataFrame:
    return flt.date_bounds(_wh(spark, src).events)


def model_options(spark: SparkSession, src: str) -> DataFrame:
    return flt.model_options(_wh(spark, src).api_requests)


def practice_options(spark: SparkSession, src: str) -> DataFrame:
    return flt.practice_options(_wh(spark, src).users)


# The example filter state of the filtered-events report: two weeks, two practices.
EXAMPLE_FILTERS = flt.Filters(start="2026-02-10", end="2026-02-23",
                              practices=("Cloud Platform", "Mobile Apps"))


def filtered_events(spark: SparkSession, src: str) -> DataFrame:
    wh = _wh(spark, src)
    return flt.filtered_events(wh.events, wh.users, EXAMPLE_FILTERS)


# --- overview -------------------------------------------------------------------------------

def request_kpis(spark: SparkSession, src: str) -> DataFrame:
    return overview.request_kpis(_wh(spark, src).api_requests)


def error_rate(spark: SparkSession, src: str) -> DataFrame:
    return overview.error_rate(_wh(spark, src).calls)


def active_counts(spark: SparkSession, src: str) -> DataFrame:
    return overview.active_counts(_wh(spark, src).events)


def cost_share_by_model(spark: SparkSession, src: str) -> DataFrame:
    return overview.cost_share_by_model(_wh(spark, src).api_requests)


def token_breakdown(spark: SparkSession, src: str) -> DataFrame:
    return overview.token_breakdown(_wh(spark, src).api_requests)


def tool_decision_summary(spark: SparkSession, src: str) -> DataFrame:
    return overview.tool_decision_summary(_wh(spark, src).tool_decisions)


# --- models ---------------------------------------------------------------------------------

def model_stats(spark: SparkSession, src: str) -> DataFrame:
    return models.model_stats(_wh(spark, src).api_requests)


def model_error_counts(spark: SparkSession, src: str) -> DataFrame:
    return models.model_error_counts(_wh(spark, src).calls)


def model_scorecard(spark: SparkSession, src: str) -> DataFrame:
    return models.model_scorecard(_wh(spark, src).calls)


def model_rankings(spark: SparkSession, src: str) -> DataFrame:
    return models.model_rankings(models.model_scorecard(_wh(spark, src).calls))


def model_unit_economics(spark: SparkSession, src: str) -> DataFrame:
    return models.model_unit_economics(_wh(spark, src).api_requests)


def model_family_share(spark: SparkSession, src: str) -> DataFrame:
    return models.model_family_share(_wh(spark, src).api_requests)


def cache_efficiency(spark: SparkSession, src: str) -> DataFrame:
    return models.cache_efficiency(_wh(spark, src).api_requests)


def approx_latency_percentiles(spark: SparkSession, src: str) -> DataFrame:
    return models.approx_latency_percentiles(_wh(spark, src).api_requests)


# --- tools ----------------------------------------------------------------------------------

def tool_stats(spark: SparkSession, src: str) -> DataFrame:
    return tools.tool_stats(_wh(spark, src).tool_results)


def top_tools(spark: SparkSession, src: str) -> DataFrame:
    return tools.top_tools(tools.tool_stats(_wh(spark, src).tool_results))


def tool_success_ranking(spark: SparkSession, src: str) -> DataFrame:
    return tools.tool_success_ranking(tools.tool_stats(_wh(spark, src).tool_results))


def tool_latency_ranking(spark: SparkSession, src: str) -> DataFrame:
    return tools.tool_latency_ranking(tools.tool_stats(_wh(spark, src).tool_results))


def tool_size_ranking(spark: SparkSession, src: str) -> DataFrame:
    return tools.tool_size_ranking(tools.tool_stats(_wh(spark, src).tool_results))


def tool_group_usage(spark: SparkSession, src: str) -> DataFrame:
    wh = _wh(spark, src)
    return tools.tool_group_usage(tools.tool_stats(wh.tool_results), wh.tool_groups)


def tool_decision_funnel(spark: SparkSession, src: str) -> DataFrame:
    return tools.tool_decision_funnel(_wh(spark, src).tool_events)


def approx_tool_latency_percentiles(spark: SparkSession, src: str) -> DataFrame:
    return tools.approx_tool_latency_percentiles(_wh(spark, src).tool_results)


# --- users ----------------------------------------------------------------------------------

def activity_by_practice(spark: SparkSession, src: str) -> DataFrame:
    return users.activity_by_practice(_wh(spark, src).events_per_user())


def activity_by_level(spark: SparkSession, src: str) -> DataFrame:
    return users.activity_by_level(_wh(spark, src).events_per_user())


def top_users(spark: SparkSession, src: str) -> DataFrame:
    return users.top_users(_wh(spark, src).events_per_user())


def user_share_by_practice(spark: SparkSession, src: str) -> DataFrame:
    return users.user_share_by_practice(users.activity_by_practice(_wh(spark, src).events_per_user()))


def prompt_length_histogram(spark: SparkSession, src: str) -> DataFrame:
    return users.prompt_length_histogram(_wh(spark, src).user_prompts)


def cost_by_practice(spark: SparkSession, src: str) -> DataFrame:
    return users.cost_by_practice(_wh(spark, src).requests_per_user())


# --- errors ---------------------------------------------------------------------------------

def error_kpis(spark: SparkSession, src: str) -> DataFrame:
    return errors.error_kpis(_wh(spark, src).calls)


def errors_by_status(spark: SparkSession, src: str) -> DataFrame:
    return errors.errors_by_status(_wh(spark, src).calls)


def errors_by_model(spark: SparkSession, src: str) -> DataFrame:
    return errors.errors_by_model(_wh(spark, src).calls)


def errors_by_attempt(spark: SparkSession, src: str) -> DataFrame:
    return errors.errors_by_attempt(_wh(spark, src).calls)


def top_error_messages(spark: SparkSession, src: str) -> DataFrame:
    return errors.top_error_messages(_wh(spark, src).calls)


def error_status_share(spark: SparkSession, src: str) -> DataFrame:
    return errors.error_status_share(_wh(spark, src).calls)


# --- trends and forecasts -------------------------------------------------------------------

def daily_activity(spark: SparkSession, src: str) -> DataFrame:
    return trends.daily_activity(_wh(spark, src).events)


def approx_daily_active_users(spark: SparkSession, src: str) -> DataFrame:
    return trends.approx_daily_active_users(_wh(spark, src).events)


def activity_forecast(spark: SparkSession, src: str) -> DataFrame:
    return trends.activity_forecast(_wh(spark, src).events)


def forecast_summary(spark: SparkSession, src: str) -> DataFrame:
    return trends.forecast_summary(_wh(spark, src).events)


def actual_and_forecast(spark: SparkSession, src: str) -> DataFrame:
    return trends.actual_and_forecast(_wh(spark, src).events)


def daily_requests(spark: SparkSession, src: str) -> DataFrame:
    return trends.daily_requests(_wh(spark, src).events)


def daily_errors(spark: SparkSession, src: str) -> DataFrame:
    return trends.daily_errors(_wh(spark, src).events)


def avg_daily_volume(spark: SparkSession, src: str) -> DataFrame:
    return trends.avg_daily_volume(trends.daily_requests(_wh(spark, src).events))


def model_daily_cost_forecast(spark: SparkSession, src: str) -> DataFrame:
    return trends.model_daily_cost_forecast(_wh(spark, src).request_facts)


def forecast_backtest(spark: SparkSession, src: str) -> DataFrame:
    return trends.forecast_backtest(_wh(spark, src).events)


def hourly_load_profile(spark: SparkSession, src: str) -> DataFrame:
    return trends.hourly_load_profile(_wh(spark, src).events)


def version_adoption(spark: SparkSession, src: str) -> DataFrame:
    return trends.version_adoption(_wh(spark, src).events)


# --- usage and quality ----------------------------------------------------------------------

def usage_cube(spark: SparkSession, src: str) -> DataFrame:
    wh = _wh(spark, src)
    return cube.usage_cube(wh.flat, wh.employees)


def request_concurrency(spark: SparkSession, src: str) -> DataFrame:
    return concurrency.request_concurrency(_wh(spark, src).batches)


def prompt_turns(spark: SparkSession, src: str) -> DataFrame:
    return turns.prompt_turns(_wh(spark, src).batches)


def tool_transitions(spark: SparkSession, src: str) -> DataFrame:
    return turns.tool_transitions(_wh(spark, src).batches)


def tool_driven_spend(spark: SparkSession, src: str) -> DataFrame:
    return turns.tool_driven_spend(_wh(spark, src).batches)


def user_retention(spark: SparkSession, src: str) -> DataFrame:
    return retention.user_retention(_wh(spark, src).flat)


def model_routing_savings(spark: SparkSession, src: str) -> DataFrame:
    return models.model_routing_savings(_wh(spark, src).api_requests)


def arrival_completeness(spark: SparkSession, src: str) -> DataFrame:
    return arrivals.arrival_completeness(read_relay_batches(session.prepare(spark), source_path(src, "relay_batches")))


def session_summary(spark: SparkSession, src: str) -> DataFrame:
    return usage.session_summary(_wh(spark, src).flat)


def session_cost_distribution(spark: SparkSession, src: str) -> DataFrame:
    return usage.session_cost_distribution(usage.session_summary(_wh(spark, src).flat))


def user_daily_usage(spark: SparkSession, src: str) -> DataFrame:
    return usage.user_daily_usage(_wh(spark, src).flat)


def environment_breakdown(spark: SparkSession, src: str) -> DataFrame:
    return usage.environment_breakdown(_wh(spark, src).flat)


def event_type_summary(spark: SparkSession, src: str) -> DataFrame:
    return usage.event_type_summary(_wh(spark, src).flat)


def directory_coverage(spark: SparkSession, src: str) -> DataFrame:
    wh = _wh(spark, src)
    return quality.directory_coverage(wh.flat, wh.employees)


def identity_conflicts(spark: SparkSession, src: str) -> DataFrame:
    return quality.identity_conflicts(_wh(spark, src).flat)


def duplicate_deliveries(spark: SparkSession, src: str) -> DataFrame:
    return quality.duplicate_deliveries(_wh(spark, src).batches)


def batch_day_mismatches(spark: SparkSession, src: str) -> DataFrame:
    return quality.batch_day_mismatches(_wh(spark, src).batches)


def session_version_changes(spark: SparkSession, src: str) -> DataFrame:
    return quality.session_version_changes(_wh(spark, src).flat)


def pseudonymous_user_ids(spark: SparkSession, src: str) -> DataFrame:
    return tables.pseudonymous_user_ids(_wh(spark, src).employees)


# --- ingest, exports and sessions -------------------------------------------------------------

def telemetry_etl(spark: SparkSession, src: str) -> DataFrame:
    """Full batch ingest that replaces the job's earlier one for readers; returns rows written per table."""
    wh = _wh(spark, src)
    return run_etl(spark, wh.batches, wh.employees, session.job_dir(spark, "telemetry_etl", src))


def quarantined_log_events(spark: SparkSession, src: str) -> DataFrame:
    """The reject set, written to its own folder and returned as read back."""
    wh = _wh(spark, src)
    path = session.work_dir(spark, "rejects")
    write_table(wh.rejects, path)
    return spark.read.parquet(path)


def encode_messages(spark: SparkSession, src: str) -> DataFrame:
    return encode.encode_messages(_wh(spark, src).flat)


def pack_log_batches(spark: SparkSession, src: str) -> DataFrame:
    return encode.pack_log_batches(encode.distinct_log_events(_wh(spark, src).log_events))


def export_log_batches(spark: SparkSession, src: str) -> DataFrame:
    return export.export_log_batches(spark, _wh(spark, src).flat, session.job_dir(spark, "export_log_batches", src))


def export_employees(spark: SparkSession, src: str) -> DataFrame:
    return export.export_employees(spark, _wh(spark, src).employees, session.job_dir(spark, "export_employees", src))


def erase_leavers(spark: SparkSession, src: str) -> DataFrame:
    """Write both feeds anew without people who left the company; returns the remaining batches of both."""
    session.prepare(spark)
    readers = {"log_batches": read_log_batches, "relay_batches": read_relay_batches}
    feeds = {name: read(spark, source_path(src, name)) for name, read in readers.items()}
    out = erasure.erase_leavers(spark, feeds, read_employees(spark, source_path(src, "employees")),
                                session.job_dir(spark, "erase_leavers", src))
    rewritten = [read(spark, source_path(out, name)).select(F.lit(name).alias("feed"), "*") for name, read in readers.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rewritten)


def gap_sessions(spark: SparkSession, src: str) -> DataFrame:
    return sessionize_by_gap(_wh(spark, src).events)


# --- streaming ------------------------------------------------------------------------------

# Bounds a micro-batch, the first one over a large backlog included.
FILES_PER_TRIGGER = 32


def _stream_into(spark: SparkSession, src: str, derived: tuple[str, ...], job: str,
                 employees: DataFrame | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER):
    session.prepare(spark)
    root = session.job_dir(spark, job, src)
    wh = IncrementalWarehouse(spark, f"{root}/tables", employees=employees, derived=derived)
    stream = stream_source.read_log_batch_stream(spark, source_path(src, "log_batches") + "*",
                                                 max_files_per_trigger=max_files_per_trigger)
    run_stream(spark, stream, wh, f"{root}/checkpoint")
    return wh


def incremental_ingest(spark: SparkSession, src: str) -> DataFrame:
    """Stream the feed into an incremental warehouse; returns the merged events table."""
    emp = read_employees(spark, source_path(src, "employees"))
    return _stream_into(spark, src, ("users",), "incremental_ingest", emp).events()


def streaming_warehouse(spark: SparkSession, src: str) -> DataFrame:
    """Stream the feed into all nine tables and the rejects; returns the size of each as stored."""
    emp = read_employees(spark, source_path(src, "employees"))
    wh = _stream_into(spark, src, DIMENSIONS, "streaming_warehouse", emp)
    profiles = [usage.table_profile(name, wh.table(name)) for name in (*TABLES, "rejects")]
    return reduce(DataFrame.unionByName, profiles)


def streaming_daily_activity(spark: SparkSession, src: str) -> DataFrame:
    wh = _stream_into(spark, src, ("daily_activity",), "streaming_daily_activity")
    return wh.result("daily_activity").select("day", "events", "active_users", "active_sessions").orderBy("day")


def streaming_model_cost_windows(spark: SparkSession, src: str) -> DataFrame:
    wh = _stream_into(spark, src, ("model_cost_windows",), "streaming_model_cost_windows")
    return (wh.result("model_cost_windows")
            .select("model", "window_start", "window_end", "requests", "cost_usd")
            .orderBy("model", "window_start"))


def streaming_error_rate_windows(spark: SparkSession, src: str) -> DataFrame:
    wh = _stream_into(spark, src, ("error_rate_windows",), "streaming_error_rate_windows")
    return (wh.result("error_rate_windows").select("window_start", "requests", "errors", "error_rate_pct")
            .orderBy("window_start"))


def streaming_gap_sessions(spark: SparkSession, src: str) -> DataFrame:
    wh = _stream_into(spark, src, ("gap_sessions",), "streaming_gap_sessions")
    return (wh.result("gap_sessions").select("user_id", "start_ts", "end_ts", "events", "client_sessions")
            .orderBy("user_id", "start_ts"))


def streaming_budget_alerts(spark: SparkSession, src: str) -> DataFrame:
    """Stream relayed telemetry and alert when a user's known spend of a day first exceeds 0.50 USD."""
    root = session.job_dir(session.prepare(spark), "streaming_budget_alerts", src)
    alerts = BudgetAlerts(spark, f"{root}/tables")
    stream = stream_source.read_log_batch_stream(spark, source_path(src, "relay_batches") + "*",
                                                 max_files_per_trigger=FILES_PER_TRIGGER, schema=schemas.RELAY_BATCH)
    run_stream(spark, stream, alerts, f"{root}/checkpoint")
    return alerts.alerts()


# --- warehouse maintenance and reports over stored tables ---------------------------------

def users_merge(spark: SparkSession, src: str) -> DataFrame:
    """Build the users table by merging four increments of the feed into an initially empty table."""
    wh = _wh(spark, src)
    table = UsersTable(spark, session.work_dir(spark, "users_merge"))
    merge_increments(spark, table, increments(wh.batches, 4))
    return table.users(wh.employees)


# The dashboard filter state stored by the snapshot job: all days, all models, all practices.
SNAPSHOT_FILTERS = flt.DEFAULT


def dashboard_snapshot(spark: SparkSession, src: str) -> DataFrame:
    """Ingest into a fresh warehouse, then store every dashboard statement's result for one filter state."""
    wh = _wh(spark, src)
    root = session.work_dir(spark, "dashboard_snapshot")
    run_etl(spark, wh.batches, wh.employees, f"{root}/warehouse")
    stored = Warehouse.read(spark, f"{root}/warehouse", employees=wh.employees)
    return store_snapshot(stored, SNAPSHOT_FILTERS, f"{root}/snapshot")


# Which tools fail on which operating system.
TOOLS_BY_SYSTEM = """
SELECT r.resource_os_type AS os_type, t.tool_name, COUNT(*) AS runs,
       COUNT(CASE WHEN LOWER(t.success) = :ok THEN 1 END) AS successes
FROM tool_results t
JOIN events e ON e.log_id = t.log_id
JOIN (SELECT DISTINCT session_id, resource_os_type FROM resources) r ON r.session_id = e.session_id
GROUP BY r.resource_os_type, t.tool_name
"""


def warehouse_sql(spark: SparkSession, src: str) -> DataFrame:
    """Ingest the feed and run a statement with a bound value over the stored tables."""
    wh = _wh(spark, src)
    target = session.job_dir(spark, "warehouse_sql", src)
    run_etl(spark, wh.batches, wh.employees, target)
    return Warehouse.read(spark, target).query(TOOLS_BY_SYSTEM, {"ok": "true"})


def retry_outcomes(spark: SparkSession, src: str) -> DataFrame:
    return link_retries(_wh(spark, src).flat_of(config.API_REQUEST, config.API_ERROR, config.USER_PROMPT))
