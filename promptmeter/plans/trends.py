"""Trends tab: daily activity, requests and errors, forecasts and load shape.

Daily series are aggregates over event rows (already distinct), one row per
day with data. Forecasts fit every metric's line in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmeter.config import API_ERROR, API_REQUEST
from promptmeter.functions import rounded_ratio
from promptmeter.operators import forecast as fc
from promptmeter.operators.filters import DEFAULT, Filters, events_in_range, requests_in_models

METRICS = ("events", "active_users", "active_sessions")


def daily_activity(events: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Per UTC day: event rows, exact distinct users and exact distinct sessions."""
    return (events_in_range(events, f).groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("session_id").alias("active_sessions"))
        .orderBy("day"))


def approx_daily_active_users(events: DataFrame, f: Filters = DEFAULT, rsd: float = 0.0125) -> DataFrame:
    """Per day: exact events, HyperLogLog++ estimates of distinct users and sessions.

    Sketches merge map-side, so the estimate costs one small shuffle however
    many events a day holds. ``rsd`` 0.0125 selects 2^13 registers (about
    1.2% standard error), which keeps a 5% error bound beyond four standard
    deviations; small counts are estimated almost exactly.
    """
    return (events_in_range(events, f).groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct("session_id", rsd).alias("approx_sessions"))
        .orderBy("day"))


def _metric_series(daily: DataFrame) -> DataFrame:
    return daily.select("day", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])))


def activity_forecast(events: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Seven-day floored linear forecast of each daily activity metric."""
    series = _metric_series(daily_activity(events, f))
    return fc.linear_forecast(series, ["metric"]).orderBy("metric", "day")


def forecast_summary(events: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    fcst = activity_forecast(events, f).where(F.col("metric") == "events")
    return fc.forecast_summary(fcst)


def actual_and_forecast(events: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Per metric: actual daily values, then a forecast line anchored at the last actual point."""
    series = _metric_series(daily_activity(events, f))
    return fc.actual_and_forecast(series, ["metric"]).orderBy("metric", "kind", "day")


def daily_requests(events: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Distinct request log ids per day (a redelivered request counts once)."""
    return (events_in_range(events, f).where(F.col("event_name") == API_REQUEST)
            .groupBy(F.col("event_date").alias("day"))
            .agg(F.count_distinct("log_id").alias("events")).orderBy("day"))


def daily_errors(events: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Error event rows per day, all models."""
    return (events_in_range(events, f).where(F.col("event_name") == API_ERROR)
            .groupBy(F.col("event_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("errors")).orderBy("day"))


def avg_daily_volume(daily: DataFrame, value: str = "events") -> DataFrame:
    """Days with data and the unrounded mean of a daily count."""
    return daily.agg(F.count(F.lit(1)).alias("days"), F.avg(F.col(value).cast("double")).alias("avg_per_day"))


def model_daily_cost_forecast(request_facts: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Seven-day spend forecast per selected model, every model fitted in one job."""
    daily = (requests_in_models(request_facts, f).where(F.col("event_date").isNotNull())
             .groupBy("model", F.col("event_date").alias("day"))
             .agg(F.coalesce(F.sum("cost_usd"), F.lit(0)).cast("double").alias("value")))
    return fc.linear_forecast(daily, ["model"]).orderBy("model", "day")


def forecast_backtest(events: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    daily = daily_activity(events, f).select("day", F.col("events").alias("value"))
    return fc.rolling_origin_backtest(daily)


def hourly_load_profile(events: DataFrame) -> DataFrame:
    """Events, distinct users and distinct days per (ISO weekday, UTC hour)."""
    ev = events.where(F.col("event_ts").isNotNull())
    return (ev.groupBy((F.weekday("event_ts") + 1).cast("int").alias("weekday"),
                       F.hour("event_ts").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("active_users"),
                 F.count_distinct("event_date").alias("days"))
            .orderBy("weekday", "hour"))


def version_adoption(events: DataFrame) -> DataFrame:
    """Per day and client version: event rows, distinct users and their share of the day's users.

    One roll-up over (day, version) yields both the per-version and the
    per-day distinct users in a single pass; a window over that aggregate
    (one row per day and version) puts each day's total beside its versions.
    """
    ev = events.where(F.col("event_ts").isNotNull())
    rolled = ev.rollup(F.col("event_date").alias("day"), "scope_version").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("active_users"),
        F.grouping_id().alias("_level"))
    day_users = F.max(F.when(F.col("_level") == 1, F.col("active_users"))).over(Window.partitionBy("day"))
    per = rolled.where(F.col("_level") != 3).withColumn("_du", day_users).where(F.col("_level") == 0)
    return (per.select(
        "day", "scope_version", "events", "active_users",
        rounded_ratio(F.col("active_users") * 100, F.col("_du"), 2).alias("user_share_pct"))
        .orderBy("day", F.col("scope_version").asc_nulls_first()))


__all__ = ["daily_activity", "approx_daily_active_users", "activity_forecast", "forecast_summary",
           "actual_and_forecast", "daily_requests", "daily_errors", "avg_daily_volume",
           "model_daily_cost_forecast", "forecast_backtest", "hourly_load_profile", "version_adoption"]
