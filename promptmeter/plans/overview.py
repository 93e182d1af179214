"""Overview tab: headline request, cost, token and activity figures.

Date filters do not touch requests or errors; model filters do not touch
event rows (see ``operators.filters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmeter.functions import COST_SUM_TYPE, ieq, round_half_up, rounded_ratio
from promptmeter.operators.calls import per_model_counts
from promptmeter.operators.filters import DEFAULT, Filters, events_in_range, requests_in_models


def request_kpis(requests: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """One row: request count, total cost, tokens (M / M / B) and mean latency in seconds.

    A single global aggregate (partial sums per task, one tiny final merge).
    Each figure is 0 when nothing is summed; all are rounded half away from zero.
    """
    agg = requests_in_models(requests, f).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("cost_usd").alias("cost"),
        F.sum("input_tokens").alias("inp"),
        F.sum("output_tokens").alias("out"),
        F.sum("cache_read_tokens").alias("cache"),
        F.sum("duration_ms").alias("dur"),
        F.count("duration_ms").alias("dur_n"),
    )
    zero = F.lit(0.0)
    return agg.select(
        F.col("n").alias("total_requests"),
        F.coalesce(round_half_up(F.col("cost"), 2), zero).alias("total_cost"),
        F.coalesce(rounded_ratio(F.col("inp"), F.lit(10**6), 2), zero).alias("input_M"),
        F.coalesce(rounded_ratio(F.col("out"), F.lit(10**6), 2), zero).alias("output_M"),
        F.coalesce(rounded_ratio(F.col("cache"), F.lit(10**9), 2), zero).alias("cache_read_B"),
        F.coalesce(rounded_ratio(F.col("dur"), F.col("dur_n") * 1000, 2), zero).alias("avg_latency_s"),
    )


def error_rate(calls: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """One row: errors and requests of the selected models and ``100 * errors / max(requests, 1)``."""
    tot = per_model_counts(calls, f).agg(
        F.coalesce(F.sum("errors"), F.lit(0)).cast("bigint").alias("errors"),
        F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("requests"),
    )
    return tot.select(
        "errors", "requests",
        rounded_ratio(F.col("errors") * 100, F.greatest(F.col("requests"), F.lit(1)), 2).alias("error_rate"),
    )


def active_counts(events: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Exact distinct non-NULL users and sessions among event rows in the date range."""
    return events_in_range(events, f).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
    )


def cost_share_by_model(requests: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Rounded spend per model and its share of the rounded total, costliest first.

    The share is a window over the per-model aggregate (one row per model),
    never over raw requests.
    """
    per = (requests_in_models(requests, f).groupBy("model")
           .agg(F.coalesce(F.round(F.sum("cost_usd"), 2), F.lit(0).cast(COST_SUM_TYPE)).alias("c")))
    total = F.sum("c").over(Window.partitionBy())
    share = F.when(total == 0, F.lit(0.0)).otherwise(round_half_up(F.try_divide(F.col("c") * 100, total), 2))
    return (per.select("model", F.col("c").cast("double").alias("cost_usd"), share.alias("share_pct"))
            .orderBy(F.col("cost_usd").desc(), F.col("model").asc()))


def token_breakdown(requests: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """The three token totals of ``request_kpis`` as rows, in a fixed order."""
    k = request_kpis(requests, f)
    rows = F.array(
        F.struct(F.lit(0).alias("i"), F.lit("Input").alias("token_type"), F.col("input_M").alias("volume"),
                 F.lit("M").alias("unit")),
        F.struct(F.lit(1).alias("i"), F.lit("Output").alias("token_type"), F.col("output_M").alias("volume"),
                 F.lit("M").alias("unit")),
        F.struct(F.lit(2).alias("i"), F.lit("Cache read (B)").alias("token_type"),
                 F.col("cache_read_B").alias("volume"), F.lit("B").alias("unit")),
    )
    return (k.select(F.inline(rows)).orderBy("i").drop("i"))


def tool_decision_summary(decisions: DataFrame, top: int = 15) -> DataFrame:
    """Accepted and rejected counts per tool (case-insensitive), the ``top`` most accepted."""
    per = decisions.groupBy(F.col("tool_name").alias("tool")).agg(
        F.count_if(ieq(F.col("decision"), "accept")).alias("accepted"),
        F.count_if(ieq(F.col("decision"), "reject")).alias("rejected"),
    )
    return per.orderBy(F.col("accepted").desc(), F.col("tool").asc_nulls_first()).limit(top)


__all__ = ["request_kpis", "error_rate", "active_counts", "cost_share_by_model", "token_breakdown",
           "tool_decision_summary"]
