"""Tools tab: execution counts, reliability, latency, result sizes and groups.

Tool queries are unfiltered. ``tool_stats`` is the one aggregate over raw
results; the rankings and group roll-up read its one-row-per-tool output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmeter.config import TOOL_DECISION, TOOL_RESULT, TOP_TOOLS
from promptmeter.functions import ieq, rounded_ratio


def tool_stats(results: DataFrame) -> DataFrame:
    """Per tool: runs, successes, success rate, mean / max latency (s) and mean size (KB)."""
    per = results.groupBy(F.col("tool_name").alias("tool")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ieq(F.col("success"), "true")).alias("success"),
        F.sum("duration_ms").alias("dur"), F.count("duration_ms").alias("dur_n"),
        F.max("duration_ms").alias("dur_max"),
        F.sum("tool_result_size_bytes").alias("size"), F.count("tool_result_size_bytes").alias("size_n"),
    )
    return per.select(
        "tool", "runs", "success",
        rounded_ratio(F.col("success") * 100, F.col("runs"), 2).alias("success_rate"),
        rounded_ratio(F.col("dur"), F.col("dur_n") * 1000, 2).alias("avg_latency_s"),
        rounded_ratio(F.col("dur_max"), F.lit(1000), 2).alias("max_latency_s"),
        rounded_ratio(F.col("size"), F.col("size_n") * 1024, 2).alias("avg_size_kb"),
    ).orderBy(F.col("runs").desc(), F.col("tool").asc_nulls_first())


def top_tools(stats: DataFrame, top: int = TOP_TOOLS) -> DataFrame:
    return (stats.select("tool", "runs")
            .orderBy(F.col("runs").desc(), F.col("tool").asc_nulls_first()).limit(top))


def tool_success_ranking(stats: DataFrame) -> DataFrame:
    return (stats.select("tool", "success_rate")
            .orderBy(F.col("success_rate").asc(), F.col("tool").asc_nulls_first()))


def tool_latency_ranking(stats: DataFrame) -> DataFrame:
    """Tools whose rounded mean latency is above zero, slowest first."""
    return (stats.where(F.col("avg_latency_s") > 0).select("tool", "avg_latency_s")
            .orderBy(F.col("avg_latency_s").desc(), F.col("tool").asc()))


def tool_size_ranking(stats: DataFrame) -> DataFrame:
    """Tools whose rounded mean result size is above zero, largest first."""
    return (stats.where(F.col("avg_size_kb") > 0).select("tool", "avg_size_kb")
            .orderBy(F.col("avg_size_kb").desc(), F.col("tool").asc()))


def tool_group_usage(stats: DataFrame, groups: DataFrame) -> DataFrame:
    """Runs per caller-defined tool group; unlisted tools form the NULL group.

    Both sides are one row per tool, so the join is between two small
    aggregates; adaptive execution broadcasts whichever side is small.
    """
    g = groups.select(F.col("tool_name").alias("_tool"), "tool_group")
    s = stats.select("tool", "runs")
    joined = s.join(g, s["tool"] == g["_tool"], "left")
    return (joined.groupBy("tool_group").agg(F.sum("runs").cast("bigint").alias("runs"))
            .orderBy(F.col("runs").desc(), F.col("tool_group").asc_nulls_first()))


def tool_decision_funnel(tool_events: DataFrame) -> DataFrame:
    """Per tool: decisions, accepts, rejects, runs and successes with accept and success rates.

    ``tool_events`` holds decisions and results together (``kind``,
    ``tool_name``, ``decision``, ``success``), so the funnel is one aggregate
    per tool over one scan; the NULL tool name is a group of its own.
    """
    is_dec = F.col("kind") == F.lit(TOOL_DECISION)
    is_res = F.col("kind") == F.lit(TOOL_RESULT)
    per = tool_events.groupBy("tool_name").agg(
        F.count_if(is_dec).alias("decisions"),
        F.count_if(is_dec & ieq(F.col("decision"), "accept")).alias("accepted"),
        F.count_if(is_dec & ieq(F.col("decision"), "reject")).alias("rejected"),
        F.count_if(is_res).alias("runs"),
        F.count_if(is_res & ieq(F.col("success"), "true")).alias("successes"))
    return per.select(
        "*",
        rounded_ratio(F.col("accepted") * 100, F.col("decisions"), 2).alias("accept_rate_pct"),
        rounded_ratio(F.col("successes") * 100, F.col("runs"), 2).alias("success_rate_pct"),
    ).orderBy(F.col("decisions").desc(), F.col("tool_name").asc_nulls_first())


def approx_tool_latency_percentiles(results: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and p95 execution time (ms) per tool, exact counts."""
    q = F.percentile_approx("duration_ms", [0.5, 0.95], accuracy)
    per = (results.where(F.col("duration_ms").isNotNull())
           .groupBy("tool_name").agg(F.count(F.lit(1)).alias("n"), q.alias("p")))
    return per.select("tool_name", "n", F.col("p")[0].cast("bigint").alias("p50_ms"),
                      F.col("p")[1].cast("bigint").alias("p95_ms")
                      ).orderBy(F.col("n").desc(), F.col("tool_name").asc_nulls_first())
