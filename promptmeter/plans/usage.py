"""Usage reporting: per-session and per-user-day roll-ups, environments, feed summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmeter import config
from promptmeter.functions import COST_SUM_TYPE, cost_value, count_value
from promptmeter.operators.ingest import body_of
from promptmeter.operators.tables import attr, res


def _is(kind: str, prefix: str):
    return F.col("body") == F.lit(body_of(kind, prefix))


def session_summary(flat: DataFrame, prefix: str = config.BODY_PREFIX) -> DataFrame:
    """One row per client session id: user, time span, distinct-event counts, spend and versions.

    Redelivered copies are collapsed per (session, log id) first, keeping the
    set of client versions the copies carry (almost always one). Each set is
    then unnested with the event's counts on its first element only, so the
    per-session roll-up counts events once and versions exactly, in one pass
    over the feed. Both aggregates merge partially, so a very long session
    never has to fit in one task.
    """
    s = flat.where(F.col("session_id").isNotNull())
    per_event = s.groupBy("session_id", "log_id").agg(
        F.min("user_id").alias("u"), F.min("event_ts").alias("t0"), F.max("event_ts").alias("t1"),
        *[F.max(_is(k, prefix).cast("int")).alias(k) for k in
          (config.USER_PROMPT, config.API_REQUEST, config.API_ERROR, config.TOOL_RESULT)],
        F.max(F.when(_is(config.API_REQUEST, prefix), cost_value(attr("cost_usd")))).alias("c"),
        F.collect_set("scope_version").alias("vs"))
    versions = F.when(F.size("vs") > 0, F.col("vs")).otherwise(F.array(F.lit(None).cast("string")))
    rows = per_event.select("*", F.posexplode(versions).alias("_pos", "_version"))
    head = F.col("_pos") == 0

    def once(c: str):
        return F.coalesce(F.sum(F.when(head, F.col(c))), F.lit(0))

    per_session = rows.groupBy("session_id").agg(
        F.min("u").alias("user_id"), F.min("t0").alias("start_ts"), F.max("t1").alias("end_ts"),
        F.count_if(head).alias("events"),
        once(config.USER_PROMPT).cast("bigint").alias("prompts"),
        once(config.API_REQUEST).cast("bigint").alias("requests"),
        once(config.API_ERROR).cast("bigint").alias("errors"),
        once(config.TOOL_RESULT).cast("bigint").alias("tool_results"),
        once("c").cast(COST_SUM_TYPE).alias("cost_usd"),
        F.count_distinct("_version").alias("versions"))
    return per_session


def user_daily_usage(flat: DataFrame, prefix: str = config.BODY_PREFIX) -> DataFrame:
    """Per user and UTC day: prompts, requests, tool runs, tokens and exact spend (copies counted)."""
    ev = flat.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    req = _is(config.API_REQUEST, prefix)
    zero = F.lit(0).cast("bigint")
    return ev.groupBy("user_id", F.col("event_date").alias("day")).agg(
        F.count_if(_is(config.USER_PROMPT, prefix)).alias("prompts"),
        F.count_if(req).alias("requests"),
        F.count_if(_is(config.TOOL_RESULT, prefix)).alias("tool_results"),
        F.coalesce(F.sum(F.when(req, count_value(attr("input_tokens")))), zero).alias("input_tokens"),
        F.coalesce(F.sum(F.when(req, count_value(attr("output_tokens")))), zero).alias("output_tokens"),
        F.coalesce(F.sum(F.when(req, cost_value(attr("cost_usd")))), F.lit(0)).cast(COST_SUM_TYPE)
        .alias("cost_usd"))


def environment_breakdown(flat: DataFrame) -> DataFrame:
    """Distinct users, sessions and events per (OS, architecture, terminal)."""
    keys = [res("os.type").alias("os_type"), res("host.arch").alias("host_arch"), F.col("terminal_type")]
    per = flat.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("log_id").alias("events"))
    return per.orderBy(F.col("users").desc(), *[F.col(k).asc_nulls_first()
                                                for k in ("os_type", "host_arch", "terminal_type")])


def event_type_summary(flat: DataFrame) -> DataFrame:
    """Log events per message body with the exact total cost carried (missing cost counts 0)."""
    per = flat.groupBy("body").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(cost_value(attr("cost_usd")), F.lit(0).cast("decimal(28,12)"))).alias("cost_usd"))
    return (per.select("body", "n", F.col("cost_usd").cast("decimal(38,12)").alias("cost_usd"))
            .orderBy(F.col("n").desc(), F.col("body").asc()))


def session_cost_distribution(sessions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Spend per client session: count, mean, approximate p50 / p90 / p99 and maximum.

    ``sessions`` is ``session_summary``. The percentiles come from one
    mergeable sketch (rank error at most ``1 / accuracy``), so sizing
    per-session budgets needs no sort of all sessions.
    """
    cost = F.col("cost_usd").cast("double")
    q = F.percentile_approx(cost, [0.5, 0.9, 0.99], accuracy)
    agg = sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("requests") > 0).alias("sessions_with_requests"),
        F.avg(cost).alias("mean_cost_usd"), q.alias("_q"), F.max(cost).alias("max_cost_usd"))
    return agg.select("sessions", "sessions_with_requests", "mean_cost_usd",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50_cost_usd", "p90_cost_usd",
                                                                       "p99_cost_usd"))],
                      "max_cost_usd")


def table_profile(name: str, table: DataFrame) -> DataFrame:
    """``table, rows, distinct_rows, filled_values`` of a stored table: its size, and how full it is."""
    filled = sum((F.col(f"`{c}`").isNotNull().cast("bigint") for c in table.columns), F.lit(0))
    distinct = table.groupBy(*[f"`{c}`" for c in table.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                        F.coalesce(F.sum(F.col("_copies") * filled), F.lit(0)).alias("filled_values")).select(
        F.lit(name).alias("table"), "rows", "distinct_rows", "filled_values")
