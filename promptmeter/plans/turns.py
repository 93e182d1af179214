"""What happens between two prompts of a session: turns, tool sequences and the spend that tools cause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmeter import config
from promptmeter.functions import COST_SUM_TYPE, cost_value, count_value, rounded_ratio
from promptmeter.operators.ingest import body_of
from promptmeter.operators.tables import attr
from promptmeter.operators.timeline import add_previous, count_marks, session_events


def _is(kind: str, prefix: str):
    return F.col("body") == F.lit(body_of(kind, prefix))


def prompt_turns(batches: DataFrame, prefix: str = config.BODY_PREFIX) -> DataFrame:
    """One row per turn: a prompt and all that follows before the session's next one; turn 0 precedes the first."""
    events = session_events(batches, None, {"prompt_length": count_value(attr("prompt_length")),
                                            "cost": cost_value(attr("cost_usd"))}, prefix)
    prompt = _is(config.USER_PROMPT, prefix)
    turns = count_marks(events, prompt, "turn_no").groupBy("session_id", "turn_no")

    def of_prompt(column: str):
        return F.max(F.when(prompt, F.col(column)))     # a turn has one prompt at most

    return turns.agg(
        of_prompt("log_id").alias("prompt_log_id"), of_prompt("event_ts").alias("prompt_ts"),
        of_prompt("prompt_length").alias("prompt_length"), F.max("event_ts").alias("end_ts"),
        F.count_if(_is(config.API_REQUEST, prefix)).alias("requests"),
        F.count_if(_is(config.API_ERROR, prefix)).alias("errors"),
        F.count_if(_is(config.TOOL_RESULT, prefix)).alias("tool_runs"),
        F.coalesce(F.sum(F.when(_is(config.API_REQUEST, prefix), F.col("cost"))), F.lit(0)).cast(COST_SUM_TYPE).alias("cost_usd"))


def tool_transitions(batches: DataFrame, prefix: str = config.BODY_PREFIX) -> DataFrame:
    """How often one tool follows another within a turn; NULL stands for the turn's start and end.

    Only starts and successions are counted. A result that no other follows ends
    its turn, so the ends of a tool are its results less its successions.
    """
    events = session_events(batches, (config.USER_PROMPT, config.TOOL_RESULT), {"tool": attr("tool_name")}, prefix)
    result = _is(config.TOOL_RESULT, prefix)
    events = events.where(~result | F.col("tool").isNotNull())
    followed = add_previous(events, F.struct(F.when(result, F.col("tool")).alias("tool")), "previous").where(result)
    pairs = followed.groupBy(F.col("previous.tool").alias("from_tool"), F.col("tool").alias("to_tool")).agg(F.count(F.lit(1)).alias("n"))
    signed = pairs.select(F.explode(F.array(
        F.struct(F.col("to_tool").alias("tool"), F.col("n")), F.struct(F.col("from_tool").alias("tool"), (-F.col("n")).alias("n")))).alias("x"))
    ends = (signed.select("x.*").where("tool IS NOT NULL").groupBy("tool").agg(F.sum("n").alias("n")).where("n > 0")
            .select(F.col("tool").alias("from_tool"), F.lit(None).cast("string").alias("to_tool"), "n"))
    rows = pairs.unionByName(ends)
    totals = rows.groupBy(F.col("from_tool").alias("_from")).agg(F.sum("n").alias("_total"))
    return (rows.join(totals, F.col("from_tool").eqNullSafe(F.col("_from")))
            .select("from_tool", "to_tool", "n", rounded_ratio(F.col("n") * 100, F.col("_total"), 2).alias("share_pct")))


def tool_driven_spend(batches: DataFrame, prefix: str = config.BODY_PREFIX) -> DataFrame:
    """Spend by the tools whose results a model call has to process.

    A request processes the results since the session's previous request or
    prompt. Its cost is split evenly over them; without any it goes to NULL.
    """
    events = session_events(batches, (config.USER_PROMPT, config.API_REQUEST, config.TOOL_RESULT),
                            {"tool": attr("tool_name"), "cost": cost_value(attr("cost_usd"))}, prefix)
    request, result = _is(config.API_REQUEST, prefix), _is(config.TOOL_RESULT, prefix)
    events = events.where(~result | F.col("tool").isNotNull())
    # Results carry the number of the request or prompt that ends their stretch.
    stretches = count_marks(events, ~result, "stretch", included=False)
    per_tool = stretches.where(result).groupBy("session_id", "stretch", "tool").agg(F.count(F.lit(1)).alias("n"))
    ended = stretches.where(request).select("session_id", "stretch", "cost")
    totals = per_tool.groupBy("session_id", "stretch").agg(F.sum("n").alias("total"))
    parts = (ended.join(totals, ["session_id", "stretch"], "left").join(per_tool, ["session_id", "stretch"], "left")
             .select("tool", (F.coalesce("cost", F.lit(0)).cast("double") * F.coalesce(F.col("n") / F.col("total"), F.lit(1.0))).alias("part")))
    return parts.groupBy(F.col("tool").alias("tool_name")).agg(F.count(F.lit(1)).alias("requests"), F.sum("part").alias("cost_usd"))
