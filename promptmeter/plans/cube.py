"""Spend, requests, errors and users for every filter of days, models and practices at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmeter import config
from promptmeter.functions import COST_SUM_TYPE, cost_value
from promptmeter.operators.ingest import body_of
from promptmeter.operators.tables import attr, enrich_users


def _cells(rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Each combination of a day or all days and a model or all models, for every value of ``within``."""
    sets = [[*within], [*within, "day"], [*within, "model"], [*within, "day", "model"]]
    return rows.groupingSets(sets, "day", "model", *within).agg(
        # GROUPING tells a missing value from all values, which are both NULL.
        (F.grouping("day") == 1).alias("all_days"), (F.grouping("model") == 1).alias("all_models"),
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"), F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast(COST_SUM_TYPE).alias("cost_usd")).where("requests + errors > 0")


def usage_cube(flat: DataFrame, employees: DataFrame, prefix: str = config.BODY_PREFIX) -> DataFrame:
    """One row per day, model and practice cell with a request or error, subtotals included.

    A user may have several practices. Cells of one practice join users to them,
    so a call counts in each; cells of all practices don't, so it counts once.
    Both, and the users' first emails, come from one aggregate of the feed by
    user, day and model.
    """
    request, error = (F.col("body") == body_of(kind, prefix) for kind in (config.API_REQUEST, config.API_ERROR))
    call = request | error
    order = F.struct(F.col("event_ts").isNull().alias("late"), F.col("event_ts"), F.col("log_id"))
    per_user = flat.groupBy("user_id", F.when(call, F.col("event_date")).alias("day"), F.when(call, attr("model")).alias("model")).agg(
        F.count_if(request).alias("requests"), F.count_if(error).alias("errors"),
        F.sum(F.when(request, cost_value(attr("cost_usd")))).alias("cost"),
        F.min_by("user_email", order).alias("email"), F.min(order).alias("first"))
    calls = per_user.where("requests + errors > 0").select("user_id", "day", "model", "requests", "errors", "cost")
    first = per_user.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min_by("email", "first").alias("user_email"))
    practices = enrich_users(first, employees).select(F.col("user_id").alias("_user"), F.col("user_practice").alias("practice")).distinct()

    by_practice = calls.join(practices, F.col("user_id") == F.col("_user"), "left").drop("_user")
    together = _cells(calls).withColumn("practice", F.lit(None).cast("string")).withColumn("all_practices", F.lit(True))
    return together.unionByName(_cells(by_practice, ("practice",)).withColumn("all_practices", F.lit(False))).select(
        "day", "model", "practice", "all_days", "all_models", "all_practices", "requests", "errors", "users", "cost_usd")
