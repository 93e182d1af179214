"""Weekly cohorts of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmeter.functions import rounded_ratio


def user_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many are active in it and in each later week.

    Weeks are UTC, start on Monday and run to the last week with any event, those
    without activity included. Users and weeks are made distinct first, so that
    what follows sees one row per user and week.
    """
    active = (events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
              .select("user_id", F.to_date(F.date_trunc("week", "event_ts")).alias("week")).distinct())
    cohort = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    counts = cohort.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # One row per cohort from here on.
    cohorts = counts.groupBy("cohort_week").agg(
        F.sum(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).alias("users"), F.max("week").alias("last"))
    weeks = F.sequence("cohort_week", F.max("last").over(Window.partitionBy()), F.expr("INTERVAL 7 DAYS"))
    grid = cohorts.select("cohort_week", "users", weeks.alias("weeks")).select("cohort_week", "users", F.explode("weeks").alias("week"))
    known = F.coalesce("active_users", F.lit(0))
    return (grid.join(counts, ["cohort_week", "week"], "left")
            .select("cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no"), "users",
                    known.alias("active_users"), rounded_ratio(known * 100, F.col("users"), 2).alias("retention_pct")))
