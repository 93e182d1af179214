"""Data-quality reports on the raw feed and the directory join.

These explain why the warehouse looks the way it does: redeliveries, events
stamped with another day's batch date, users missing from the directory,
ids seen with several emails, sessions that changed client version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmeter.operators import ingest
from promptmeter.operators.tables import first_email


def directory_coverage(flat: DataFrame, employees: DataFrame) -> DataFrame:
    """Telemetry users whose first email is not in the directory, and directory emails with no user.

    Two anti-joins on exact email text; case or spacing differences show up
    on both sides.
    """
    first = first_email(flat)
    emails = employees.select("email").where(F.col("email").isNotNull()).distinct()
    missing = (first.join(emails, first["user_email"] == emails["email"], "left_anti")
               .select(F.lit("missing_from_directory").alias("status"), "user_id",
                       F.col("user_email").alias("email")))
    known = first.select(F.col("user_email").alias("_e")).where(F.col("_e").isNotNull()).distinct()
    unused = (emails.join(known, emails["email"] == known["_e"], "left_anti")
              .select(F.lit("no_telemetry").alias("status"), F.lit(None).cast("string").alias("user_id"), "email"))
    return missing.unionByName(unused)


def identity_conflicts(flat: DataFrame) -> DataFrame:
    """User ids with two or more distinct emails, the sorted emails and the one the warehouse keeps."""
    order = F.struct(F.col("event_ts").isNull(), F.col("event_ts"), F.col("log_id"))
    per = (flat.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sort_array(F.collect_set("user_email")).alias("emails"),
        F.min_by("user_email", order).alias("kept_email")))
    return per.where(F.size("emails") >= 2).select("user_id", "emails", "kept_email")


def duplicate_deliveries(batches: DataFrame) -> DataFrame:
    """Log ids delivered more than once: copies, distinct message texts and batches carrying them.

    Copies are counted by log id, batch and a digest of the message first, so
    no message text is shuffled and an id with very many copies, null included,
    is spread over all tasks.
    """
    with_batch = batches.withColumn("_batch", F.monotonically_increasing_id())
    le = ingest.explode_log_events(with_batch, keep=("_batch",))
    groups = (le.select("log_id", "_batch", F.sha2("message", 256).alias("_digest"))
              .groupBy("log_id", "_batch", "_digest").agg(F.count(F.lit(1)).alias("_copies")))
    ids = groups.groupBy("log_id").agg(
        F.sum("_copies").alias("copies"),
        F.count_distinct("_digest").alias("distinct_messages"),
        F.count_distinct("_batch").alias("batches"))
    return ids.where(F.col("copies") > 1)


def batch_day_mismatches(batches: DataFrame) -> DataFrame:
    """Log events whose UTC day differs from their batch's stamped date, with the difference in days."""
    flat = ingest.flat_from_batches(batches, keep=("year", "month", "day"))
    ev = flat.where(F.col("event_ts").isNotNull()).select(
        "log_id", F.make_date("year", "month", "day").alias("batch_day"), F.col("event_date").alias("event_day"))
    return (ev.where(F.col("event_day") != F.col("batch_day"))
            .select("log_id", "batch_day", "event_day",
                    F.datediff("event_day", "batch_day").cast("int").alias("day_diff")))


def session_version_changes(flat: DataFrame) -> DataFrame:
    """Sessions with two or more client versions: the sorted versions and the first one used."""
    order = F.struct(F.col("event_ts").isNull(), F.col("event_ts"), F.col("log_id"))
    per = (flat.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.sort_array(F.collect_set("scope_version")).alias("versions"),
        F.min_by("scope_version", order).alias("first_version")))
    return per.where(F.size("versions") >= 2)
