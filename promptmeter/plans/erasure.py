"""Erase people who have left the company from the raw telemetry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter.operators import ingest
from promptmeter.sources import storage, write_table


def _digest(email: Column) -> Column:
    """What tells emails apart, without keeping them: spaces around them and case don't count, blank ones are NULL."""
    email = F.lower(F.trim(email))
    return F.when(email != "", F.sha2(email, 256))


def _senders(events: Column) -> Column:
    return F.transform(ingest.senders(events), lambda s: F.struct(
        s["readable"].alias("readable"), s["user_id"].alias("user_id"), _digest(s["user_email"]).alias("email")))


def leavers_by_batch(batches: DataFrame, employees: DataFrame) -> DataFrame:
    """Which log events have to go, for each log stream and set of senders that a batch can have.

    A leaver is a user id with an email of which none is in the directory.
    Returns ``logStream``, ``senders`` (as ``without_leavers`` finds them in a
    batch), ``leavers`` (their user ids) and ``unreadable`` (whether messages
    that don't parse go too, since the stream also carries a leaver's events).
    Only senders are stored and joined, never messages; a user with very many
    events is one row for each set of people they share a batch with.
    """
    seen = batches.select("logStream", F.array_distinct(_senders(F.col("logEvents"))).alias("senders")).distinct().checkpoint()
    people = (seen.select(F.explode("senders").alias("s")).select("s.user_id", "s.email")
              .where("user_id IS NOT NULL AND email IS NOT NULL").distinct())
    staff = employees.select(_digest(F.col("email")).alias("email"), F.lit(1).alias("employed")).distinct()
    leavers = people.join(staff, "email", "left").groupBy("user_id").agg(F.count("employed").alias("n")).where("n = 0")

    found = (seen.select("logStream", "senders", F.explode("senders.user_id").alias("user_id"))
             .join(leavers.select("user_id"), "user_id").select("logStream", "senders", "user_id"))
    unreadable = (seen.where(F.exists("senders", lambda s: ~s["readable"]))
                  .join(found.select("logStream").distinct(), "logStream", "left_semi")
                  .select("logStream", "senders", F.lit(None).cast("string").alias("user_id")))
    return found.union(unreadable).groupBy("logStream", "senders").agg(
        F.collect_set("user_id").alias("leavers"), F.bool_or(F.col("user_id").isNull()).alias("unreadable"))


def without_leavers(batches: DataFrame, marks: DataFrame) -> DataFrame:
    """The batches without the log events that ``marks`` (see ``leavers_by_batch``) names.

    What stays keeps its text, order and copies. A batch that loses all its log
    events goes; one that had none stays.
    """
    each = batches.withColumn("_each", _senders(F.col("logEvents"))).withColumn("senders", F.array_distinct("_each"))
    marked = each.join(marks, ["logStream", "senders"], "left")

    def stays(event: Column, at: Column) -> Column:
        sender = F.get("_each", at)
        return F.when(sender["readable"], ~F.coalesce(F.array_contains("leavers", sender["user_id"]), F.lit(False))).otherwise(~F.col("unreadable"))

    kept = F.when(F.col("leavers").isNull(), F.col("logEvents")).otherwise(F.filter("logEvents", stays))
    return (marked.withColumn("_kept", kept).where(F.col("leavers").isNull() | (F.size("_kept") > 0))
            .select(*(F.col("_kept").alias(c) if c == "logEvents" else c for c in batches.columns)))


def erase_leavers(spark: SparkSession, feeds: dict[str, DataFrame], employees: DataFrame, path: str) -> str:
    """Write each feed anew without leavers, as ``<feed>.parquet`` in a new run under ``path``; returns the run's folder.

    People are judged by what all feeds say of them together. A feed's own files aren't touched.
    """
    every = reduce(DataFrame.union, [feed.select("logStream", "logEvents") for feed in feeds.values()])
    marks = leavers_by_batch(every, employees).checkpoint()
    out = storage.new_run(path)
    for name, feed in feeds.items():
        write_table(without_leavers(feed, marks), f"{out}/{name}.parquet")
    storage.commit_run(spark, out)
    return out
