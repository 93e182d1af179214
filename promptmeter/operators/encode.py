"""The inverse of ingest: flat rows → JSON messages → delivery batches.

Used to export a warehouse slice in the source wire format so that the
ingest (or another consumer of the log subscription format) can read it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptmeter import config

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Stands for the minute of log events without a time; far before any timestamp.
NO_MINUTE = -2**40


def iso_millis(ts: Column) -> Column:
    """A UTC timestamp as ISO-8601 text with milliseconds and a ``Z`` suffix."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), ISO_MILLIS)


def encode_messages(flat: DataFrame) -> DataFrame:
    """``log_id, log_ts, message``: each flat row's message as JSON text.

    Attribute and resource maps keep exactly their keys; ``event.timestamp``
    is rewritten from ``event_ts`` in UTC with milliseconds.
    """
    attrs = F.transform_values(
        "attributes",
        lambda k, v: F.when(k == F.lit("event.timestamp"), F.coalesce(iso_millis(F.col("event_ts")), v))
        .otherwise(v))
    msg = F.struct(
        F.col("body").alias("body"),
        attrs.alias("attributes"),
        F.struct(F.col("scope_name").alias("name"), F.col("scope_version").alias("version")).alias("scope"),
        F.col("resource").alias("resource"),
    )
    return flat.select("log_id", "log_ts", F.to_json(msg).alias("message"))


def distinct_log_events(log_events: DataFrame) -> DataFrame:
    """One log event per log id (the earliest envelope time, then the smallest message).

    Messages are dealt out by log id before they are compared: copies are rare,
    so looking for them in each part of the feed first would only sort all of it once more.
    """
    first = F.min(F.struct("log_ts", "message"))
    return (log_events.repartition("log_id").groupBy("log_id").agg(first.alias("_f"))
            .select("log_id", F.col("_f.log_ts").alias("log_ts"), F.col("_f.message").alias("message")))


def _collected(numbered: DataFrame, within: str) -> DataFrame:
    """Each batch's events as an array sorted by (timestamp, id); ``within`` tells apart batches of equal number."""
    event = F.struct(F.col("ms").alias("timestamp"), F.col("log_id").alias("id"), F.col("message").alias("message"))
    return numbered.groupBy(within, "_batch").agg(F.array_sort(F.collect_list(event)).alias("_ev")).select("_ev")


def pack_log_batches(log_events: DataFrame, max_events: int = config.MAX_EVENTS_PER_BATCH) -> DataFrame:
    """Group log events into batches of at most ``max_events`` that follow each other in time within one UTC hour.

    Events are numbered minute by minute, each minute going on from the
    number of events before it in its hour, so the busiest hour is numbered by
    many tasks. A batch within one minute is put together where that minute was
    numbered; only the events of batches that span minutes are moved again.
    Each batch's events are sorted by (timestamp, id), and the batch carries
    the UTC date of its first event.
    """
    ms = F.unix_millis("log_ts")
    ev = log_events.select("log_id", "message", ms.alias("ms"), F.coalesce(F.floor(ms / 60_000), F.lit(NO_MINUTE)).alias("_minute"))
    hour = F.floor(F.col("_minute") / 60).alias("_hour")
    earlier = Window.partitionBy("_hour").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (ev.groupBy("_minute").agg(F.count(F.lit(1)).alias("_n")).select("_minute", hour, "_n")
               .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    place = F.row_number().over(Window.partitionBy("_minute").orderBy("ms", "log_id")) - 1
    numbered = (ev.withColumn("_place", place).join(minutes, "_minute")
                .withColumn("_batch", F.floor((F.col("_before") + F.col("_place")) / max_events)))
    start = F.col("_batch") * max_events
    in_one_minute = (start >= F.col("_before")) & (start + max_events <= F.col("_before") + F.col("_n"))
    grouped = _collected(numbered.where(in_one_minute), "_minute").unionByName(_collected(numbered.where(~in_one_minute), "_hour"))
    events = F.transform("_ev", lambda e: F.struct(
        e["id"].alias("id"), e["timestamp"].alias("timestamp"), e["message"].alias("message")))
    first_day = F.to_date(F.timestamp_millis(F.col("_ev")[0]["timestamp"]))
    return grouped.select(
        F.lit(config.EXPORT_MESSAGE_TYPE).alias("messageType"),
        F.lit(config.EXPORT_OWNER).alias("owner"),
        F.lit(config.EXPORT_LOG_GROUP).alias("logGroup"),
        F.lit(config.EXPORT_LOG_STREAM).alias("logStream"),
        F.array().cast("array<string>").alias("subscriptionFilters"),
        events.alias("logEvents"),
        F.year(first_day).alias("year"), F.month(first_day).alias("month"), F.dayofmonth(first_day).alias("day"),
    )


def fingerprint(df: DataFrame, cols: list[Column]) -> DataFrame:
    """Row count and an order-independent sum of 64-bit row hashes (one pass, no shuffle of rows)."""
    h = F.xxhash64(*cols).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).alias("hash_sum"))


def flat_content(without_event_timestamp: bool = True) -> list[Column]:
    """The columns that define a flat row's content, maps as sorted entry arrays."""
    attrs = F.col("attributes")
    if without_event_timestamp:
        attrs = F.map_filter(attrs, lambda k, v: k != F.lit("event.timestamp"))
    return [F.col(c) for c in ("log_id", "log_ts", "body", "event_name", "event_ts", "session_id", "user_id",
                               "user_email", "organization_id", "terminal_type", "user_account_uuid",
                               "scope_name", "scope_version")] + [
        F.array_sort(F.map_entries(attrs)), F.array_sort(F.map_entries(F.col("resource")))]
