"""Inactivity-gap sessions per user, without one task per user.

A new activity session starts at a user's first event and at every event
more than ``gap`` after the previous one. A plain window partitioned by user
would send all of a heavy user's events to one task; instead events are first
reduced to (user, time bucket) slices, no wider than the gap:

1. no session can start inside a slice after its first event, so a slice
   belongs to one session as a whole;
2. a window over the slices (one row per user and bucket, bounded by the time
   span, not by the event count) compares each slice's first time with the last
   time of the user's previous one and numbers the sessions;
3. the slices' counts, kept per client session, are summed up by session.

The result equals the single-window definition for any bucket width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmeter.config import GAP_MINUTES

# One-minute slices: a slice holds at most one minute of one user's events, while the
# per-user summary holds at most one row per minute of the user's active time span.
BUCKET_MS = 60_000


def gap_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``user_id, start_ts, end_ts, events, client_sessions`` per activity session."""
    gap_ms = gap_minutes * 60_000
    width = max(1, min(bucket_ms, gap_ms))
    by_client = (events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
                 .groupBy("user_id", F.floor(F.unix_millis("event_ts") / F.lit(width)).alias("_bucket"), "session_id")
                 .agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"), F.count(F.lit(1)).alias("_n")))

    slices = by_client.groupBy("user_id", "_bucket").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    by_user = Window.partitionBy("user_id").orderBy("_bucket")
    pause = F.unix_millis("_first") - F.unix_millis(F.lag("_last").over(by_user))
    slices = slices.withColumn("_start", F.coalesce(pause > gap_ms, F.lit(True)).cast("long"))
    slices = slices.select("user_id", "_bucket", F.sum("_start").over(by_user).alias("_session"))

    return by_client.join(slices, ["user_id", "_bucket"]).groupBy("user_id", "_session").agg(
        F.min("_first").alias("start_ts"), F.max("_last").alias("end_ts"),
        F.sum("_n").alias("events"), F.count_distinct("session_id").alias("client_sessions"),
    ).select("user_id", "start_ts", "end_ts", "events", "client_sessions")
