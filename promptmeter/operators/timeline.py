"""What came before an event in its session, without one task per session.

Events of a session run by event time, then log id, then message. A window over
whole sessions would put a very long one into one task. Instead each session is
cut into slices of a minute: windows work inside a slice, and a summary with one
row per slice carries the state from one slice to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptmeter import config
from promptmeter.operators import ingest

SLICE_MS = 60_000
ORDER = ("event_ts", "log_id", "_nth")


def session_events(batches: DataFrame, kinds: tuple[str, ...] | None, columns: dict[str, Column],
                   prefix: str = config.BODY_PREFIX, slice_ms: int = SLICE_MS) -> DataFrame:
    """Well-formed events with a session and an event time, copies with equal id and message once.

    Returns ``session_id, event_ts, log_id, body``, the given ``columns`` and
    what orders and slices the events. Without ``kinds``, events of all kinds are returned.
    """
    bodies = tuple(ingest.body_of(kind, prefix) for kind in kinds) if kinds else None
    flat = ingest.well_formed(ingest.parse_batches(batches, bodies=bodies), prefix, keep=("message",))
    flat = flat.where(F.col("session_id").isNotNull() & F.col("event_ts").isNotNull())
    if bodies:
        flat = flat.where(F.col("body").isin(*bodies))
    rows = flat.select("session_id", "event_ts", "log_id", "body", "message", *[c.alias(name) for name, c in columns.items()])
    same_id = Window.partitionBy("log_id", "event_ts").orderBy("message")
    rows = rows.select("*", F.dense_rank().over(same_id).alias("_nth"), F.lag("message").over(same_id).alias("_before"))
    return (rows.where(~F.col("message").eqNullSafe(F.col("_before"))).drop("message", "_before")
            .withColumn("_slice", F.floor(F.unix_millis("event_ts") / F.lit(slice_ms))))


def _in_slice() -> Window:
    return Window.partitionBy("session_id", "_slice").orderBy(*ORDER)


def _earlier_slices() -> Window:
    return Window.partitionBy("session_id").orderBy("_slice")


def count_marks(events: DataFrame, mark: Column, name: str, included: bool = True) -> DataFrame:
    """Add how many events up to each one satisfy ``mark``; with ``included`` false, up to the one before it."""
    events = events.withColumn("_mark", F.coalesce(mark, F.lit(False)).cast("long"))
    slices = events.groupBy("session_id", "_slice").agg(F.sum("_mark").alias("_marks"))
    before = F.sum("_marks").over(_earlier_slices().rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("session_id", "_slice", F.coalesce(before, F.lit(0)).alias("_before"))
    own = F.sum("_mark").over(_in_slice().rowsBetween(Window.unboundedPreceding, 0))
    counted = F.col("_own") + F.col("_before") - (F.lit(0) if included else F.col("_mark"))
    return (events.withColumn("_own", own).join(slices, ["session_id", "_slice"])
            .withColumn(name, counted).drop("_mark", "_own", "_before"))


def add_previous(events: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the ``value`` of the session's previous event, NULL at the first; ``value`` itself is never NULL."""
    events = events.withColumn("_value", value)
    slices = events.groupBy("session_id", "_slice").agg(F.max_by("_value", F.struct(*ORDER)).alias("_last"))
    slices = slices.select("session_id", "_slice", F.lag("_last").over(_earlier_slices()).alias("_carried"))
    return (events.withColumn("_own", F.lag("_value").over(_in_slice())).join(slices, ["session_id", "_slice"])
            .withColumn(name, F.coalesce("_own", "_carried")).drop("_value", "_own", "_carried"))
