"""How complete a day's relayed telemetry is, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmeter import config
from promptmeter.functions import rounded_ratio
from promptmeter.operators import ingest


def arrival_completeness(batches: DataFrame, prefix: str = config.BODY_PREFIX) -> DataFrame:
    """Per day of the events and day of arrival: events that arrived first then, and the share known by its end.

    Copies with equal id and message count once, when the first of them arrived.
    They meet by a digest of the message, so that texts aren't shuffled.
    """
    parsed = ingest.parse_batches(batches, keep=("arrivedAt",))
    flat = ingest.well_formed(parsed, prefix, keep=("message", "arrivedAt")).where(F.col("event_date").isNotNull())
    first = flat.groupBy("log_id", F.sha2("message", 256).alias("digest"), F.col("event_date").alias("day")).agg(
        F.min("arrivedAt").alias("arrived"))
    per_day = first.groupBy("day", F.to_date(F.timestamp_millis("arrived")).alias("arrival_day")).agg(F.count(F.lit(1)).alias("new_events"))
    of_day = Window.partitionBy("day")
    known = F.sum("new_events").over(of_day.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, 0))
    rows = per_day.select("*", known.alias("known_events"), F.sum("new_events").over(of_day).alias("_all"))
    return rows.select("day", "arrival_day", "new_events", "known_events",
                       rounded_ratio(F.col("known_events") * 100, F.col("_all"), 2).alias("known_pct"))
