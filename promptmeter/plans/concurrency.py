"""Model calls in flight, per organization and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmeter import config
from promptmeter.functions import count_value
from promptmeter.operators import ingest
from promptmeter.operators.tables import attr

RATE_LIMITED = "429"
HOUR_MS, SLICE_MS = 3_600_000, 60_000


def request_concurrency(batches: DataFrame, prefix: str = config.BODY_PREFIX, slice_ms: int = SLICE_MS) -> DataFrame:
    """Calls started, most calls in flight at once and when first, and rate-limit failures, per organization and hour.

    A call is in flight from its event time up to, not including, its end. Starts
    and ends are summed per instant and swept in order of time. The sweep runs in
    slices of a minute, with the number in flight carried from slice to slice, so
    that a busy organization is split over many tasks. Between two instants the
    number stays, and each stretch counts in every hour that it touches.
    """
    request, error = (ingest.body_of(kind, prefix) for kind in (config.API_REQUEST, config.API_ERROR))
    flat = ingest.well_formed(ingest.parse_batches(batches, bodies=(request, error)), prefix, keep=("message",))
    duration = count_value(attr("duration_ms"))
    # Organizations may be NULL, which joins would lose: the key is a struct, and equal structs may hold NULLs.
    calls = (flat.where(F.col("event_ts").isNotNull() & (
                ((F.col("body") == request) & (duration > 0)) | ((F.col("body") == error) & (attr("status_code") == RATE_LIMITED))))
             .select(F.struct("organization_id").alias("org"), (F.col("body") == request).alias("is_request"), "log_id",
                     F.sha2("message", 256).alias("digest"), F.unix_millis("event_ts").alias("ms"), duration.alias("duration"))
             .dropDuplicates(["log_id", "digest"]).drop("log_id", "digest"))

    edges = calls.where("is_request").select("org", F.explode(F.array(
        F.struct(F.col("ms"), F.lit(1).alias("step")), F.struct((F.col("ms") + F.col("duration")).alias("ms"), F.lit(-1).alias("step")))).alias("e"))
    instants = (edges.groupBy("org", F.col("e.ms").alias("ms")).agg(F.sum("e.step").alias("step"))
                .withColumn("slice", F.floor(F.col("ms") / slice_ms)))
    in_slice = Window.partitionBy("org", "slice").orderBy("ms")
    by_org = Window.partitionBy("org").orderBy("slice")
    slices = instants.groupBy("org", "slice").agg(F.sum("step").alias("steps"), F.min("ms").alias("first"))
    slices = slices.select("org", "slice", F.coalesce(F.sum("steps").over(by_org.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                           F.lead("first").over(by_org).alias("next_slice"))
    own = F.sum("step").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))
    stretches = (instants.select("org", "slice", "ms", own.alias("own"), F.lead("ms").over(in_slice).alias("next"))
                 .join(slices, ["org", "slice"])
                 .select("org", "ms", (F.col("own") + F.col("before")).alias("in_flight"), F.coalesce("next", "next_slice").alias("until"))
                 .where("in_flight > 0"))
    hour = F.explode(F.sequence(F.floor(F.col("ms") / HOUR_MS), F.floor((F.col("until") - 1) / HOUR_MS))).alias("hour")
    peaks = (stretches.select("org", "ms", "in_flight", hour)
             .select("org", "hour", "in_flight", F.greatest(F.col("ms"), F.col("hour") * HOUR_MS).alias("at"))
             .groupBy("org", "hour").agg(F.max(F.struct("in_flight", (-F.col("at")).alias("at"))).alias("peak")))
    counts = calls.groupBy("org", F.floor(F.col("ms") / HOUR_MS).alias("hour")).agg(
        F.count_if("is_request").alias("started"), F.count_if(~F.col("is_request")).alias("rate_limited"))
    return counts.join(peaks, ["org", "hour"], "full").select(
        F.col("org.organization_id").alias("organization_id"), F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"),
        F.coalesce("started", F.lit(0)).alias("started"), F.coalesce("peak.in_flight", F.lit(0)).alias("peak_in_flight"),
        F.timestamp_millis(-F.col("peak.at")).alias("peak_ts"), F.coalesce("rate_limited", F.lit(0)).alias("rate_limited"))
