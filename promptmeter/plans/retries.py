"""Retry outcomes: link each failed model call to the request that retried it.

For every API error, the retry is the first request of the same client
session after the error; the user's request *succeeded* when that retry
comes before the user's next prompt, and was *abandoned* otherwise (no
request before the next prompt or the end of the session); an abandoned call
has no retry.

This is an as-of lookup per session. To keep a very long session from
landing in one task, events are cut into (session, time bucket) slices: the
lookup runs inside each slice, and errors whose answer lies in a later slice
take it from a small per-slice summary ("first request / prompt at or after
this slice"), found with a window over slices rather than over events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmeter import config
from promptmeter.functions import count_value
from promptmeter.operators.ingest import body_of
from promptmeter.operators.tables import attr

# One-minute slices of a session, for the same reason as in gap sessions.
BUCKET_MS = 60_000


def retry_outcomes(flat: DataFrame, prefix: str = config.BODY_PREFIX, bucket_ms: int = BUCKET_MS) -> DataFrame:
    req, err, prm = (body_of(k, prefix) for k in (config.API_REQUEST, config.API_ERROR, config.USER_PROMPT))
    ev = (flat.where(F.col("body").isin(req, err, prm) & F.col("session_id").isNotNull()
                     & F.col("event_ts").isNotNull())
          .select("log_id", "session_id", "user_id", "event_ts", "body", attr("model").alias("model"),
                  count_value(attr("attempt")).try_cast("int").alias("attempt"),
                  attr("status_code").alias("status_code"))
          .dropDuplicates(["log_id"])
          .withColumn("_bucket", F.floor(F.unix_millis("event_ts") / F.lit(bucket_ms))))
    request = F.when(F.col("body") == req, F.struct(
        F.col("event_ts").alias("ts"), F.col("log_id").alias("id"), F.col("model").alias("model")))
    prompt = F.when(F.col("body") == prm, F.col("event_ts"))

    # In descending order the next request or prompt is the last one seen: a running value, linear in the slice.
    after = (Window.partitionBy("session_id", "_bucket").orderBy(F.desc("event_ts"), F.desc("log_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.select("*", F.last(request, ignorenulls=True).over(after).alias("_req"),
                   F.last(prompt, ignorenulls=True).over(after).alias("_prm"))

    slices = ev.groupBy("session_id", "_bucket").agg(F.min(request).alias("_fr"), F.min(prompt).alias("_fp"))
    later = Window.partitionBy("session_id").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("session_id", "_bucket",
                           F.last("_fr", ignorenulls=True).over(later).alias("_req_later"),
                           F.last("_fp", ignorenulls=True).over(later).alias("_prm_later"))

    errors = ev.where(F.col("body") == err).join(slices, ["session_id", "_bucket"], "left")
    retry = F.coalesce("_req", "_req_later")
    nxt_prompt = F.coalesce("_prm", "_prm_later")
    ok = retry.isNotNull() & (nxt_prompt.isNull() | (retry["ts"] <= nxt_prompt))
    linked = F.when(ok, retry)  # a request after the next prompt belongs to that prompt
    return errors.select(
        "log_id", "session_id", "user_id", "model", "attempt", "status_code",
        F.col("event_ts").alias("error_ts"),
        linked["id"].alias("retry_log_id"), linked["ts"].alias("retry_ts"), linked["model"].alias("retry_model"),
        (F.unix_millis(linked["ts"]) - F.unix_millis("event_ts")).alias("retry_delay_ms"),
        F.when(ok, F.lit("succeeded")).otherwise(F.lit("abandoned")).alias("outcome"),
    )
