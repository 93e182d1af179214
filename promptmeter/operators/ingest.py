"""Unnest log batches and parse their JSON messages.

The feed is a table of delivered batches; each carries an array of log events
whose ``message`` is itself JSON text. Unnesting and parsing are narrow
operators (one generate + one projection), so they pipeline inside the scan
stage with no shuffle. Parsing happens once per event; everything else reads
typed columns from the result.

A log event is *well-formed* when its message parses as a JSON object and its
``event.timestamp`` attribute is absent or a valid ISO-8601 time. Other events
are rejects: they never reach a warehouse table and are reported separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptmeter import schemas
from promptmeter.config import BODY_PREFIX

MALFORMED = "malformed_message"
BAD_TIMESTAMP = "bad_timestamp"
# Body of the object that stands after each message while it is decoded; no client sends it.
END_MARKER = "promptmeter.end-of-message"

# Attributes shared by every kind, and the flat column each becomes.
SHARED_ATTRIBUTES = {
    "event_name": "event.name",
    "session_id": "session.id",
    "user_id": "user.id",
    "user_email": "user.email",
    "organization_id": "organization.id",
    "terminal_type": "terminal.type",
    "user_account_uuid": "user.account_uuid",
}


def explode_log_events(batches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``logEvents``: ``log_id, log_ts, message`` (+ ``keep`` batch columns).

    Every delivered copy is kept; batches with an empty or NULL array give no
    rows. ``log_ts`` is the envelope's epoch milliseconds as a UTC timestamp.
    """
    ev = batches.select(*keep, F.explode("logEvents").alias("_e"))
    return ev.select(
        F.col("_e.id").alias("log_id"),
        F.timestamp_millis(F.col("_e.timestamp")).alias("log_ts"),
        F.col("_e.message").alias("message"),
        *keep,
    )


# A full date, optionally with a time of day and an offset. The cast alone would also take a bare time as today's.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"


def event_time(text: Column) -> Column:
    """ISO-8601 text as a UTC timestamp truncated to the millisecond; NULL when unreadable."""
    return F.when(text.rlike(ISO_TIME), F.date_trunc("millisecond", text.try_cast("timestamp")))


def _decode(message: Column) -> Column:
    """The message as a struct, NULL unless its text is exactly one JSON object.

    Read as the first element of an array whose second is a marker object. Text
    after the message then shows: it either moves the marker, or closes the
    array before it. The outer transform binds the array so that it is decoded once.
    """
    marked = F.concat(F.lit("["), message, F.lit(f',{{"body":"{END_MARKER}"}}]'))
    decoded = F.from_json(marked, T.ArrayType(schemas.MESSAGE), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    whole = lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))["body"] == END_MARKER)
    return F.get(F.transform(F.array(decoded), lambda found: F.when(whole(found), F.get(found, F.lit(0)))), F.lit(0))


def senders(events: Column) -> Column:
    """For each of a batch's log events: whether its message is a JSON object, and the user id and email that it carries."""
    decoded = F.transform(events, lambda e: F.struct(_decode(e["message"]).alias("m")))
    return F.transform(decoded, lambda d: F.struct(
        d["m"].isNotNull().alias("readable"), d["m"]["attributes"]["user.id"].alias("user_id"),
        d["m"]["attributes"]["user.email"].alias("user_email")))


def _classify(parsed: DataFrame) -> DataFrame:
    ts_text = F.col("_m.attributes").getItem("event.timestamp")
    malformed = F.col("_m").isNull()
    ts = event_time(ts_text)
    return (parsed
            .withColumn("event_ts", F.when(~malformed, ts))
            .withColumn("reject_reason",
                        F.when(malformed, F.lit(MALFORMED))
                        .when(ts_text.isNotNull() & ts.isNull(), F.lit(BAD_TIMESTAMP))))


def may_have_body(message: Column, bodies: tuple[str, ...]) -> Column:
    """A cheap text test that is true for every message whose body is one of ``bodies``.

    A JSON string equal to a body either contains it literally or uses a
    ``\\u`` escape somewhere, so keeping messages that contain a body or a
    ``\\u`` never drops a match; it only skips decoding the rest.
    """
    test = F.lit(False)
    for b in (*bodies, "\\u"):
        test = test | message.contains(b)
    return test


def parse_batches(batches: DataFrame, keep: tuple[str, ...] = (),
                  bodies: tuple[str, ...] | None = None) -> DataFrame:
    """Unnest and decode in one generator: ``explode_log_events`` + ``parse_log_events`` fused.

    The JSON decode sits inside the generator's input, so each message is
    decoded exactly once; a decode in a projection would be copied into every
    pushed-down filter that reads a parsed field. With ``bodies``, log events
    that cannot have one of those bodies are skipped before decoding (callers
    still filter on the decoded body).
    """
    events = F.col("logEvents")
    if bodies:
        events = F.filter(events, lambda e: may_have_body(e["message"], bodies))
    rows = F.transform(events, lambda e: F.struct(
        e["id"].alias("log_id"), F.timestamp_millis(e["timestamp"]).alias("log_ts"),
        e["message"].alias("message"), _decode(e["message"]).alias("_m")))
    return _classify(batches.select(*keep, F.inline(rows)))


def parse_log_events(log_events: DataFrame, prefix: str = BODY_PREFIX) -> DataFrame:
    """Parse each message once; add ``_m`` (the parsed message), ``event_ts`` and ``reject_reason``.

    ``reject_reason`` is NULL for well-formed events, ``malformed_message``
    when the text is not a JSON object, else ``bad_timestamp`` when
    ``event.timestamp`` is present but not a time.
    """
    others = [c for c in log_events.columns]
    one = F.array(F.struct(_decode(F.col("message")).alias("_m")))
    return _classify(log_events.select(*others, F.inline(one)))


def flat_projection(prefix: str = BODY_PREFIX) -> list[Column]:
    attrs = F.col("_m.attributes")
    return [
        F.col("log_id"),
        F.col("log_ts"),
        F.col("_m.body").alias("body"),
        attrs.getItem("event.name").alias("event_name"),
        F.col("event_ts"),
        F.to_date("event_ts").alias("event_date"),
        *[attrs.getItem(k).alias(c) for c, k in SHARED_ATTRIBUTES.items() if c != "event_name"],
        F.col("_m.scope.name").alias("scope_name"),
        F.col("_m.scope.version").alias("scope_version"),
        attrs.alias("attributes"),
        F.col("_m.resource").alias("resource"),
    ]


def well_formed(parsed: DataFrame, prefix: str = BODY_PREFIX, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat rows of the well-formed events of a parsed frame."""
    return parsed.where(F.col("reject_reason").isNull()).select(*flat_projection(prefix), *keep)


def rejected(parsed: DataFrame) -> DataFrame:
    """``log_id, log_ts, message, reason`` of the events of a parsed frame that are not well-formed."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("log_id", "log_ts", "message", F.col("reject_reason").alias("reason")))


def flat_events(log_events: DataFrame, prefix: str = BODY_PREFIX,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Every well-formed log event as one typed flat row, copies kept, unknown kinds kept.

    Columns are ``schemas.FLAT_COLUMNS`` (plus ``keep`` columns carried from
    the input): shared attributes as text, event time and UTC day, scope, and
    the raw attribute and resource maps exactly as delivered.
    """
    return well_formed(parse_log_events(log_events, prefix), prefix, keep)


def flat_from_batches(batches: DataFrame, prefix: str = BODY_PREFIX, keep: tuple[str, ...] = (),
                      kinds: tuple[str, ...] | None = None) -> DataFrame:
    """``flat_events`` straight from log batches, decoding each message once.

    With ``kinds``, only events of those kinds are returned, and messages
    that cannot be of those kinds are never decoded.
    """
    bodies = tuple(body_of(k, prefix) for k in kinds) if kinds else None
    flat = well_formed(parse_batches(batches, keep, bodies), prefix, keep)
    if bodies:
        flat = flat.where(F.col("body").isin(*bodies))
    return flat


def quarantine(log_events: DataFrame, prefix: str = BODY_PREFIX) -> DataFrame:
    """The reject set: ``log_id, log_ts, message, reason`` for every log event that is not well-formed."""
    return rejected(parse_log_events(log_events, prefix))


def quarantine_batches(batches: DataFrame) -> DataFrame:
    return rejected(parse_batches(batches))


def body_of(kind: str, prefix: str = BODY_PREFIX) -> str:
    return f"{prefix}{kind}"
