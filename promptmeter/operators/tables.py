"""The nine warehouse tables, built from the flat parsed events.

``events``, ``sessions`` and ``resources`` are distinct over their columns
(a redelivered event collapses); the five per-kind tables keep every delivered
copy. ``users`` keeps each user id's earliest email and enriches it from the
directory. All builders are lazy; only ``resource_keys`` runs a (small) action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmeter import config, schemas
from promptmeter.functions import cost_value, count_value
from promptmeter.operators.ingest import body_of

# The ten resource keys every client sends, in the order their columns appear.
STANDARD_RESOURCE_KEYS = (
    "host.arch", "host.name", "os.type", "os.version", "service.name", "service.version",
    "user.email", "user.practice", "user.profile", "user.serial",
)


def attr(name: str):
    """Text of attribute ``name`` from the raw attribute map (NULL when absent)."""
    return F.col("attributes").getItem(name)


def res(name: str):
    """Text of resource key ``name`` from the raw resource map (NULL when absent)."""
    return F.col("resource").getItem(name)


def of_kind(flat: DataFrame, kind: str, prefix: str = config.BODY_PREFIX) -> DataFrame:
    """Well-formed events of one kind, selected by message body."""
    return flat.where(F.col("body") == F.lit(body_of(kind, prefix)))


def first_email(flat: DataFrame) -> DataFrame:
    """Per ``user_id``: the email of its earliest (event time, log id) event, NULL times last.

    A single aggregate with partial (map-side) merging, so a user with a huge
    share of the events does not concentrate work in one task.
    """
    order = F.struct(F.col("event_ts").isNull(), F.col("event_ts"), F.col("log_id"))
    return (flat.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min_by("user_email", order).alias("user_email")))


def first_email_state(flat: DataFrame) -> DataFrame:
    """Per user: earliest email with its ordering key ``k`` (NULL time last, then time, then log id).

    The state merges associatively: ``merge_first_email_states`` of two
    states equals the state of their union, so increments can arrive in any
    order, and merging an increment twice changes nothing.
    """
    key = F.struct(F.col("event_ts").isNull().alias("k_null"), F.col("event_ts").alias("k_ts"),
                   F.col("log_id").alias("k_log"))
    return (flat.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min_by("user_email", key).alias("user_email"), F.min(key).alias("k")))


def merge_first_email_states(*states: DataFrame) -> DataFrame:
    merged = states[0]
    for s in states[1:]:
        merged = merged.unionByName(s)
    return merged.groupBy("user_id").agg(F.min_by("user_email", F.col("k")).alias("user_email"),
                                         F.min("k").alias("k"))


def enrich_users(first: DataFrame, employees: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Left-join first emails to the directory on exact email; repeated directory emails fan out.

    ``keep`` names extra columns of ``first`` to carry, placed after ``user_id``.
    """
    emp = employees.select(
        F.col("email").alias("_email"),
        F.col("full_name").alias("user_full_name"),
        F.col("practice").alias("user_practice"),
        F.col("level").alias("user_level"),
        F.col("location").alias("user_location"),
    )
    joined = first.join(emp, first["user_email"] == emp["_email"], "left")
    return joined.select("user_id", *keep, *schemas.USER_COLUMNS[1:])


def build_users(flat: DataFrame, employees: DataFrame) -> DataFrame:
    return enrich_users(first_email(flat), employees)


def build_sessions(flat: DataFrame) -> DataFrame:
    return flat.select(
        "session_id", "terminal_type", "user_id", "organization_id", "scope_version",
        res("user.serial").alias("resource_user_serial"),
    ).distinct()


def resource_column(key: str) -> str:
    return "resource_" + key.replace(".", "_")


def resource_keys(flat: DataFrame) -> list[str]:
    """Every key seen in any resource map: the standard ones first, then others sorted.

    Runs one small distributed action (distinct keys only reach the driver).
    """
    seen = {r[0] for r in flat.select(F.explode(F.map_keys("resource"))).distinct().collect()}
    standard = [k for k in STANDARD_RESOURCE_KEYS if k in seen]
    return standard + sorted(seen - set(standard))


def build_resources(flat: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = resource_keys(flat) if keys is None else keys
    return flat.select(
        "session_id", "user_id", *[res(k).alias(resource_column(k)) for k in keys]
    ).distinct()


def build_events(flat: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Distinct (log id, session, user, time, name, version) rows with their UTC day.

    With ``rows_per_task``, rows come out clustered by day for a write
    partitioned by day: tasks take ranges of (day, hash of the log id) of about
    that many rows each, so a day holding a large share of the data is split
    and short days share a task. The hash is a function of the log id, so it
    joins the distinct keys and one shuffle serves both the distinct and the
    clustering. This counts the rows first.
    """
    ev = flat.select(*schemas.EVENT_COLUMNS)
    if rows_per_task is None:
        return ev.distinct()
    tasks = max(-(-flat.count() // rows_per_task), flat.sparkSession.sparkContext.defaultParallelism)
    return (ev.withColumn("_spread", F.xxhash64("log_id"))
            .repartitionByRange(tasks, "event_date", "_spread").distinct().drop("_spread"))


def build_user_prompts(flat: DataFrame, prefix: str = config.BODY_PREFIX,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    return of_kind(flat, config.USER_PROMPT, prefix).select(
        "log_id", *carry, count_value(attr("prompt_length")).alias("prompt_length"))


def build_api_requests(flat: DataFrame, prefix: str = config.BODY_PREFIX,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    return of_kind(flat, config.API_REQUEST, prefix).select(
        "log_id", *carry,
        attr("model").alias("model"),
        *[count_value(attr(c)).alias(c) for c in
          ("input_tokens", "output_tokens", "cache_read_tokens", "cache_creation_tokens")],
        cost_value(attr("cost_usd")).alias("cost_usd"),
        count_value(attr("duration_ms")).alias("duration_ms"),
    )


def build_tool_decisions(flat: DataFrame, prefix: str = config.BODY_PREFIX,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    return of_kind(flat, config.TOOL_DECISION, prefix).select(
        "log_id", *carry, attr("tool_name").alias("tool_name"), attr("source").alias("source"),
        attr("decision").alias("decision"))


def build_tool_results(flat: DataFrame, prefix: str = config.BODY_PREFIX,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    return of_kind(flat, config.TOOL_RESULT, prefix).select(
        "log_id", *carry,
        attr("tool_name").alias("tool_name"),
        attr("success").alias("success"),
        count_value(attr("duration_ms")).alias("duration_ms"),
        attr("decision_source").alias("decision_source"),
        attr("decision_type").alias("decision_type"),
        count_value(attr("tool_result_size_bytes")).alias("tool_result_size_bytes"),
    )


def build_api_errors(flat: DataFrame, prefix: str = config.BODY_PREFIX,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    return of_kind(flat, config.API_ERROR, prefix).select(
        "log_id", *carry,
        attr("model").alias("model"),
        attr("error").alias("error"),
        attr("status_code").alias("status_code"),
        count_value(attr("attempt")).try_cast("int").alias("attempt"),
        count_value(attr("duration_ms")).alias("duration_ms"),
    )


KIND_TABLES = {
    "user_prompts": build_user_prompts,
    "api_requests": build_api_requests,
    "tool_decisions": build_tool_decisions,
    "tool_results": build_tool_results,
    "api_errors": build_api_errors,
}


# The event kind that each of these tables holds.
TABLE_KINDS = {
    "user_prompts": config.USER_PROMPT,
    "api_requests": config.API_REQUEST,
    "tool_decisions": config.TOOL_DECISION,
    "tool_results": config.TOOL_RESULT,
    "api_errors": config.API_ERROR,
}


def build_kinds(flat: DataFrame, prefix: str = config.BODY_PREFIX) -> DataFrame:
    """The rows of all ``KIND_TABLES`` in one frame from a single scan, with their table's name as ``_kind``.

    A column that a row's own table lacks is NULL.
    """
    kind = F.lit(None).cast("string")
    for name, event in TABLE_KINDS.items():
        kind = F.when(F.col("body") == F.lit(body_of(event, prefix)), F.lit(name)).otherwise(kind)
    text = lambda column, *names: F.when(F.col("_kind").isin(*names), attr(column)).alias(column)
    count = lambda column, *names: F.when(F.col("_kind").isin(*names), count_value(attr(column))).alias(column)
    return flat.withColumn("_kind", kind).where(F.col("_kind").isNotNull()).select(
        "log_id", "_kind",
        count("prompt_length", "user_prompts"),
        text("model", "api_requests", "api_errors"),
        *[count(c, "api_requests") for c in
          ("input_tokens", "output_tokens", "cache_read_tokens", "cache_creation_tokens")],
        F.when(F.col("_kind") == "api_requests", cost_value(attr("cost_usd"))).alias("cost_usd"),
        count("duration_ms", "api_requests", "tool_results", "api_errors"),
        text("tool_name", "tool_decisions", "tool_results"),
        *[text(c, "tool_decisions") for c in ("source", "decision")],
        *[text(c, "tool_results") for c in ("success", "decision_source", "decision_type")],
        count("tool_result_size_bytes", "tool_results"),
        *[text(c, "api_errors") for c in ("error", "status_code")],
        F.when(F.col("_kind") == "api_errors", count_value(attr("attempt")).try_cast("int")).alias("attempt"),
    )


def pseudonymous_user_ids(employees: DataFrame) -> DataFrame:
    """Directory rows plus ``user_id``: unsalted SHA-256 hex of the email bytes as stored."""
    return employees.select(*schemas.EMPLOYEE_COLUMNS, F.sha2(F.col("email"), 256).alias("user_id"))


CALL_COLUMNS = ("log_id", "kind", "model", "input_tokens", "output_tokens", "cache_read_tokens",
                "cache_creation_tokens", "cost_usd", "duration_ms", "error", "status_code", "attempt")


def build_calls(flat: DataFrame, prefix: str = config.BODY_PREFIX, carry: tuple[str, ...] = ()) -> DataFrame:
    """Requests and errors in one frame from a single scan, with a ``kind`` column.

    Request-only columns are NULL on errors and error-only columns NULL on
    requests, so metrics that combine the two (error rates, scorecards) need
    one pass and one aggregate instead of two scans and a join.
    """
    req, err = body_of(config.API_REQUEST, prefix), body_of(config.API_ERROR, prefix)
    is_req = F.col("body") == F.lit(req)
    is_err = F.col("body") == F.lit(err)
    calls = flat.where(F.col("body").isin(req, err))
    return calls.select(
        "log_id", *carry,
        F.when(is_req, F.lit(config.API_REQUEST)).otherwise(F.lit(config.API_ERROR)).alias("kind"),
        attr("model").alias("model"),
        *[F.when(is_req, count_value(attr(c))).alias(c) for c in
          ("input_tokens", "output_tokens", "cache_read_tokens", "cache_creation_tokens")],
        F.when(is_req, cost_value(attr("cost_usd"))).alias("cost_usd"),
        count_value(attr("duration_ms")).alias("duration_ms"),
        F.when(is_err, attr("error")).alias("error"),
        F.when(is_err, attr("status_code")).alias("status_code"),
        F.when(is_err, count_value(attr("attempt")).try_cast("int")).alias("attempt"),
    )


def calls_from_tables(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """``build_calls`` over stored ``api_requests`` and ``api_errors`` tables."""
    r = requests.withColumn("kind", F.lit(config.API_REQUEST))
    e = errors.withColumn("kind", F.lit(config.API_ERROR))
    return r.unionByName(e, allowMissingColumns=True).select(*CALL_COLUMNS)


def build_tool_events(flat: DataFrame, prefix: str = config.BODY_PREFIX) -> DataFrame:
    """Tool decisions and results in one frame: ``log_id, kind, tool_name, decision, success``."""
    dec, res_ = body_of(config.TOOL_DECISION, prefix), body_of(config.TOOL_RESULT, prefix)
    return flat.where(F.col("body").isin(dec, res_)).select(
        "log_id",
        F.when(F.col("body") == dec, F.lit(config.TOOL_DECISION)).otherwise(F.lit(config.TOOL_RESULT)).alias("kind"),
        attr("tool_name").alias("tool_name"),
        F.when(F.col("body") == dec, attr("decision")).alias("decision"),
        F.when(F.col("body") == res_, attr("success")).alias("success"))


def tool_events_from_tables(decisions: DataFrame, results: DataFrame) -> DataFrame:
    """``build_tool_events`` over stored ``tool_decisions`` and ``tool_results`` tables."""
    d = decisions.select("log_id", F.lit(config.TOOL_DECISION).alias("kind"), "tool_name", "decision",
                         F.lit(None).cast("string").alias("success"))
    r = results.select("log_id", F.lit(config.TOOL_RESULT).alias("kind"), "tool_name",
                       F.lit(None).cast("string").alias("decision"), "success")
    return d.unionByName(r)
