"""Users tab: activity by practice and level, top users, prompt lengths, chargeback.

Events are counted per user *before* the join to the users dimension, so
the join sees one row per user instead of one per event, and a user with a
huge share of the events costs one partial-aggregated row, not a hot
partition. A directory email listed n times fans the user's counts out n
times, as the warehouse's users table does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmeter import config, schemas
from promptmeter.config import PROMPT_BIN_WIDTH, PROMPT_LENGTH_LIMIT, TOP_USERS
from promptmeter.functions import COST_SUM_TYPE, cost_value, round_half_up, rounded_ratio
from promptmeter.operators.ingest import body_of
from promptmeter.operators.filters import DEFAULT, Filters, events_in_range, requests_in_models, users_in_practices
from promptmeter.operators.tables import attr, enrich_users


def events_per_user(events: DataFrame, users: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Per user row in the selected practices: its user's event count in the date range.

    For stored tables: the event rows are counted per user, then joined to
    the users table.
    """
    counts = (events_in_range(events, f).where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("events")))
    return counts.join(users_in_practices(users, f), "user_id", "inner")


def events_per_user_from_feed(flat: DataFrame, employees: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """``events_per_user`` from parsed events in one pass, without building two tables.

    One aggregate per (user, day) counts distinct event rows and keeps the
    earliest (time, log id, email); a second per-user roll-up of that small
    result sums the days in range and takes the earliest email over all days,
    which is exactly the users table's first email.
    """
    first = F.struct(F.col("event_ts").isNull().alias("k_null"), F.col("event_ts").alias("k_ts"),
                     F.col("log_id").alias("k_log"), F.col("user_email").alias("email"))
    per_day = (flat.where(F.col("user_id").isNotNull())
               .groupBy("user_id", "event_date")
               .agg(F.count_distinct(F.struct(*schemas.EVENT_COLUMNS)).alias("events"),
                    F.min(first).alias("first")))
    day = F.col("event_date")
    sel = day.isNotNull()
    if f.start is not None:
        sel = sel & (day >= F.lit(f.start))
    if f.end is not None:
        sel = sel & (day <= F.lit(f.end))
    per_user = (per_day.groupBy("user_id")
                .agg(F.sum(F.when(sel, F.col("events"))).alias("events"), F.min("first").alias("first"))
                .where(F.col("events") > 0)
                .select("user_id", "events", F.col("first.email").alias("user_email")))
    return users_in_practices(enrich_users(per_user, employees, keep=("events",)), f)


def _activity_by(per_user: DataFrame, key: str, name: str) -> DataFrame:
    per = per_user.groupBy(F.col(key).alias(name)).agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count_distinct("user_id").alias("active_users"))
    return per.select(name, "events", "active_users",
                      rounded_ratio(F.col("events"), F.col("active_users"), 1).alias("events_per_user"))


def activity_by_practice(per_user: DataFrame) -> DataFrame:
    """Events, distinct users and events per user for each practice, busiest first.

    ``per_user`` is ``events_per_user`` (or ``events_per_user_from_feed``)
    for the filter state.
    """
    return (_activity_by(per_user, "user_practice", "practice")
            .orderBy(F.col("events").desc(), F.col("practice").asc()))


def activity_by_level(per_user: DataFrame) -> DataFrame:
    """As ``activity_by_practice`` per seniority level, ordered by level as text (NULL first)."""
    return (_activity_by(per_user, "user_level", "level")
            .orderBy(F.col("level").asc_nulls_first()))


def top_users(per_user: DataFrame, top: int = TOP_USERS) -> DataFrame:
    """The ``top`` (email, practice, level, location) groups by events."""
    keys = ["user", "practice", "level", "location"]
    per = per_user.groupBy(
        F.col("user_email").alias("user"), F.col("user_practice").alias("practice"),
        F.col("user_level").alias("level"), F.col("user_location").alias("location"),
    ).agg(F.sum("events").cast("bigint").alias("events"))
    return per.orderBy(F.col("events").desc(), *[F.col(k).asc_nulls_first() for k in keys]).limit(top)


def user_share_by_practice(activity: DataFrame) -> DataFrame:
    """Each practice's share of active users, from ``activity_by_practice`` (one row per practice)."""
    total = F.sum("active_users").over(Window.partitionBy())
    return (activity.select("practice", "active_users",
                            rounded_ratio(F.col("active_users") * 100, total, 2).alias("share_pct"))
            .orderBy(F.col("active_users").desc(), F.col("practice").asc()))


def prompt_length_histogram(prompts: DataFrame, limit: int = PROMPT_LENGTH_LIMIT,
                            width: int = PROMPT_BIN_WIDTH) -> DataFrame:
    """Counts of prompt lengths below ``limit`` in half-open bins of ``width``; empty bins omitted."""
    length = F.col("prompt_length")
    start = (F.floor(length / F.lit(width)) * F.lit(width)).cast("bigint")
    per = (prompts.where(length.isNotNull() & (length < limit))
           .groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n")))
    return (per.select("bin_start", (F.col("bin_start") + width).alias("bin_end"), "n")
            .orderBy("bin_start"))


def requests_per_user(request_facts: DataFrame, users: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Per user row in the selected practices: the user's requests and spend (model filter, date range).

    For stored tables: requests are summed per user, then joined to users.
    """
    per_user = (events_in_range(requests_in_models(request_facts, f), f)
                .where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"),
                                        F.sum("cost_usd").alias("cost")))
    return per_user.join(users_in_practices(users, f), "user_id", "inner")


def requests_per_user_from_feed(flat: DataFrame, employees: DataFrame, f: Filters = DEFAULT,
                                prefix: str = config.BODY_PREFIX) -> DataFrame:
    """``requests_per_user`` in one pass over parsed events of every kind.

    Requests in the filter are counted and summed per user in the same
    aggregate that finds the user's first email over all their events.
    """
    model = attr("model")
    day = F.col("event_date")
    sel = (F.col("body") == F.lit(body_of(config.API_REQUEST, prefix))) & model.isNotNull() & day.isNotNull()
    if f.models is not None:
        sel = sel & model.isin(list(f.models))
    if f.start is not None:
        sel = sel & (day >= F.lit(f.start))
    if f.end is not None:
        sel = sel & (day <= F.lit(f.end))
    first = F.struct(F.col("event_ts").isNull().alias("k_null"), F.col("event_ts").alias("k_ts"),
                     F.col("log_id").alias("k_log"), F.col("user_email").alias("email"))
    per_user = (flat.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count_if(sel).alias("requests"),
                     F.sum(F.when(sel, cost_value(attr("cost_usd")))).alias("cost"),
                     F.min(first).alias("first"))
                .where(F.col("requests") > 0)
                .select("user_id", "requests", "cost", F.col("first.email").alias("user_email")))
    return users_in_practices(enrich_users(per_user, employees, keep=("requests", "cost")), f)


def cost_by_practice(per_user: DataFrame) -> DataFrame:
    """Chargeback per practice: requests, spend, distinct users and spend per user.

    ``per_user`` is ``requests_per_user`` (or ``requests_per_user_from_feed``)
    for the filter state: spend is summed per user before the join to users.
    """
    per = per_user.groupBy(F.col("user_practice").alias("practice")).agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.coalesce(F.sum("cost"), F.lit(0).cast(COST_SUM_TYPE)).alias("cost"),
        F.count_distinct("user_id").alias("users"))
    return per.select(
        "practice", "requests", round_half_up(F.col("cost"), 2).alias("cost_usd"), "users",
        rounded_ratio(F.col("cost"), F.col("users"), 2, COST_SUM_TYPE).alias("cost_per_user"),
    ).orderBy(F.col("cost_usd").desc(), F.col("practice").asc())
