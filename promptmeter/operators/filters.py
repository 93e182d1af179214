"""Dashboard filter state and its predicates.

Filters apply unevenly, on purpose, matching the dashboard the numbers feed:

* the date range applies only to event-row queries (trends, activity, users);
* the model list applies only to requests and errors;
* the practice list applies only where events are joined to users.

Tool and prompt metrics are unfiltered. ``None`` means the default selection:
all days with data, every model seen in requests (NULL excluded), every
non-NULL practice. An inverted range or an empty list is rejected.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Filters:
    start: dt.date | None = None
    end: dt.date | None = None
    models: tuple[str, ...] | None = None
    practices: tuple[str, ...] | None = None

    def __post_init__(self):
        for name in ("start", "end"):
            v = getattr(self, name)
            if isinstance(v, str):
                object.__setattr__(self, name, dt.date.fromisoformat(v))
        for name in ("models", "practices"):
            v = getattr(self, name)
            if v is not None:
                v = tuple(v)
                if not v:
                    raise ValueError(f"the {name} filter must select at least one value")
                object.__setattr__(self, name, v)
        if self.start is not None and self.end is not None and self.start > self.end:
            raise ValueError(f"start {self.start} is after end {self.end}")


DEFAULT = Filters()


def events_in_range(events: DataFrame, f: Filters = DEFAULT, day: str = "event_date") -> DataFrame:
    """Event rows whose UTC day lies in the inclusive range; NULL days never match."""
    cond = F.col(day).isNotNull()
    if f.start is not None:
        cond = cond & (F.col(day) >= F.lit(f.start))
    if f.end is not None:
        cond = cond & (F.col(day) <= F.lit(f.end))
    return events.where(cond)


def requests_in_models(requests: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Requests whose model is selected; by default every non-NULL model."""
    cond = F.col("model").isNotNull()
    if f.models is not None:
        cond = cond & F.col("model").isin(list(f.models))
    return requests.where(cond)


def request_models(requests: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """The model filter's domain: distinct selected models seen in requests."""
    return requests_in_models(requests, f).select("model").distinct()


def errors_in_models(errors: DataFrame, requests: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """Errors whose model is selected and seen in requests (a semi-join on the small model set)."""
    cond = F.col("model").isNotNull()
    if f.models is not None:
        cond = cond & F.col("model").isin(list(f.models))
    return errors.where(cond).join(request_models(requests, f), "model", "left_semi")


def users_in_practices(users: DataFrame, f: Filters = DEFAULT) -> DataFrame:
    """User rows whose practice is selected; by default every non-NULL practice."""
    cond = F.col("user_practice").isNotNull()
    if f.practices is not None:
        cond = cond & F.col("user_practice").isin(list(f.practices))
    return users.where(cond)


def date_bounds(events: DataFrame) -> DataFrame:
    """First and last event day; today for both when no row has an event time."""
    return events.agg(
        F.coalesce(F.min("event_date"), F.current_date()).alias("min_day"),
        F.coalesce(F.max("event_date"), F.current_date()).alias("max_day"),
    )


def model_options(requests: DataFrame) -> DataFrame:
    """Distinct request models, NULL first, then ascending."""
    return requests.select("model").distinct().orderBy(F.col("model").asc_nulls_first())


def practice_options(users: DataFrame) -> DataFrame:
    """Distinct practices of telemetry users, NULL first, then ascending."""
    return (users.select("user_practice").distinct()
            .orderBy(F.col("user_practice").asc_nulls_first()))


def filtered_events(events: DataFrame, users: DataFrame, f: Filters) -> DataFrame:
    """Event rows in the date range whose user has a user row in a selected practice.

    A semi-join, so an event appears once however many user rows match.
    """
    selected = users_in_practices(users, f).select("user_id")
    return events_in_range(events, f).join(selected, "user_id", "left_semi").select(*events.columns)
