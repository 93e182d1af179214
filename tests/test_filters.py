"""Non-default filter states: each predicate narrows exactly what it should."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from promptmeter.operators import filters as flt
from promptmeter.plans import overview, trends, users
from promptmeter.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse.from_source(spark, sf001)


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_model_filter_does_not_touch_event_rows(wh):
    f = flt.Filters(models=("no-such-model",))
    assert trends.daily_errors(wh.events, f).collect() == trends.daily_errors(wh.events).collect()
    assert overview.request_kpis(wh.api_requests, f).collect()[0]["total_requests"] == 0


def test_practice_filter_keeps_only_the_chosen_practices(wh):
    every = _rows(users.activity_by_practice(wh.events_per_user()), "practice")
    chosen = (sorted(every)[0],)
    got = _rows(users.activity_by_practice(wh.events_per_user(flt.Filters(practices=chosen))), "practice")
    assert got == {chosen[0]: every[chosen[0]]}


def test_date_filter_keeps_only_days_in_the_range(wh):
    f = flt.Filters(start=dt.date(2026, 2, 10), end=dt.date(2026, 2, 12))
    every = _rows(trends.daily_activity(wh.events), "day")
    got = _rows(trends.daily_activity(wh.events, f), "day")
    assert got == {d: r for d, r in every.items() if f.start <= d <= f.end}
    share = users.user_share_by_practice(users.activity_by_practice(wh.events_per_user(f)))
    total = share.agg(F.sum("share_pct")).collect()[0][0]
    assert total is None or abs(total - 100) < 0.1


@pytest.mark.parametrize("f", [flt.DEFAULT, flt.Filters(start="2026-02-10", end="2026-02-20"),
                               flt.Filters(practices=("Mobile Apps", "Cloud Platform"))])
def test_one_pass_per_user_counts_equal_the_two_table_join(wh, f):
    a = sorted(map(tuple, users.events_per_user(wh.events, wh.users, f).collect()), key=repr)
    b = sorted(map(tuple, users.events_per_user_from_feed(wh.flat, wh.employees, f)
                   .select("user_id", "events", "user_email", "user_full_name", "user_practice", "user_level",
                           "user_location").collect()), key=repr)
    assert a == b
