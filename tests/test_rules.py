"""Hand-built cases for the semantic rules the queries keep."""

import datetime as dt
import decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from promptmeter import jobs
from promptmeter.operators import filters as flt
from promptmeter.operators import forecast as fc
from promptmeter.plans.warehouse import Warehouse
from tests import builders as b


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def basic(spark):
    """Two users, one missing from the directory; a redelivered request; a model seen only in errors."""
    evs = [
        b.request("1", "2026-02-02T10:00:00.000Z", model="alpha-1", cost="0.5", duration="1005"),
        b.request("2", "2026-02-02T10:01:00.000Z", model="alpha-1", cost="5e-05", duration="1005"),
        b.error("3", "2026-02-02T10:02:00.000Z", model="alpha-1", status="undefined"),
        b.error("4", "2026-02-02T10:03:00.000Z", model="ghost-9", status="500"),
        b.prompt("5", "2026-02-02T10:04:00.000Z", length="99"),
        b.prompt("6", "2026-02-03T10:04:00.000Z", length="100", user="u2", email="b@x.example", session="s2"),
        b.prompt("7", "2026-02-03T10:05:00.000Z", length="4999", user="u2", email="b@x.example", session="s2"),
        b.prompt("8", "2026-02-03T10:06:00.000Z", length="5000", user="u2", email="b@x.example", session="s2"),
    ]
    dup = b.request("1", "2026-02-02T10:00:00.000Z", model="alpha-1", cost="0.5", duration="1005")
    batches = [b.batch(evs[:4]), b.batch([dup]), b.batch(evs[4:])]
    employees = [("a@x.example", "Ann", "Platform", "L2", "Norway")]
    return b.source(spark, batches, employees)


def test_redelivered_request_counts_once_in_events_twice_in_requests(spark, basic):
    ev = jobs.events_table(spark, basic).where(F.col("log_id") == "1").count()
    req = jobs.api_requests_table(spark, basic).where(F.col("log_id") == "1").count()
    assert (ev, req) == (1, 2)
    daily = rows(jobs.daily_requests(spark, basic))
    assert daily == [{"day": dt.date(2026, 2, 2), "events": 2}]


def test_model_seen_only_in_errors_is_excluded_from_model_filter(spark, basic):
    assert [r["model"] for r in rows(jobs.model_options(spark, basic))] == ["alpha-1"]
    assert rows(jobs.error_rate(spark, basic)) == [{"errors": 1, "requests": 3, "error_rate": 33.33}]
    assert [r["model"] for r in rows(jobs.model_scorecard(spark, basic))] == ["alpha-1"]
    assert rows(jobs.daily_errors(spark, basic)) == [{"day": dt.date(2026, 2, 2), "errors": 2}]


def test_latency_rounds_half_away_from_zero_and_exponent_cost_parses(spark, basic):
    k = rows(jobs.request_kpis(spark, basic))[0]
    assert k["avg_latency_s"] == 1.01
    assert k["total_cost"] == 1.0
    costs = sorted(r["cost_usd"] for r in rows(jobs.api_requests_table(spark, basic)))
    assert costs[0] == decimal.Decimal("0.000050000000")


def test_user_missing_from_directory_counts_as_active_but_not_by_practice(spark, basic):
    assert rows(jobs.active_counts(spark, basic)) == [{"users": 2, "sessions": 2}]
    by = rows(jobs.activity_by_practice(spark, basic))
    assert [(r["practice"], r["active_users"]) for r in by] == [("Platform", 1)]
    users = {r["user_id"]: r for r in rows(jobs.users_table(spark, basic))}
    assert users["u2"]["user_practice"] is None


def test_prompt_bins_are_half_open_and_exclude_the_limit(spark, basic):
    h = rows(jobs.prompt_length_histogram(spark, basic))
    assert [(r["bin_start"], r["bin_end"], r["n"]) for r in h] == [(0, 100, 1), (100, 200, 1), (4900, 5000, 1)]


def test_date_range_excluding_every_event_zeroes_activity_only(spark, basic):
    wh = Warehouse.from_source(spark, basic)
    f = flt.Filters(start="2030-01-01", end="2030-01-02")
    from promptmeter.plans import overview
    assert rows(overview.active_counts(wh.events, f)) == [{"users": 0, "sessions": 0}]
    assert rows(overview.request_kpis(wh.api_requests, f))[0]["total_requests"] == 3


def test_copies_of_one_log_id_are_not_gathered_in_one_task(spark):
    one, other = (b.prompt("1", "2026-02-02T10:00:00.000Z", length=n) for n in ("1", "2"))
    untold = b.prompt(None, "2026-02-02T10:00:00.000Z", length="3")
    src = b.source(spark, [b.batch([one, one, other, untold]), b.batch([one, untold]), b.batch([b.prompt("2", "2026-02-02T10:00:00.000Z")])])
    found = jobs.duplicate_deliveries(spark, src)
    assert sorted(map(tuple, found.collect()), key=str) == [("1", 4, 2, 2), (None, 2, 1, 2)]
    assert "collect_" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("kwargs", [dict(start="2026-02-05", end="2026-02-01"), dict(models=[]),
                                    dict(practices=())])
def test_invalid_filter_states_are_rejected(kwargs):
    with pytest.raises(ValueError):
        flt.Filters(**kwargs)


def test_first_email_is_the_earliest_event_with_null_times_last(spark):
    evs = [b.prompt("9", "2026-02-02T12:00:00.000Z", email="late@x.example"),
           b.prompt("8", "2026-02-02T11:00:00.000Z", email="early@x.example"),
           b.event("7", None, b.message("user_prompt", None, email="untimed@x.example", prompt_length="1"))]
    src = b.source(spark, [b.batch(evs, day="2026-02-02")])
    assert rows(jobs.users_table(spark, src))[0]["user_email"] == "early@x.example"
    conflicts = rows(jobs.identity_conflicts(spark, src))
    assert conflicts[0]["emails"] == ["early@x.example", "late@x.example", "untimed@x.example"]


def test_repeated_directory_email_fans_out_users(spark):
    src = b.source(spark, [b.batch([b.prompt("1", "2026-02-02T10:00:00.000Z")])],
                   employees=[("a@x.example", "Ann", "Platform", "L2", "NO"),
                              ("a@x.example", "Ann B", "Mobile", "L3", "SE"),
                              (" a@x.example", "Ann C", "Web", "L3", "SE")])
    assert len(rows(jobs.users_table(spark, src))) == 2
    statuses = sorted(r["status"] for r in rows(jobs.directory_coverage(spark, src)))
    assert statuses == ["no_telemetry"]


def test_counts_are_truncated_and_junk_is_null(spark):
    evs = [b.prompt("1", "2026-02-02T10:00:00.000Z", length="12.7"),
           b.prompt("2", "2026-02-02T10:00:01.000Z", length="abc"),
           b.prompt("3", "2026-02-02T10:00:02.000Z", length=" 7 "),
           b.prompt("4", "2026-02-02T10:00:03.000Z", length="NaN"),
           b.prompt("5", "2026-02-02T10:00:04.000Z", length="-3.9")]
    src = b.source(spark, [b.batch(evs)])
    got = {r["log_id"]: r["prompt_length"] for r in rows(jobs.user_prompts_table(spark, src))}
    assert got == {"1": 12, "2": None, "3": 7, "4": None, "5": -3}


def test_rejects_are_quarantined_and_strict_ingest_fails(spark):
    good = b.prompt("1", "2026-02-02T10:00:00.000Z")
    # made-up corrupted messages: a truncated JSON text and impossible or empty timestamps
    bad_json = b.event("2", "2026-02-02T10:00:00.000Z", '{"body": "code_agent.user_prompt", "attri')
    bad_ts = b.event("3", "2026-02-02T10:00:00.000Z", b.message("user_prompt", "2026-13-40T99:00:00Z"))
    empty_ts = b.event("4", "2026-02-02T10:00:00.000Z", b.message("user_prompt", ""))
    no_ts = b.event("5", "2026-02-02T10:00:00.000Z", b.message("user_prompt", None))
    control = b.batch([], day="2026-02-02", message_type="CONTROL_MESSAGE")
    src = b.source(spark, [b.batch([good, bad_json, bad_ts, empty_ts, no_ts]), control])
    q = {r["log_id"]: r["reason"] for r in rows(jobs.quarantined_log_events(spark, src))}
    assert q == {"2": "malformed_message", "3": "bad_timestamp", "4": "bad_timestamp"}
    assert sorted(r["log_id"] for r in rows(jobs.flat_events(spark, src))) == ["1", "5"]
    assert jobs.log_events(spark, src).count() == 5

    from promptmeter.plans.etl import RejectedEventsError, run_etl
    from promptmeter import session
    wh = Warehouse.from_source(spark, src)
    target = session.work_dir(spark, "strict")
    with pytest.raises(RejectedEventsError):
        run_etl(spark, wh.batches, wh.employees, target, strict=True)
    counts = {r["table"]: r["rows"] for r in rows(run_etl(spark, wh.batches, wh.employees, target))}
    again = {r["table"]: r["rows"] for r in rows(run_etl(spark, wh.batches, wh.employees, target))}
    assert counts == again
    assert counts["rejects"] == 3 and counts["events"] == 2 and counts["user_prompts"] == 2


def test_unknown_kind_is_an_event_but_in_no_kind_table_and_extra_resource_key_adds_a_column(spark):
    odd = b.event("1", "2026-02-02T10:00:00.000Z",
                  b.message("config_change", "2026-02-02T10:00:00.000Z", resource={"host.id": "H1"}))
    src = b.source(spark, [b.batch([odd, b.prompt("2", "2026-02-02T10:00:01.000Z")])])
    assert jobs.events_table(spark, src).count() == 2
    assert jobs.user_prompts_table(spark, src).count() == 1
    res = jobs.resources_table(spark, src)
    assert "resource_host_id" in res.columns and "resource_user_email" in res.columns
    assert {r["resource_user_email"] for r in rows(res)} == {""}


def test_batch_crossing_midnight_splits_days(spark):
    evs = [b.prompt("1", "2026-02-02T23:59:59.999Z"), b.prompt("2", "2026-02-03T00:00:00.000Z")]
    src = b.source(spark, [b.batch(evs)])
    assert [r["day"] for r in rows(jobs.daily_activity(spark, src))] == [dt.date(2026, 2, 2), dt.date(2026, 2, 3)]
    mism = rows(jobs.batch_day_mismatches(spark, src))
    assert [(r["log_id"], r["day_diff"]) for r in mism] == [("2", 1)]


def test_top_tools_break_ties_by_name(spark):
    evs = [b.result(str(i), "2026-02-02T10:00:00.000Z", tool=f"T{i:02d}") for i in range(16)]
    src = b.source(spark, [b.batch(evs)])
    assert [r["tool"] for r in rows(jobs.top_tools(spark, src))] == [f"T{i:02d}" for i in range(15)]


def test_empty_input_gives_zero_kpis_and_today_bounds(spark):
    src = b.source(spark, [b.batch([], day="2026-02-02")])
    assert rows(jobs.request_kpis(spark, src)) == [{"total_requests": 0, "total_cost": 0.0, "input_M": 0.0,
                                                    "output_M": 0.0, "cache_read_B": 0.0, "avg_latency_s": 0.0}]
    assert rows(jobs.error_rate(spark, src)) == [{"errors": 0, "requests": 0, "error_rate": 0.0}]
    d = rows(jobs.date_bounds(spark, src))[0]
    assert d["min_day"] == d["max_day"] == dt.datetime.now(dt.timezone.utc).date()


def _series(spark, values):
    data = [(dt.date(2026, 2, 1) + dt.timedelta(days=x), float(v)) for x, v in values]
    return spark.createDataFrame(data, "day date, value double").withColumn("k", F.lit("a"))


def test_forecast_matches_least_squares_with_gaps_and_clamping(spark):
    pts = [(0, 40), (1, 30), (3, 22), (4, 8)]
    got = rows(fc.linear_forecast(_series(spark, pts), ["k"]).orderBy("day"))
    a, c = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
    assert round(a, 6) == -7.2 and round(c, 6) == 39.4
    want = [max(0.0, a * (4 + h) + c) for h in range(1, 8)]
    assert [r["day"] for r in got] == [dt.date(2026, 2, 6) + dt.timedelta(days=h) for h in range(7)]
    assert np.allclose([r["forecast"] for r in got], want)
    s = rows(fc.forecast_summary(fc.linear_forecast(_series(spark, pts), ["k"])))[0]
    assert s["total"] == 3 and s["direction"] == "down" and round(s["trend"], 6) == -3.4


def test_short_series_gives_no_forecast(spark):
    assert fc.linear_forecast(_series(spark, [(0, 1), (1, 2), (2, 3)]), ["k"]).count() == 0
    assert fc.forecast_summary(fc.linear_forecast(_series(spark, [(0, 1), (1, 2), (2, 3)]), ["k"])).count() == 0


def test_backtest_equals_refitting_at_each_cutoff(spark):
    pts = [(0, 5), (1, 9), (2, 4), (4, 12), (5, 7), (6, 15)]
    series = _series(spark, pts).drop("k")
    got = rows(fc.rolling_origin_backtest(series))
    for r in got:
        c = (r["cutoff"] - dt.date(2026, 2, 1)).days
        xs = [x for x, _ in pts if x <= c]
        ys = [y for x, y in pts if x <= c]
        a, k = np.polyfit(xs, ys, 1)
        assert np.isclose(r["forecast"], max(0.0, a * (c + r["h"]) + k))
        x = c + r["h"]
        actual = dict(pts).get(x) if x <= 6 else None
        assert r["actual"] == actual
    assert {r["cutoff"] for r in got} == {dt.date(2026, 2, 1) + dt.timedelta(days=x) for x in (4, 5)}
