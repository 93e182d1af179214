"""Approximate queries stay within their stated error bounds of the exact answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from promptmeter import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_distinct_estimates_are_within_bounds(spark, request, folder):
    src = request.getfixturevalue(folder)
    exact = {r["day"]: r for r in jobs.daily_activity(spark, src).collect()}
    approx = {r["day"]: r for r in jobs.approx_daily_active_users(spark, src).collect()}
    assert set(exact) == set(approx)
    for day, a in approx.items():
        e = exact[day]
        assert a["events"] == e["events"]
        for est, true in ((a["approx_users"], e["active_users"]), (a["approx_sessions"], e["active_sessions"])):
            bound = 5 if true < 100 else 0.05 * true
            assert abs(est - true) <= bound, (day, est, true)


def _rank_ok(values, v, q):
    arr = np.asarray(values)
    n = len(arr)
    return (arr < v).sum() <= (q + 0.01) * n and (arr <= v).sum() >= (q - 0.01) * n


def test_request_latency_percentiles_have_small_rank_error(spark, sf001):
    req = (jobs.api_requests_table(spark, sf001)
           .where(F.col("model").isNotNull() & F.col("duration_ms").isNotNull()).toPandas())
    for r in jobs.approx_latency_percentiles(spark, sf001).collect():
        d = req.loc[req.model == r["model"], "duration_ms"].to_numpy()
        assert r["n"] == len(d)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert _rank_ok(d, r[col], q), (r["model"], col)


def test_tool_latency_percentiles_have_small_rank_error(spark, sf001):
    res = jobs.tool_results_table(spark, sf001).where(F.col("duration_ms").isNotNull()).toPandas()
    for r in jobs.approx_tool_latency_percentiles(spark, sf001).collect():
        sel = res.tool_name.isna() if r["tool_name"] is None else res.tool_name == r["tool_name"]
        d = res.loc[sel, "duration_ms"].to_numpy()
        assert r["n"] == len(d)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms")):
            assert _rank_ok(d, r[col], q), (r["tool_name"], col)


def test_session_cost_percentiles_have_small_rank_error(spark, sf001):
    from promptmeter.plans import usage
    from promptmeter.plans.warehouse import Warehouse
    sessions = usage.session_summary(Warehouse.from_source(spark, sf001).flat)
    costs = np.array([float(r["cost_usd"]) for r in sessions.select("cost_usd").collect()])
    r = jobs.session_cost_distribution(spark, sf001).collect()[0]
    assert r["sessions"] == len(costs)
    assert np.isclose(r["mean_cost_usd"], costs.mean()) and np.isclose(r["max_cost_usd"], costs.max())
    for q, col in ((0.5, "p50_cost_usd"), (0.9, "p90_cost_usd"), (0.99, "p99_cost_usd")):
        assert _rank_ok(costs, r[col], q), col
