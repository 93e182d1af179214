"""Leavers are erased from both feeds, and budget alerts don't depend on how the feed is stored or cut."""

import itertools
import os
import random

from pyspark.sql import functions as F

from promptmeter import jobs, schemas, session
from promptmeter.streaming.budget import BudgetAlerts
from tests import builders as b

TS = "2026-02-03T10:00:00.000Z"


def _source(spark, batches, relayed, employees=()):
    folder = b.source(spark, batches, [(email, None, None, None, None) for email in employees])
    spark.createDataFrame(relayed, schemas.RELAY_BATCH).write.parquet(os.path.join(folder, "relay_batches.parquet"))
    return folder


def _in_stream(stream, *events, arrived=None):
    return b.batch(list(events), day="2026-02-03") | {"logStream": stream} | ({"arrivedAt": arrived} if arrived else {})


def _ids(rows):
    return sorted((r["feed"], r["logStream"], tuple(e["id"] for e in r["logEvents"])) for r in rows)


def test_only_people_without_any_listed_email_are_erased(spark):
    stays = b.prompt("stays", TS, user="u1", email=" Ann@X.example ")
    other = b.prompt("other", TS, user="u1", email="former-name@x.example")  # one of u1's emails is listed
    gone = b.prompt("gone", TS, user="u2", email="left@x.example")
    blank = b.prompt("blank", TS, user="u3", email="  ")
    late = b.event("late", TS, b.message("user_prompt", "no time", user="u2", email=None))
    broken = b.event("broken", TS, "{not json")
    nobody = b.event("nobody", TS, '{"body": "x"}')
    batches = [_in_stream("a", stays, gone, broken, stays), _in_stream("b", broken, other, blank, nobody),
               _in_stream("c", gone), _in_stream("d"), _in_stream("d")]
    src = _source(spark, batches, [_in_stream("b", late, stays, arrived=5), _in_stream("e", broken, arrived=6)], ["ann@x.example"])
    rows = jobs.erase_leavers(spark, src).collect()
    # The relayed event of u2 in stream b takes that stream's unreadable message along.
    assert _ids(rows) == [("log_batches", "a", ("stays", "stays")), ("log_batches", "b", ("other", "blank", "nobody")),
                          ("log_batches", "d", ()), ("log_batches", "d", ()),
                          ("relay_batches", "b", ("stays",)), ("relay_batches", "e", ("broken",))]
    assert {r["arrivedAt"] for r in rows} == {None, 5, 6}


def test_erasing_again_changes_nothing(spark, odd):
    src = session.job_dir(spark, "erased-twice", odd)
    first = jobs.erase_leavers(spark, odd)
    for name, schema in (("log_batches", schemas.LOG_BATCH), ("relay_batches", schemas.RELAY_BATCH)):
        first.where(F.col("feed") == name).select(*schema.fieldNames()).write.parquet(f"{src}/{name}.parquet")
    spark.read.parquet(f"{odd}/employees.parquet").write.parquet(f"{src}/employees.parquet")
    assert sorted(map(repr, jobs.erase_leavers(spark, src).collect())) == sorted(map(repr, first.collect()))


def _expected(deliveries, budget):
    """Alerts by replaying (arrival, id, user, day, cents) in order of arrival."""
    calls = {}
    for arrived, log_id, user, day, cents in sorted(deliveries, key=lambda d: d[0]):
        calls.setdefault(log_id, (arrived, user, day, cents))
    known, alerts = {}, {}
    for arrived, same_time in itertools.groupby(sorted(calls.values(), key=lambda call: call[0]), key=lambda call: call[0]):
        for _, user, day, cents in same_time:
            known[user, day] = known.get((user, day), 0) + (cents or 0)
        for key, cost in known.items():
            if cost > budget and key not in alerts:
                alerts[key] = (arrived, cost)
    return {key: (*alert, known[key]) for key, alert in alerts.items()}


def test_alerts_equal_a_replay_in_order_of_arrival(spark):
    chance = random.Random(5)
    calls = [(f"r{n}", chance.choice("uvw"), chance.choice([3, 4]), chance.choice([None, 10, 20, 50])) for n in range(40)]
    deliveries = [(chance.randrange(1, 12) * 1000, *call) for call in calls + calls[:15]]
    expected = _expected(deliveries, 50)
    assert expected
    for parts in (1, 4):
        chance.shuffle(deliveries)
        alerts = BudgetAlerts(spark, session.work_dir(spark, "budget-test"))
        batches = [_in_stream("s", b.request(log_id, f"2026-02-0{day}T10:00:00.000Z", user=user, cost=cents and f"0.{cents}"), arrived=arrived)
                   for arrived, log_id, user, day, cents in deliveries]
        for n in [*range(parts), parts - 1]:  # the last one is applied twice, as after a crash
            alerts.process(spark.createDataFrame(batches[n::parts], schemas.RELAY_BATCH), n)
        found = {(r["user_id"], r["day"].day): (r["ms"], round(r["alert_cost_usd"] * 100), round(r["final_cost_usd"] * 100))
                 for r in alerts.alerts().withColumn("ms", F.unix_millis("alert_ts")).collect()}
        assert found == expected


def test_a_feed_without_costs_gives_no_alert(spark):
    alerts = BudgetAlerts(spark, session.work_dir(spark, "budget-test"))
    assert alerts.alerts().count() == 0
    alerts.process(spark.createDataFrame([_in_stream("s", b.prompt("p", TS), arrived=5)], schemas.RELAY_BATCH), 0)
    assert alerts.alerts().count() == 0
