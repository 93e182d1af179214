"""Build small, hand-made telemetry inputs for tests.

Everything here is made up for the tests: ids, emails, hosts and messages
only imitate the shape of the real feed.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import SparkSession

from promptmeter import schemas

PREFIX = "code_agent."


def ms(ts: str) -> int:
    return int(dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).timestamp() * 1000)


def message(kind: str, ts: str | None, user: str = "u1", email: str | None = "a@x.example",
            session: str = "s1", version: str = "1.0", resource: dict | None = None,
            body: str | None = None, **attrs) -> str:
    a = {"event.name": kind, "organization.id": "org", "session.id": session, "terminal.type": "vscode",
         "user.account_uuid": "acct", "user.id": user}
    if ts is not None:
        a["event.timestamp"] = ts
    if email is not None:
        a["user.email"] = email
    a.update({k: v for k, v in attrs.items() if v is not None})
    res = {"host.arch": "arm64", "os.type": "darwin", "user.email": "", "user.serial": "SER1"}
    if resource:
        res.update(resource)
    return json.dumps({"body": body or PREFIX + kind, "attributes": a,
                       "scope": {"name": "scope", "version": version}, "resource": res})


def event(log_id: str, ts: str | None, msg: str) -> dict:
    return {"id": log_id, "timestamp": ms(ts) if ts else 0, "message": msg}


def batch(events: list[dict], day: str | None = None, message_type: str = "DATA_MESSAGE") -> dict:
    d = dt.date.fromisoformat(day) if day else (
        dt.datetime.fromtimestamp(events[0]["timestamp"] / 1000, dt.timezone.utc).date() if events
        else dt.date(2026, 2, 2))
    return {"messageType": message_type, "owner": "000011112222", "logGroup": "/code-agent/telemetry",
            "logStream": "collector/host", "subscriptionFilters": [], "logEvents": events,
            "year": d.year, "month": d.month, "day": d.day}


def source(spark: SparkSession, batches: list[dict], employees: list[tuple] = (),
           tool_groups: list[tuple] = ()) -> str:
    """Write a source folder with the three input tables; return its path."""
    folder = tempfile.mkdtemp(prefix="promptmeter-src-")
    spark.createDataFrame(batches, schemas.LOG_BATCH).coalesce(1).write.parquet(
        os.path.join(folder, "log_batches.parquet"))
    spark.createDataFrame(list(employees), schemas.EMPLOYEE).coalesce(1).write.parquet(
        os.path.join(folder, "employees.parquet"))
    spark.createDataFrame(list(tool_groups), schemas.TOOL_GROUP).coalesce(1).write.parquet(
        os.path.join(folder, "tool_groups.parquet"))
    return folder


def request(log_id, ts, model="m-1", cost="0.01", duration="1000", user="u1", email="a@x.example",
            session="s1", **kw):
    return event(log_id, ts, message("api_request", ts, user=user, email=email, session=session, model=model,
                                     cost_usd=cost, duration_ms=duration, input_tokens=kw.pop("input_tokens", "10"),
                                     output_tokens=kw.pop("output_tokens", "20"),
                                     cache_read_tokens=kw.pop("cache_read_tokens", "30"),
                                     cache_creation_tokens="0", **kw))


def error(log_id, ts, model="m-1", status="429", attempt="1", user="u1", session="s1", text="rate limited"):
    return event(log_id, ts, message("api_error", ts, user=user, session=session, model=model, error=text,
                                     status_code=status, attempt=attempt, duration_ms="50"))


def prompt(log_id, ts, length="10", user="u1", session="s1", email="a@x.example"):
    return event(log_id, ts, message("user_prompt", ts, user=user, session=session, email=email,
                                     prompt="<REDACTED>", prompt_length=length))


def result(log_id, ts, tool="Shell", success="true", duration="100", size=None, user="u1"):
    return event(log_id, ts, message("tool_result", ts, user=user, tool_name=tool, success=success,
                                     duration_ms=duration, decision_source="config", decision_type="accept",
                                     tool_result_size_bytes=size))


def decision(log_id, ts, tool="Shell", decision_="accept", user="u1"):
    return event(log_id, ts, message("tool_decision", ts, user=user, tool_name=tool, decision=decision_,
                                     source="config"))
