"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark plans.

``_telemetry.sql`` is a list of common table expressions over the three
source tables (``log_batches``, ``employees``, ``tool_groups``) that restate
the parsing rules; each ``<query>.sql`` reads those expressions. ``load``
joins the two into one statement.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent

# Queries whose result is defined as another query's result: streaming and
# merging jobs must end where the batch query on the whole input does.
SAME_AS = {
    "incremental_ingest": "events_table",
    "streaming_daily_activity": "daily_activity",
    "streaming_gap_sessions": "gap_sessions",
    "users_merge": "users_table",
}


@cache
def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    own = {p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_")}
    return sorted(own | set(SAME_AS))


def load(name: str) -> str:
    """The complete statement for query ``name``."""
    body = _text(SAME_AS.get(name, name)).strip()
    base = _text("_telemetry").strip()
    return f"WITH {base}\n{body}"
