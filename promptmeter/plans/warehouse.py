"""The warehouse: nine telemetry tables plus the inputs they come from.

``Warehouse.from_source`` derives every table lazily from raw log batches, so
a query only pays for what it touches and Catalyst prunes the rest.
``Warehouse.read`` opens the tables written by the batch ingest instead; a
deployment runs the ingest once and points the dashboard at its output.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from promptmeter import config, schemas
from promptmeter.operators import ingest, tables
from promptmeter.operators.filters import DEFAULT, Filters
from promptmeter.plans import users as user_plans
from promptmeter.sources import read_employees, read_log_batches, read_tool_groups, source_path, storage

TABLES = ("users", "sessions", "resources", "events", "user_prompts", "api_requests",
          "tool_decisions", "tool_results", "api_errors")


class Warehouse:
    """Lazily built telemetry tables over one source.

    Either ``batches`` (raw log batches) or a ``stored`` folder of written
    tables backs it. ``flat`` is only available from raw batches.
    """

    def __init__(self, spark: SparkSession, batches: DataFrame | None = None,
                 employees: DataFrame | None = None, tool_groups: DataFrame | None = None,
                 stored: str | None = None, prefix: str = config.BODY_PREFIX):
        self.spark = spark
        self.batches = batches
        self._employees = employees
        self._tool_groups = tool_groups
        self.stored = stored
        self.prefix = prefix

    @classmethod
    def from_source(cls, spark: SparkSession, folder: str, prefix: str = config.BODY_PREFIX) -> "Warehouse":
        """Raw inputs from a folder holding ``log_batches``, ``employees`` and ``tool_groups``."""
        batches = read_log_batches(spark, source_path(folder, "log_batches"))
        return cls(spark, batches=batches, prefix=prefix,
                   employees=lambda: read_employees(spark, source_path(folder, "employees")),
                   tool_groups=lambda: read_tool_groups(spark, source_path(folder, "tool_groups")))

    @classmethod
    def read(cls, spark: SparkSession, folder: str, employees: DataFrame | None = None,
             tool_groups: DataFrame | None = None) -> "Warehouse":
        """Tables of the newest committed batch-ingest run under ``folder``.

        A missing or never-committed warehouse is an error.
        """
        run = storage.latest_run(spark, folder)
        if run is None:
            raise FileNotFoundError(f"no committed warehouse under {folder}")
        return cls(spark, employees=employees, tool_groups=tool_groups, stored=run)

    def _stored(self, name: str) -> DataFrame:
        path = f"{self.stored.rstrip('/')}/{name}"
        if name == "events":
            # the day is a partition column; give its type rather than infer it from folder names
            return self.spark.read.schema(schemas.EVENTS_DDL).parquet(path).select(*schemas.EVENT_COLUMNS)
        return self.spark.read.parquet(path)

    @property
    def employees(self) -> DataFrame:
        e = self._employees
        return e() if callable(e) else e

    @property
    def tool_groups(self) -> DataFrame:
        t = self._tool_groups
        return t() if callable(t) else t

    @cached_property
    def log_events(self) -> DataFrame:
        return ingest.explode_log_events(self.batches)

    @cached_property
    def flat(self) -> DataFrame:
        if self.batches is None:
            raise ValueError("flat events need raw log batches")
        return ingest.flat_from_batches(self.batches, self.prefix)

    def flat_of(self, *kinds: str) -> DataFrame:
        """Well-formed events of the given kinds only; other messages are not decoded."""
        if self.batches is None:
            raise ValueError("flat events need raw log batches")
        return ingest.flat_from_batches(self.batches, self.prefix, kinds=kinds)

    @cached_property
    def rejects(self) -> DataFrame:
        return ingest.quarantine_batches(self.batches)

    def _table(self, name: str, build) -> DataFrame:
        return self._stored(name) if self.stored else build()

    def _kind_table(self, name: str, kind: str) -> DataFrame:
        return self._table(name, lambda: tables.KIND_TABLES[name](self.flat_of(kind), self.prefix))

    @cached_property
    def events(self) -> DataFrame:
        return self._table("events", lambda: tables.build_events(self.flat))

    @cached_property
    def users(self) -> DataFrame:
        return self._table("users", lambda: tables.build_users(self.flat, self.employees))

    @cached_property
    def sessions(self) -> DataFrame:
        return self._table("sessions", lambda: tables.build_sessions(self.flat))

    @cached_property
    def resources(self) -> DataFrame:
        return self._table("resources", lambda: tables.build_resources(self.flat))

    @cached_property
    def user_prompts(self) -> DataFrame:
        return self._kind_table("user_prompts", config.USER_PROMPT)

    @cached_property
    def api_requests(self) -> DataFrame:
        return self._kind_table("api_requests", config.API_REQUEST)

    @cached_property
    def tool_decisions(self) -> DataFrame:
        return self._kind_table("tool_decisions", config.TOOL_DECISION)

    @cached_property
    def tool_results(self) -> DataFrame:
        return self._kind_table("tool_results", config.TOOL_RESULT)

    @cached_property
    def api_errors(self) -> DataFrame:
        return self._kind_table("api_errors", config.API_ERROR)

    @cached_property
    def calls(self) -> DataFrame:
        """Requests and errors together (see ``tables.build_calls``)."""
        if self.stored:
            return tables.calls_from_tables(self.api_requests, self.api_errors)
        return tables.build_calls(self.flat_of(config.API_REQUEST, config.API_ERROR), self.prefix)

    @cached_property
    def tool_events(self) -> DataFrame:
        """Tool decisions and results together (see ``tables.build_tool_events``)."""
        if self.stored:
            return tables.tool_events_from_tables(self.tool_decisions, self.tool_results)
        return tables.build_tool_events(self.flat_of(config.TOOL_DECISION, config.TOOL_RESULT), self.prefix)

    def create_views(self) -> None:
        """Register the nine tables as temporary views under their own names, for ``spark.sql``."""
        for name in TABLES:
            getattr(self, name).createOrReplaceTempView(name)

    def query(self, statement: str, parameters: dict[str, object] | None = None) -> DataFrame:
        """The result of a caller's SQL over the nine tables, which go by their own names.

        ``:name`` in the statement stands for a value of ``parameters``. Values
        are bound as data and never become part of the text. Unknown tables and
        columns are errors.
        """
        self.create_views()
        return self.spark.sql(statement, args=parameters or {})

    def events_per_user(self, f: Filters | None = None) -> DataFrame:
        """Per user row in the selected practices: the user's event rows in the date range.

        From raw batches in one pass over the feed; from stored tables by
        joining per-user counts of ``events`` to ``users``.
        """
        f = DEFAULT if f is None else f
        if self.stored:
            return user_plans.events_per_user(self.events, self.users, f)
        return user_plans.events_per_user_from_feed(self.flat, self.employees, f)

    def requests_per_user(self, f: Filters | None = None) -> DataFrame:
        """Per user row in the selected practices: requests and spend in the filter state."""
        f = DEFAULT if f is None else f
        if self.stored:
            return user_plans.requests_per_user(self.request_facts, self.users, f)
        return user_plans.requests_per_user_from_feed(self.flat, self.employees, f, self.prefix)

    @cached_property
    def request_facts(self) -> DataFrame:
        """Requests with the user and day of their event: ``log_id, user_id, event_date`` + request columns.

        From raw batches every delivered copy is one row. From stored tables
        each request row is joined to its event row on log id.
        """
        if self.stored:
            ev = self.events.select("log_id", "user_id", "event_date").dropDuplicates(["log_id"])
            return self.api_requests.join(ev, "log_id", "left")
        return tables.build_api_requests(self.flat_of(config.API_REQUEST), self.prefix,
                                         carry=("user_id", "event_date"))


def read_tables(spark: SparkSession, folder: str, employees: DataFrame | None = None) -> Warehouse:
    """The newest committed warehouse under ``folder`` (see ``Warehouse.read``)."""
    return Warehouse.read(spark, folder, employees=employees)
