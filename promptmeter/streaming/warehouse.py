"""Incremental warehouse maintained from a stream of log batches.

Every micro-batch (``process``) is applied with writes that are idempotent
for its batch id, so replaying a batch after a crash changes nothing:

* per-kind rows (one table, a ``_kind`` column, sorted by kind so readers
  of one kind skip the others' row groups) and rejects: every delivered copy,
  written to the partition ``_batch=<id>`` with dynamic overwrite (a replay
  rewrites it);
* events: the batch's distinct event rows minus rows already stored, found
  by a null-safe anti-join that reads only the days the batch touches;
* sessions and resources (on request): each batch adds the distinct rows it saw under its
  own partition, and readers collapse what several batches saw; a resource key
  first seen late becomes a column of the files from then on, NULL in earlier rows;
* calls: requests and errors, one row per log id, merged the same way;
* users: a versioned state ``users_state/v=<id>`` built from the latest
  earlier version plus the batch (earliest event per user wins);
* derived results (daily activity, hourly model cost, ten-minute error
  rates, gap sessions): recomputed only for the days or sessions the batch
  touches and written with dynamic partition overwrite.

Late data is never dropped: there is no watermark; state lives in tables
partitioned by day, so a batch three days late rewrites three-day-old days.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter import config, schemas
from promptmeter.functions import COST_SUM_TYPE, rounded_ratio
from promptmeter.operators import ingest, tables
from promptmeter.operators.sessionize import gap_sessions
from promptmeter.sources import storage

KIND_TABLES = tuple(tables.KIND_TABLES)
DIMENSIONS = ("sessions", "resources")
DERIVED = ("daily_activity", "model_cost_windows", "error_rate_windows", "gap_sessions")
CALL_COLUMNS = ("log_id", "kind", "model", "event_ts", "event_date", "cost_usd")


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> list:
    return [left[c].eqNullSafe(right[c]) for c in cols]


class IncrementalWarehouse:
    """Tables under ``root`` kept up to date by ``process(batch_df, batch_id)``."""

    def __init__(self, spark: SparkSession, root: str, employees: DataFrame | None = None,
                 derived: tuple[str, ...] = (), prefix: str = config.BODY_PREFIX,
                 gap_minutes: int = config.GAP_MINUTES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.employees = employees
        self.derived = tuple(derived)
        self.prefix = prefix
        self.gap_minutes = gap_minutes

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- reading ---------------------------------------------------------------------------

    def _read(self, name: str) -> DataFrame | None:
        """The stored table, or None when nothing has been written to it yet."""
        p = self.path(name)
        if not storage.exists(self.spark, p):
            return None
        try:
            return self.spark.read.parquet(p)
        except AnalysisException as exc:
            if "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def events(self) -> DataFrame:
        if self._read("events") is None:
            return self.spark.createDataFrame([], schemas.EVENTS_DDL)
        return self.spark.read.schema(schemas.EVENTS_DDL).parquet(self.path("events")).select(*schemas.EVENT_COLUMNS)

    def kind_table(self, name: str) -> DataFrame:
        empty = tables.KIND_TABLES[name](_empty_flat(self.spark), self.prefix)
        df = self._read("kinds")
        return empty if df is None else df.where(F.col("_kind") == name).select(*empty.columns)

    def rejects(self) -> DataFrame:
        df = self._read("rejects")
        if df is None:
            return self.spark.createDataFrame([], "log_id string, log_ts timestamp, message string, reason string")
        return df.select("log_id", "log_ts", "message", "reason")

    def sessions(self) -> DataFrame:
        df = self._read("sessions")
        empty = tables.build_sessions(_empty_flat(self.spark))
        return empty if df is None else df.select(*empty.columns).distinct()

    def resources(self) -> DataFrame:
        """Distinct resource rows with a column for each key that any batch had."""
        if self._read("resources") is None:
            return tables.build_resources(_empty_flat(self.spark), [])
        df = self.spark.read.option("mergeSchema", True).parquet(self.path("resources")).drop("_batch")
        first = ["session_id", "user_id", *map(tables.resource_column, tables.STANDARD_RESOURCE_KEYS)]
        return df.select(*[c for c in first if c in df.columns], *sorted(set(df.columns) - set(first))).distinct()

    def table(self, name: str) -> DataFrame:
        """One of the nine warehouse tables or ``rejects``, by name."""
        return self.kind_table(name) if name in KIND_TABLES else getattr(self, name)()

    def _users_versions(self) -> list[int]:
        base = self.path("users_state")
        out = []
        for name in storage.child_names(self.spark, base):
            if name.startswith("v=") and storage.committed(self.spark, f"{base}/{name}"):
                out.append(int(name[2:]))
        return sorted(out)

    def _users_state(self, before: int | None = None) -> DataFrame | None:
        versions = [v for v in self._users_versions() if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(self.path(f"users_state/v={versions[-1]}"))

    def users(self) -> DataFrame:
        state = self._users_state()
        if state is None:
            return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in schemas.USER_COLUMNS))
        return tables.enrich_users(state.select("user_id", "user_email"), self.employees)

    def result(self, name: str) -> DataFrame:
        df = self._read(name)
        if df is not None and name == "gap_sessions":
            df = df.where(F.col("start_ts").isNotNull())
        return df.drop("_day") if df is not None else None

    # -- one micro-batch -------------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The JVM never compiles a method of more than 8,000 bytes; with this limit Spark splits such steps up.
        batch.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
        parsed = ingest.parse_batches(batch)
        # Only rejects keep their raw message, which would take about half of the copy.
        parsed = parsed.withColumn("message", F.when(F.col("reject_reason").isNotNull(), F.col("message")))
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._apply(parsed, batch_id)
        finally:
            parsed.unpersist()

    def _apply(self, parsed: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("long").alias("_batch")
        storage.overwrite_partitions(ingest.rejected(parsed).select("*", tag), self.path("rejects"), "_batch")
        flat = ingest.well_formed(parsed, self.prefix)
        storage.overwrite_partitions(tables.build_kinds(flat, self.prefix).select("*", tag).sortWithinPartitions("_kind"),
                                     self.path("kinds"), "_batch")

        if "sessions" in self.derived:
            storage.overwrite_partitions(tables.build_sessions(flat).select("*", tag), self.path("sessions"), "_batch")
        if "resources" in self.derived:
            storage.overwrite_partitions(tables.build_resources(flat).select("*", tag), self.path("resources"), "_batch")

        new_events = self._staged(tables.build_events(flat), "events", batch_id)
        days = [r[0] for r in new_events.select("event_date").distinct().collect()]
        self._merge(new_events, "events", schemas.EVENT_COLUMNS, days)

        if {"model_cost_windows", "error_rate_windows"} & set(self.derived):
            calls = tables.build_calls(flat, self.prefix, carry=("event_ts", "event_date"))
            first = F.struct(F.col("event_ts").isNull(), "event_ts", "kind", "model", "cost_usd")
            calls = calls.groupBy("log_id").agg(*[F.min_by(c, first).alias(c) for c in CALL_COLUMNS[1:]])
            self._merge(calls, "calls", ("log_id",), days)

        if self.employees is not None or "users" in self.derived:
            self._merge_users(flat, batch_id)

        if "daily_activity" in self.derived:
            self._refresh_daily(days)
        if "model_cost_windows" in self.derived:
            self._refresh_cost_windows(days)
        if "error_rate_windows" in self.derived:
            self._refresh_error_windows(days)
        if "gap_sessions" in self.derived:
            self._refresh_gap_sessions(new_events, batch_id)

    def _staged(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """``df`` as a working copy of this micro-batch, for frames that several steps read: each would build them again."""
        path = self.path(f"_staging/{name}/{batch_id}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _merge(self, new: DataFrame, name: str, keys, days: list) -> None:
        """Append rows of ``new`` not already stored (null-safe on ``keys``), reading only ``days``."""
        new = new.dropDuplicates(list(keys)) if tuple(keys) == ("log_id",) else new
        old = self._read(name)
        if old is not None:
            known = [d for d in days if d is not None]
            cond = F.col("event_date").isin(known) if known else F.lit(False)
            if None in days:
                cond = cond | F.col("event_date").isNull()
            old = old.where(cond)
            if tuple(keys) == ("log_id",):
                new = new.join(old.select("log_id"), "log_id", "left_anti")
            else:
                o = old.select(*keys)
                new = new.join(o, _null_safe_on(new, o, keys), "left_anti")
        storage.append(new, self.path(name), "event_date")

    def _merge_users(self, flat: DataFrame, batch_id: int) -> None:
        batch_first = tables.first_email_state(flat)
        prev = self._users_state(before=batch_id)
        merged = batch_first if prev is None else tables.merge_first_email_states(prev, batch_first)
        merged.write.mode("overwrite").parquet(self.path(f"users_state/v={batch_id}"))

    def _days_of(self, name: str, days: list) -> DataFrame | None:
        df = self._read(name)
        known = [d for d in days if d is not None]
        if df is None or not known:
            return None
        return df.where(F.col("event_date").isin(known))

    def _refresh_daily(self, days: list) -> None:
        ev = self._days_of("events", days)
        if ev is None:
            return
        daily = ev.groupBy(F.col("event_date").alias("day")).agg(
            F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("active_users"),
            F.count_distinct("session_id").alias("active_sessions"))
        storage.overwrite_partitions(daily.withColumn("_day", F.col("day")), self.path("daily_activity"), "_day",
                                     cluster=True)

    def _refresh_cost_windows(self, days: list) -> None:
        calls = self._days_of("calls", days)
        if calls is None:
            return
        req = calls.where((F.col("kind") == config.API_REQUEST) & F.col("model").isNotNull())
        start = F.date_trunc("hour", F.col("event_ts"))
        per = req.groupBy("model", start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("cost_usd"), F.lit(0)).cast(COST_SUM_TYPE).alias("cost_usd"))
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        out = per.select("model", "window_start", end.alias("window_end"), "requests", "cost_usd",
                         F.to_date("window_start").alias("_day"))
        storage.overwrite_partitions(out, self.path("model_cost_windows"), "_day", cluster=True)

    def _refresh_error_windows(self, days: list) -> None:
        calls = self._days_of("calls", days)
        if calls is None:
            return
        start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("event_ts")) / 600) * 600)
        per = calls.groupBy(start.alias("window_start")).agg(
            F.count_if(F.col("kind") == config.API_REQUEST).alias("requests"),
            F.count_if(F.col("kind") == config.API_ERROR).alias("errors"))
        out = per.select("window_start", "requests", "errors",
                         rounded_ratio(F.col("errors") * 100, F.greatest(F.col("requests"), F.lit(1)), 2)
                         .alias("error_rate_pct"), F.to_date("window_start").alias("_day"))
        storage.overwrite_partitions(out, self.path("error_rate_windows"), "_day", cluster=True)

    def _refresh_gap_sessions(self, new_events: DataFrame, batch_id: int) -> None:
        """Recompute the sessions of the users in this batch around its new events.

        Stored sessions within one gap of a new event's time range are
        affected (a late event can bridge two of them); their events plus the
        new ones are re-sessionized and replace them in the day partitions of
        their start times.
        """
        gap = F.expr(f"INTERVAL {self.gap_minutes} MINUTES")
        touched = (new_events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
                   .groupBy("user_id").agg(F.min("event_ts").alias("lo"), F.max("event_ts").alias("hi")))
        stored = self._read("gap_sessions")
        if stored is not None:
            stored = stored.where(F.col("start_ts").isNotNull())
            hit = stored.join(touched, "user_id").where(
                (F.col("end_ts") >= F.col("lo") - gap) & (F.col("start_ts") <= F.col("hi") + gap))
            span = (hit.groupBy("user_id").agg(F.min("start_ts").alias("s_lo"), F.max("end_ts").alias("s_hi"))
                    .join(touched, "user_id", "right")
                    .select("user_id", F.least(F.coalesce("s_lo", "lo"), "lo").alias("lo"),
                            F.greatest(F.coalesce("s_hi", "hi"), "hi").alias("hi")))
        else:
            hit, span = None, touched
        span = self._staged(span, "spans", batch_id)
        bounds = span.agg(F.to_date(F.min("lo")), F.to_date(F.max("hi"))).collect()[0]
        if bounds[0] is None:
            return
        ev = self.events().where(F.col("event_date").between(bounds[0], bounds[1]))
        ev = ev.join(span, "user_id").where(F.col("event_ts").between(F.col("lo"), F.col("hi")))
        ev = self._staged(ev.select("user_id", "session_id", "event_ts"), "span_events", batch_id)
        fresh = gap_sessions(ev, self.gap_minutes)
        fresh = fresh.withColumn("_day", F.to_date("start_ts"))
        if stored is None:
            storage.overwrite_partitions(fresh, self.path("gap_sessions"), "_day")
            return
        fresh = self._staged(fresh, "new_sessions", batch_id)
        day_rows = fresh.select("_day").union(hit.select(F.to_date("start_ts").alias("_day"))).distinct()
        rewrite_days = [r[0] for r in day_rows.collect()]
        keep = (stored.where(F.col("_day").isin(rewrite_days))
                .join(hit.select("user_id", "start_ts"), ["user_id", "start_ts"], "left_anti"))
        staged_path = self.path(f"_staging/gap_sessions/{batch_id}")
        # A marker row for each rewritten day: without any row, a day that a merge empties would keep its old partition.
        markers = day_rows.join(fresh.limit(0), "_day", "left").select(*fresh.columns)
        keep.unionByName(fresh).unionByName(markers).write.mode("overwrite").parquet(staged_path)
        staged = self.spark.read.parquet(staged_path)
        storage.overwrite_partitions(staged, self.path("gap_sessions"), "_day")


def _empty_flat(spark: SparkSession) -> DataFrame:
    from pyspark.sql import types as T
    s = T.StringType()
    schema = T.StructType([
        T.StructField("log_id", s), T.StructField("log_ts", T.TimestampType()), T.StructField("body", s),
        T.StructField("event_name", s), T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        *[T.StructField(c, s) for c in ("session_id", "user_id", "user_email", "organization_id", "terminal_type",
                                       "user_account_uuid", "scope_name", "scope_version")],
        T.StructField("attributes", T.MapType(s, s)), T.StructField("resource", T.MapType(s, s)),
    ])
    return spark.createDataFrame([], schema)


def run(spark: SparkSession, stream: DataFrame, warehouse: IncrementalWarehouse, checkpoint: str,
        available_now: bool = True):
    """Run the stream into ``warehouse``; with ``available_now``, until the input present now is drained.

    Progress is saved in ``checkpoint``; starting again with the same
    checkpoint resumes after the last committed micro-batch, and a batch that
    was applied but not committed is applied again without effect.
    """
    writer = (stream.writeStream.foreachBatch(warehouse.process)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


__all__ = ["IncrementalWarehouse", "run", "DERIVED", "DIMENSIONS", "KIND_TABLES"]
