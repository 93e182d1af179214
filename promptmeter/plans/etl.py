"""Batch ingest: raw log batches + directory → nine warehouse tables and a reject set.

Each run is written to its own run folder and published when complete, so
readers switch from one warehouse to the next atomically. The messages are
decoded once: the parsed, typed rows are written as a
staging table under the shared checkpoint folder, which cuts the lineage and
lets the ten writes read columnar typed rows instead of decoding JSON ten
times. Row counts come from ``Observation`` metrics collected while each
table is written, so nothing is read back to count it. In strict mode any
reject fails the run before a single table is replaced. ``events`` is
partitioned by its UTC day so date filters prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from promptmeter import config, schemas, session
from promptmeter.operators import ingest, tables
from promptmeter.sources import storage, write_table

REJECTS = "rejects"


class RejectedEventsError(ValueError):
    """Raised by a strict ingest when some log events are not well-formed."""

    def __init__(self, rejects: int):
        super().__init__(f"{rejects} log events are not well-formed; nothing was replaced")
        self.rejects = rejects


def parse_once(spark: SparkSession, batches: DataFrame, prefix: str = config.BODY_PREFIX) -> DataFrame:
    """Unnest and parse every log event once into a staging table; return it read back.

    Well-formed rows keep the flat columns; rejects keep their raw message.
    The copy is partitioned by ``part``, the table that holds an event's own
    fields, so that each of these tables and the rejects read their part only.
    """
    parsed = ingest.parse_batches(batches)
    rejected = F.col("reject_reason").isNotNull()
    staged = parsed.select(
        *ingest.flat_projection(prefix),
        F.when(rejected, F.col("message")).alias("message"),
        "reject_reason")
    part = F.when(F.col("reject_reason").isNotNull(), REJECTS)
    for name, kind in tables.TABLE_KINDS.items():
        part = part.when(F.col("body") == ingest.body_of(kind, prefix), name)
    staged = staged.withColumn("part", part.otherwise("other"))
    path = session.work_dir(spark, "etl-staging")
    staged.write.partitionBy("part").parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def build_all(flat: DataFrame, employees: DataFrame, prefix: str = config.BODY_PREFIX) -> dict[str, DataFrame]:
    """The nine warehouse tables as lazy DataFrames over one flat frame, in writing order."""
    return {
        "users": tables.build_users(flat, employees),
        "sessions": tables.build_sessions(flat),
        "resources": tables.build_resources(flat),
        "events": tables.build_events(flat),
        **{name: build(flat, prefix) for name, build in tables.KIND_TABLES.items()},
    }


def _write_counted(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    obs = Observation()
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(obs.get["rows"])


def run_etl(spark: SparkSession, batches: DataFrame, employees: DataFrame, target: str,
            strict: bool = False, prefix: str = config.BODY_PREFIX,
            rows_per_task: int = 250_000) -> DataFrame:
    """Write the nine tables and the rejects as a new run under ``target``; return ``table, rows``.

    The run becomes visible to ``Warehouse.read(target)`` only once all ten
    tables are written, so a rerun replaces the previous warehouse at once.
    """
    session.prepare(spark)
    parsed = parse_once(spark, batches, prefix)
    rejects = (parsed.where(F.col("part") == REJECTS)
               .select("log_id", "log_ts", "message", F.col("reject_reason").alias("reason")))
    if strict:
        n = rejects.count()
        if n:
            raise RejectedEventsError(n)
    flat = parsed.where(F.col("part") != REJECTS).select(*schemas.FLAT_COLUMNS)
    built = build_all(flat, employees, prefix)
    for name, build in tables.KIND_TABLES.items():
        built[name] = build(parsed.where(F.col("part") == name), prefix)
    built["events"] = tables.build_events(flat, rows_per_task)
    built[REJECTS] = rejects
    return write_tables(spark, built, target)


def write_tables(spark: SparkSession, built: dict[str, DataFrame], target: str) -> DataFrame:
    """Write tables as one new committed run under ``target``; return ``table, rows`` as written.

    ``events`` is partitioned by day. Counts come from metrics observed while
    writing, so no table is read back to count it.
    """
    root = storage.new_run(target)
    counts = []
    for name, df in built.items():
        part = ("event_date",) if name == "events" else ()
        counts.append((name, _write_counted(df, f"{root}/{name}", part)))
    storage.commit_run(spark, root)
    return spark.createDataFrame(counts, "table string, rows bigint")
