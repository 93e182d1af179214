"""Filesystem helpers (Hadoop FileSystem API) and versioned output folders.

Outputs that a caller may produce again (an ingest run, an export, a
snapshot) are written as a new run folder ``<root>/runs/<run id>`` and
marked committed only after every part is written. Readers take the newest
committed run, so a rerun replaces the earlier output for every reader at
once, a failed run is never seen, and nothing a caller owns is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def overwrite_partitions(df: DataFrame, path: str, partition_by: str | list[str], cluster: bool = False) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    ``cluster`` first gathers each partition value's rows in one task (one
    file per partition); use it only for small results such as per-day
    aggregates, never for raw rows, where one value may hold most of them.
    """
    if cluster:
        df = df.repartition(partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def new_run(root: str) -> str:
    """A fresh run folder under ``root``; run ids sort by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/runs/{stamp}-{uuid.uuid4().hex[:8]}"


def commit_run(spark: SparkSession, run: str) -> None:
    """Mark a run folder complete; written last."""
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.text(f"{run}/{COMMITTED}")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run folder under ``root``, or None."""
    base = f"{root.rstrip('/')}/runs"
    for name in sorted(child_names(spark, base), reverse=True):
        if committed(spark, f"{base}/{name}/{COMMITTED}"):
            return f"{base}/{name}"
    return None
