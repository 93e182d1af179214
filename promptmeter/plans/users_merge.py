"""Upsert the users dimension from increments of telemetry.

The stored state keeps, per user id, the earliest email and its ordering
key; each merge writes a new version from the latest one plus the increment,
so readers always see a complete version, a failed merge leaves the previous
version in place, and merging an increment again changes nothing. The
published users table is the latest state joined to the directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter import config
from promptmeter.operators import ingest, tables
from promptmeter.sources import storage


class UsersTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in storage.child_names(self.spark, self.root):
            if name.startswith("v=") and storage.committed(self.spark, f"{self.root}/{name}"):
                out.append(int(name[2:]))
        return sorted(out)

    def state(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(f"{self.root}/v={v[-1]}") if v else None

    def merge(self, flat: DataFrame) -> int:
        """Merge the users seen in ``flat`` into a new version; returns the version number.

        The new version number is above every existing folder, committed or
        not, so a merge never writes over anything already there.
        """
        taken = [int(n[2:]) for n in storage.child_names(self.spark, self.root) if n.startswith("v=")]
        new = tables.first_email_state(flat)
        cur = self.state()
        merged = new if cur is None else tables.merge_first_email_states(cur, new)
        version = max(taken) + 1 if taken else 0
        merged.write.parquet(f"{self.root}/v={version}")
        return version

    def users(self, employees: DataFrame) -> DataFrame:
        cur = self.state()
        if cur is None:
            cur = self.spark.createDataFrame([], "user_id string, user_email string")
        return tables.enrich_users(cur.select("user_id", "user_email"), employees)


def increments(batches: DataFrame, n: int) -> list[DataFrame]:
    """Split log batches into ``n`` disjoint increments by a hash of each batch row."""
    h = F.pmod(F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in batches.columns]))), F.lit(n))
    tagged = batches.withColumn("_inc", h)
    return [tagged.where(F.col("_inc") == i).drop("_inc") for i in range(n)]


def merge_increments(spark: SparkSession, table: UsersTable, parts: list[DataFrame],
                     prefix: str = config.BODY_PREFIX) -> None:
    for part in parts:
        table.merge(ingest.flat_from_batches(part, prefix))
