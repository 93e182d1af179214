"""Give each document the one that follows it by id, without ordering all in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

MOST_SLICES = 1 << 16


def _slice(bounds: list[int], key: Column) -> Column:
    """How many of the sorted bounds lie below the key, by binary search."""
    steps, size = [], 1
    while size <= len(bounds):
        steps.insert(0, size)
        size *= 2
    if not steps:
        return F.lit(0)
    table = F.lit(bounds)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) < key, at + step).otherwise(at))


def slice_by_id(docs: DataFrame, id_col: str = "doc_id", rows: int = 2_000) -> tuple[DataFrame, WindowSpec]:
    """Cut the documents into slices of about ``rows`` consecutive ids, for windows in descending order of id.

    Adds ``_slice`` and ``_border``. Each slice also gets a copy of the first
    document of the next one (the last slice that of the first), marked as
    border, so that a window over the slice sees what follows its last row.
    Border rows are to be dropped afterwards. Ids must be whole numbers, set and unique.
    """
    count = docs.count()
    parts = max(1, min(MOST_SLICES, count // rows))
    points = [i / parts for i in range(1, parts)]
    bounds = sorted(set(docs.agg(F.percentile_approx(id_col, points, 10 * parts)).first()[0] or ())) if points else []
    sliced = docs.withColumn("_slice", _slice(bounds, F.col(id_col)))
    heads = [row[0] for row in docs.select(id_col, _slice(bounds, F.col(id_col)).alias("_slice"))
             .groupBy("_slice").agg(F.max(id_col).alias("head")).orderBy(F.desc("_slice")).select("head").collect()]
    # A slice's head follows the slice above it; the very first document follows the last slice.
    owners = docs.sparkSession.createDataFrame(list(zip(heads[1:] + heads[:1], heads)), "_head bigint, _above bigint")
    borders = (docs.join(F.broadcast(owners), F.col(id_col) == F.col("_head"))
               .withColumn("_slice", _slice(bounds, F.col("_above"))).drop("_head", "_above"))
    order = Window.partitionBy("_slice").orderBy("_border", F.desc(id_col))
    return sliced.withColumn("_border", F.lit(False)).unionByName(borders.withColumn("_border", F.lit(True))), order
