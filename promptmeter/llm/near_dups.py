"""Near-duplicate documents by an LSH forest.

Every distinct shingle set gets a MinHash signature, cut into several keys.
Sorting the documents by one key lays the leaves of a prefix tree side by
side; neighbours have the longest common prefix. Neighbours in any of the
sorted orders whose signatures agree well enough form loose clusters, and the
true similarities within a cluster, taken on the full shingle sets, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from promptmeter.llm.components import components
from promptmeter.llm.text import ASCII_SPACE, WordHasher, mix, shingles

ORDERS, DEPTH = 16, 8           # sorted orders, MinHash values in the key of each
REGION_DEPTH = 3                # neighbours share at least so many leading values
NEIGHBOURS = 4                  # next rows that a row is compared with
GROUP_DOCS, GROUP_SHINGLES = 512, 1_000_000  # most that are compared in full at once
HUBS, DEALS = 16, 2

_SALTS = mix(np.arange(1, ORDERS * DEPTH + 1, dtype=np.uint64))[:, None]


@lru_cache(maxsize=1)
def _hasher() -> WordHasher:
    return WordHasher(ASCII_SPACE.encode())


def shingle_set(text: str | None, width: int) -> np.ndarray:
    return shingles(_hasher().words((text or "").encode()), width)


def signature(own: np.ndarray) -> np.ndarray:
    """The smallest of the set's values under each of the hash functions."""
    least = np.full(len(_SALTS), np.iinfo(np.uint64).max)
    for i in range(0, len(own), 2048):
        least = np.minimum(least, ((own[i:i + 2048] ^ _SALTS) * (_SALTS | np.uint64(1))).min(axis=1))
    return least


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, the tree keys and a byte of each MinHash value."""

    @F.arrow_udf("struct<n:bigint,d1:bigint,d2:bigint,keys:binary,sketch:binary>")
    def profile(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            own = shingle_set(text.as_py(), width)
            values = signature(own) >> np.uint64(32)
            places = np.arange(len(own), dtype=np.uint64)
            d1, d2 = (mix(own + mix(places + np.uint64(salt))).sum(dtype=np.uint64).astype(np.int64) for salt in (1, 1 << 40))
            out.append((len(own), int(d1), int(d2), values.astype(">u4").tobytes(), values.astype(np.uint8).tobytes()))
        names = ["n", "d1", "d2", "keys", "sketch"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], names)

    return docs.select("id", profile("text").alias("p")).select("id", "p.*")


def _neighbour_links(least: float):
    """Links between rows of a region that stand close in the sorted order and whose sketches agree.

    Also returns the rows at both ends of what a task sorted, as links to null
    with their region, place and sketch: their neighbours may be in the next task.
    """
    names = ["a", "b", "likeness", "region", "place", "sketch"]

    def ends(rows: pa.Table) -> list[pa.RecordBatch]:
        nothing = [pa.nulls(len(rows), rows["id"].type), pa.nulls(len(rows), pa.float64())]
        return pa.table([rows["id"], *nothing, rows["region"], rows["place"], rows["sketch"]], names).to_batches()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail, seen = None, 0
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            yield from ends(rows.slice(0, max(0, NEIGHBOURS - seen)))
            seen += len(rows)
            rows = (pa.concat_tables([tail, rows]) if tail else rows).combine_chunks()
            old = len(tail) if tail else 0
            region = rows["region"].to_numpy()
            sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(rows), -1)
            for lag in range(1, NEIGHBOURS + 1):
                at = np.flatnonzero(region[lag:] == region[:-lag]) if len(rows) > lag else np.empty(0, int)
                at = at[at + lag >= old]
                same = (sketch[at] == sketch[at + lag]).mean(axis=1) if len(at) else np.empty(0)
                likeness = (same - 1 / 256) / (1 - 1 / 256)  # unequal values share a byte once in 256
                at, likeness = at[likeness >= least], likeness[likeness >= least]
                yield from pa.table([rows["id"].take(at), rows["id"].take(at + lag), pa.array(likeness, pa.float64()),
                                     *(pa.nulls(len(at), rows[name].type) for name in names[3:])], names).to_batches()
            tail = rows.slice(max(0, len(rows) - NEIGHBOURS))
        if tail:
            yield from ends(tail.slice(max(0, NEIGHBOURS - seen + len(tail))))

    return links


def _loose_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of neighbours in some sorted order that may be similar enough.

    Tasks sort ranges of the whole order, so a region of any size is one
    sequence. A second, small pass links the rows where one range ends and the
    next begins.
    """
    error = (similarity * (1 - similarity) / (ORDERS * DEPTH)) ** 0.5
    key = F.substring("keys", F.col("tree") * (4 * DEPTH) + 1, 4 * DEPTH)
    entries = (sets.select("id", "keys", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"))
               .select("id", "tree", key.alias("key"))
               .select("id", "key", F.xxhash64("tree", F.substring("key", 1, 4 * REGION_DEPTH)).alias("region")))
    shared = entries.groupBy("region").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("region")
    kind = sets.schema["id"].dataType
    found = T.StructType([T.StructField("a", kind), T.StructField("b", kind), T.StructField("likeness", T.DoubleType()),
                          T.StructField("region", T.LongType()), T.StructField("place", T.LongType()),
                          T.StructField("sketch", T.BinaryType())])
    neighbours = _neighbour_links(similarity - 4 * error)
    within = (entries.join(shared, "region").join(sets.select("id", "sketch"), "id")
              .repartitionByRange("region", "key", "id").sortWithinPartitions("region", "key", "id")
              .select("region", F.monotonically_increasing_id().alias("place"), "id", "sketch")
              .mapInArrow(neighbours, found).checkpoint())
    across = (within.where("b IS NULL").select("region", "place", F.col("a").alias("id"), "sketch")
              .repartition("region").sortWithinPartitions("region", "place").mapInArrow(neighbours, found))
    return within.union(across).where("b IS NOT NULL").select("a", "b", "likeness")


def _members(sets: DataFrame, loose: DataFrame) -> DataFrame:
    """Each linked document with its loose cluster, how central it is there, and the cluster's number of parts."""
    cluster = components(loose)
    sides = loose.select("a", "likeness").union(loose.select("b", "likeness"))
    central = sides.groupBy(F.col("a").alias("id")).agg(F.avg("likeness").alias("central"))
    members = cluster.join(central, "id").join(sets.select("id", "n"), "id")
    sizes = (members.groupBy("component").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("shingles"))
             .select("component", F.ceil(F.greatest(F.col("docs") / GROUP_DOCS, F.col("shingles") / GROUP_SHINGLES)).alias("parts")))
    return members.join(sizes, "component").checkpoint()


def _groups(members: DataFrame) -> DataFrame:
    """Deal the members of each loose cluster to groups of bounded size, as ``id`` and ``groups``.

    A small cluster is one group. A large one is dealt out several times, and
    its most central documents join all of its groups: in a family of copies,
    those nearest to the original tie the others together.
    """
    hubs =(members.where("parts > 1")
            .selectExpr("*", "row_number() over (partition by component order by central desc, id) as place")
            .where(F.col("place") <= HUBS).select("id", F.lit(True).alias("hub")))
    deals = [F.xxhash64("component", F.lit(deal), F.pmod(F.xxhash64("id", F.lit(deal)), "parts")) for deal in range(DEALS)]
    everywhere = F.transform(F.sequence(F.lit(0), F.col("parts").cast("int") - 1),
                             lambda part: F.array(*(F.xxhash64("component", F.lit(deal), part.cast("bigint")) for deal in range(DEALS))))
    return members.join(hubs, "id", "left").select(
        "id", F.when(F.col("parts") <= 1, F.array(deals[0])).when(F.col("hub"), F.flatten(everywhere))
        .otherwise(F.array(*deals)).alias("groups"))


def _groups_of_the_rest(members: DataFrame, found: DataFrame) -> DataFrame:
    """Groups that settle what the first ones left apart in large clusters, as ``id`` and ``groups``.

    Documents outside the largest component of their cluster are cut into
    blocks, and each block meets each part of the cluster, so that no link
    depends on how the cluster was dealt. Groups stay bounded; their number
    grows with the documents left apart.
    """
    apart = (members.where("parts > 1").select("id", "n", "parts", F.col("component").alias("cluster"))
             .join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))
    sizes = apart.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("shingles"))
    rest = (sizes.groupBy("cluster").agg(F.max(F.struct("docs", "component", "shingles")).alias("main"),
                                         F.sum("docs").alias("docs"), F.sum("shingles").alias("shingles"))
            .select("cluster", F.col("main.component").alias("main"), F.ceil(F.greatest(
                (F.col("docs") - F.col("main.docs")) / GROUP_DOCS,
                (F.col("shingles") - F.col("main.shingles")) / GROUP_SHINGLES)).alias("blocks")).where("blocks > 0"))
    block = F.pmod(F.xxhash64("id", F.lit("block")), "blocks")
    part = F.pmod(F.xxhash64("id", F.lit("part")), "parts")
    zero = F.lit(0).cast("bigint")
    own_part = F.transform(F.sequence(zero, F.col("blocks") - 1), lambda other: F.xxhash64("cluster", other, part))
    own_block = F.transform(F.sequence(zero, F.col("parts") - 1), lambda other: F.xxhash64("cluster", block, other))
    return apart.join(rest, "cluster").select("id", F.when(F.col("component") == F.col("main"), own_part).otherwise(
        F.array_distinct(F.concat(own_part, own_block))).alias("groups"))


def connect(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one it reaches over links of at least ``percent`` % of intersection over union."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, len(shared), 4096):
        own = (column >= start) & (column < start + 4096)
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[own], column[own] - start] = 1
        common += has @ has.T
    size = np.array([len(s) for s in sets])
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label, len(sets)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` % of their union.

    Words are what stands between white space, with A-Z lower-cased. Returns
    a row for each input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id that can be reached over such links, its own included) and
    ``kept`` (whether that is its own id). A text of fewer words is one
    shingle; null, empty and blank texts have none and are linked with
    nothing, as are rows without an id. Rows that share an id are one document.

    Equal sets are joined by their digest first, so a text with any number of
    copies is compared once. No group that a task gets depends on how many
    documents are alike: see ``_loose_links`` and ``GROUP_DOCS``.
    """
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = _profiles(rows, width).checkpoint()
    classes = profiles.where("n > 0").groupBy("d1", "d2").agg(F.min("id").alias("first"))
    sets = (profiles.join(classes, ["d1", "d2"]).where("id = first").dropDuplicates(["id"])
            .select("id", "n", "keys", "sketch").checkpoint())
    loose = _loose_links(sets, percent / 100).checkpoint()
    members = _members(sets, loose)

    @F.arrow_udf("binary")
    def full_set(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(text.as_py(), width).tobytes() for text in texts], pa.binary())

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        first = connect([np.frombuffer(own, np.uint64) for own in table["own"].to_pylist()], percent)
        return pa.table([table["id"], table["id"].take(pa.array(first))], ["a", "b"])

    def links(groups: DataFrame) -> DataFrame:
        return (rows.join(groups, "id").select("id", "groups", full_set("text").alias("own"))
                .select("id", "own", F.explode("groups").alias("group")).groupBy("group")
                .applyInArrow(link, T.StructType([T.StructField("a", kind), T.StructField("b", kind)])))

    found = components(links(_groups(members)))
    found = components(found.union(links(_groups_of_the_rest(members, found)))
                       .toDF("a", "b")).withColumnRenamed("id", "first")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return (profiles.select("id", "n", "d1", "d2").join(classes, ["d1", "d2"], "left").join(found, "first", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Returns the input's columns. Of rows that share an id one stays; rows
    without an id all stay.
    """
    found = near_duplicates(docs, width, percent, id_col, text_col)
    dropped = found.where(~F.col("kept")).select(F.col(id_col).alias("_dropped")).distinct()
    kept = docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")
    return kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).unionByName(kept.where(F.col(id_col).isNull()))
