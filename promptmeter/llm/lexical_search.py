"""Ranked lexical search of a whole corpus for many queries at once.

Documents are dealt to shards. In a shard every query term has a posting list
in order of documents, with a sparse table that gives the highest impact in
any stretch of the list. The sum of those maxima over a query's terms bounds
the score of every document in an interval. Intervals are searched best first
and split at the document of the highest single impact, until no interval can
hold a better document than those found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from promptmeter.llm.text import WordHasher
from promptmeter.session import work_dir

SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
SHARD_POSTINGS = 2_000_000      # of query terms, about 200 MB of a worker
BLOCK_QUERIES = 5_000           # searched in one shard by one task
FILTER_TERMS = 2_000_000        # distinct query terms that workers get as a filter (16 MB); beyond it all terms are indexed
AT_ONCE, LEAF_POSTINGS = 16, 4_096


@lru_cache(maxsize=1)
def _hasher() -> WordHasher:
    return WordHasher(SEPARATORS)


def _add_terms(rows: DataFrame, text_col: str, wanted=None) -> DataFrame:
    """Add ``n`` (all terms), ``terms`` (64-bit hashes of the distinct ones) and ``counts``; only ``wanted`` terms, if given."""

    @F.arrow_udf("struct<n:bigint,terms:array<bigint>,counts:array<int>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, terms, counts = [], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
            for text in texts:
                words = _hasher().words((text.as_py() or "").encode())
                own, times = np.unique(words.view(np.int64), return_counts=True)
                if wanted is not None and len(wanted.value):
                    at = np.searchsorted(wanted.value, own)
                    kept = wanted.value[np.minimum(at, len(wanted.value) - 1)] == own
                    own, times = own[kept], times[kept]
                sizes.append(len(words))
                terms.append(own)
                counts.append(times.astype(np.int32))
            offsets = pa.array(np.cumsum([len(own) for own in terms]), pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(terms))),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(counts)))], ["n", "terms", "counts"])

    return rows.withColumn("_found", run(F.col(text_col))).select(*rows.columns, "_found.*")


class Shard:
    """Posting lists of some documents, one after the other, with range maxima over their impacts."""

    def __init__(self, doc_ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        by_id = np.argsort(doc_ids, kind="stable")
        place = np.empty(len(by_id), np.int64)
        place[by_id] = np.arange(len(by_id))
        self.doc_ids, docs = doc_ids[by_id], np.repeat(place, sizes)
        tf = counts.astype(np.int64)
        impacts = 1_000_000_000 * tf // (1_000 * tf + 8 * np.repeat(norms, sizes))
        self.terms, rows = np.unique(terms, return_inverse=True)
        self.places = rows * len(by_id) + docs          # list and document in one sortable number
        order = np.argsort(self.places)
        self.places, self.docs, self.impacts = self.places[order], docs[order].astype(np.int32), impacts[order].astype(np.int32)
        self.starts = np.searchsorted(rows[order], np.arange(len(self.terms) + 1))
        longest = int(np.diff(self.starts).max(initial=1))
        table = [np.arange(len(order), dtype=np.int32)]  # table[i][p]: where the maximum of 2 ** i postings from p stands
        while 2 ** len(table) <= longest:
            one, half = table[-1], 2 ** (len(table) - 1)
            other = np.concatenate([one[half:], one[-half:]])
            table.append(np.where(self.impacts[one] >= self.impacts[other], one, other))
        self.table = np.stack(table)
        self.level = np.frexp(np.arange(longest + 1))[1] - 1

    def _highest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and height of the highest impact in each range of postings; 0 for an empty one."""
        size = end - start
        level = self.level[size]
        level[size == 0] = 0
        last = len(self.docs) - 1
        one = self.table[level, np.minimum(start, last)]
        other = self.table[level, np.clip(end - (1 << level), 0, last)]
        place = np.where(self.impacts[one] >= self.impacts[other], one, other)
        return place, np.where(size > 0, self.impacts[place], 0).astype(np.int64)

    def _all_scores(self, start: np.ndarray, end: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the given ranges of postings and their full scores."""
        size = (end - start).ravel()
        at = np.repeat(start.ravel() - np.cumsum(size) + size, size) + np.arange(size.sum())
        docs, own = np.unique(self.docs[at], return_inverse=True)
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, own, np.repeat(np.tile(weights, len(start)), size) * self.impacts[at])
        return docs, scores

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents above 0 and their scores, equal scores by ascending id."""
        row = np.searchsorted(self.terms, terms)
        known = self.terms[np.minimum(row, len(self.terms) - 1)] == terms if len(self.terms) else np.zeros(len(terms), bool)
        row, weights = row[known & (weights > 0)], weights[known & (weights > 0)]
        best_docs, best = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(row):
            return best_docs, best
        start, end = self.starts[row][None, :], self.starts[row + 1][None, :]
        first = np.zeros(1, np.int64)                    # of the interval's documents
        bound = (self._highest(start, end)[1] * weights).sum(axis=1)
        while len(bound):
            order = np.argsort(-bound, kind="stable")
            now, later = order[:AT_ONCE], order[AT_ONCE:]
            small = (end[now] - start[now]).sum(axis=1) <= LEAF_POSTINGS
            docs, scores = self._all_scores(start[now[small]], end[now[small]], weights)
            now = now[~small]
            place, height = self._highest(start[now], end[now])
            split = self.docs[place[np.arange(len(now)), (height * weights).argmax(axis=1)]].astype(np.int64)
            middle = np.searchsorted(self.places, row[None, :] * len(self.doc_ids) + split[:, None])
            inside = middle < end[now]
            hit = inside & (self.docs[np.minimum(middle, len(self.docs) - 1)] == split[:, None])
            own = np.where(hit, self.impacts[np.minimum(middle, len(self.docs) - 1)], 0).astype(np.int64)
            best_docs = np.concatenate([best_docs, docs, split])
            best = np.concatenate([best, scores, (own * weights).sum(axis=1)])
            top = np.lexsort((best_docs, -best))[:k]
            best_docs, best = best_docs[top], best[top]

            left, right = (start[now], middle), (middle + hit, end[now])
            new_start, new_end = np.concatenate([left[0], right[0]]), np.concatenate([left[1], right[1]])
            new_bound = (self._highest(new_start, new_end)[1] * weights).sum(axis=1)
            start, end = np.concatenate([start[later], new_start]), np.concatenate([end[later], new_end])
            first = np.concatenate([first[later], first[now], split + 1])
            bound = np.concatenate([bound[later], new_bound])
            least, last = (best[-1], best_docs[-1]) if len(best) == k else (0, -1)
            open_ = (bound > least) | ((bound == least) & (first < last))
            start, end, first, bound = start[open_], end[open_], first[open_], bound[open_]
        above = best > 0
        return self.doc_ids[best_docs[above]], best[above]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: its id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z lower-cased, compared by 64-bit hashes. With N documents
    that have terms, df of them holding a term, tf occurrences of it and a
    length of ``len`` times the mean, a term adds ``floor(1000 ln((2N+2)/(2df+1)))``
    times ``10^9 tf / (1000 tf + 8 m)`` for each of its places in the query,
    where m is 25 + 75 len; all in whole numbers but for the logarithm.
    Equal scores go by ascending document id; documents scoring 0 are left out.

    Null and empty texts have no terms. Equal query rows count once; queries with
    equal ids and different texts are ranked each for itself. Repeated
    documents are documents of their own. A document without an id counts in
    the statistics but is not returned. Ids of documents are whole numbers.

    Shards hold a bounded number of postings whatever the corpus, and only the
    postings of query terms are stored, under the checkpoint folder.
    """
    spark = docs.sparkSession
    asked = _add_terms(queries.select(F.col(query_id_col).alias("_query"), F.col(query_text_col).alias("_text")).distinct(),
                       "_text").where("n > 0").checkpoint()
    distinct = [r[0] for r in asked.select(F.explode("terms")).distinct().limit(FILTER_TERMS + 1).collect()]
    wanted = None
    if len(distinct) <= FILTER_TERMS:
        wanted = spark.sparkContext.broadcast(np.sort(np.array(distinct, np.int64)))
    path = work_dir(spark, "postings")
    (_add_terms(docs.select(F.col(id_col).cast("bigint").alias("_doc"), F.col(text_col).alias("_text")), "_text", wanted)
     .drop("_text").where("n > 0").write.parquet(path))
    index = spark.read.parquet(path)
    n_docs, n_terms, postings = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)),
                                          F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    shards, blocks = 1 + postings // SHARD_POSTINGS, 1 + asked.count() // BLOCK_QUERIES

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))

    holding = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weighted = (asked.select("_query", "_text", F.inline(F.arrays_zip("terms", "counts"))).withColumnRenamed("terms", "term")
                .join(holding, "term").groupBy("_query", "_text")
                .agg(F.collect_list(F.struct("term", (weight * F.col("counts")).cast("bigint").alias("weight"))).alias("asked")))
    asking = weighted.select(
        F.xxhash64("_query", "_text").alias("_key"), "_query", F.col("asked.term").alias("terms"), F.col("asked.weight").alias("weights"),
        F.pmod(F.xxhash64("_query", "_text"), F.lit(blocks)).alias("_block"), each(shards).alias("_shard"))
    held = index.where("_doc IS NOT NULL").select(
        "_doc", F.expr(f"25 + (75 * n * {n_docs}L) div {max(n_terms, 1)}L").alias("norm"), "terms", "counts",
        F.pmod(F.xxhash64("_doc"), F.lit(shards)).alias("_shard"), each(blocks).alias("_block"))

    def best(own: pa.Table, wanted: pa.Table) -> pa.Table:
        out = {"_key": [], "_query": [], "doc_id": [], "score": []}
        if own.num_rows and wanted.num_rows:
            sizes = pc.list_value_length(own["terms"]).to_numpy()
            shard = Shard(own["_doc"].to_numpy(), own["norm"].to_numpy(), sizes, pc.list_flatten(own["terms"]).to_numpy(),
                          pc.list_flatten(own["counts"]).to_numpy())
            for row in wanted.select(["_key", "_query", "terms", "weights"]).to_pylist():
                found, scores = shard.search(np.array(row["terms"], np.int64), np.array(row["weights"], np.int64), k)
                out["_key"] += [row["_key"]] * len(found)
                out["_query"] += [row["_query"]] * len(found)
                out["doc_id"] += found.tolist()
                out["score"] += scores.tolist()
        return pa.table({name: pa.array(values, wanted.schema.field("_query").type if name == "_query" else pa.int64())
                         for name, values in out.items()})

    id_type = weighted.schema["_query"].dataType.simpleString()
    found = (held.groupBy("_shard", "_block").cogroup(asking.groupBy("_shard", "_block"))
             .applyInArrow(best, f"_key bigint, _query {id_type}, doc_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("_key").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("_query").alias(query_id_col), "rank", "doc_id", "score"))
