"""Remove long strings that an earlier document already holds, by sorting suffixes in buckets.

Suffixes only have to be sorted as deep as the strings to be found are long,
and only where two documents can share such a string. So each string is first
named by the smallest 16-byte gram in it, which is the same wherever the string
occurs. Grams that one document alone holds end there. The texts around the
others meet by gram, and bucket-pointer refinement tells which strings are equal.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from promptmeter.llm.text import PIECE_BYTES, mix, runs

GRAM = 16
REFINED_BYTES = 1 << 20     # of text whose suffixes are sorted together, at least one gram's
GRAM_MARK = b"\xff"
HOT_GRAM = 2_000            # a gram found in more portions of the corpus has its strings spread one by one
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
_BASE = 0x9E3779B97F4A7C15


def gram_names(data: np.ndarray) -> np.ndarray:
    """A 48-bit name of the gram at each offset, each doubling made of the names before. Grams may share one by chance."""
    names, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        names = names[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + names[size:]
        size *= 2
    return mix(names) >> np.uint64(16)


def naming_grams(names: np.ndarray, grams: int) -> np.ndarray:
    """For every run of ``grams`` neighbouring grams, where its smallest stands, the leftmost of equal ones."""
    value, place, size = names, np.arange(len(names), dtype=np.int32), 1
    while size < grams:
        step = min(size, grams - size)
        place = np.where(value[step:] < value[:-step], place[step:], place[:-step])
        value = np.minimum(value[step:], value[:-step])
        size += step
    return place


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Offset, gram names and naming grams of each piece; every string of ``length`` bytes starts in one piece."""
    for start in range(0, len(text) - length + 1, PIECE_BYTES):
        data = np.frombuffer(text, np.uint8, min(PIECE_BYTES + length - 1, len(text) - start), start)
        names = gram_names(data).view(np.int64)
        yield start, names, naming_grams(names, length - GRAM + 1)


def _grams(length: int) -> BatchFunction:
    """Distinct naming grams of each document.

    Those that several documents of a portion hold are known to be shared: their
    rows are spread by document, and one row without a document speaks for them to all other portions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, grams = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                own = [] if doc is None else [np.unique(names[place]) for _, names, place in _pieces(text.as_py() or b"", length)]
                if own:
                    grams.append(np.unique(np.concatenate(own)))
                    docs.append(np.full(len(grams[-1]), doc))
            docs, grams = np.concatenate(docs), np.concatenate(grams)
            distinct, own, held = np.unique(grams, return_inverse=True, return_counts=True)
            known, markers = held[own] > 1, np.zeros(np.count_nonzero(held > 1), np.int64)
            ids = pa.array(np.concatenate([docs, markers]), mask=np.arange(len(docs) + len(markers)) >= len(docs))
            spread = pa.array(np.concatenate([docs, markers]), mask=~np.concatenate([known, markers > 0]))
            yield pa.record_batch([pa.array(np.concatenate([grams, distinct[held > 1]])), ids, spread], ["gram", "id", "spread"])

    return run


def _spread(hot: np.ndarray, starts: np.ndarray, ends: np.ndarray, places: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, ...]:
    """Take the strings of hot grams apart, one entry for each start; the last array says which entries those are."""
    alone = np.isin(grams, hot)
    size = np.where(alone, ends - starts, 1)
    nth, alone = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size), np.repeat(alone, size)
    starts = np.repeat(starts, size) + nth
    return starts, np.where(alone, starts + 1, np.repeat(ends, size)), np.repeat(places, size), np.repeat(grams, size), alone


def _strings(length: int) -> BatchFunction:
    """The text of all strings that a shared gram names, in one piece as far as they overlap.

    In a piece one byte stands for the gram, which the key tells. It is no part
    of UTF-8, so equal strings have it at the same place. If a smaller id of the
    same portion has the same piece, it is known to repeat and only its place is
    handed on, so that a passage found everywhere makes one row for each portion.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, least = [], {}
            for doc, text, shared in zip(batch["id"].to_pylist(), batch["text"], batch["grams"]):
                if not (shared.is_valid and text.is_valid):
                    continue
                text, wanted = text.as_py(), shared.values.field("gram").to_numpy()
                hot = wanted[shared.values.field("hot").to_numpy(zero_copy_only=False)]
                for offset, names, place in _pieces(text, length):
                    starts = np.flatnonzero(np.diff(place, prepend=-1))
                    ends, places = np.append(starts[1:], len(place)), place[starts]
                    kept = np.isin(names[places], wanted)
                    starts, ends, places, grams, alone = _spread(hot, starts[kept], ends[kept], places[kept], names[places[kept]])
                    for start, end, at, gram, own in zip((starts + offset).tolist(), (ends + offset + length - 1).tolist(),
                                                         (places + offset).tolist(), grams.tolist(), alone.tolist()):
                        piece = text[start:at] + GRAM_MARK + text[at + GRAM:end]
                        key = gram ^ zlib.crc32(piece) << 31 if own else gram
                        found.append((key, doc, start, end, piece))
                        if doc < least.get((key, piece), doc + 1):
                            least[key, piece] = doc
            rows = [(*row[:3], None, row[4]) if row[1] == least[row[0], row[4]] else (row[1], *row[1:4], None) for row in found]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 5, types)],
                                  ["key", "id", "start", "end", "piece"])

    return run


def equal_strings(data: bytes, length: int) -> np.ndarray:
    """Bucket-pointer refinement: equal numbers for the offsets where equal strings of ``length`` bytes start.

    A bucket's pointer is its place in the order of suffixes. Buckets of eight
    bytes are sorted by the pointers of the suffixes eight bytes on, which
    doubles the depth that all pointers stand for; buckets of one suffix are done.
    """
    head = np.frombuffer(data + bytes(length + 8), np.uint8).astype(np.uint64)
    for size in (1, 2, 4):
        head = (head[:-size] << np.uint64(8 * size)) | head[size:]
    head >>= np.uint64(8 * max(0, 8 - length))
    order = np.argsort(head)
    first = np.diff(head[order], prepend=~head[order[:1]]) != 0
    pointer = np.empty(len(head), np.int64)
    pointer[order] = np.maximum.accumulate(np.where(first, np.arange(len(head)), 0))
    depth, open_ = 8, np.arange(len(data))
    while depth < length:
        step = min(depth, length - depth)
        open_ = open_[np.bincount(pointer[open_], minlength=len(head))[pointer[open_]] > 1]
        if not len(open_):
            break
        key = (pointer[open_] << 32) | pointer[np.minimum(open_ + step, len(head) - 1)]
        order = np.argsort(key)
        key, at = key[order], np.arange(len(order))
        bucket = np.maximum.accumulate(np.where(np.diff(key >> 32, prepend=-1) != 0, at, 0))
        part = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, at, 0))
        pointer[open_[order]] = (key >> 32) + part - bucket
        depth += step
    return pointer[:len(data)]


def _repeats(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The stretches of each row's text that a smaller id among the rows of the same key has too."""
    ids, starts, keys = (rows[c].to_numpy() for c in ("id", "start", "key"))
    encoded = rows["piece"].combine_chunks().dictionary_encode()
    texts, code = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
    key = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
    distinct, own = np.unique(key * len(texts) + code, return_inverse=True)     # pieces that differ, key by key
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, own, ids)
    sizes = np.array([len(text) for text in texts])[code] + GRAM - 1
    later = ids > least[own]                                                     # all of the piece is found earlier
    out = [(ids[later], starts[later], starts[later] + sizes[later])]

    # Of the others, pieces partly agree only where a key has several.
    key_of, text_of = distinct // len(texts), distinct % len(texts)
    several = np.flatnonzero(np.bincount(key_of)[key_of] > 1)
    if len(several):
        pieces, short = [texts[i] for i in text_of[several]], length - GRAM + 1
        size = np.array([len(piece) for piece in pieces])
        begin, piece = np.cumsum(size) - size, np.repeat(np.arange(len(several)), size)
        whole = np.flatnonzero(np.arange(size.sum()) - begin[piece] <= size[piece] - short)
        same = equal_strings(b"".join(pieces), short)[whole]
        # Equal strings of different keys name different grams.
        same = np.unique(same * (int(key_of[-1]) + 1) + key_of[several[piece[whole]]], return_inverse=True)[1]
        first = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, same, least[several[piece[whole]]])
        repeated = np.zeros(size.sum(), bool)
        repeated[whole] = least[several[piece[whole]]] > first[same]
        begins, ends = runs(repeated)
        spanned = several[piece[begins]]
        begins, ends = begins - begin[piece[begins]], ends - begin[piece[ends - 1]] + length - 1
        # A document may hold the same piece more than once.
        holders = np.flatnonzero(~later)
        holders = holders[np.argsort(own[holders], kind="stable")]
        low, high = np.searchsorted(own[holders], spanned), np.searchsorted(own[holders], spanned, side="right")
        times = high - low
        row = holders[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
        out.append((ids[row], starts[row] + np.repeat(begins, times), starts[row] + np.repeat(ends, times)))
    return pa.record_batch([pa.array(np.concatenate(column)) for column in zip(*out)], ["id", "start", "end"])


def _refine(length: int) -> BatchFunction:
    """Compare the strings of each key; rows come sorted by key, and known repeats pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        size = 0
        for batch in batches:
            known = pc.is_null(batch["piece"])
            yield batch.filter(known).select(["id", "start", "end"])
            rows = pa.Table.from_batches([batch.filter(pc.invert(known))])
            if not rows.num_rows:
                continue
            waiting.append(rows)
            size += rows["piece"].nbytes
            if size > REFINED_BYTES:
                rows = pa.concat_tables(waiting)
                keys = rows["key"].to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))      # the last key may go on in the next batch
                if cut:
                    yield _repeats(rows.slice(0, cut), length)
                waiting = [rows.slice(cut)]
                size = sum(len(s.as_py()) for s in rows["piece"].slice(cut)) if cut else 0
        if waiting:
            yield _repeats(pa.concat_tables(waiting), length)

    return run


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the bytes of their spans, which may overlap."""
    out = []
    for text, own in zip(texts, spans):
        text, kept, end, count = text.as_py() or b"", [], 0, 0
        for span in sorted((s["start"], s["end"]) for s in own.as_py() or []):
            if span[0] > end or not count:
                kept.append(text[end:span[0]])
                count += 1
            end = max(end, span[1])
        kept = b"".join([*kept, text[end:]])
        out.append({"n_removed": len(text) - len(kept), "n_spans": count, "kept": kept})
    return pa.array(out, pa.struct({"n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}))


def cut_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts in a document with a smaller id.

    Texts are taken as UTF-8 bytes, and strings are judged on the texts as
    given. Returns the id, ``n_bytes``, ``n_removed``, the number ``n_spans`` of
    removed stretches and the bytes ``kept``, which may start or end inside a
    character. ``length`` is at least 16. Null texts are empty. Ids are whole
    numbers that name a text: rows with equal ids have equal texts. Documents
    without an id are returned whole and aren't compared.

    Nothing depends on a count of pairs: a passage that many documents hold
    makes one row for each portion of documents that a task reads at once.
    """
    if length < GRAM:
        raise ValueError(f"strings need at least {GRAM} bytes")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    # Of equal documents only the first is compared; the others are repeats from end to end.
    digests = texts.where(F.octet_length("text") >= length).select("id", F.sha2("text", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = digests.join(first, "digest").where("id > first").select("id", F.lit(True).alias("copy")).distinct().checkpoint()
    texts = texts.join(copies, "id", "left").select(
        "id", F.octet_length("text").cast("bigint").alias("n_bytes"), "copy", F.when(F.col("copy").isNull(), F.col("text")).alias("text"))

    grams = texts.select("id", "text").mapInArrow(_grams(length), "gram bigint NOT NULL, id bigint, spread bigint")
    portions = F.count(F.lit(1)).over(Window.partitionBy("gram", "spread"))
    counted = grams.withColumn("portions", portions)
    # Counting what the other branch reads lets both share one exchange.
    hot = counted.where(F.col("portions") > HOT_GRAM).groupBy("gram").agg(F.count("id").alias("lone"))
    shared = (counted.where("id IS NOT NULL AND (spread IS NOT NULL OR portions > 1)").join(hot, "gram", "left").groupBy("id")
              .agg(F.collect_list(F.struct("gram", F.col("lone").isNotNull().alias("hot"))).alias("grams")))
    # All columns go along, so that the texts are exchanged once for both joins.
    strings = texts.join(shared, "id", "left").mapInArrow(
        _strings(length), "key bigint, id bigint, start bigint, end bigint, piece binary")
    spans = (strings.repartition("key").sortWithinPartitions("key").mapInArrow(_refine(length), "id bigint, start bigint, end bigint")
             .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    cut = F.arrow_udf(_cut, "struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    whole = F.struct(F.col("n_bytes").alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"), F.lit(b"").alias("kept"))
    return (texts.join(spans, "id", "left").withColumn("cut", cut("text", "spans")).withColumn("cut", F.when(F.col("copy"), whole).otherwise(F.col("cut")))
            .select(F.col("id").alias(id_col), "n_bytes", "cut.*"))
