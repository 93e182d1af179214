"""Drop lines that many documents share, such as licence texts and page furniture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from promptmeter.llm.text import ASCII_SPACE, ascii_lower


COMMON_LINES = 1000  # most lines that are sent to every task


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same: white space at the ends and ASCII case don't matter."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def _hashes(key: Column) -> list[Column]:
    # Two 64-bit hashes: one alone would meet by chance among the lines of a very large corpus.
    return [F.xxhash64(key).alias("_h1"), F.xxhash64(F.lit(7), key).alias("_h2")]


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines whose key has ``min_chars`` characters and occurs in ``min_docs`` documents.

    The document with the largest id among those holding a key keeps its
    lines; all others lose theirs. Returns every input row and column, with
    the text rebuilt from the remaining lines in their order and
    ``n_lines`` (before dropping) and ``n_dropped`` added; input columns of
    these names are replaced, and names starting with ``_`` are reserved.

    A null text counts as empty, which is one empty line. Each row counts as
    one document, so a repeated row counts again; rows that share the largest
    id all keep their lines. A null id is below every other.

    The text crosses the network once at most. What is grouped per line is two
    hashes and an id, counted before it is shuffled. Lines with a thousandth of
    all places or more, of which there are a thousand at most, go to every task,
    so a line that a large part of all documents share makes no large task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n", -1)
    row = [F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text")]

    keys = F.array_distinct(F.transform(F.filter(lines, lambda x: F.length(x) >= min_chars), line_key))
    frequent = (docs.select(row[0], F.explode(keys).alias("_key"))
                .where(F.length("_key") >= min_chars)
                .select("_id", *_hashes(F.col("_key")))
                .groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_docs"), F.max("_id").alias("_keeper"))
                .where(F.col("_docs") >= min_docs).checkpoint())
    total = frequent.agg(F.sum("_docs")).first()[0] or 0
    common = F.col("_docs") * COMMON_LINES >= total
    everywhere = F.broadcast(frequent.where(common).select("_h1", "_h2", F.struct("_keeper").alias("_common")))
    others = frequent.where(~common).select("_h1", "_h2", F.struct("_keeper").alias("_other"))

    places = (docs.select(*row, F.posexplode(lines).alias("_at", "_line"))
              .withColumn("_key", line_key(F.col("_line")))
              .where(F.length("_key") >= min_chars)
              .select("_id", "_text", "_at", *_hashes(F.col("_key"))))
    # A place that has found its line goes on under a hash of its own, which spreads such places over all tasks.
    own = F.xxhash64("_id", "_text", "_at")
    found = (places.join(everywhere, ["_h1", "_h2"], "left")
             .withColumn("_h1", F.when(F.col("_common").isNull(), F.col("_h1")).otherwise(own))
             .join(others, ["_h1", "_h2"], "left")
             .withColumn("_line", F.coalesce("_common", "_other")).where(F.col("_line").isNotNull()))
    dropped = (found.where(~F.col("_id").eqNullSafe(F.col("_line._keeper")))
               .groupBy("_id", "_text").agg(F.collect_set("_at").alias("_gone")))

    joined = docs.withColumns({"_own_id": F.col(id_col), "_own_text": F.xxhash64(text)}).join(
        dropped, F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_text") == F.col("_text")), "left")
    # The split text is a column of its own, so that it isn't split again for each line put back.
    joined = joined.withColumn("_lines", lines)
    places_left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    rebuilt = F.array_join(F.transform(places_left, lambda i: F.get("_lines", i)), "\n")
    whole = F.col("_gone").isNull()
    return (joined.withColumns({"n_lines": F.size("_lines").cast("long"),
                                "n_dropped": F.when(whole, 0).otherwise(F.size("_gone")).cast("long"),
                                text_col: F.when(whole, text).otherwise(rebuilt)})
            .drop("_own_id", "_own_text", "_id", "_text", "_gone", "_lines"))
