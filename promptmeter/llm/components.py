"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the link set that doesn't depend on row order."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Label every linked vertex with the smallest vertex it can reach.

    ``links`` has the columns ``a`` and ``b``, in either direction; repeated
    links, links of a vertex to itself and links with a null are ignored. Returns ``id`` and
    ``component`` for each vertex that a link names, the smallest included.

    Each round hooks the larger neighbours of every vertex onto the smallest
    one around it, then does the same among the smaller ones, until nothing
    changes: a logarithmic number of rounds in practice. Minima are taken
    before the shuffle, so a vertex with very many links makes no large task.
    Rounds are written to the checkpoint folder, so a lost executor costs one.
    """
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(least).distinct().checkpoint()
        before, now = now, _state(links)
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
