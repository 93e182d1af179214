"""Fixed-size fingerprints of texts that show how alike two texts are.

One-permutation MinHash: the hashes of a text's word shingles fall into bins,
each bin keeps its smallest one, and four low-order bits of it are stored. Two
texts with the likeness J (shared shingles over all) agree in a bin with the
probability J, and by chance in one of sixteen others.

Everything is built from column functions, so fingerprints are computed where
the text is, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from promptmeter.llm.text import ASCII_SPACE

BINS = 128
BITS = 4                       # stored of each bin: one hexadecimal digit
VALUE_BITS = 56                # of a hash below its bin number
EMPTY = (1 << VALUE_BITS) - 1
PROBES = [(37, 11), (101, 64), (53, 29), (77, 90), (29, 5), (115, 47), (61, 122), (93, 71), (45, 18), (21, 103)]


def _bin_minima(words: str, width: int) -> Column:
    """For each bin the smallest shingle hash in it, or ``EMPTY``.

    A hash is the bin number above the value. With one empty entry put in for
    each bin, the sorted hashes show every bin, its minimum first.
    """
    def following(i: Column) -> list[Column]:
        return [F.get(words, i + step) for step in range(1, width)]

    hashes = F.transform(words, lambda word, i: F.xxhash64(word, *following(i)).bitwiseAND((BINS << VALUE_BITS) - 1))
    complete = F.slice(hashes, 1, F.greatest(F.size(words) - width + 1, F.lit(1)))
    marks = F.array(*(F.lit((n << VALUE_BITS) | EMPTY) for n in range(BINS)))
    return F.sort_array(F.concat(complete, marks))


def _densify(minima: Column) -> Column:
    """Fill each empty bin from another one, chosen without regard to the text.

    In every round an empty bin looks at one other bin, a different one each
    time. As that bin may have been filled in an earlier round, the number of
    bins looked at doubles, always in the same order, so two texts fill a bin
    alike as often as they share what it would hold.
    """
    rounds = F.array(*(F.struct(F.lit(times).alias("times"), F.lit(plus).alias("plus")) for times, plus in PROBES))

    def fill(values: Column, probe: Column) -> Column:
        other = lambda i: F.get(values, (i * probe["times"] + probe["plus"]).bitwiseAND(BINS - 1))
        filled = F.transform(values, lambda value, i: F.when(value == EMPTY, other(i)).otherwise(value))
        return F.when(F.array_contains(values, F.lit(EMPTY)), filled).otherwise(values)

    return F.aggregate(rounds, minima, fill)


def add_fingerprint(docs: DataFrame, text_col: str = "text", to: str = "fingerprint", width: int = 5) -> DataFrame:
    """Add the fingerprint of each whole text: ``BINS`` hexadecimal digits.

    Words are what stands between white space. A text of fewer than ``width``
    words is one shingle; null, empty and blank texts have none and get an
    empty fingerprint. An input column named as ``to`` is replaced; names
    starting with ``_`` are reserved.
    """
    words = F.split(F.btrim(F.coalesce(text_col, F.lit("")), F.lit(ASCII_SPACE)), r"[ \t\n\x0B\f\r]+")
    step = docs.withColumn("_words", words).withColumn("_sorted", _bin_minima("_words", width))
    first = F.filter("_sorted", lambda x, i: (i == 0) | (F.shiftright(x, VALUE_BITS) != F.shiftright(F.get("_sorted", i - 1), VALUE_BITS)))
    step = step.withColumn("_minima", F.transform(first, lambda x: x.bitwiseAND(EMPTY))).withColumn("_full", _densify(F.col("_minima")))
    # Hashed with its bin, a value that fills several bins doesn't agree by chance in all of them at once.
    stored = F.transform("_full", lambda x, i: F.xxhash64(x, i).bitwiseAND(15).cast("int"))
    digits = F.transform(stored, lambda x: F.substring(F.lit("0123456789abcdef"), x + 1, F.lit(1)))
    return (step.withColumn(to, F.when(F.get("_words", F.lit(0)) == "", "").otherwise(F.array_join(digits, "")))
            .drop("_words", "_sorted", "_minima", "_full"))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles, from 0 to 1, of two fingerprints; two empty ones are alike, an empty and another not.

    Unequal bins store equal bits once in ``2 ** BITS``, which is taken off.
    """
    same = F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), F.lit(0), lambda n, i: n + F.when(
        F.substring(one, i, F.lit(1)) == F.substring(other, i, F.lit(1)), 1).otherwise(0))
    chance = 1 / (1 << BITS)
    return (F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))))
