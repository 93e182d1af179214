"""Lexical search, spelling variants and repeated strings against brute force.

All texts are made up for these tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from promptmeter.llm import lexical_search, repeated_spans, spelling
from promptmeter.llm.queries import use_package

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    use_package(spark)


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(docs, query, k):
    held = [(doc, terms(text)) for doc, text in docs]
    sizes = [sum(own.values()) for _, own in held]
    n, total, df = sum(size > 0 for size in sizes), sum(sizes), Counter(t for _, own in held for t in own)
    scores = []
    for (doc, own), size in zip(held, sizes):
        score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) *
                    (10**9 * own[t] // (1000 * own[t] + 8 * (25 + 75 * size * n // total)))
                    for t, times in terms(query).items() if t in own)
        if score > 0 and doc is not None:
            scores.append((-score, doc))
    return [(rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(1)
    words = ["Alpha", "beta", "beta", "the", "the", "the", "É", "x-1", "ça", "7", "omega."]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "beta " * 5000), (203, "the omega"), (203, "the omega"), (None, "omega omega")]
    queries = [("a", "Beta omega omega 7"), ("a", "Beta omega omega 7"), ("b", "É ça nothing"), ("c", None), ("d", "absent"), (None, "alpha")]
    table = spark.createDataFrame([(*row, 0) for row in docs], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*row, 0) for row in queries], "item_id string, text string, rank int")
    got = lexical_search.search(table, asked, k=7).collect()
    expected = [(item, *row) for item, text in dict.fromkeys(queries) for row in ranked(docs, text, 7)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert lexical_search.search(table.limit(0), asked).count() == 0
    assert lexical_search.search(table, asked.limit(0)).count() == 0


def test_interval_search_finds_the_best_of_long_lists(monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_POSTINGS", 3)
    monkeypatch.setattr(lexical_search, "AT_ONCE", 2)
    rng = np.random.default_rng(2)
    for _ in range(30):
        n, held = 60, rng.random((60, 6)) < rng.random(6)
        counts = rng.integers(1, 4, (n, 6)) * held
        doc, term = np.nonzero(held)
        ids, norms = rng.permutation(n) - 20, rng.integers(25, 40, n)
        shard = lexical_search.Shard(ids, norms, held.sum(axis=1), term, counts[doc, term])
        weights = rng.integers(0, 4, 7)
        impact = np.where(held, 10**9 * counts // np.maximum(1000 * counts + 8 * norms[:, None], 1), 0)
        total = (impact * weights[:6]).sum(axis=1)
        expected = sorted((-score, i) for score, i in zip(total.tolist(), ids.tolist()) if score > 0)[:5]
        found, scores = shard.search(np.arange(7), weights, 5)
        assert list(zip((-scores).tolist(), found.tolist())) == expected


@pytest.mark.parametrize("node_words", [20_000, 5])
def test_variants_equal_all_pairs(spark, monkeypatch, node_words):
    monkeypatch.setattr(spelling, "NODE_WORDS", node_words)
    rng = random.Random(3)
    base = ["colour", "honour", "théâtre", "letter", "lettre", "aaaaaa"]
    words = base * 30
    for _ in range(400):
        word = rng.choice(base)
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", "a", "é", word[at] + "t"]) + word[at + 1:])
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 2}

    def near(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    expected = {}
    for word, n in counts.items():
        others = [w for w in counts if w != word and near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 3 * n else None
        expected[word] = [form, n, len(others), counts.get(form)]
    rows = [(w, 1) for w in [*words, None, ""]]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n int"), min_chars=5, min_count=2, ratio=3).collect()
    assert {r["word"]: [r["form"], r["n"], r["n_near"], r["form_n"]] for r in got} == expected
    for r in got:
        root = r["word"]
        while expected[root][0]:
            root = expected[root][0]
        assert r["root"] == root
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0


def without_repeats(docs, length):
    """Kept bytes and the number of removed stretches, by looking every string up."""
    first = {}
    for doc, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1 if doc is not None else 0):
            first[data[i:i + length]] = min(doc, first.get(data[i:i + length], doc))
    out = []
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1 if doc is not None else 0):
            if first[data[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        out.append((doc, len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(map(repr, out))


@pytest.mark.parametrize("length, hot", [(16, 2_000), (20, 2_000), (50, 2_000), (20, 0)])
def test_repeated_strings_equal_looking_each_up(spark, monkeypatch, length, hot):
    monkeypatch.setattr(repeated_spans, "HOT_GRAM", hot)
    rng = random.Random(length)
    parts = ["a passage that many of the texts repeat. ", "été 😀 ñandú ", "x", "yz ", "0123456789" * 6, "\n", "another, longer passage which also comes back now and then. "]
    docs = [(i - 5, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "a" * 3000), (103, "a" * 500 + "b"), (104, docs[3][1]), (104, docs[3][1]), (None, parts[0])]
    table = spark.createDataFrame([(*row, 0) for row in docs], "doc_id bigint, text string, kept int").repartition(4)
    got = repeated_spans.cut_repeats(table, length).collect()
    assert sorted(repr((*r[:4], bytes(r["kept"]))) for r in got) == without_repeats(docs, length)
    assert repeated_spans.cut_repeats(table.limit(0), length).count() == 0
