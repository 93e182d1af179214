"""Group the spelling variants of a corpus: each word points to the frequent word one edit away.

Words are arranged in a trie by how often they hold each group of letters, one
group a level. A single inserted, deleted or replaced character changes those
counts by at most one surplus and one deficit, so a word finds its neighbours
on the few paths that such a budget allows. Spark deals the words to the subtrees
below one level of the trie, and each subtree is searched by one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from promptmeter.llm.text import ascii_lower

LEVELS = 12             # letter groups: characters whose code points are equal modulo this number
NODE_WORDS = 20_000     # most words and visitors that are searched as one subtree


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (``doc_id``, ``word``) for each run of Latin letters, with A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit("([a-zÀ-ÿ]+)"), F.lit(1))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns ``a`` into ``b``."""
    half = min(len(a), len(b)) // 2
    if a[:half] == b[:half]:        # one edit leaves the first or the last half as it is
        at = half
        while a[at:at + 1] == b[at:at + 1] != "":
            at += 1
    elif a[len(a) - half:] == b[len(b) - half:]:
        at = 0
        while a[at] == b[at]:
            at += 1
    else:
        return False
    return a != b and a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


class Leaf:
    """Words with equal letter counts, found by either half: one edit leaves one of a word's halves as it is."""

    def __init__(self):
        self.words: list[tuple[str, int]] = []
        self.halves: dict[int, tuple[dict, dict]] = {}

    def like(self, word: str) -> Iterator[tuple[str, int]]:
        """The words here that are one edit from ``word``, with their counts."""
        half = len(word) // 2
        if half not in self.halves:
            first, last = self.halves[half] = defaultdict(list), defaultdict(list)
            for entry in self.words:
                first[entry[0][:half]].append(entry)
                last[entry[0][len(entry[0]) - half:]].append(entry)
        first, last = self.halves[half]
        start = word[:half]
        for entry in first.get(start, ()):
            if one_edit_apart(word, entry[0]):
                yield entry
        for entry in last.get(word[len(word) - half:], ()):
            if entry[0][:half] != start and one_edit_apart(word, entry[0]):
                yield entry


def _trie(leaves: dict[tuple[int, ...], Leaf]) -> dict:
    """Nested by one letter count a level; the last level holds the leaves."""
    root: dict = {}
    for counts, words in leaves.items():
        node = root
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        node[counts[-1]] = words
    return root


def _leaves(node, counts: tuple[int, ...], level: int, surplus: bool, deficit: bool, found: list) -> None:
    """Depth-first: collect leaves with at most one count too many and then one too few.

    The first difference has to be a surplus, so of two words that a
    replacement parts only one finds the other.
    """
    if level == len(counts):
        found.append(node)
        return
    count = counts[level]
    if count in node:
        _leaves(node[count], counts, level + 1, surplus, deficit, found)
    if not surplus:
        if count + 1 in node:
            _leaves(node[count + 1], counts, level + 1, True, deficit, found)
    elif not deficit and count - 1 in node:
        _leaves(node[count - 1], counts, level + 1, True, True, found)


def letter_counts(word: str) -> tuple[int, ...]:
    counts = [0] * LEVELS
    for letter in word:
        counts[ord(letter) % LEVELS] += 1
    return tuple(counts)


NEAR = "word string, n_near bigint, form string, form_n bigint"


def _search(depth: int) -> Callable[[pa.Table], pa.Table]:
    """Compares the words of one subtree, which share the path down to ``depth``, with each other and with visitors.

    Returns for each word how many others are one edit away, and the most frequent of them.
    """

    def search(table: pa.Table) -> pa.Table:
        homes, visits = defaultdict(Leaf), defaultdict(list)
        for word, n, surplus, deficit in zip(*(table[c].to_pylist() for c in ("word", "n", "surplus", "deficit"))):
            counts = letter_counts(word)[depth:] or (0,)
            visits[counts, surplus, deficit].append((word, n))
            if not surplus:
                homes[counts].words.append((word, n))
        root, near = _trie(homes), {}
        for (counts, surplus, deficit), words in visits.items():
            found: list = []
            _leaves(root, counts, 0, surplus, deficit, found)
            own = None if surplus else homes[counts]
            for leaf in found:
                for word, n in words:
                    for other, other_n in leaf.like(word):
                        if leaf is own and other < word:
                            continue        # found from the other side
                        for one, best in ((word, (-other_n, other)), (other, (-n, word))):
                            known = near.get(one)
                            near[one] = (known[0] + 1, min(known[1], best)) if known else (1, best)
        rows = [(word, count, best[1], -best[0]) for word, (count, best) in near.items()]
        types = (pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 4, types)],
                        ["word", "n_near", "form", "form_n"])

    return search


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has others one edit away: their number ``n_near``, and the most frequent one with its count.

    ``words`` has a row for each distinct word, with its count ``n``. The trie is
    cut at the first level whose nodes hold ``NODE_WORDS`` words at most, and each word
    is sent to the nodes there that its budget reaches. If a node is larger even at
    the last level, its words are near-anagrams of each other, and one task takes them.
    """
    letters = F.transform(F.split("word", ""), lambda c: F.ascii(c) % LEVELS)
    counts = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda g: F.size(F.filter(letters, lambda c: (c == g) & (g >= 0))))
    placed = words.select("word", "n", counts.alias("counts"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    nodes = placed.select("counts", levels).groupBy("level", F.slice("counts", F.lit(1), F.col("level")).alias("node")).agg(F.count(F.lit(1)).alias("words"))
    crowded = nodes.where(F.col("words") > NODE_WORDS).agg(F.coalesce(F.max("level"), F.lit(-1))).first()[0]
    depth = min(crowded + 1, LEVELS)

    # Differences from the word's own path: none, one surplus, or a surplus and a later deficit.
    changes = [(None, None), *((up, None) for up in range(depth)), *((up, down) for up in range(depth) for down in range(up + 1, depth))]
    path = F.slice("counts", 1, depth)
    visit = F.explode(F.array(*[F.struct(
        F.concat_ws(",", F.transform(path, lambda c, i: c + (i == (-1 if up is None else up)).cast("int") - (i == (-1 if down is None else down)).cast("int"))).alias("node"),
        F.lit(up is not None).alias("surplus"), F.lit(down is not None).alias("deficit")) for up, down in changes]))
    visits = placed.select("word", "n", visit.alias("visit")).select("word", "n", "visit.*")
    homes = placed.select(F.concat_ws(",", path).alias("node")).distinct()
    found = visits.join(homes, "node", "left_semi").groupBy("node").applyInArrow(_search(depth), NEAR)
    best = F.struct((-F.col("form_n")).alias("n"), F.col("form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min_by("form", best).alias("form"), F.min_by("form_n", best).alias("form_n"))


def group_variants(words: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5, word_col: str = "word") -> DataFrame:
    """The distinct words of at least ``min_chars`` characters and ``min_count`` occurrences, with what they are variants of.

    ``words`` has a row for each occurrence; null words are passed over. Returns
    ``word``, its ``form`` (of the words one edit away the most frequent, the
    first in code-point order of equally frequent ones, if it is ``ratio`` times
    as frequent; else null), its ``root`` (the last word that forms lead to, or the
    word itself), its count ``n``, the number ``n_near`` of words one edit away
    and the form's count ``form_n``. Counts grow along forms, so they never lead back.
    """
    counted = (words.where(F.length(word_col) >= min_chars).groupBy(F.col(word_col).alias("word"))
               .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count).checkpoint())

    near = near_words(counted)
    much = F.col("form_n") >= ratio * F.col("n")
    formed = (counted.join(near, "word", "left")
              .select("word", F.when(much, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(much, F.col("form_n")).alias("form_n")).checkpoint())
    # Each round follows as many forms at once as all rounds before together.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
