"""Find and remove passages of benchmark items in training documents.

The items' words form one generalised suffix automaton: each state stands for
a set of word sequences that end at the same places of the items. Streaming a
document through it gives, at every word, the longest sequence ending there
that some item contains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from promptmeter.llm.text import WordHasher, runs

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
BLOCK_WORDS = 100_000


class ItemAutomaton:
    """Suffix automaton of all items, with the items that hold each window.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. Words are known by their 64-bit hashes.
    """

    def __init__(self, items: list[tuple[object, str]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, set] = {}
        self.short: dict[int, set] = {}
        hasher = WordHasher(SEPARATORS)
        texts = [(item, hasher.words((text or "").encode())) for item, text in items]
        self.vocabulary = np.unique(np.concatenate([w for _, w in texts] + [np.empty(0, np.uint64)]))
        coded = [(item, np.searchsorted(self.vocabulary, w).tolist()) for item, w in texts if len(w)]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in coded:
            self._mark(item, words)
        self.shortest = min([window] + [len(w) for _, w in coded])
        self.short_above = self._outputs()

    def _new(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(moves)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the sequences of ``target`` that are reached from ``state`` a state of their own."""
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:  # an earlier item holds this sequence
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._new(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.next[state][word]
            self.link[new] = known if self.length[known] == self.length[state] + 1 else self._split(state, word, known)
        return new

    def _mark(self, item: object, words: list[int]) -> None:
        """Note the item at the states that its windows lead to."""
        if len(words) < self.window:
            state = 0
            for word in words:
                state = self.next[state][word]
            self.short.setdefault(state, set()).add((len(words), item))
            return
        for _, state, matched in self.matches(words):
            if matched >= self.window:
                self.items.setdefault(self._window_state(state), set()).add(item)

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _outputs(self) -> list[int]:
        """For each state, the nearest one on its chain of suffixes at which a short item ends, or -1."""
        found = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            found[state] = state if state in self.short else found[self.link[state]]
        return found

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For every word: its place, the state and the length of the longest sequence ending there."""
        state = matched = 0
        for at, word in enumerate(words):
            while word not in self.next[state] and state:
                state = self.link[state]
                matched = self.length[state]
            following = self.next[state].get(word)
            if following is not None:
                state, matched = following, matched + 1
            yield at, state, matched

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, set]:
        """Which words lie in a window of some item, at which an item shorter than a window starts, and the items found."""
        hit, short, found = np.zeros(len(words), bool), np.zeros(len(words), bool), set()
        if not len(self.vocabulary):
            return hit, short, found
        codes = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[codes] == words
        # Only a run of words that items use, long enough for a window, can match.
        for start, end in zip(*(x.tolist() for x in runs(known))):
            if end - start < self.shortest:
                continue
            for at, state, matched in self.matches(codes[start:end].tolist()):
                if matched >= self.window:
                    hit[start + at + 1 - self.window:start + at + 1] = True
                    found |= self.items[self._window_state(state)]
                above = self.short_above[state]
                while above >= 0:
                    for length, item in self.short[above]:
                        if length <= matched:
                            hit[start + at + 1 - length:start + at + 1] = True
                            short[start + at + 1 - length] = True
                            found.add(item)
                    above = self.short_above[self.link[above]]
        return hit, short, found


def _blocks(items: Iterable[tuple[object, str]], most: int) -> Iterator[list[tuple[object, str]]]:
    """Items in groups of about ``most`` words, so that one automaton's size is bounded."""
    block, size = [], 0
    for item in items:
        words = len((item[1] or "").split())
        if block and size + words > most:
            yield block
            block, size = [], 0
        block.append(item)
        size += words
    yield block


FOUND = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,short:array<int>,items:array<string>,rest:string>"


def _cut(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text without the words from each start to each end. What follows a run goes with it, what stands before stays."""
    data = text.encode()
    firsts, lasts = runs(WordHasher(SEPARATORS).in_word[np.frombuffer(data, np.uint8)])
    keep, at = [], 0
    for start, end in zip(starts, ends):
        keep.append(data[at:firsts[start]])
        at = firsts[end] if end < len(firsts) else lasts[-1]
    return b"".join([*keep, data[at:]]).decode()


def _finder(automaton, min_span: int | None):
    """A column function that adds one automaton's finds to those of earlier ones.

    With ``min_span`` it also returns the text without longer runs and those
    that hold a whole short item, which saves a second trip of all texts to Python.
    """

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        hasher, out = WordHasher(SEPARATORS), []
        for text, found in zip(texts, before):
            words = hasher.words((text.as_py() or "").encode())
            hit, short, items = automaton.value.find(words)
            found = found.as_py()
            for span in found["spans"] if found else ():
                hit[span["start"]:span["end"]] = True
            if found:
                short[np.array(found["short"], int)] = True
            items = items.union(found["items"] if found else ())
            starts, ends = runs(hit)
            spans = [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())]
            rest = None
            if min_span is not None:
                before_word = np.append(0, np.cumsum(short))
                cut = (ends - starts >= min_span) | (before_word[ends] > before_word[starts])
                rest = _cut(text.as_py(), starts[cut], ends[cut]) if cut.any() else text.as_py()
            out.append({"n_words": len(words), "spans": spans, "short": np.flatnonzero(short).tolist(), "items": sorted(items), "rest": rest})
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ("short", pa.list_(pa.int32())), ("items", pa.list_(pa.string())), ("rest", pa.string())]))

    return find


def find_test_items(docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS,
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Mark the document words that lie in a window of some benchmark item.

    Returns every input row and column plus ``n_words``, ``spans`` (runs of
    marked words, as word numbers, end exclusive) and ``items`` (ids, as
    text, of the items with a window in the document, sorted as text). Input
    columns of these names are replaced. A null or empty text has no words; an
    item without words matches nothing; repeated items and rows change nothing
    for others.

    Each automaton holds about ``block_words`` words, a few dozen megabytes.
    More items than that are taken in turn, each over what the one before
    found, written to the shared checkpoint folder in between.
    """
    found = _find(docs.drop("n_words", "spans", "items"), items, window, block_words, None, text_col, item_col, item_text_col)
    return found.select("*", "_found.n_words", "_found.spans", "_found.items").drop("_found")


def _find(docs: DataFrame, items: DataFrame, window: int, block_words: int, min_span: int | None,
          text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    spark = docs.sparkSession
    found = docs.withColumn("_found", F.lit(None).cast(FOUND))
    rows = items.select(F.col(item_col).cast("string"), item_text_col).toLocalIterator()
    for n, block in enumerate(_blocks(((i or "", text) for i, text in rows), block_words)):
        if n:
            found = found.checkpoint()
        automaton = spark.sparkContext.broadcast(ItemAutomaton(block, window))
        found = found.withColumn("_found", _finder(automaton, min_span)(F.col(text_col), F.col("_found")))
    return found


def remove_test_items(docs: DataFrame, items: DataFrame, window: int = 10, min_span: int = 10,
                      max_coverage: float = 0.5, block_words: int = BLOCK_WORDS, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Cut benchmark passages out of the documents.

    A run of marked words (see ``find_test_items``) is cut if it has at least
    ``min_span`` words or holds a whole item of fewer than ``window`` words.
    Shorter pieces of longer items stay, but count as covered. A document of which more than ``max_coverage`` is marked is left
    out. Returns the input's columns; texts without such passages stay as
    they are, null ones included.
    """
    found = _find(docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text")), items,
                  window, block_words, min_span, "_text", item_col, item_text_col)
    marked = F.aggregate("_found.spans", F.lit(0), lambda n, span: n + span["end"] - span["start"])
    return found.where(marked <= max_coverage * F.col("_found.n_words")).select(
        *(F.col("_found.rest").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns))
