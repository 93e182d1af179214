"""Byte-pair encoding and decoding that encodes each shared word prefix once.

The encoding of a word is fixed by the last token of each of its prefixes:
the tokens before it encode what is left of the word in turn. So the words are
visited in sorted order, which is a depth-first walk of the trie of all
distinct words, and a word starts from the states of the prefix it shares with
the word before it.
"""

from __future__ import annotations

import gc
import json
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from promptmeter.llm.token_counts import SEPARATORS, load

CACHED = 400_000  # runs and words whose ids a worker keeps, about 100 MB
CHARS_AT_ONCE = 5_000_000  # of texts whose new words are encoded together


class TrieEncoder:
    """Token ids of words under the merges of a BPE model whose words end in a suffix symbol."""

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        for n, merge in enumerate(model["merges"]):
            pair = tuple(merge.split(" ") if isinstance(merge, str) else merge)
            self.rank[pair] = n
            self.parts[pair[0] + pair[1]] = pair
        self.longest = max(map(len, self.vocabulary))
        self._fits: dict[tuple[str, str], bool] = {}
        self._stable: dict[str, bool] = {"": True}

    def _symbols(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end):
            body = token[:-len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def _is_stable(self, token: str) -> bool:
        """Whether the token's own symbols merge to it: the lowest rank first, the leftmost of equal ones."""
        if token not in self._stable:
            symbols, last = self._symbols(token), len(self.rank)
            while len(symbols) > 1:
                rank, at = min((self.rank.get(pair, last), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
                if rank == last:
                    break
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            self._stable[token] = symbols == [token]
        return self._stable[token]

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at one edge of the token as it is merged, each with the rank of the merge that ends it."""
        out = [(token, math.inf)]
        while token in self.parts:
            pair = self.parts[token]
            token = pair[side]
            out.append((token, self.rank[pair]))
        return out

    def _check(self, before: str, token: str) -> bool:
        """Whether both tokens stay as they are when their symbols stand side by side.

        They don't if at some time the parts that meet between them have a
        merge that comes before the next one on either side.
        """
        fits = self._is_stable(before) and self._is_stable(token)
        if fits and before:
            left, right = self._edge(before, 1), self._edge(token, 0)
            while left and right:
                (one, one_ends), (other, other_ends) = left[-1], right[-1]
                across = self.rank.get((one, other), math.inf)
                if across < one_ends and across <= other_ends and across < math.inf:
                    fits = False
                    break
                (left if one_ends <= other_ends else right).pop()
        self._fits[before, token] = fits
        return fits

    def _last(self, word: str, end: int, tokens: list[tuple[str, int]], suffix: str) -> tuple[str, int]:
        """The last token of ``word[:end]`` (with the word's suffix, if given) and where it starts."""
        vocabulary, fits = self.vocabulary, self._fits
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + suffix
            if token in vocabulary:
                before = tokens[start][0]
                known = fits.get((before, token))
                if known or known is None and self._check(before, token):
                    return token, start
        raise ValueError(f"the vocabulary lacks symbols of {word!r}")

    def forget(self, most: int) -> None:
        """Drop what is known of tokens and their neighbours once it exceeds ``most`` entries."""
        if len(self._fits) > most:
            self._fits.clear()
        if len(self._stable) > most:
            self._stable = {"": True}

    def encode(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Ids of each distinct non-empty word, given in the tokenizer's byte alphabet."""
        out, previous, tokens = {}, "", [("", 0)]  # tokens[i]: the last one of the first i symbols
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                shared += 1
            del tokens[min(shared, len(word) - 1) + 1:]
            for end in range(len(tokens), len(word)):
                tokens.append(self._last(word, end, tokens, ""))
            token, at = self._last(word, len(word), tokens, self.end)
            ids = [self.vocabulary[token]]
            while at:
                token, at = tokens[at]
                ids.append(self.vocabulary[token])
            out[word] = tuple(reversed(ids))
            previous = word
        return out


def _runs(text: str) -> list[str]:
    return [text] if SEPARATORS.search(text) else text.split()


@contextmanager
def _no_collection() -> Iterator[None]:
    """Pause the search for reference cycles: what is learned has none, and each search would visit all that is kept."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


class TextEncoder:
    """Encodes texts as the tokenizer does without added begin or end tokens, and decodes ids."""

    def __init__(self, tokenizer: Tokenizer, cached: int = CACHED):
        self.tokenizer, self.words, self.cached = tokenizer, TrieEncoder(tokenizer), cached
        added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.added = added
        self.split_added = re.compile("(" + "|".join(map(re.escape, added)) + ")" if added else "(?!)")
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [tokenizer.id_to_token(i) for i in range(size)]
        self.ids: dict[str, tuple[int, ...]] = {}  # by word
        self.known: dict[str, tuple[int, ...]] = {}  # by run

    def _words(self, runs: list[str]) -> list[list[str]]:
        """The words of each run, as the tokenizer normalises and cuts it."""
        normalise = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        together = normalise(" ".join(runs))
        ends = [m.start() for m in re.finditer(" |$(?!\\n)", together)]
        if len(ends) != len(runs) or SEPARATORS.search(together):
            return [[word for word, _ in cut(normalise(run))] for run in runs]
        out, n = [[] for _ in runs], 0
        for word, (start, _) in cut(together):
            while start >= ends[n]:
                n += 1
            out[n].append(word)
        return out

    def _learn(self, runs: list[str]) -> None:
        """Encode runs of characters without white space that were not seen before."""
        plain = [run for run in runs if not self.split_added.search(run)]
        words = dict(zip(plain, self._words(plain)))
        self.ids |= self.words.encode(w for own in words.values() for w in own if w not in self.ids)
        for run, own in words.items():
            ids = [self.ids[word] for word in own]
            self.known[run] = ids[0] if len(ids) == 1 else tuple(chain.from_iterable(ids))
        for run in set(runs) - words.keys():
            parts = [part for part in self.split_added.split(run) if part]
            self._learn([part for part in parts if part not in self.added and part not in self.known])
            self.known[run] = tuple(i for part in parts for i in
                                    ((self.added[part],) if part in self.added else self.known[part]))

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        split = [_runs(text) for text in texts]
        runs = set(chain.from_iterable(split))
        if len(self.known) > self.cached:  # what these texts use again is worth keeping
            self.known = {run: self.known[run] for run in runs & self.known.keys()}
        if len(self.ids) > self.cached:
            self.ids.clear()
        self.words.forget(self.cached)
        with _no_collection():
            self._learn([run for run in runs if run not in self.known])
        for own in split:
            yield list(chain.from_iterable(map(self.known.__getitem__, own)))

    def decode(self, ids: list[int]) -> str:
        if self.tokenizer.decoder is None:  # the library then puts a space between tokens
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def _encoder(path: str, cached: int = CACHED) -> TextEncoder:
    return TextEncoder(load(path), cached)


def _portions(texts: pa.Array, most: int) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``most`` characters; a longer text stands alone."""
    portion, size = [], 0
    for text in texts:
        own = text.as_py() or ""
        if portion and size + len(own) > most:
            yield portion
            portion, size = [], 0
        portion.append(own)
        size += len(own)
    if portion:
        yield portion


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "ids",
           decoded_col: str | None = None, cached: int = CACHED, chars_at_once: int = CHARS_AT_ONCE) -> DataFrame:
    """Add the token ids of each whole text, and with ``decoded_col`` the text they decode to.

    ``tokenizer_path`` names a word-level BPE file of the ``tokenizers``
    library, one that drops white space, present on every machine. Null and
    empty texts have no ids and decode to an empty text. Input columns with
    the names of the new ones are replaced. ``cached`` and ``chars_at_once``
    trade a worker's memory for speed; results don't depend on them.
    """
    wanted = "struct<ids:array<int>,decoded:string>" if decoded_col else "struct<ids:array<int>>"

    @F.arrow_udf(wanted)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer_path, cached)
        for texts in (portion for batch in batches for portion in _portions(batch, chars_at_once)):
            ids, decoded = [], []
            for own in encoder.encode(texts):
                ids.append(pa.array(own, pa.int32()))
                if decoded_col:
                    decoded.append(encoder.decode(own))
            offsets = pc.cumulative_sum(pa.array([0, *map(len, ids)], pa.int32()))
            columns = {"ids": pa.ListArray.from_arrays(offsets, pa.concat_arrays(ids))}
            if decoded_col:
                columns["decoded"] = pa.array(decoded, pa.string())
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    out = docs.withColumn("_encoded", run(F.col(text_col))).withColumn(ids_col, F.col("_encoded.ids"))
    return (out.withColumn(decoded_col, F.col("_encoded.decoded")) if decoded_col else out).drop("_encoded")


def decode(rows: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that the ids decode to, special tokens included; null ids give a null text."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            yield pa.array([None if ids.as_py() is None else encoder.decode(ids.as_py()) for ids in batch], pa.string())

    return rows.withColumn(text_col, run(F.col(ids_col)))
