"""Exact token counts of whole texts, huge ones included.

Byte-pair encoders first split a text into pretokens (words with their leading
space, numbers, punctuation) and encode each alone, so a text may be encoded in
parts wherever the parts meet between pretokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
CACHE_PIECES = 1_000_000

# White space with what follows it. The encoder cuts a text before each such piece.
PIECE = re.compile(r"\s*\S+|\s+")
# Python takes these for white space, the encoder doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")


@lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TokenCounter:
    """Counts tokens as the tokenizer would for the whole text, without added begin or end tokens."""

    def __init__(self, tokenizer: Tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        special = [len(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        # Near its right end a chunk may show half a special token or contraction.
        self.margin = max([8, *special]) + 1
        self.known: dict[str, int] = {}

    def _boundaries(self, start: int, end: int, text: str) -> tuple[dict[int, int], int]:
        """Where pretokens start in ``text[start:end]``, each with the tokens before it; the number of all tokens."""
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        words, offsets = encoding.word_ids, encoding.offsets
        at = {start + offsets[i][0]: i for i in range(len(words)) if i == 0 or words[i] != words[i - 1]}
        return at, len(words)

    def count_huge(self, text: str) -> int:
        """Encode overlapping chunks and splice them where both see a pretoken start.

        How pretokens are found depends only on what follows, so from a start
        common to two chunks on, the later chunk splits the text as the whole
        would. Without a common start the overlap is widened, up to the whole
        text if it is a single word.
        """
        total, start, end = 0, 0, min(len(text), self.chunk)
        at, count = self._boundaries(start, end, text)
        first = 0  # tokens of this chunk that the ones before have counted
        while end < len(text):
            overlap = self.overlap
            while True:
                begin, stop = max(start, end - overlap), min(len(text), end + max(self.chunk, overlap))
                following, following_count = self._boundaries(begin, stop, text)
                common = [p for p in following if begin < p < end - self.margin and at.get(p, -1) >= first]
                if common or begin == start:
                    break
                overlap *= 4
            if common:
                splice = max(common)
                total += at[splice] - first
                first = following[splice]
            # else the new chunk starts where this one did and takes its place
            start, end, at, count = begin, stop, following, following_count
        return total + count - first

    def count(self, texts: list[str]) -> Iterator[int]:
        """Counts of the texts. Pieces seen before are looked up, new ones are encoded together."""
        if len(self.known) > CACHE_PIECES:
            self.known.clear()
        pieces = [None if len(t) > self.chunk or SEPARATORS.search(t) else PIECE.findall(t) for t in texts]
        new = list({p for own in pieces if own for p in own if p not in self.known})
        for piece, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = len(encoding)
        for text, own in zip(texts, pieces):
            yield self.count_huge(text) if own is None else sum(map(self.known.__getitem__, own))


@lru_cache(maxsize=2)
def _counter(path: str, chunk: int, overlap: int) -> TokenCounter:
    return TokenCounter(load(path), chunk, overlap)


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", to: str = "n_tokens",
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Add the number of tokens that the tokenizer gives for the whole text.

    ``tokenizer_path`` names a byte-level BPE file of the ``tokenizers``
    library, present on every machine. Strings of special tokens inside a text
    count as that token; none is added. Null and empty texts have 0 tokens. An
    input column named as ``to`` is replaced.

    Texts over ``chunk`` characters are encoded in overlapping chunks, so a
    task holds the encoding of one chunk, however long the text is.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer_path, chunk, overlap)
        for batch in batches:
            counts: list[int] = []
            for i in range(0, len(batch), 500):
                counts += counter.count([t or "" for t in batch[i:i + 500].to_pylist()])
            yield pa.array(counts, pa.int64())

    return docs.withColumn(to, count(F.col(text_col)))
