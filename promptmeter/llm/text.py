"""Helpers on text shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; text without other letters takes the fast built-in path."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that their order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of the words of a UTF-8 text, with A-Z lower-cased.

    A word is a maximal run of bytes outside ``separators`` (ASCII only, so
    characters are never cut). Texts are hashed in pieces of about a megabyte
    cut between words, which bounds the memory a very long text takes.
    """

    def __init__(self, separators: bytes):
        self.in_word = np.ones(256, bool)
        self.in_word[list(separators)] = False
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
        self._codes = codes
        self._gap = re.compile(b"[" + re.escape(separators) + b"]")
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            size = max(n, 1 << 16)
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def _pieces(self, data: bytes) -> Iterator[np.ndarray]:
        start = 0
        while start < len(data):
            end = min(start + PIECE_BYTES, len(data))
            gap = self._gap.search(data, end) if end < len(data) else None
            end = gap.start() if gap else len(data)
            yield np.frombuffer(data, np.uint8, end - start, start)
            start = end

    def words(self, data: bytes) -> np.ndarray:
        """One hash for each word, in order."""
        out = [np.empty(0, np.uint64)]
        for piece in self._pieces(data):
            self._grow(len(piece) + 1)
            starts, ends = runs(self.in_word[piece])
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(self._codes[piece] * self._powers[:len(piece)], out=sums[1:])
            out.append(mix((sums[ends] - sums[starts]) * self._inverses[starts]))
        return np.concatenate(out)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    runs = np.full(n, width, np.uint64)
    for i in range(width):
        runs = mix(runs + words[i:i + n])
    return np.unique(runs)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
