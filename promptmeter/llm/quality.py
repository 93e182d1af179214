"""Quality scores by nearest-neighbour voting among labelled documents.

Texts are compared in a latent-semantic space: counts of character pairs and
the share of words repeated at once, weighted by rarity and projected on the
directions in which labelled texts vary most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from promptmeter.llm.text import ASCII_SPACE, PIECE_BYTES, WordHasher

PAIRS = 2048          # buckets for pairs of neighbouring bytes
DIRECTIONS = 48
NEIGHBOURS = 15
SHARPNESS = 4         # power of the similarity in a vote
BLOCK = 512           # documents that are compared with all labelled ones at once


def describe(texts: list[str]) -> np.ndarray:
    """A row for each whole text: the logarithm of each pair's count, then the share of repeated words."""
    hasher, out = WordHasher(ASCII_SPACE.encode()), np.zeros((len(texts), PAIRS + 1), np.float32)
    for row, text in zip(out, texts):
        data = text.encode()
        for start in range(0, len(data), PIECE_BYTES):
            piece = np.frombuffer(data, np.uint8, min(PIECE_BYTES + 1, len(data) - start), start).astype(np.uint32)
            row[:PAIRS] += np.bincount((piece[:-1] * 256 + piece[1:]) * 40503 % (1 << 16) % PAIRS, minlength=PAIRS)
        words = hasher.words(data)
        row[PAIRS] = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0
    np.log1p(out[:, :PAIRS], out=out[:, :PAIRS])
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Voters:
    """Labelled documents as unit vectors, and what takes other texts to the same space."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Voters:
        if not len(labels):
            return cls(np.ones(PAIRS), np.zeros((PAIRS + 1, 1)), np.zeros((0, 1)), labels)
        seen = (features[:, :PAIRS] > 0).mean(axis=0)
        model = cls((np.log(2 / (seen + 1e-3)) + 0.1).astype(np.float32), np.eye(PAIRS + 1, dtype=np.float32), features, labels)
        rows = model.place(features)
        _, vectors = np.linalg.eigh(rows.T @ rows)
        model.directions = vectors[:, -DIRECTIONS:]
        model.vectors = model.place(features)
        return model

    def place(self, features: np.ndarray) -> np.ndarray:
        pairs = _unit(features[:, :PAIRS] * self.weights)
        return _unit(np.hstack([pairs, features[:, PAIRS:]]) @ self.directions)

    def score(self, texts: list[str]) -> np.ndarray:
        """The share of label 1 among the nearest labelled texts, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        likeness = self.place(describe(texts)) @ self.vectors.T
        near = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
        votes = np.maximum(np.take_along_axis(likeness, nearest, 1), 0).astype(float) ** SHARPNESS
        prior = self.labels.mean()
        return ((votes * self.labels[nearest]).sum(axis=1) + 1e-6 * prior) / (votes.sum(axis=1) + 1e-6)


def fit_voters(docs: DataFrame, labels: DataFrame, limit: int = 4_096, label_col: str = "quality",
               id_col: str = "doc_id", text_col: str = "text") -> Voters:
    """Learn from at most ``limit`` labelled documents, chosen by a hash of their ids.

    Labels other than 0 and 1 and documents without a text are passed over.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(limit))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float16).tobytes() for i in range(0, len(texts), BLOCK)
                         for row in describe(texts[i:i + BLOCK].to_pylist())], pa.binary())

    rows = (docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .join(F.broadcast(chosen), "_id").select("_id", "_label", features("_text").alias("_features")).collect())
    rows.sort(key=lambda row: (row["_id"], row["_features"]))
    described = np.frombuffer(b"".join(row["_features"] for row in rows), np.float16).reshape(-1, PAIRS + 1)
    return Voters.fit(described.astype(np.float32), np.array([row["_label"] for row in rows], float))


def score_quality(docs: DataFrame, voters: Voters, text_col: str = "text", to: str = "score") -> DataFrame:
    """Add a score from 0 to 1, higher where label 1 is likelier.

    Only the text counts. A null or empty text resembles nothing and gets the
    share of label 1 among all labelled documents; without any, all scores are
    0.5. An input column named as ``to`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        blocks = [shared.value.score([t or "" for t in texts[i:i + BLOCK].to_pylist()]) for i in range(0, len(texts), BLOCK)]
        return pa.array(np.concatenate([*blocks, np.empty(0)]), pa.float64())

    return docs.withColumn(to, score(F.col(text_col)))
