"""From raw documents to token ids: one job that cleans a training corpus.

The stages run in the order of ``STAGES``. Each takes what the one before kept
and returns the columns of ``documents``; the last returns token ids. Between
stages the documents are written to the shared checkpoint folder, so that a
lost executor costs part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from promptmeter.llm import bpe, decontaminate, line_dedup, near_dups, quality
from promptmeter.llm.queries import use_package
from promptmeter.session import work_dir

ACCEPTED_QUALITY = 0.3


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the number of characters brought up to date."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that resemble those labelled as low quality."""
    voters = quality.fit_voters(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, voters).where(F.col("score") >= ACCEPTED_QUALITY).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines of 40 characters or more that five documents share from all but one of them."""
    return _like(docs, line_dedup.dedup_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 %."""
    return near_dups.drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out, and leave out documents that are mostly such."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _like(docs, decontaminate.remove_test_items(docs, items))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Workers also hold what earlier stages left, so little is encoded and kept at once.
    encoded = bpe.encode(docs, path, decoded_col="decoded", cached=20_000, chars_at_once=100_000)
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("shared_lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", remove_benchmarks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    use_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus_pipeline")
    for n, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{n}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
