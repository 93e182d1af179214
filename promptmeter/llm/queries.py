"""The corpus operators applied to whole tables: one ``(spark, folder)`` function each.

Every function reads ``documents``, ``pages``, ``benchmark`` or ``labels`` from
the source folder and returns a row for each of the table's rows, with digests
in place of long results.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from promptmeter.llm import bpe, decontaminate, fingerprints, lexical_search, line_dedup, near_dups, pii, quality, repeated_spans, token_counts, url_filter, warc
from promptmeter.llm.successors import slice_by_id
from promptmeter.session import work_dir


PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def use_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where the driver did."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    use_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact tokens of every document, and whether they exceed a context of 1,024."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items, and which items."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_test_items(docs, _read(spark, folder, "benchmark"), window=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by at least 85 %."""
    return near_dups.near_duplicates(_read(spark, folder, "documents"), width=3, percent=85)


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of 40 characters or more that five documents share, dropped from all but one of them."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, min_chars=40, min_docs=5).select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, _tokenizer("word_bpe_49k.json"), decoded_col="decoded")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          _sha256(F.col("decoded")).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned without the fifth of the labels that is held out."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    voters = quality.fit_voters(docs, _read(spark, folder, "labels").where(~held_out))
    scored = quality.score_quality(docs, voters)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and tell responses from revisits."""
    path = work_dir(spark, "archives")
    warc.write_archives(_read(spark, folder, "pages"), path)
    captures = warc.assemble(warc.read_archives(spark, path))

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^<urn:capture:(-?\d*):", 1).try_cast("long")

    return captures.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                           F.col("type").alias("record_type"), page("refers_to").alias("refers_to"),
                           F.col("request.uri").alias("requested"), F.size("metadata").alias("n_metadata"))


CRAWL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL, by the crawl rules or else the learned filter."""
    model = url_filter.fit_filter(url_filter.example_urls(spark))
    pages = _read(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, CRAWL_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-rewritten copy, with their likeness.

    The copy ends in the beginning of the next document by descending id. How
    alike fingerprints find a document, its copy and the next document shows
    how far they can be trusted on the corpus.
    """
    docs = _read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sliced, following = slice_by_id(docs)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("_next", F.lit(1), half))
    texts = (sliced.withColumns({"_next": F.lead("text").over(following), "n_chars": F.length("text").cast("long")})
             .withColumn("edited", F.when(F.col("_border"), "").otherwise(edited)))
    printed = fingerprints.add_fingerprint(fingerprints.add_fingerprint(texts, "text"), "edited", "edited_fingerprint")
    return (printed.withColumn("edited_sha256", _sha256(F.col("edited")))
            .select("_slice", "_border", "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint")
            .withColumn("_next", F.lead("fingerprint").over(following)).where(~F.col("_border"))
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    fingerprints.likeness(F.col("fingerprint"), F.col("_next")).alias("near_next")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and the places of all spans."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    judged = pii.personal_candidates(docs).drop("text").checkpoint()
    found = pii.accept(judged, pii.fit_labelers(judged))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, pii.PATTERNS), _sha256(listed("base_spans")).alias("base_sha256"), listed("spans").alias("spans"),
                        *map(number, pii.KINDS), (F.size("spans") > 0).alias("has_personal_data"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical_search.search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=10)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document in strings of 50 bytes that an earlier document has, and a digest of the rest."""
    cut = repeated_spans.cut_repeats(_read(spark, folder, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
