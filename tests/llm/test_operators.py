"""The corpus operators against plain Python on small rows, odd ones included.

Texts, addresses and numbers are made up for these tests.
"""

import base64
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from promptmeter.llm import (bpe, decontaminate, fingerprints, line_dedup, near_dups, pii, quality, token_counts,
                             url_filter, warc)
from promptmeter.llm.queries import archived_captures, use_package
from promptmeter.session import work_dir

ODD = [None, "", " ", "\n\n", "a", "A b", "é 😀 ñ", "word " * 3000, "x" * 40_000, "<|endoftext|> in a text", "tab\tand\r\nbreak  "]


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    use_package(spark)


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def texts(seed, n, parts, most=60):
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, most))) for _ in range(n)]


def table(spark, rows, extra="_"):
    """Documents with a column that bears the name of one an operator adds, and two equal rows."""
    rows = [(i, text, -1) for i, text in enumerate(rows)]
    return spark.createDataFrame([*rows, *rows[-1:]], f"doc_id bigint, text string, {extra} int").repartition(3)


def test_token_counts_equal_the_tokenizers(spark):
    path = tokenizer("byte_bpe_50k.json")
    rows = ODD + texts(1, 150, ["a", "the ", " ", "  ", "\n", "'re", "'", "r", "<|endoftext|>", "<|end", "12", "é", "\xa0", ".", "\x1d"], 200)
    for chunk, overlap in ((32_768, 256), (50, 4)):
        got = token_counts.count_tokens(table(spark, rows, "n_tokens"), path, chunk=chunk, overlap=overlap).collect()
        assert len(got) == len(rows) + 1
        for row in got:
            assert row["n_tokens"] == len(token_counts.load(path).encode(row["text"] or "", add_special_tokens=False).ids)


def test_encoding_and_decoding_equal_the_tokenizers(spark):
    path = tokenizer("word_bpe_49k.json")
    rows = ODD + texts(2, 150, ["ab", "ing", "tion", " ", "\t", "'s", "é", "é", "Σ", "İ", "7", "!?", "<|endoftext|>", "가", "\x1f"])
    got = bpe.encode(table(spark, rows, "ids"), path, decoded_col="decoded").collect()
    library = token_counts.load(path)
    for row in got:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))
    again = bpe.decode(spark.createDataFrame([([1, 2],), (None,)], "ids array<int>"), path).collect()
    assert [r["text"] for r in again] == [library.decode([1, 2]), None]


def test_benchmark_passages_equal_a_search_of_all_windows(spark):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda text: word.findall((text or "").encode().lower().decode())
    parts = ["a ", "b ", "C-", "é ", "7\n"]
    items = [*enumerate(texts(3, 12, parts, 9)), (12, None), (13, "")]
    docs = table(spark, ODD + texts(4, 80, parts), "spans")
    bench = spark.createDataFrame(items, "item_id int, text string")
    for block in (100_000, 10):  # one automaton, several in turn
        for row in decontaminate.find_test_items(docs, bench, window=4, block_words=block).collect():
            words, hit, found = lower(row["text"]), set(), set()
            for item, text in items:
                own = lower(text)
                size = min(4, len(own))
                windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
                for i in range(len(words) - size + 1):
                    if tuple(words[i:i + size]) in windows:
                        hit |= set(range(i, i + size))
                        found.add(str(item))
            assert row["n_words"] == len(words) and row["items"] == sorted(found)
            assert {i for span in row["spans"] for i in range(span["start"], span["end"])} == hit


def test_benchmark_passages_are_cut(spark):
    passage = " ".join(f"item{i}" for i in range(12))
    rest = " ".join(f"own{i}" for i in range(30))
    rows = [f"{rest}. {passage}! {rest}", passage, rest, None]
    items = spark.createDataFrame([(1, passage)], "item_id int, text string")
    got = {r["doc_id"]: r["text"] for r in decontaminate.remove_test_items(table(spark, rows), items).collect()}
    assert got == {0: f"{rest}. {rest}", 2: rest, 3: None}


def test_short_benchmark_items_are_cut(spark):
    rest = " ".join(f"own{i}" for i in range(30))
    long = " ".join(f"item{i}" for i in range(14))
    part = " ".join(f"item{i}" for i in range(11))
    rows = [f"{rest}. What is two plus two? {rest}", f"{rest} two plus {rest}", f"{rest} {part} {rest}"]
    items = spark.createDataFrame([(1, "what is two plus two"), (2, long)], "item_id int, text string")
    for block in (100_000, 5):  # one automaton, several in turn
        cut = decontaminate.remove_test_items(table(spark, rows), items, min_span=12, block_words=block).collect()
        assert {r["doc_id"]: r["text"] for r in cut} == {0: f"{rest}. {rest}", 1: rows[1], 2: rows[2]}


def test_shared_lines_stay_in_one_document(spark):
    line = "This line is long enough to be compared with others."
    rows = [f"start {i}\n  {line.upper() if i % 2 else line}\t\nend\n{line}" for i in range(6)] + ["short\nshort", None, ""]
    got = {r["doc_id"]: r for r in line_dedup.dedup_lines(table(spark, rows, "n_lines")).collect()}
    assert got[0]["text"] == "start 0\nend" and got[0]["n_dropped"] == 2 and got[0]["n_lines"] == 4
    assert got[5]["text"] == rows[5] and got[6]["text"] == rows[6] and (got[7]["text"], got[7]["n_lines"]) == ("", 1)
    assert line_dedup.dedup_lines(table(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("common", [line_dedup.COMMON_LINES, 1, 8])
def test_shared_lines_equal_a_plain_count(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON_LINES", common)
    rng = random.Random(6)
    lines = [f"{'A line' if n % 2 else 'ein Satz'} {n} that is shared by some of the pages" for n in range(30)] + ["short", "", "é" * 40]
    rows = ["\n".join(rng.choice([" ", "", "\t"]) + (lines[0] if rng.random() < 0.3 else rng.choice(lines)) for _ in range(rng.randint(0, 6)))
            for _ in range(80)]
    holders = {}
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    for n, text in enumerate(rows):
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(n)
    stays = lambda n, line: len(key(line)) < 40 or len(holders[key(line)]) < 5 or n == max(holders[key(line)])
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(table(spark, rows)).collect()}
    assert got == {n: "\n".join(line for line in text.split("\n") if stays(n, line)) for n, text in enumerate(rows)}



@pytest.mark.parametrize("group_docs, hubs", [(512, 16), (5, 1)])  # families in one group, and dealt to several
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, group_docs, hubs):
    monkeypatch.setattr(near_dups, "GROUP_DOCS", group_docs)
    monkeypatch.setattr(near_dups, "HUBS", hubs)
    rng = random.Random(6)
    rows = []
    for family in range(12):
        base = [f"w{rng.randint(0, 5000)}" for _ in range(rng.choice([3, 40, 150]))]
        for _ in range(rng.choice([1, 2, 25])):
            own = list(base)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = f"w{rng.randint(0, 5000)}"
            rows.append(" ".join(own))
    rows += [rows[0].upper(), None, "", "one", "one", "two words"]
    sets = []
    for text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and component[i] != component[j] and 100 * len(a & b) >= 80 * len(a | b):
                    component = [min(component[i], component[j]) if c in (component[i], component[j]) else c for c in component]
    found = near_dups.near_duplicates(table(spark, rows, "component_id")).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {
        (i, len(s), component[i]) for i, s in enumerate(sets)}
    kept = near_dups.drop_near_duplicates(table(spark, rows)).select("doc_id").collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(component))


@pytest.fixture
def uncoalesced(spark):
    """Small inputs are spread over all shuffle partitions, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def template_pages(spark, n):
    """Pages of one template that differ by a serial number."""
    page = " ".join(f"w{i}" for i in range(100))
    return spark.range(n).select(F.col("id").alias("doc_id"), F.concat(F.lit(page + " "), F.col("id").cast("string")).alias("text"))


def test_a_large_family_of_near_duplicates_is_one_group(spark, uncoalesced):
    found = near_dups.near_duplicates(template_pages(spark, 5_000), width=3, percent=85)
    assert [tuple(r) for r in found.groupBy("component_id").count().collect()] == [(0, 5_000)]


def test_neighbours_are_linked_across_tasks(spark, uncoalesced, monkeypatch):
    monkeypatch.setattr(near_dups, "ORDERS", 1)
    for n in (12, 400):
        sets = near_dups._profiles(template_pages(spark, n).withColumnRenamed("doc_id", "id"), 3).checkpoint()
        regions = sets.groupBy(F.substring("keys", 1, 4 * near_dups.REGION_DEPTH)).count().where("count > 1").count()
        groups = near_dups.components(near_dups._loose_links(sets, 0.85)).select("component").distinct().count()
        assert groups == regions


def test_fingerprints_estimate_the_common_shingles(spark):
    rng = random.Random(7)
    pairs = []
    for n in (1, 4, 12, 100, 700) * 8:
        one = [str(rng.random()) for _ in range(n)]
        cut = rng.randint(0, n)
        other = one[:cut] + [str(rng.random()) for _ in range(n - cut)]
        a, b = ({tuple(w[i:i + 5]) for i in range(max(1, n - 4))} for w in (one, other))
        pairs.append((" ".join(one), " ".join(other), len(a & b) / len(a | b)))
    pairs += [(None, "", 1.0), ("", "a", 0.0), ("a b", " a  b\n", 1.0)]
    both = fingerprints.add_fingerprint(fingerprints.add_fingerprint(
        spark.createDataFrame(pairs, "text string, other string, truth double"), "text", "one"), "other", "two")
    rows = both.select("truth", fingerprints.likeness(F.col("one"), F.col("two")).alias("guess")).collect()
    assert max(abs(r["truth"] - r["guess"]) for r in rows) < 0.2
    assert sum((r["truth"] - r["guess"]) ** 2 for r in rows) / len(rows) < 0.05 ** 2


def test_pattern_spans_equal_a_plain_search(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, value):
        digits = re.sub("[^0-9]", "", value)
        double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
                "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0,
                "phone": 9 <= len(digits) <= 15}[kind]

    rows = ODD + texts(8, 300, ["a", "b.c", "@", "@x.y", ".", "_", "+1", "22", "256", "4111 1111 1111 1111", " ", "-", "(", "é", "😀", "10.0.0.1"])
    docs = table(spark, rows, "spans")
    for row in pii.find_personal_data(docs, pii.fit_labelers(pii.personal_candidates(docs))).collect():
        expected = sorted((m.start(), n, m.end(), kind) for n, (kind, pattern) in enumerate(patterns.items())
                          for m in re.finditer(pattern, row["text"] or "") if holds(kind, m[0]))
        assert [(s["start"], s["end"], s["kind"]) for s in row["base_spans"]] == [(a, b, k) for a, _, b, k in expected]
        assert set(row["base_spans"]) <= set(row["spans"])


def test_numbers_side_by_side_are_judged_one_by_one(spark):
    # Made-up numbers.
    cases = {"212-555-0143 192.168.0.1": ["212-555-0143"], "é 😀 192.168.0.1 212-555-0143": ["212-555-0143"],
             "212-555-0143 212-555-0144": ["212-555-0143", "212-555-0144"], "2024-01-15 212 555 0143": ["2024-01-15", "212 555 0143"],
             "5550143 212-555-0144": ["5550143", "212-555-0144"], "a@b.example +1 212 555 0143, 12345678": ["12345678"],
             "1-800-555-0143-22": ["1-800-555-0143-22"], "123456": [], "ab12345678 12345678cd x-12345678": []}
    docs = spark.createDataFrame([(text,) for text in cases], "_text string")
    for row in pii._candidates(docs, "_text").collect():
        assert [n["value"] for n in row["_number"]] == cases[row["_text"]]
        assert all(row["_text"][n["start"]:n["end"]] == n["value"] for n in row["_number"])


def test_labelers_are_weighed_by_agreement():
    share, right, chances = pii.estimate([((1, 1, -1), 80), ((-1, -1, 1), 20), ((1, 1, 1), 40), ((-1, -1, -1), 40)])
    assert right[0] > right[2] and chances[0] > 0.5 > chances[1] and 0.5 < share < 0.9
    assert pii.estimate([])[2] == []


def test_quality_on_held_out_documents(spark, sf0001):
    docs, labels = (spark.read.parquet(f"{sf0001.replace('sf0.001', 'sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    voters = quality.fit_voters(docs, labels.where(~held_out), limit=2_000)
    rows = quality.score_quality(docs.join(labels.where(held_out), "doc_id"), voters).select("score", "quality").collect()
    assert sum((r["score"] >= 0.3) == (r["quality"] == 1) for r in rows) / len(rows) > 0.95
    odd = quality.score_quality(table(spark, ODD, "score"), voters).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)
    nothing = quality.fit_voters(docs, labels.limit(0))
    assert {r["score"] for r in quality.score_quality(table(spark, ODD), nothing).collect()} == {0.5}


def test_archives_round_trip(spark):
    pages = [(0, "http://a.example/x y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b.example/", None), (3, "", ""),
             (4, "http://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n\r\n"), (5, "http://d.example/", "x" * 200_000)]
    path = work_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    got = {r["record_id"]: r for r in warc.assemble(warc.read_archives(spark, path)).collect()}
    assert len(got) == len(pages)
    originals = {}
    for page, _, html in pages:
        data = (html or "").encode()
        first, row = originals.setdefault(data, page), got[f"<urn:capture:{page}:response>"]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert row["type"] == ("response" if first == page else "revisit") and not row["truncated"]
        assert row["refers_to"] == (None if first == page else f"<urn:capture:{first}:response>")
        assert bytes(row["payload"]) == (data if first == page else b"")
        assert row["request"] is not None and len(row["metadata"]) == 1


def test_pages_with_null_or_repeated_ids_are_captures_too(spark):
    pages = [(1, "http://a.example/", "one"), (1, "http://a.example/", "two"), (1, "http://a.example/", "two"),
             (None, "http://b.example/", "one"), (None, None, None), (2, "http://c.example/", "two")]
    folder = work_dir(spark, "archive-ids")
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    got = archived_captures(spark, folder).collect()
    assert sorted((str(r["page_id"]), r["payload_bytes"], r["record_type"], r["refers_to"], r["n_metadata"]) for r in got) == [
        ("1", 3, "response", None, 1), ("1", 3, "response", None, 1), ("1", 3, "revisit", 1, 1),
        ("2", 3, "revisit", 1, 1), ("None", 0, "response", None, 1), ("None", 3, "revisit", 1, 1)]


def test_broken_archives_give_what_they_hold():
    stream = warc.RecordStream()
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 10\r\n\r\n"
    assert list(stream.feed(record + b"0123")) == []
    (cut,) = stream.finish()
    assert cut["truncated"] and cut["payload"] == b"0123"


def test_url_rules_come_before_the_learned_filter(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/")]
    urls = {"http://WWW.Example.NET/en/1?q#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
            "https://example.net": ("example.net", "", None, "allow"), "https://planet/": ("planet", "/", None, "allow"),
            "http://a.net/x": ("a.net", "/x", "net/", "block"), "http://www.casino-bonus.example/en/12": ("www.casino-bonus.example", "/en/12", None, "block"),
            None: ("", "", None, None), "no scheme": ("", "", None, None)}
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, rule int")
    for row in url_filter.judge_urls(pages, rules, url_filter.fit_filter(url_filter.example_urls(spark))).collect():
        host, path, rule, verdict = urls[row["url"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule) and row["verdict"] == (verdict or row["verdict"])
