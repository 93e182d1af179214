"""Write and read web archives, and put the records of each capture together.

An archive holds, for every capture, a request, a response (or a revisit, when
an earlier response had the same payload) and a metadata record. Requests and
metadata name the record they belong to in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

CRLF = "\r\n"
RECORD_END = CRLF + CRLF
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_TYPES = ("response", "revisit", "resource")

RECORD = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("uri", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("concurrent_to", T.ArrayType(T.StringType())), T.StructField("refers_to", T.StringType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("truncated", T.BooleanType()), T.StructField("payload", T.BinaryType())])


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32, 40 bits at a time."""
    digits = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, content_type: str, block: Column, *headers: Column) -> Column:
    """One record without its end; null headers are left out."""
    head = F.concat_ws(CRLF, F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
                       *headers, F.lit(f"Content-Type: {content_type}"),
                       F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(head, F.lit(RECORD_END), block)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write each page as a capture of three records to gzipped archives under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is the response, the others revisit it without
    storing the payload again. A null payload is empty; white space and
    control characters in a URL are written as ``%20``, and a page without a
    URL gets no target. Ids name the records. If any is null or repeated, the
    names also get a number of each row, so that every row is a capture of its
    own; the pages are then written to the checkpoint folder, which fixes the numbers.
    """
    unclear = pages.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("rows")).where("id IS NULL OR rows > 1")
    if unclear.isEmpty():
        pages = pages.select(id_col, url_col, html_col, F.lit(None).cast("bigint").alias("_row"))
    else:
        pages = pages.select(id_col, url_col, html_col, F.monotonically_increasing_id().alias("_row")).checkpoint()
    page = pages.select(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("_row").alias("row")).alias("key"),
                        F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\x00-\x20\x7F]", "%20").alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    page = page.withColumns({"digest": base32_sha1(F.col("html")), "bytes": F.octet_length("html")})
    first = (page.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.min("key").alias("original"))
             .withColumnRenamed("digest", "_digest"))
    page = page.join(first, (F.col("digest") == F.col("_digest")) & ~F.col("key").eqNullSafe(F.col("original")), "left")

    def name(part: str, key: str = "key") -> Column:
        own = F.coalesce(F.col(key)["id"].cast("string"), F.lit(""))
        number = F.coalesce(F.concat(F.lit(":"), F.col(key)["row"].cast("string")), F.lit(""))
        return F.when(F.col(key).isNotNull(), F.concat(F.lit("<urn:capture:"), own, F.lit(f":{part}"), number, F.lit(">")))

    http = F.concat(F.lit("HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF + "Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(RECORD_END))
    common = [F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), F.col("url"))]
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), name("response"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    host = F.concat_ws("", F.lit("GET "), "url", F.lit(" HTTP/1.1" + RECORD_END))
    response = F.when(F.col("original").isNull(), _record(
        "response", name("response"), "application/http;msgtype=response", F.concat(http, F.col("html")), *common, digest,
    )).otherwise(_record(
        "revisit", name("response"), "application/http;msgtype=response", http, *common, digest,
        F.concat(F.lit("WARC-Refers-To: "), name("response", "original")), F.lit(f"WARC-Profile: {REVISIT_PROFILE}")))
    request = _record("request", name("request"), "application/http;msgtype=request", host, *common, concurrent)
    metadata = _record("metadata", name("metadata"), "application/warc-fields",
                       F.concat(F.lit("capture: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(CRLF)), *common, concurrent)
    # The text writer ends each row with the separator, which is what ends a record.
    (page.select(F.concat_ws(RECORD_END, request, response, metadata))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def _headers(head: bytes) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split(CRLF)[1:]:
        key, _, value = line.partition(":")
        out.setdefault(key.strip().lower(), []).append(value.strip())
    return out


def _parse(head: bytes, block: bytes, length: int) -> dict:
    """A record's fields. An HTTP message's payload is its body; a revisit's is described by its headers."""
    warc = _headers(head)
    first = {key: values[0] for key, values in warc.items()}
    payload, size, digest = block, None, None
    if first.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(RECORD_END.encode())
        if first.get("warc-type") == "revisit":
            declared = _headers(http).get("content-length", [""])[0]
            size = int(declared) if declared.isdigit() else None
            digest = first.get("warc-payload-digest", "").rpartition(":")[2] or None
    if first.get("warc-type") != "revisit":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"record_id": first.get("warc-record-id"), "type": first.get("warc-type"), "uri": first.get("warc-target-uri"),
            "date": first.get("warc-date"), "concurrent_to": warc.get("warc-concurrent-to", []),
            "refers_to": first.get("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
            "truncated": len(block) < length, "payload": payload}


class RecordStream:
    """Cuts one archive's bytes into records by their declared lengths, holding one record at a time."""

    def __init__(self):
        self.parts: list[bytes] = []
        self.size = self.needed = 0

    def feed(self, data: bytes) -> Iterator[dict]:
        self.parts.append(data)
        self.size += len(data)
        if self.size >= self.needed:
            yield from self._cut(False)

    def _cut(self, ended: bool) -> Iterator[dict]:
        data, at = b"".join(self.parts), 0
        end = RECORD_END.encode()
        self.needed = 0
        while True:
            while data[at:at + 1] in (b"\r", b"\n"):
                at += 1
            split = data.find(end, at)
            if split < 0:
                break
            declared = _headers(data[at:split]).get("content-length", ["0"])[0]
            length, start = int(declared) if declared.isdigit() else 0, split + len(end)
            if start + length > len(data) and not ended:
                self.needed = start + length - at
                break
            yield _parse(data[at:split], data[start:start + length], length)
            at = start + length
        self.parts = [data[at:]]
        self.size = len(data) - at

    def finish(self) -> Iterator[dict]:
        yield from self._cut(True)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_schema

    schema, stream, file, out, size = to_arrow_schema(RECORD), RecordStream(), None, [], 0
    for batch in batches:
        for own, piece in zip(batch["file"].to_pylist(), batch["piece"]):
            found = []
            if own != file:
                found += stream.finish()
                stream, file = RecordStream(), own
            found += stream.feed(piece.as_py() + RECORD_END.encode())
            out += found
            size += sum(len(record["payload"]) for record in found)
            if size > 1 << 24 or len(out) > 5_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
    yield pa.RecordBatch.from_pylist([*out, *stream.finish()], schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the gzipped archives under ``path``.

    A gzipped file is read in order by one task, so it is streamed: Spark
    hands over the text between blank lines, and the declared lengths say
    which pieces make up a record, whatever its payload holds. A record that
    the file breaks off is returned as ``truncated``.
    """
    lines = spark.read.option("lineSep", RECORD_END).option("pathGlobFilter", "*.gz").text(path)
    pieces = lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    return pieces.mapInArrow(_records, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """Join the records of each capture and return one nested row for it.

    A capture is a response, revisit or resource record. Requests and metadata
    belong to it if either names the other in ``concurrent_to``, or through
    one further record, such as metadata of the request. Returns the capture's
    own columns, its ``request`` (that with the smallest record id, or null)
    and its ``metadata`` (an array by record id, maybe empty). Records without an id
    are passed over, as are those that belong to no capture; repeated records
    count once.
    """
    records = records.where("record_id IS NOT NULL")
    is_capture = F.col("type").isin(*CAPTURE_TYPES)
    # Captured pages stay out of what settles where records belong, so that they are moved at most once.
    fields = ["record_id", "type", "uri", "date", "concurrent_to", "payload_bytes", "payload_digest"]
    known = records.select(*fields, F.when(~is_capture, F.col("payload")).alias("payload")).checkpoint()
    ids = known.select("record_id", is_capture.alias("capture")).distinct()
    named = known.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b"))
    links = named.union(named.select("b", "a")).distinct()
    captures = ids.where("capture").select(F.col("record_id").alias("b"))
    others = ids.where("NOT capture").select(F.col("record_id").alias("a"))
    direct = links.join(captures, "b").join(others, "a").select("a", F.col("b").alias("capture"))
    through = (links.join(direct.withColumnRenamed("a", "b"), "b").join(others, "a").select("a", "capture")
               .join(direct.select("a"), "a", "left_anti"))
    owner = direct.union(through).groupBy("a").agg(F.min("capture").alias("capture"))

    part = F.struct("record_id", "uri", "date", "payload_bytes", "payload_digest", "payload")
    parts = (known.where(~is_capture).join(owner, F.col("record_id") == F.col("a")).groupBy("capture").agg(
        F.min(F.when(F.col("type") == "request", part)).alias("request"),
        F.sort_array(F.collect_set(F.when(F.col("type") == "metadata", part))).alias("parts")))

    # Of records with the same id one is taken, column by column, so that a payload nobody reads isn't carried.
    order = F.struct("type", "uri", "date", "refers_to", "payload_bytes", "payload_digest", "truncated")
    own = ["type", "uri", "date", "refers_to", "payload_bytes", "payload_digest", "truncated", "payload"]
    pages = records.where(is_capture).groupBy("record_id").agg(*[F.min_by(c, order).alias(c) for c in own])
    repeated = F.coalesce("parts", F.array().cast(parts.schema["parts"].dataType))
    metadata = F.filter(repeated, lambda x, i: (i == 0) | (x["record_id"] != F.get(repeated, i - 1)["record_id"]))
    return (pages.join(parts, F.col("record_id") == F.col("capture"), "left")
            .select("record_id", *own, "request", metadata.alias("metadata")))
