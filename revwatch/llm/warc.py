"""Crawled pages as WARC archives, and archives as one row per capture.

``write_archives`` stores a response, a request and a metadata record for every
page. Payloads that occur again are stored once: later pages are revisits that
refer to the first page's response. ``read_records`` reads any such archive, and
``assemble`` brings the records of one capture together through the ids in
their ``WARC-Concurrent-To`` headers.

Archives are gzipped, so Spark reads each file from its start in one task. It
arrives in pieces between blank lines, and a task holds one batch of pieces and
one record, never a whole file.

Cases: a null page has an empty payload; a null or odd URL is written on one
line; payloads may hold blank lines or text that looks like a record; equal rows
have a capture each; records that repeat an id are one capture; long pages are
kept whole; other columns do not matter; an empty table
gives archives without records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.session import work_dir

BLANK = "\r\n\r\n"
RECORDS_PER_FILE = 200_000
#: The 32 digits that ``conv`` writes, and those of base32.
_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
    ("concurrent_to", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
])
RECORD_SQL = ("record_id string, record_type string, uri string, date string, concurrent_to string, refers_to string,"
              " payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def base32_sha1(text: Column) -> Column:
    """SHA-1 of a text in base32, as payload digests are written."""
    hexed = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(hexed, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]], content: Column) -> Column:
    """A record up to the blank line behind it; a header with a null value is left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [("WARC-Type", kind), ("WARC-Record-ID", record_id),
             ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), *headers,
             ("Content-Length", F.octet_length(content).cast("string"))]
    written = [F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")) for name, value in lines]
    return F.concat(F.lit("WARC/1.1"), *written, F.lit(BLANK), content)


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Archive ``page_id``, ``url`` and ``html`` under a new folder.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the smallest id is the response and the others revisit it.

    Rows are numbered, so that equal ones have records of their own. They are
    written with their numbers first, as a second reading of ``pages`` could
    number them otherwise.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    content = F.lower(F.hex(F.xxhash64("page_id", "url", "digest")))
    numbered = work_dir(pages.sparkSession, "numbered-pages")
    pages.select(
        "page_id", F.regexp_replace("url", r"\s", "%20").alias("url"), html.alias("html"), F.octet_length(html).alias("size"),
        base32_sha1(html).alias("digest"), F.monotonically_increasing_id().alias("number"),
    ).withColumn("mark", F.concat_ws("-", content, F.col("number").cast("string"))).drop("number").write.option(
        "compression", "zstd").parquet(numbered)
    rows = pages.sparkSession.read.parquet(numbered)
    # Ids compare with nulls last, and the mark tells apart rows that share one.
    order = F.struct(F.col("page_id").isNull().alias("missing"), "page_id", "mark")
    shared = (
        rows.filter(F.col("size") >= least_revisit_bytes).groupBy("digest")
        .agg(F.min(order).alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first")
    )
    rows = rows.join(shared, "digest", "left").withColumn("again", F.coalesce(F.col("first") != order, F.lit(False)))

    def name(kind: str, page_id: Column, mark: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), mark, F.lit(f":{kind}>"))

    page_id, mark, url = F.col("page_id"), F.col("mark"), F.col("url")
    capture, target = name("capture", page_id, mark), ("WARC-Target-URI", url)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(BLANK))
    seen = F.when(F.col("again"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    kept = _record(F.when(F.col("again"), "revisit").otherwise("response"), capture, [
        target, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("WARC-Profile", seen),
        ("WARC-Refers-To", F.when(F.col("again"), name("capture", F.col("first.page_id"), F.col("first.mark")))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
    ], F.when(F.col("again"), http).otherwise(F.concat(http, "html")))
    where = F.coalesce(F.regexp_replace(url, "^[^:/]*://[^/?#]*", ""), F.lit(""))
    request = _record("request", name("request", page_id, mark), [
        target, ("WARC-Concurrent-To", capture), ("Content-Type", F.lit("application/http;msgtype=request")),
    ], F.concat(F.lit("GET "), F.when(where.startswith("/"), where).otherwise(F.concat(F.lit("/"), where)), F.lit(" HTTP/1.1\r\nHost: "),
                F.coalesce(F.regexp_extract(url, "^[^:/]*://([^/?#]*)", 1), F.lit("")), F.lit(BLANK)))
    metadata = _record("metadata", name("metadata", page_id, mark), [
        target, ("WARC-Concurrent-To", capture), ("Content-Type", F.lit("application/warc-fields")),
    ], F.concat(F.lit("page-id: "), F.coalesce(page_id.cast("string"), F.lit("")), F.lit("\r\n")))
    (
        rows.select(F.explode(F.array(request, kept, metadata)).alias("value"))
        .write.option("lineSep", BLANK).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def _headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parsed(headers: dict[str, str], content: bytes) -> tuple:
    """A record's row: digest and size are those of the full payload, also where a revisit leaves it out."""
    kind, payload, fields = headers.get("warc-type"), content, None
    digest, size = None, None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = content.partition(BLANK.encode())
        if kind == "revisit":
            size = int(_headers(http).get("content-length", 0))
            digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    elif headers.get("content-type") == "application/warc-fields":
        fields = list(_headers(b"\r\n" + content).items())
        fields = [(name, value) for name, value in fields if name]
    return (headers.get("warc-record-id"), kind, headers.get("warc-target-uri"), headers.get("warc-date"),
            headers.get("warc-concurrent-to"), headers.get("warc-refers-to"), digest or _digest(payload),
            len(payload) if size is None else size, fields, payload)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a stream of pieces into records by their stated lengths."""
    stream, blank = bytearray(), BLANK.encode()
    headers, wanted = None, 0
    for batch in batches:
        rows = []
        for piece in batch.column(0):
            stream += piece.as_buffer()
            stream += blank
            while len(stream) >= wanted:
                if headers is None:
                    start = stream.find(b"WARC/")
                    end = stream.find(blank, start)
                    if start < 0 or end < 0:
                        break
                    headers = _headers(bytes(stream[start:end]))
                    del stream[:end + len(blank)]
                    wanted = int(headers.get("content-length", 0))
                else:
                    rows.append(_parsed(headers, bytes(stream[:wanted])))
                    del stream[:wanted]
                    headers, wanted = None, 0
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RECORD, strict=True)]
                                         if rows else [pa.array([], f.type) for f in RECORD], schema=RECORD)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of gzipped archives, one row each."""
    pieces = spark.read.option("lineSep", BLANK).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(_records, RECORD_SQL)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: structs ``response`` (or revisit), ``request`` and ``metadata``.

    A request or metadata record names the response it belongs to, so that name
    is the key on which one shuffle brings all three together. Drop ``payload``
    before where it isn't needed. A record whose response is missing stays, with
    a null response.
    """
    record = F.struct(*[c for c in records.columns if c != "concurrent_to"])

    def of(*kinds: str) -> Column:
        return F.any_value(F.when(F.col("record_type").isin(*kinds), record), F.lit(True))

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        of("response", "revisit", "resource").alias("response"), of("request").alias("request"), of("metadata").alias("metadata"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive pages in the session's shared folder, read the archives back, and report each capture."""
    path = work_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    captures = assemble(read_records(pages.sparkSession, path).drop("payload", "uri", "date"))
    return captures.select(
        F.expr("try_cast(metadata.fields['page-id'] AS bigint)").alias("page_id"), "response.payload_bytes",
        "response.payload_digest", "response.record_type",
        F.expr("try_cast(regexp_extract(response.refers_to, 'urn:page:([^:]*):', 1) AS bigint)").alias("refers_to"))
