"""Web archives (WARC 1.1): write captures as linked records, and read them back as captures.

A capture is stored as up to three records: the request, the response (or a revisit, when an
equal payload is stored elsewhere) and metadata. The request and the metadata name the response
they belong to in WARC-Concurrent-To. Reading joins the records over these identifiers again and
gives one nested row for each capture.
"""
from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.frames import read_table, stored
from dropwise.session import work_root

FILE_BYTES = 32 << 20
"""A file is closed once it holds so many compressed bytes."""
BATCH_ROWS, BATCH_BYTES = 5_000, 16 << 20
RECORD = ("record_id string, record_type string, target_uri string, date string, concurrent_to string, refers_to string, "
          "payload_digest string, content_length long, http_header string, payload binary")
END = "\r\n"
ROOTS = ("response", "revisit", "resource")
"""Record types that make a capture of their own."""


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, record_id: Column, block: Column, content_type: str, date: str, *more: Column) -> Column:
    """A whole record with the two line ends after it, as bytes."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id), F.lit(f"WARC-Date: {date}"),
             *more, F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(END, *lines), F.lit(END + END), block, F.lit(END + END)).cast("binary")  # null lines are left out


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole files from lists of records, each record a gzip member of its own."""
    row = lambda content: pa.RecordBatch.from_pydict({"content": pa.array([bytes(content)], pa.binary())})
    content = bytearray()
    for batch in batches:
        for capture in batch.column(0):
            for record in capture:
                content += gzip.compress(record.as_py(), 6, mtime=0)
            if len(content) >= FILE_BYTES:
                yield row(content)
                content = bytearray()
    if content:
        yield row(content)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files into the new folder ``path``.

    Each record is a gzip member of its own, so other readers can start at any of them. Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    page_id is stored as response and the others as revisits of it. A null page has an empty
    payload; a null url leaves out the address. Page ids should be unique."""
    named = lambda column: F.concat(F.lit("<urn:capture:"), column.cast("string"), F.lit(">"))
    payload = F.coalesce("html", F.lit(""))
    digests = stored(pages.select("page_id", payload_digest(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size")))
    first = digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("stored_id"))
    originals = digests.join(first, "digest", "left").select("page_id", "digest", F.coalesce("stored_id", "page_id").alias("stored_id"))
    captures = (pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), payload.alias("html"))
                .join(originals.distinct(), "page_id"))
    again = F.col("page_id") != F.col("stored_id")
    own, address = named(F.col("page_id")), F.concat(F.lit("WARC-Target-URI: "), F.col("url"))
    header = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                      F.octet_length("html").cast("string"), F.lit(END + END))
    linked = F.concat(F.lit("WARC-Concurrent-To: "), own)
    side = lambda kind: F.concat(F.lit(f"<urn:{kind}:"), F.col("page_id").cast("string"), F.lit(">"))
    path_of = F.regexp_extract("url", r"^[a-zA-Z]+://[^/]*(/[^#]*)", 1)
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/?#@]*@)?([^/?#]*)", 1), F.lit(""))
    request = F.concat(F.lit("GET "), F.when(path_of == "", "/").otherwise(F.coalesce(path_of, F.lit("/"))),
                       F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END + END))
    records = F.array(
        _record(F.when(again, "revisit").otherwise("response"), own, F.concat(header, F.when(again, "").otherwise(F.col("html"))),
                "application/http; msgtype=response", date, address, F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
                F.when(again, F.concat(F.lit("WARC-Refers-To: "), named(F.col("stored_id")))),
                F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _record("request", side("request"), request, "application/http; msgtype=request", date, address, linked),
        _record("metadata", side("metadata"), F.lit(f"via: corpus{END}"), "application/warc-fields", date, linked))
    files = captures.select(records.alias("records")).mapInArrow(_compressed, "content binary")
    # The text writer ends every row with a fixed string. A gzip member ends with the high byte of its record's length, which
    # is zero for the short metadata record that ends each file, so the writer adds that byte.
    (files.select(F.substring("content", F.lit(1), F.octet_length("content") - 1).cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).option("compression", "none").text(path))


def _parse(file: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive file, cut by their stated lengths, one in memory at a time."""
    while line := file.readline():
        if not line.strip():
            continue  # line ends between records
        fields = {}
        while line := file.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields.get("content-length", 0))
        http, payload = "", file.read(size)
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = payload.partition(b"\r\n\r\n")
            http = http.decode("utf-8", "replace")
        yield (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-date"),
               fields.get("warc-concurrent-to"), fields.get("warc-refers-to"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               size, http, payload)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the plain or gzipped WARC files in a folder, a row each. Files are
    loaded whole, but unpacked record by record, so their compressed size should stay well below the memory of an executor."""
    names = [part.split()[0] for part in RECORD.split(", ")]
    schema = pa.schema([(n, {"payload": pa.binary(), "content_length": pa.int64()}.get(n, pa.string())) for n in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for content in batch.column(0):
                data = content.as_py()
                file = io.BytesIO(data)
                for row in _parse(gzip.GzipFile(fileobj=file) if data[:2] == b"\x1f\x8b" else file):
                    rows.append(row)
                    size += len(row[-1])
                    if size >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each capture: capture_id, and the structs response, request and metadata.

    The response may be a revisit. Requests and metadata that name no known response make rows
    without one. If a capture has several requests or metadata records, the one with the largest
    record_id is taken."""
    fields = F.struct(*records.columns)
    is_root = F.col("record_type").isin(*ROOTS)
    roots = records.where(is_root).select(F.col("record_id").alias("capture_id"), fields.alias("response"))
    kind = lambda name: F.max_by(F.when(F.col("record_type") == name, fields), F.when(F.col("record_type") == name, F.col("record_id"))).alias(name)
    others = (records.where(~is_root).groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
              .agg(kind("request"), kind("metadata")))
    return roots.join(others, "capture_id", "full")


def captured_payloads(records: DataFrame) -> DataFrame:
    """Captures with payload_bytes and payload_digest of the bytes that were read; those of a revisit
    are its response's. ``intact`` tells whether the digest is the one that the archive states.

    All three are null where the archive lacks the response. Payloads themselves are not kept."""
    read = stored(records.withColumns({"read_bytes": F.octet_length("payload").cast("long"), "read_digest": payload_digest(F.col("payload"))})
                  .drop("payload"))  # parsed once for all sides of the joins
    sources = (read.where(F.col("record_type").isin("response", "resource"))
               .select(F.col("record_id").alias("source_id"), F.col("read_bytes").alias("payload_bytes"), F.col("read_digest").alias("payload_digest")))
    captures = assemble_captures(read).withColumn("source_id", F.coalesce("response.refers_to", "capture_id"))
    return (captures.join(sources, "source_id", "left").drop("source_id")
            .withColumn("intact", F.col("payload_digest") == F.col("response.payload_digest")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into archives, read them back, and report how each page was stored."""
    path = f"{work_root(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(read_table(spark, folder, "pages", "page_id", "url", "html"), path)
    number = lambda name: F.regexp_extract(name, r"(-?\d+)>$", 1).cast("long")
    response = F.col("response")
    return captured_payloads(read_records(spark, path)).select(
        number("capture_id").alias("page_id"), "payload_bytes", "payload_digest", response["record_type"].alias("record_type"),
        number(response["refers_to"]).alias("refers_to"), response["target_uri"].alias("url"), "intact",
        F.col("request").isNotNull().alias("has_request"), F.col("metadata").isNotNull().alias("has_metadata"))
