"""Raw uploaded CSV files (one row per file, bytes in ``content``): whole-file checks,
encoding and delimiter detection, header matching, record parsing with physical line
numbers, and quarantine of malformed lines.

Byte-level checks are Spark expressions on the binary column. Splitting text into CSV
records (quotes may hold delimiters and line breaks) is done per file by Python's ``csv``
module inside ``mapInPandas``, one file after the other; the size of a file is bounded by the upload
limit (of larger ones only the header is parsed), and records are handed over in parts. Everything after tokenizing - blank
lines, field counts, header normalisation, projection onto the profile - is back in Spark.
"""
from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.functions.text import normalize_header, safe_file_name, trim_ws
from dropwise.profile import DatasetProfile

MAX_BYTES = 10 * 1024 * 1024
SNIFF_BYTES = 8192
SNIFF_CHARS = 4096
DELIMITERS = (",", ";", "\t", "|")
UTF8_BOM = bytes([0xEF, 0xBB, 0xBF])
# Byte values Windows-1252 leaves undefined.
CP1252_UNDEFINED = (0x81, 0x8D, 0x8F, 0x90, 0x9D)
ASCII_WS = " \t\n\r\x0b\x0c"

TOKEN_SCHEMA = "file_id BIGINT, rec_no INT, line BIGINT, fields ARRAY<STRING>, error STRING"
TOKEN_COLUMNS = [c.split()[0] for c in TOKEN_SCHEMA.split(", ")]
PART_RECORDS, PART_FIELDS, PART_CHARS = 10_000, 200_000, 8_000_000
"""A task hands records over when it holds so many of them, of their fields or of their characters."""


def _latin1(b: Column) -> Column:
    """Bytes as text, one character per byte (for byte-level tests)."""
    return F.decode(b, "ISO-8859-1")


def file_facts(files: DataFrame) -> DataFrame:
    """Per file: safe name, size, byte-level flags, encoding and BOM (no parsing)."""
    c = F.col("content")
    size = F.length(c)
    text1 = _latin1(c)
    head = _latin1(F.substring(c, 1, SNIFF_BYTES))
    has_bom = F.substring(c, 1, 3) == F.lit(UTF8_BOM)
    utf8_ok = F.is_valid_utf8(c.cast("string"))
    undefined = "[" + "".join(f"\\x{{{b:x}}}" for b in CP1252_UNDEFINED) + "]"
    encoding = (F.when(size == 0, F.lit(None))
                .when(utf8_ok, F.lit("utf-8"))
                .when(~text1.rlike(undefined), F.lit("cp1252")))
    empty = (size == 0) | text1.rlike("^[ \\t\\n\\r\\x{0b}\\x{0c}]*$")
    return files.select(
        "file_id", "file_name", "received_at", "content",
        safe_file_name(F.col("file_name")).alias("safe_name"), size.alias("size_bytes"),
        empty.alias("is_empty"), (F.instr(head, "\u0000") > 0).alias("has_nul"),
        encoding.alias("encoding"), F.when(size > 0, has_bom).alias("has_bom"))


def with_delimiter(facts: DataFrame) -> DataFrame:
    """Delimiter of each decodable file: most frequent of , ; tab | in the first line of
    the first 4,096 characters; ties in that order; ',' when none occurs."""
    c = F.col("content")
    body = F.when(F.col("has_bom"), F.expr("substring(content, 4)")).otherwise(c)
    # UTF-8 text is read as such; Windows-1252 maps bytes one to one, and the delimiters
    # and line breaks are ASCII, so a one-byte-per-character view gives the same line.
    text = F.when(F.col("encoding") == "utf-8", body.cast("string")).otherwise(_latin1(body))
    first = F.regexp_extract(F.substring(text, 1, SNIFF_CHARS), "^([^\\r\\n]*)", 1)
    counts = [F.length(first) - F.length(F.replace(first, F.lit(d), F.lit(""))) for d in DELIMITERS]
    best = F.greatest(*counts)
    pick = F.lit(",")
    for d, n in reversed(list(zip(DELIMITERS, counts))):
        pick = F.when((n == best) & (best > 0), F.lit(d)).otherwise(pick)
    return facts.withColumn("delimiter", F.when(F.col("encoding").isNotNull(), pick))


def _records(files: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    """CSV records of each file: (file_id, rec_no, line where the record ends, fields, error). A syntax
    error ends the file with one record carrying the message."""
    for r in (row for part in files for row in part.itertuples(index=False)):
        data = bytes(r.content)
        text = data.decode("utf-8-sig" if r.encoding == "utf-8" else "cp1252")
        csv.field_size_limit(len(text) + 1)  # a field may be as long as its file
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=r.delimiter)
        try:
            for i, rec in enumerate(reader):
                yield r.file_id, i, reader.line_num, rec, None
                if not r.full:
                    break
        except csv.Error as exc:
            yield r.file_id, -1, reader.line_num, None, str(exc)


def _tokenize(files: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of all files, handed over in parts: split text takes many times the room of the
    files, and a task may read any number of them."""
    rows, fields, chars = [], 0, 0
    for record in _records(files):
        rows.append(record)
        fields += len(record[3] or ())
        chars += sum(map(len, record[3] or ()))
        if len(rows) >= PART_RECORDS or fields >= PART_FIELDS or chars >= PART_CHARS:
            yield pd.DataFrame(rows, columns=TOKEN_COLUMNS)
            rows, fields, chars = [], 0, 0
    yield pd.DataFrame(rows, columns=TOKEN_COLUMNS)


def tokenize(facts: DataFrame, full: Column) -> DataFrame:
    """Records of every decodable file; ``full`` false parses only the header record. Each file
    is read where it lies: its content is not shuffled."""
    src = (facts.where(F.col("encoding").isNotNull())
           .select("file_id", "encoding", "delimiter", full.alias("full"), "content"))
    return src.mapInPandas(_tokenize, TOKEN_SCHEMA)


def header_cells(tokens: DataFrame, profile: DatasetProfile) -> DataFrame:
    """(file_id, position, raw, name, role) for files whose header has a non-blank cell."""
    head = tokens.where(F.col("rec_no") == 0).where(
        F.exists("fields", lambda x: trim_ws(x) != ""))
    cells = head.select("file_id", F.posexplode("fields").alias("pos", "raw"))
    name = normalize_header(F.col("raw"))
    return cells.select("file_id", (F.col("pos") + 1).cast("int").alias("position"), "raw",
                        name.alias("name"),
                        F.when(name.isin(*profile.column_names), "contract").otherwise("extra")
                        .alias("role"))


def header_info(tokens: DataFrame, profile: DatasetProfile) -> DataFrame:
    """Per file: normalized header names, header width, header-level error code."""
    head = tokens.where(F.col("rec_no") == 0).select(
        "file_id", F.transform("fields", lambda x: normalize_header(x)).alias("names"),
        F.size("fields").alias("width"),
        F.exists("fields", lambda x: trim_ws(x) != "").alias("has_name"))
    nonblank = F.filter("names", lambda x: x != "")
    required = F.array(*[F.lit(c) for c in profile.required_columns])
    code = (F.when(~F.col("has_name"), F.lit("no_header"))
            .when(F.size(F.array_distinct(nonblank)) < F.size(nonblank), F.lit("duplicate_columns"))
            .when(F.size(F.array_except(required, F.col("names"))) > 0, F.lit("missing_columns")))
    extra = F.filter("names", lambda x: ~x.isin(*profile.column_names))
    return head.select("file_id", "names", "width", code.alias("header_code"),
                       extra.alias("extra_columns"))


def body_records(tokens: DataFrame, info: DataFrame) -> DataFrame:
    """Records after the header, classified blank / malformed / data against the header."""
    body = tokens.where(F.col("rec_no") >= 1).join(info.select("file_id", "width"), "file_id")
    blank = ~F.exists("fields", lambda x: trim_ws(x) != "")
    kind = (F.when(blank, "blank").when(F.size("fields") != F.col("width"), "malformed")
            .otherwise("data"))
    return body.withColumn("kind", kind)


def screening_codes(facts: DataFrame, tokens: DataFrame, info: DataFrame,
                    body: DataFrame) -> DataFrame:
    """(file_id, error_code, status): the first failing whole-file check, in order."""
    errors = tokens.where(F.col("error").isNotNull()).select(
        "file_id", F.lit(True).alias("syntax_error"),
        F.col("rec_no").alias("err_rec")).dropDuplicates(["file_id"])
    header_err = tokens.groupBy("file_id").agg(F.max(F.col("rec_no") == 0).alias("got_header"))
    counts = body.groupBy("file_id").agg(F.count_if(F.col("kind") != "blank").alias("content_rows"))
    j = (facts.join(info.select("file_id", "header_code"), "file_id", "left")
         .join(errors, "file_id", "left").join(header_err, "file_id", "left")
         .join(counts, "file_id", "left"))
    syntax = F.coalesce(F.col("syntax_error"), F.lit(False))
    got_header = F.coalesce(F.col("got_header"), F.lit(False))
    code = (F.when(~F.lower(F.col("safe_name")).endswith(".csv"), F.lit("unsupported_format"))
            .when(F.col("is_empty"), F.lit("empty_file"))
            .when(F.col("size_bytes") > MAX_BYTES, F.lit("file_too_large"))
            .when(F.col("has_nul"), F.lit("unsupported_format"))
            .when(F.col("encoding").isNull(), F.lit("invalid_file"))
            .when(syntax & ~got_header, F.lit("parse_error"))
            .when(~got_header, F.lit("no_header"))
            .when(F.col("header_code").isNotNull(), F.col("header_code"))
            .when(syntax, F.lit("parse_error"))
            .when(F.coalesce(F.col("content_rows"), F.lit(0)) == 0, F.lit("no_data")))
    return j.select("file_id", code.alias("error_code"),
                    F.when(code.isNotNull(), "failed").otherwise("accepted").alias("status"))


def passes_byte_checks(facts: DataFrame) -> Column:
    return (F.lower(F.col("safe_name")).endswith(".csv") & ~F.col("is_empty")
            & (F.col("size_bytes") <= MAX_BYTES) & ~F.col("has_nul")
            & F.col("encoding").isNotNull())


def project_records(data: DataFrame, info: DataFrame, profile: DatasetProfile) -> DataFrame:
    """Data records as (file_id, line, profile columns): each the field under the header
    cell whose normalized name matches, '' when the file lacks the column."""
    j = data.join(info.select("file_id", "names"), "file_id")
    cols = []
    for c in profile.column_names:
        pos = F.array_position("names", c)
        cols.append(F.when(pos > 0, F.element_at("fields", pos.cast("int"))).otherwise(F.lit(""))
                    .alias(c))
    return j.select("file_id", "line", *cols)
