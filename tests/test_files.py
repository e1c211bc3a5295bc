"""Whole-file checks and CSV parsing on small files built here (contents are made up for
the test; some are deliberately broken)."""
from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from dropwise.plans import file_ingest as fi
from dropwise.profile import load_profile
from dropwise.plans import store as S
from dropwise.sources import csv_files as cf
from dropwise.sources import tables

HEADER = "order_id,order_date,region,state,city,category,product,quantity,unit_price,status,delivery_days"
GOOD = "ORD-0000007301,2026-02-17,West,Gujarat,Surat,Grocery,Rice flour,6,81.50,Shipped,4"


def _files(spark, items):
    rows = [(i, name, datetime(2026, 1, 1, 0, 0, i), data) for i, (name, data) in enumerate(items)]
    return spark.createDataFrame(rows, "file_id BIGINT, file_name STRING, received_at TIMESTAMP, "
                                       "content BINARY")


def test_screening_codes(spark):
    items = [
        ("report.txt", b"weekly figures"),
        ("empty.csv", b""),
        ("blank.csv", b"  \r\n\t"),
        ("scan.csv", b"%PDF-1.7\x00\x02"),
        ("bad.csv", b"x;y\r\n\x90\x9d\xf8"),
        ("nohead.csv", b" ,,,\r\n7,8,9,10\r\n"),
        ("dup.csv", b"city,price,City\r\nSurat,8,Pune\r\n"),
        ("missing.csv", b"order_id,quantity,city\r\nORD-0000007302,4,Pune\r\n"),
        ("header_only.csv", (HEADER + "\r\n").encode()),
        ("ok.CSV", (HEADER + "\r\n" + GOOD + "\r\n").encode()),
    ]
    p = fi.parse_files(_files(spark, items), load_profile())
    got = {r["file_id"]: r["error_code"] for r in p.screening.collect()}
    assert [got[i] for i in range(len(items))] == [
        "unsupported_format", "empty_file", "empty_file", "unsupported_format", "invalid_file",
        "no_header", "duplicate_columns", "missing_columns", "no_data", None]


def test_records_lines_malformed_and_encodings(spark):
    human = ("Order ID;Order-Date;Region;City;Category;Product;Quantity;Unit Price;Status\r\n"
             "ORD-0000000002;01/05/2026;north;bombay;groceries;Café crème;\"1,000\";Rs. 499;completed\r\n")
    quoted = (HEADER + "\r\n\r\n,,,,,,,,,,\r\n"
              + 'ORD-0000000003,2026-05-01,North,Delhi,Delhi,Grocery,"Rice\r\n5kg",2,499.00,Delivered,3\r\n'
              + "ORD-0000000004,2026-05-01,North\r\n")
    items = [("human.csv", human.encode("cp1252")),
             ("quoted.csv", b"\xef\xbb\xbf" + quoted.encode("utf-8"))]
    p = fi.parse_files(_files(spark, items), load_profile())
    facts = {r["file_id"]: (r["encoding"], r["has_bom"], r["delimiter"]) for r in p.facts.collect()}
    assert facts == {0: ("cp1252", False, ";"), 1: ("utf-8", True, ",")}
    recs = {(r["file_id"], r["line"]): r for r in fi.records_of(p, load_profile()).collect()}
    assert set(recs) == {(0, 2), (1, 5)}
    assert recs[(0, 2)]["product"] == "Café crème" and recs[(0, 2)]["state"] == ""
    assert recs[(0, 2)]["quantity"] == "1,000"
    assert recs[(1, 5)]["product"] == "Rice\r\n5kg"
    mal = fi.malformed_of(p).collect()
    assert [(r["file_id"], r["line"], r["expected"], r["found"], r["reason"]) for r in mal] == [
        (1, 6, 11, 3, "malformed row: expected 11 fields, found 3")]
    blank = p.body.where(F.col("kind") == "blank").count()
    assert blank == 2


def test_delimiter_ties_and_default(spark):
    items = [("a.csv", b"a;b,c|d\tx\r\n"), ("b.csv", b"abc\r\n"), ("c.csv", b"a|b|c;d\n")]
    facts = cf.with_delimiter(cf.file_facts(_files(spark, items)))
    assert [r["delimiter"] for r in facts.orderBy("file_id").collect()] == [",", ",", "|"]


def test_load_files_writes_store_once(spark, small, scratch):
    first = {r["file_id"]: r.asDict() for r in fi.load_files(spark, small, scratch).collect()}
    second = {r["file_id"]: r.asDict() for r in fi.load_files(spark, small, scratch).collect()}
    assert first == second
    st = S.OrderStore(spark, scratch)
    led = {r["batch_id"]: r["status"] for r in st.current().collect()}
    assert led == {f: ("COMPLETED" if r["status"] == "completed" else "FAILED")
                   for f, r in first.items()}
    rej = st.rejected()
    n_mal = rej.where(F.col("kind") == "malformed").count()
    assert n_mal == sum(1 for _ in fi.malformed_lines(spark, small).collect())
    assert st.orders().groupBy("order_id").count().where("count > 1").count() == 0


def test_long_quoted_field_is_read_whole(spark):
    # made-up file with one very long quoted field
    row = GOOD.replace("Rice flour", '"' + "x, " * 70_000 + '"')
    p = fi.parse_files(_files(spark, [("big.csv", f"{HEADER}\r\n{row}\r\n".encode())]), load_profile())
    assert [r["error_code"] for r in p.screening.collect()] == [None]
    assert fi.records_of(p, load_profile()).first()["product"] == "x, " * 70_000


def test_file_received_first_but_delivered_last_keeps_its_orders(spark, small, scratch):
    files = tables.drop_files(spark, small)
    middle = files.approxQuantile("file_id", [0.5], 0)[0]
    fi.load_files(spark, small, f"{scratch}/parts", files.where(F.col("file_id") > middle))
    parts = fi.load_files(spark, small, f"{scratch}/parts", files).collect()
    whole = fi.load_files(spark, small, f"{scratch}/whole", files).collect()
    assert sorted(parts) == sorted(whole)
    held = [{tuple(r) for r in S.OrderStore(spark, f"{scratch}/{name}").orders().select("order_id", "batch_id").collect()} for name in ("parts", "whole")]
    assert held[0] == held[1] and len({order for order, _ in held[0]}) == len(held[0])


def test_records_are_handed_over_in_parts():
    lines = 3_000  # of made-up orders in each file
    content = "\n".join([HEADER, *[GOOD] * lines]).encode()
    opened = []

    def files():
        for file_id in range(12):
            opened.append(file_id)
            yield pd.DataFrame([(file_id, "utf-8", ",", True, content)], columns=["file_id", "encoding", "delimiter", "full", "content"])

    parts = cf._tokenize(files())
    first = next(parts)
    assert len(first) <= cf.PART_RECORDS and len(opened) < 12
    whole = pd.concat([first, *parts])
    assert whole.groupby("file_id").rec_no.apply(list).tolist() == [list(range(lines + 1))] * 12
