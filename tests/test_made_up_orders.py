"""Queries over a small folder of made-up orders and files, with the results that follow from them."""
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dropwise.plans import dashboard, file_ingest, store
from dropwise.plans import order_load as ol
from dropwise.sources import tables

COLUMNS = tables.PROFILE_TEXT_COLUMNS
GOOD = dict(zip(COLUMNS, ("", "2026-02-17", "West", "Gujarat", "Surat", "Grocery", "Rice flour", "6", "81.50", "Delivered", "4")))
MONTHS = range(2, 7)


def _id(n):
    return f"ORD-{n:010d}"


def _line(batch, row, n, **other):
    return (batch, row, *(GOOD | {"order_id": _id(n)} | other).values())


def _csv(*lines):
    return "\r\n".join([",".join(COLUMNS), *lines, ""]).encode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("orders"))
    lines = [_line(1, 2, 1), _line(1, 3, 1), _line(1, 4, 1, quantity="7"), _line(1, 5, 2, state="", delivery_days=""),
             _line(1, 6, 3, quantity="abc", city=""), _line(1, 7, 4, city=" surat"),
             _line(2, 2, 1), _line(2, 3, 900), _line(2, 4, 5, delivery_days="9")]
    at = lambda n: datetime(2026, 7, 1, n)
    # 20 deliveries a month to each region; half of those to the East are late in the last two months
    history = [(month, region, late) for month in MONTHS for region in ("East", "West")
               for late in [True] * (10 if region == "East" and month > 4 else 2) + [False] * (10 if region == "East" and month > 4 else 18)]
    stored = [(_id(900 + n), 77, date(2026, month, 28), region, "Unknown", "Surat", "Grocery", "Rice flour", 1, Decimal("10.00"), "Delivered",
               9 if late else 2, Decimal("10.00"), f"2026-{month:02d}", late) for n, (month, region, late) in enumerate(history)]
    good = _csv(",".join((GOOD | {"order_id": _id(6)}).values()), ",".join((GOOD | {"order_id": _id(7), "quantity": "many"}).values()), "too,short")
    files = [(1, "a.csv", at(1), good), (2, "big.csv", at(2), b"x" * (10 * 1024 * 1024 + 1)), (3, "b.csv", at(3), good), (4, "c.csv", at(4), b"")]
    for name, rows in {"order_rows": lines, "batches": [(b, f"{b}.csv", None, at(b), 1) for b in (1, 2)], "batch_events": [],
                       "loaded_orders": stored, "drop_files": files}.items():
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(tables.table_path(root, name))
    return root


def _rows(frame):
    return sorted(tuple(r) for r in frame.collect())


ISSUES = [(1, "city", "missing", 1), (1, "city", "standardized", 1), (1, "delivery_days", "missing", 1), (1, "order_id", "duplicate", 2),
          (1, "quantity", "invalid_type", 1), (1, "state", "filled", 1), (2, "order_id", "duplicate", 2)]


def test_issues_are_counted_by_batch_column_and_type(spark, folder):
    assert _rows(ol.issue_counts(spark, folder)) == ISSUES
    matrix = {r.column_name: r for r in ol.issue_matrix(spark, folder).collect()}
    assert {(c, t, r[t]) for c, r in matrix.items() for t in ("missing", "invalid_type", "duplicate", "standardized", "filled") if r[t]} == {
        ("city", "missing", 1), ("city", "standardized", 1), ("delivery_days", "missing", 1), ("order_id", "duplicate", 4),
        ("quantity", "invalid_type", 1), ("state", "filled", 1)}
    assert matrix["city"].total == 2 and matrix["order_id"].malformed == 0


def test_quality_report_and_shares(spark, folder, scratch):
    assert _rows(ol.quality_report(spark, folder)) == [
        (1, "issue_type", "duplicate", 2), (1, "issue_type", "filled", 1), (1, "issue_type", "invalid_type", 1), (1, "issue_type", "missing", 2),
        (1, "issue_type", "standardized", 1), (1, "rejected_kind", "duplicate", 2), (1, "rejected_kind", "invalid", 1),
        (2, "issue_type", "duplicate", 2), (2, "rejected_kind", "duplicate", 2)]
    shares = {(b, bucket): (n, round(share, 2)) for b, bucket, n, share in _rows(store.ledger_shares(spark, folder, scratch))}
    assert shares == {(1, "valid"): (3, 50.0), (1, "invalid"): (1, 16.67), (1, "duplicate"): (2, 33.33),
                      (2, "valid"): (1, 33.33), (2, "invalid"): (0, 0.0), (2, "duplicate"): (2, 66.67)}


def test_derived_columns_and_exports(spark, folder, scratch):
    amount = Decimal("489.00")
    derived = {(r.batch_id, r.row_no): (r.revenue, r.order_month, r.sla_breached) for r in ol.derive_metrics(spark, folder).collect()}
    assert derived == {(1, 2): (amount, "2026-02", False), (1, 5): (amount, "2026-02", None), (1, 7): (amount, "2026-02", False), (2, 4): (amount, "2026-02", True)}
    exported = store.clean_csv_export(spark, folder, scratch)
    assert exported.exceptAll(ol.clean_orders(spark, folder).select(exported.columns)).isEmpty() and exported.count() == 4
    refused = {r.row_number: r.reasons for r in store.rejected_csv_export(spark, folder, scratch).where("batch_id = 1").collect()}
    assert refused == {3: "exact duplicate of row 2", 4: f"order_id {_id(1)} already appears on row 2 with different values",
                       6: "city: required value is missing; quantity: 'abc' is not a whole number"}


def test_rejected_rows_by_page_and_kind(spark, folder):
    page = lambda kind, number, size: [(r.row_number, r.total, r.pages) for r in ol.rejected_page(spark, folder, kind, number, size).collect()]
    assert page("all", 2, 2) == [(6, 3, 2)] and page("duplicate", 1, 50) == [(3, 2, 1), (4, 2, 1)] and page("invalid", 1, 50) == [(6, 1, 1)]


def test_files_too_large_or_sent_twice_fail(spark, folder):
    assert _rows(file_ingest.duplicate_file_guard(spark, folder).select("file_id", "first_file_id", "first_file_name")) == [(3, 1, "a.csv")]
    assert {r.file_id: r.error_code for r in file_ingest.csv_file_ingest(spark, folder).collect()} == {
        1: None, 2: "file_too_large", 3: "duplicate_upload", 4: "empty_file"}
    assert tuple(file_ingest.data_quality_kpis(spark, folder).first()) == (1, 3, 3, 1, 2, 0, 33.33)
    assert _rows(file_ingest.file_quality_issues(spark, folder)) == [(1, "_row", "malformed", 1), (1, "quantity", "invalid_type", 1)]
    assert [tuple(r)[:5] for r in file_ingest.file_line_stats(spark, folder).orderBy("file_id").collect()] == [(1, 2, 1, 0, []), (3, 2, 1, 0, [])]


def test_description_of_the_data_and_report_of_a_load(spark, folder):
    meta = dashboard.dataset_meta(spark, folder)
    assert meta["key"] == "order_id" and [c["name"] for c in meta["columns"]] == list(COLUMNS)
    assert tuple(meta["date_range"].first()) == (date(2026, 2, 28), date(2026, 6, 28))
    report = dashboard.load_report(spark, folder, sample_rejects=1)
    assert _rows(report["issues"]) == ISSUES
    assert {r.batch_id: (r.total_rows, r.success_rate, r.quality_score) for r in report["accounting"].collect()} == {1: (6, 50.0, 16.67), 2: (3, 33.33, 33.33)}
    assert _rows(report["first_rejects"].select("batch_id", "row_number")) == [(1, 3), (2, 2)]
    assert report["first_rejects"].where(F.size("reasons") != 1).isEmpty()


def test_numbers_and_dates_are_cleaned_on_their_own(spark, folder):
    numbers = {(r.batch_id, r.row_no, r.column_name): (r.value, r.type_error) for r in ol.clean_integer(spark, folder).collect()}
    assert numbers[1, 6, "quantity"] == (None, True) and numbers[2, 4, "delivery_days"] == (9, False) and (1, 5, "delivery_days") not in numbers
    assert {r.value for r in ol.clean_decimal(spark, folder).collect()} == {Decimal("81.50")}
    assert {(r.value, r.format_index) for r in ol.clean_date(spark, folder).collect()} == {(date(2026, 2, 17), 0)}
