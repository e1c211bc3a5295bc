"""One order line at a time: each rule's message, repairs and duplicate kinds (rows are
made up for the test)."""
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dropwise.operators import accounting
from dropwise.plans import order_load as ol
from dropwise.profile import load_profile
from dropwise.session import materialize
from dropwise.sources import tables

COLS = list(tables.PROFILE_TEXT_COLUMNS)
GOOD = dict(zip(COLS, ("ORD-0000007301", "2026-02-17", "West", "Gujarat", "Surat", "Grocery", "Rice flour", "6", "81.50",
                       "Delivered", "4")))


def _inputs(spark, rows, history=()):
    data = [(r.get("batch_id", 1), r.get("row_no", i + 2), *[r.get(c, GOOD[c]) for c in COLS])
            for i, r in enumerate(rows)]
    lines = spark.createDataFrame(data, tables.ORDER_ROWS_SCHEMA)
    batches = sorted({d[0] for d in data})
    arrival = tables.arrival_order(spark.createDataFrame(
        [(b, datetime(2026, 1, 1, 0, 0, i)) for i, b in enumerate(batches)],
        "batch_id BIGINT, received_at TIMESTAMP"))
    hist = spark.createDataFrame([(k, 7) for k in history] or [("none", 7)],
                                 "order_id STRING, batch_id BIGINT")
    return ol.LoadInputs(lines=lines, arrival=arrival, history=hist)


def _bucketed(spark, rows, history=()):
    return {(r["batch_id"], r["row_no"]): r for r in
            ol.bucketed_lines(_inputs(spark, rows, history), load_profile()).collect()}


@pytest.mark.parametrize("field,value,fragment", [
    ("order_id", "", "order_id: required value is missing"),
    ("order_id", "ORD-12", "order_id: 'ORD-12' has an invalid format (expected like ORD-0000123456)"),
    ("order_date", "31/02/2026", "order_date: '31/02/2026' is not a valid date"),
    ("order_date", "2019-12-31", "order_date: 2019-12-31 is before 2020-01-01"),
    ("order_date", "2027-03-15", "order_date: 2027-03-15 is in the future"),
    ("region", "Nowhere", "region: 'Nowhere' is not one of [North, South, East, West, Central]"),
    ("category", "Toys", "category: 'Toys' is not one of [Electronics, Grocery, Apparel, Home & Kitchen, Health & Beauty]"),
    ("quantity", "abc", "quantity: 'abc' is not a whole number"),
    ("quantity", "1e30", "quantity: 1e30 is outside the allowed range 1 to 1000"),
    ("quantity", "2.5", "quantity: '2.5' is not a whole number"),
    ("quantity", "-3", "quantity: -3 is outside the allowed range 1 to 1000"),
    ("unit_price", "free", "unit_price: 'free' is not a number"),
    ("unit_price", "2000000", "unit_price: 2000000 is outside the allowed range 0.01 to 1000000"),
    ("status", "Lost", "status: 'Lost' is not one of [Delivered, Shipped, Pending, Cancelled, Returned]"),
    ("delivery_days", "90", "delivery_days: 90 is outside the allowed range 0 to 60"),
])
def test_single_rule(spark, field, value, fragment):
    b = _bucketed(spark, [{field: value}])
    r = b[(1, 2)]
    assert r["bucket"] == "invalid" and list(r["reasons"]) == [fragment]


def test_all_reasons_collected_and_null_words(spark):
    r = _bucketed(spark, [{"order_id": "n/a", "quantity": " NULL ", "unit_price": "?"}])[(1, 2)]
    assert list(r["reasons"]) == ["order_id: required value is missing",
                                  "quantity: required value is missing",
                                  "unit_price: required value is missing"]


def test_messy_line_is_repaired(spark):
    messy = dict(order_id="ord-0000000002", order_date=" 01/05/2026 ", region="n",
                 city="bombay", category="groceries", quantity="1,000", unit_price="Rs. 499",
                 status="completed", state="")
    r = _bucketed(spark, [messy])[(1, 2)]
    assert r["bucket"] == "valid" and r["needs_fix"]
    assert (r["v_order_id"], r["v_order_date"], r["v_region"], r["v_city"], r["v_category"],
            r["v_quantity"], float(r["v_unit_price"]), r["v_status"], r["v_state"]) == (
        "ORD-0000000002", date(2026, 5, 1), "North", "Mumbai", "Grocery", 1000, 499.0,
        "Delivered", "Unknown")


def test_good_line_untouched(spark):
    r = _bucketed(spark, [{}])[(1, 2)]
    assert r["bucket"] == "valid" and not r["needs_fix"]


def test_three_date_formats_one_date(spark):
    rows = [{"order_id": f"ORD-000000000{i}", "order_date": d, "row_no": i + 2}
            for i, d in enumerate(["2026-05-01", "01/05/2026", "01-May-2026"])]
    b = _bucketed(spark, rows)
    assert {r["v_order_date"] for r in b.values()} == {date(2026, 5, 1)}
    assert sum(r["st_order_date"] for r in b.values()) == 2


def test_days_expected_only_for_delivered_or_returned(spark):
    rows = [{"order_id": "ORD-0000000001", "delivery_days": "", "status": "Delivered"},
            {"order_id": "ORD-0000000002", "delivery_days": "", "status": "Pending", "row_no": 3}]
    b = _bucketed(spark, rows)
    assert b[(1, 2)]["exp_delivery_days"] and b[(1, 2)]["bucket"] == "valid"
    assert not b[(1, 3)]["exp_delivery_days"]


def test_duplicate_kinds(spark):
    rows = [
        {"row_no": 2},                                          # first line: kept
        {"row_no": 3},                                          # exact copy
        {"row_no": 4, "quantity": "9"},                         # same key, other values
        {"row_no": 5, "order_id": "ORD-0000000005", "region": " north "},
        {"row_no": 6, "order_id": "ord-0000000005", "region": "NORTH"},  # same after cleaning
        {"row_no": 7, "order_id": "ORD-0000000007"},            # stored before
        {"batch_id": 2, "row_no": 2},                           # loaded by an earlier batch
    ]
    b = _bucketed(spark, rows, history=["ORD-0000000007"])
    kinds = {k: (r["bucket"], r["dup_kind"]) for k, r in b.items()}
    assert kinds == {(1, 2): ("valid", None), (1, 3): ("duplicate", "exact"),
                     (1, 4): ("duplicate", "conflict"), (1, 5): ("valid", None),
                     (1, 6): ("duplicate", "exact"), (1, 7): ("duplicate", "already_loaded"),
                     (2, 2): ("duplicate", "already_loaded")}
    assert b[(1, 3)]["dup_reason"] == "exact duplicate of row 2"
    assert b[(1, 4)]["dup_reason"] == \
        "order_id ORD-0000007301 already appears on row 2 with different values"
    assert b[(1, 7)]["dup_reason"] == \
        "order_id ORD-0000000007 was already loaded by a previous upload"
    assert (b[(1, 7)]["dup_source"], b[(1, 7)]["loaded_by"]) == ("history", 7)
    assert (b[(2, 2)]["dup_source"], b[(2, 2)]["loaded_by"]) == ("batch", 1)


def test_canonical_spelling_prefers_proper_case_then_count(spark):
    # Mixed case counts as proper (neither all lower nor all upper); an all-caps or
    # all-lower spelling is title-cased only when no proper spelling exists.
    spellings = ["BEARD OIL", "beard oil", "beard oil", "basmati rice", "BASMATI  RICE",
                 "Basmati Rice", "Vexa Cotton T-Shirt", "VEXA COTTON T-SHIRT", "usb-c 2m",
                 "Power Bank 10000mAh"]
    rows = [{"order_id": f"ORD-00000000{i:02d}", "product": p, "row_no": i + 2}
            for i, p in enumerate(spellings)]
    b = _bucketed(spark, rows)
    got = [b[(1, i + 2)]["v_product"] for i in range(len(spellings))]
    assert got == ["Beard Oil", "Beard Oil", "Beard Oil", "Basmati Rice", "Basmati Rice",
                   "Basmati Rice", "Vexa Cotton T-Shirt", "Vexa Cotton T-Shirt", "Usb-c 2m",
                   "Power Bank 10000mAh"]


def test_lines_of_one_batch_are_cleaned_by_several_tasks(spark):
    line = ("2025-01-01", "North", "Wend", "Oslo", "Grocery", "Tea", "1", "2.50", "Delivered", "3")
    lines = spark.createDataFrame([(1, n, f"ORD-{n:010d}", *line) for n in range(200)], tables.ORDER_ROWS_SCHEMA)
    chosen = lines.join(materialize(lines.select("batch_id").distinct()), "batch_id", "left_semi")
    name = "spark.sql.adaptive.coalescePartitions.enabled"  # else a test's few rows are put together again
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        cleaned = ol.cleaned_lines(chosen, load_profile())
    finally:
        spark.conf.set(name, before)
    assert cleaned.count() == 200
    assert cleaned.select(F.input_file_name()).distinct().count() > 1


def test_lines_hold_only_what_an_output_reads(spark):
    """Buckets are the same, whether or not the lines hold raw values, reasons and flags."""
    profile = load_profile()
    inputs = _inputs(spark, [{}, {}, {"quantity": "many"}, {"city": " Thornbury ", "order_id": "ord-0000000009"}], ["ORD-0000000009"])
    lines, duplicates = ol.judged_lines(inputs, profile, keep=())
    assert set(lines.columns) == {"batch_id", "row_no", "invalid", *(f"v_{c}" for c in profile.column_names)}
    assert "needs_fix" not in duplicates.columns
    chosen = ["batch_id", "row_no", "bucket", "dup_kind", "dup_reason"]
    assert sorted(ol.bucketed_lines(inputs, profile, keep=()).select(chosen).collect()) == sorted(ol.bucketed_lines(inputs, profile).select(chosen).collect())


def test_accounting_needs_no_issue_counts(spark):
    profile, inputs = load_profile(), _inputs(spark, [{}, {}, {"quantity": "many"}, {"city": " Thornbury ", "order_id": "ORD-0000000009"}])
    with_issues, without = (ol.batch_summary_of(inputs, profile, issues) for issues in (True, False))
    assert accounting.batch_stats(without).collect() == accounting.batch_stats(with_issues).collect()
    assert accounting.issue_counts(with_issues).count() > 0
