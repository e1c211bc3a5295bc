"""Reports on refused lines, and loads that take only some of the batches."""
import os

from pyspark.sql import functions as F

from dropwise.plans import ledger, order_load as ol, refused_lines
from dropwise.plans import store as S
from dropwise.profile import load_profile
from dropwise.sources import tables

# orders made up for the tests
FIRST = ("ORD-0000000001", "2025-03-01", "North", "Punjab", "Delhi", "Grocery", "Tea", "2", "10.50", "Shipped", None)


def _lines(spark, *changes):
    names = tables.PROFILE_TEXT_COLUMNS
    rows = [(batch, row, *{**dict(zip(names, FIRST)), **new}.values()) for batch, row, new in changes]
    return spark.createDataFrame(rows, tables.ORDER_ROWS_SCHEMA)


def test_changes_in_orders_sent_again(spark, small):
    lines = _lines(spark, (1, 2, {}), (1, 3, {"quantity": "3", "product": "TEA"}), (1, 4, {"delivery_days": "4"}),
                   (2, 2, {"unit_price": "9", "state": None}), (2, 3, {"order_id": "ORD-0000000002", "region": "Nowhere"}),
                   (2, 4, {"order_id": "ORD-0000000003", "status": "Pending"}))
    arrival = spark.createDataFrame([(1, 1), (2, 2)], "batch_id long, second int").select(
        "batch_id", F.struct(F.timestamp_seconds("second").alias("at"), F.col("batch_id").alias("id")).alias("arrival"))
    history = tables.loaded_orders(spark, small).limit(1).withColumns(
        {"order_id": F.lit("ORD-0000000003"), "batch_id": F.lit(7).cast("long"), "order_date": F.lit("2025-03-01").cast("date"),
         "region": F.lit("north"), "state": F.lit("Punjab"), "city": F.lit("Delhi"), "category": F.lit("Grocery"),
         "product": F.lit("Tea"), "quantity": F.lit(2), "unit_price": F.lit("10.5").cast("decimal(12,2)"),
         "status": F.lit("Delivered"), "delivery_days": F.lit(3)})
    profile = load_profile()
    bucketed = ol.bucketed_lines(ol.LoadInputs(lines, arrival, history.select("order_id", "batch_id")), profile)
    assert {tuple(r) for r in refused_lines.changes_of(bucketed, history, profile).collect()} == {
        (1, 3, "ORD-0000000001", "quantity", 1, "2", "3"),
        (1, 4, "ORD-0000000001", "delivery_days", 1, None, "4"),
        (2, 2, "ORD-0000000001", "unit_price", 1, "10.50", "9.00"),
        (2, 2, "ORD-0000000001", "state", 1, "Punjab", "Unknown"),
        (2, 4, "ORD-0000000003", "status", 7, "Delivered", "Pending"),
        (2, 4, "ORD-0000000003", "delivery_days", 7, "3", None)}


def test_unlisted_values_count_lines_batches_and_rescues(spark):
    lines = _lines(spark, (1, 2, {"region": " far  NORTH"}), (1, 3, {"region": "Far North", "quantity": "0"}),
                   (2, 2, {"region": "far north"}), (2, 3, {"region": None}), (2, 4, {"status": "Lost", "region": "n"}))
    profile = load_profile()
    found = refused_lines.unlisted_values_of(ol.cleaned_lines(lines, profile), profile)
    assert {tuple(r) for r in found.collect()} == {("region", "far north", 3, 2, 2), ("status", "lost", 1, 1, 1)}


def test_restart_loads_only_waiting_batches(spark, small, scratch):
    first = {r["batch_id"]: r.asDict() for r in S.interrupted_batches_load(spark, small, scratch).collect()}
    again = {r["batch_id"]: r.asDict() for r in S.interrupted_batches_load(spark, small, scratch).collect()}
    waiting = {r["batch_id"]: r["resume_rank"] for r in ledger.pending_batches(spark, small).collect()}
    sent = {r["batch_id"] for r in tables.order_rows(spark, small).select("batch_id").distinct().collect()}
    assert first == again and first
    assert {b: r["resume_rank"] for b, r in first.items()} == {b: rank for b, rank in waiting.items() if b in sent}
    inputs = ol.order_inputs(spark, small)
    inputs.lines = inputs.lines.where(F.col("batch_id").isin(list(first)))
    valid = ol.bucketed_lines(inputs, load_profile()).where("bucket = 'valid'").groupBy("batch_id").count()
    assert {r["batch_id"]: r["count"] for r in valid.collect()} == {b: r["valid_rows"] for b, r in first.items() if r["valid_rows"]}


def test_only_cleaned_texts_are_stored(spark, small):
    texts = {f"v_{c.name}" for c in load_profile().columns if c.type == "string"}
    assert set(spark.read.parquet(*ol.clean_strings(spark, small).inputFiles()).columns) == {"batch_id", "row_no"} | texts


def test_only_what_tells_unlisted_values_is_stored(spark, small):
    stored = set(spark.read.parquet(*refused_lines.synonym_candidates(spark, small).inputFiles()).columns)
    assert stored == {"batch_id", "invalid", "reasons"} | {f"{part}_{c}" for part in ("v", "ve") for c in ("region", "category", "status")}
