"""The load job writes the store once, publishes by ledger, and retries only failed batches."""
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dropwise.plans import order_load as ol
from dropwise.plans import store as S
from dropwise.plans.analytics import kpis_of
from dropwise.profile import load_profile
from dropwise.sources import tables


def test_load_is_idempotent_and_published(spark, small, scratch):
    first = {r["batch_id"]: r.asDict() for r in S.load_batches(spark, small, scratch).collect()}
    second = {r["batch_id"]: r.asDict() for r in S.load_batches(spark, small, scratch).collect()}
    assert first == second and first
    st = S.OrderStore(spark, scratch)
    orders = st.orders()
    assert orders.groupBy("order_id").count().where("count > 1").count() == 0
    per = {r["batch_id"]: r["count"] for r in orders.groupBy("batch_id").count().collect()}
    assert per == {b: r["valid_rows"] for b, r in first.items() if r["valid_rows"] > 0}
    assert st.ledger().where(F.col("status") == "COMPLETED").count() == len(first)


def test_reset_hides_batch_and_retry_refuses(spark, small, scratch):
    S.load_batches(spark, small, scratch)
    st = S.OrderStore(spark, scratch)
    b = st.orders().agg(F.min("batch_id")).first()[0]
    S.reset_batch(spark, scratch, b)
    S.reset_batch(spark, scratch, b)
    assert st.orders().where(F.col("batch_id") == b).count() == 0
    with pytest.raises(ValueError):
        S.retry_batches(spark, small, scratch, [b])


def test_dashboard_covers_history_and_loaded_orders(spark, small, scratch):
    merged = S.loaded_orders_merge(spark, small, scratch)
    assert merged.schema == tables.loaded_orders(spark, small).schema
    assert merged.groupBy("order_id").count().where("count > 1").count() == 0
    valid = S.order_batch_load(spark, small, scratch).agg(F.sum("valid_rows")).first()[0]
    assert valid > 0
    assert kpis_of(merged).first()["orders"] == tables.loaded_orders(spark, small).count() + valid


def test_retry_resume_and_reset_work_on_the_load_store(spark, small, scratch):
    retried = _accounts(S.batch_retry(spark, small, scratch))
    expected = _accounts(ol.batch_accounting(spark, small).select(*S.STATS_COLUMNS))
    assert retried and retried.items() <= expected.items()

    pending = {r["batch_id"] for r in S.batch_resume(spark, small, scratch).collect()}
    store = S.OrderStore(spark, scratch)
    published = {r["batch_id"] for r in store.published().collect()}
    assert pending & expected.keys() and pending & expected.keys() <= published

    batch = store.orders().agg(F.min("batch_id")).first()[0]
    S.batch_reset(spark, small, batch, scratch)
    for frame in (store.orders(), store.rejected(), store.issues()):
        assert frame.where(F.col("batch_id") == batch).isEmpty()
    entry = store.current().where(F.col("batch_id") == batch).first()
    assert entry["status"] == "QUEUED" and entry["total_rows"] is None


def _failing(inputs):
    """Inputs whose lines cannot be read (made-up failure)."""
    broken = F.when(F.col("row_no") > 0, F.raise_error(F.lit("storage read failed " + "x" * 3000))).otherwise(F.col("city"))
    return replace(inputs, lines=inputs.lines.withColumn("city", broken))


def test_failed_run_is_recorded_and_invisible(spark, small, scratch):
    inputs, st = ol.order_inputs(spark, small), S.OrderStore(spark, scratch)
    b = inputs.lines.first()["batch_id"]
    with pytest.raises(Exception):
        S.write_run(st, _failing(inputs), spark.createDataFrame([(b,)], "batch_id BIGINT"), load_profile())
    cur = st.current().where(F.col("batch_id") == b).first()
    assert cur["status"] == "FAILED" and cur["stage"] == "validating"
    assert "storage read failed" in cur["message"] and "x" * 3000 in cur["message"]
    assert st.orders() is None or st.orders().where(F.col("batch_id") == b).count() == 0


def test_orders_stay_visible_while_their_batch_is_loaded_again(spark, small, scratch):
    S.load_batches(spark, small, scratch)
    store, inputs = S.OrderStore(spark, scratch), ol.order_inputs(spark, small)
    before, batches = _contents(store), store.published().select("batch_id")
    store.append_ledger(S._entries(batches, "r-cut-off", "PROCESSING", "validating"))
    assert _contents(store) == before
    with pytest.raises(Exception):
        S.reload(store, _failing(inputs), batches)
    assert _contents(store) == before
    S.reload(store, inputs, batches)
    assert _contents(store) == before
    stages = {r["stage"] for r in store.ledger().where("status = 'PROCESSING'").select("stage").distinct().collect()}
    assert stages == {"validating", "storing", "loading"}


def _accounts(frame):
    return {r["batch_id"]: r.asDict() for r in frame.collect()}


def _contents(store):
    return {tuple(r) for r in store.orders().select("order_id", "batch_id", "row_no").collect()}


def _compare_with_one_load(spark, small, scratch, deliveries):
    """Loads after each delivery end with what one load of all lines gives."""
    full = ol.order_inputs(spark, small)
    for lines in deliveries(full.lines, full.arrival):
        got = S.load_batches(spark, small, f"{scratch}/parts", inputs=replace(full, lines=lines))
    want = S.load_batches(spark, small, f"{scratch}/whole")
    parts, whole = (S.OrderStore(spark, f"{scratch}/{name}") for name in ("parts", "whole"))
    assert _accounts(got) == _accounts(want)
    assert _contents(parts) == _contents(whole)
    assert parts.orders().groupBy("order_id").count().where("count > 1").isEmpty()


def test_lines_that_arrive_after_a_load_are_loaded(spark, small, scratch):
    _compare_with_one_load(spark, small, scratch, lambda lines, _: [lines.where("row_no % 2 = 0"), lines])


def test_batch_received_first_but_delivered_last_keeps_its_orders(spark, small, scratch):
    def deliveries(lines, arrival):
        present = arrival.join(lines, "batch_id", "left_semi").orderBy("arrival").select("batch_id").collect()
        early = [r["batch_id"] for r in present[:len(present) // 2]]
        return [lines.where(~F.col("batch_id").isin(early)), lines]
    _compare_with_one_load(spark, small, scratch, deliveries)


def test_exported_csv_holds_the_raw_values(spark, small, scratch):
    lines = {(r["batch_id"], r["row_no"]): r for r in ol.order_inputs(spark, small).lines.collect()}
    rejected = S.rejected_csv_export(spark, small, scratch).collect()
    assert rejected
    columns = load_profile().column_names
    for row in rejected:
        raw = lines[row["batch_id"], row["row_number"]]
        assert [row[c] for c in columns] == [raw[c] for c in columns]


def test_csv_keeps_quotes_commas_empty_and_null_apart(spark, scratch):
    values = ['say "hi", twice', "", None, "a\nb", " padded "]
    profile = load_profile()
    raw = [(1, n, "invalid", ["r"], {c: v for c in profile.column_names}) for n, v in enumerate(values)]
    frame = spark.createDataFrame(raw, "batch_id BIGINT, row_number BIGINT, kind STRING, reasons ARRAY<STRING>, raw_data MAP<STRING, STRING>")
    S.write_rejected_csv(frame, profile, f"{scratch}/csv")
    schema = "row_number BIGINT, kind STRING, reasons STRING, " + ", ".join(f"{c} STRING" for c in profile.column_names)
    back = S.read_rejected_csv(spark, f"{scratch}/csv", schema).orderBy("row_number").collect()
    assert [r[profile.column_names[0]] for r in back] == values


def test_folders_of_many_small_batches_are_shared_among_tasks(spark, scratch):
    clean = spark.range(60).select(F.col("id").alias("batch_id"), F.lit(2).alias("row_no"), F.lit("x").alias("product"))
    S.write_clean_csv(clean, f"{scratch}/clean")
    files = [path.name for path in Path(scratch).glob("clean/batch_id=*/part-*")]
    assert len(files) == 60 and len({name.split("-")[1] for name in files}) > 4
