"""The order store: append-only tables written by the loads, made visible by the ledger.

Layout under one root folder (a shared file system path on a cluster):
  orders/     clean orders       one folder per run
  rejected/   rejected rows      one folder per run
  issues/     issue counts       one folder per run
  processed/  clean CSV          per run and batch, part files with header, in line order
  rejected_csv/  rejected CSV    likewise
  raw/        uploaded files     the bytes of every accepted file, one folder per run
  ledger/     status entries     append-only, one folder per write
  staging/    cleaned lines and duplicates of a run; all outputs are derived from them

A run writes its data first and its COMPLETED ledger entries last, all in one write. Readers take
the last completed run of each batch, unless the batch was queued again since: that hides it. So a
batch is seen whole or not at all, it stays visible while it is loaded again, and what a failed run
left is never seen. Nothing is deleted or rewritten in place.
"""
from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.functions.text import trim_ws
from dropwise.operators import accounting
from dropwise.operators.dedupe import with_buckets
from dropwise.plans import order_load as ol
from dropwise.plans.ledger import batch_status_of, distinct_events, pending_batches
from dropwise.profile import DatasetProfile, load_profile
from dropwise.session import materialize, store_root_for
from dropwise.sources import tables

LEDGER_SCHEMA = ("batch_id BIGINT, run_id STRING, status STRING, stage STRING, "
                 "event_at TIMESTAMP, event_id BIGINT, message STRING, total_rows BIGINT, "
                 "valid_rows BIGINT, invalid_rows BIGINT, duplicate_rows BIGINT, "
                 "success_rate DOUBLE, quality_score DOUBLE")
STATS_COLUMNS = ["batch_id", "total_rows", "valid_rows", "invalid_rows", "duplicate_rows",
                 "success_rate", "quality_score"]

SHARE_COLUMNS = ("success_rate", "quality_score")


class OrderStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    # ---- ledger -----------------------------------------------------------------
    def ledger(self) -> DataFrame:
        if not self._exists("ledger"):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path("ledger"))

    def append_ledger(self, entries: DataFrame) -> None:
        """Append entries in a folder of their own (a retried write replaces only it)."""
        folder = self.path(f"ledger/w={uuid.uuid4().hex}")
        entries.select(*[F.col(f.split()[0]) for f in LEDGER_SCHEMA.split(", ")]) \
            .write.mode("overwrite").parquet(folder)

    def current(self, *statuses: str) -> DataFrame:
        """Latest ledger entry per batch, among those with one of ``statuses`` if any are given."""
        entries = self.ledger()
        if statuses:
            entries = entries.where(F.col("status").isin(*statuses))
        order = F.struct("event_at", "event_id")
        return entries.groupBy("batch_id").agg(
            F.max_by(F.struct(*[c for c in entries.columns if c != "batch_id"]), order)
            .alias("e")).select("batch_id", "e.*")

    def completed(self) -> DataFrame:
        """The entry of each batch's visible run: its last completed one, unless it was queued since."""
        return self.current("COMPLETED", "QUEUED").where(F.col("status") == "COMPLETED")

    def published(self) -> DataFrame:
        """(batch_id, run_id) of the visible runs."""
        return self.completed().select("batch_id", "run_id")

    def _visible(self, name: str) -> DataFrame | None:
        if not self._exists(name):
            return None
        data = self.spark.read.parquet(self.path(name))
        return data.join(self.published(), ["batch_id", "run_id"], "left_semi")

    def accepted_files(self) -> DataFrame | None:
        """The uploaded files whose bytes the store keeps: file_id, received_at, fingerprint."""
        if not self._exists("raw"):
            return None
        return self.spark.read.parquet(self.path("raw")).select("file_id", "received_at", "fingerprint").distinct()

    def judged(self, name: str) -> DataFrame:
        """The cleaned ``lines`` or the ``duplicates`` of the visible runs."""
        staged = self.spark.read.option("basePath", self.path("staging")).parquet(self.path(f"staging/*/{name}"))
        return staged.join(self.published(), ["batch_id", "run_id"], "left_semi").drop("run_id")

    def orders(self) -> DataFrame | None:
        """Visible clean orders (published runs only)."""
        return self._visible("orders")

    def rejected(self) -> DataFrame | None:
        return self._visible("rejected")

    def issues(self) -> DataFrame | None:
        return self._visible("issues")


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _entries(batches: DataFrame, run_id: str | None, status: str, stage: str, event_id: int = 1,
             message: str | None = None, stats: DataFrame | None = None) -> DataFrame:
    """One ledger entry for each of ``batches``, with its accounting where ``stats`` has it."""
    entries = batches.select(
        "batch_id", F.lit(run_id).cast("string").alias("run_id"), F.lit(status).alias("status"),
        F.lit(stage).alias("stage"), F.lit(_now()).alias("event_at"),
        F.lit(event_id).cast("bigint").alias("event_id"), F.lit(message).cast("string").alias("message"))
    if stats is not None:
        return entries.join(stats, "batch_id", "left")
    return entries.select("*", *(F.lit(None).cast("double" if c in SHARE_COLUMNS else "bigint").alias(c)
                                 for c in STATS_COLUMNS if c != "batch_id"))


def refusals(failed: DataFrame, displaced: DataFrame) -> DataFrame:
    """Ledger entries of files that are refused: ``failed`` (batch_id, error_code), and ``displaced``
    (batch_id), which were loaded before and are hidden first."""
    failed = failed.union(displaced.select("batch_id", F.lit("duplicate_upload")))
    entries = _entries(failed, None, "FAILED", "validating").drop("message").join(failed.withColumnRenamed("error_code", "message"), "batch_id")
    return _entries(displaced, None, "QUEUED", "reset", event_id=0).unionByName(entries)


def batch_states(spark: SparkSession, folder: str, store: OrderStore) -> DataFrame:
    """(batch_id, status) combining the input status log with this store's ledger; the
    store's own entries come after every logged event."""
    ev = distinct_events(tables.batch_events(spark, folder)).select(
        "batch_id", "status", F.lit(0).alias("src"), "event_at", "event_id")
    own = store.ledger().select("batch_id", "status", F.lit(1).alias("src"), "event_at", "event_id")
    return ev.unionByName(own).groupBy("batch_id").agg(
        F.max_by("status", F.struct("src", "event_at", "event_id")).alias("status"))


def write_run(store: OrderStore, inputs: ol.LoadInputs, batches: DataFrame, profile: DatasetProfile, today: date = ol.TODAY,
              malformed: DataFrame | None = None, refused: DataFrame | None = None,
              judge: Callable[[str], tuple[DataFrame, DataFrame]] | None = None) -> str:
    """Clean and judge the lines of ``inputs``, which are those of ``batches`` (batch_id), write every
    output and publish all of them with one ledger write. Returns the run's id.

    ``malformed`` holds lines that could not be read, as rejected rows; they count as invalid. ``refused``
    holds ledger entries to be published together with the run. ``judge`` takes the place of the usual
    rules: it stores the lines and duplicates in the folder that it gets, and returns them. A failure records FAILED entries (with
    the stage and the error) and is raised again."""
    run_id, stage = f"r{uuid.uuid4().hex}", "reading"

    def enter(name: str) -> None:
        nonlocal stage
        stage = name
        store.append_ledger(_entries(batches, run_id, "PROCESSING", stage))

    def write(frame: DataFrame, name: str) -> DataFrame:
        path = store.path(f"{name}/run_id={run_id}")
        frame.write.parquet(path)
        return store.spark.read.schema(frame.schema).parquet(path)

    enter("validating")
    try:
        judge = judge or (lambda staging: ol.judged_lines(inputs, profile, today, staging))
        lines, duplicates = judge(store.path(f"staging/run_id={run_id}"))
        enter("storing")
        bucketed = with_buckets(lines, duplicates)
        clean = write(ol.clean_orders_of(bucketed, profile), "orders")
        rejected, unread = ol.rejected_rows_of(bucketed, profile), None
        if malformed is not None:
            rejected, unread = rejected.unionByName(malformed), malformed.groupBy("batch_id").agg(F.count("*").alias("n"))
        rejected = write(rejected, "rejected")
        summary = materialize(accounting.batch_summary(lines, profile, duplicates))
        write(accounting.issue_counts(summary, unread), "issues")
        write_clean_csv(clean, store.path(f"processed/run_id={run_id}"))
        write_rejected_csv(rejected, profile, store.path(f"rejected_csv/run_id={run_id}"))
        enter("loading")
        entries = _entries(batches, run_id, "COMPLETED", "completed", stats=accounting.batch_stats(summary, unread))
        store.append_ledger(entries if refused is None else entries.unionByName(refused))
    except Exception as exc:
        store.append_ledger(_entries(batches, run_id, "FAILED", stage, message=str(exc)))
        raise
    return run_id


CSV_CLEAN_COLUMNS = [*tables.PROFILE_TEXT_COLUMNS, "revenue", "order_month", "sla_breached"]


CSV_QUOTING = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
"""Quotes within values are doubled, as other readers of CSV expect."""
NULL_TEXT = "\u0001"
"""Read as null. No value is this text, so empty text, written in quotes, stays apart from null."""


def in_line_order(rows: DataFrame, line: str) -> DataFrame:
    """Rows dealt into ranges of (batch, line), each in order.

    Every batch gets a folder, and opening files costs more than writing the rows of a small batch. So
    the number of ranges is fixed: it doesn't shrink where rows are few."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(ranges, "batch_id", line).sortWithinPartitions("batch_id", line)


def write_clean_csv(clean: DataFrame, path: str) -> None:
    """One CSV folder with header per batch, rows in line order.

    Range partitioning on (batch, line) spreads a large batch over several writer tasks;
    each batch folder's part files, taken in name order, are its rows in order."""
    (in_line_order(clean, "row_no").drop("row_no")
     .write.mode("overwrite").partitionBy("batch_id").options(**CSV_QUOTING)
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def rejected_csv_rows(rejected: DataFrame, profile: DatasetProfile) -> DataFrame:
    return rejected.select("batch_id", "row_number", "kind",
                           F.concat_ws("; ", "reasons").alias("reasons"),
                           *[F.col("raw_data").getItem(c).alias(c) for c in profile.column_names])


def write_rejected_csv(rejected: DataFrame, profile: DatasetProfile, path: str) -> None:
    """One CSV folder with header per batch, ordered by line number (range-partitioned
    like :func:`write_clean_csv`)."""
    (in_line_order(rejected_csv_rows(rejected, profile), "row_number")
     .write.mode("overwrite").partitionBy("batch_id").options(**CSV_QUOTING).option("nullValue", NULL_TEXT).csv(path))


def changed_batches(spark: SparkSession, folder: str, store: OrderStore, lines: DataFrame, logged: bool = True) -> DataFrame:
    """Batches among ``lines`` that are not loaded yet or have gained lines since they were.

    The status log of the order uploads counts as well, unless ``logged`` is false."""
    counts = lines.select("batch_id", "row_no").distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    loaded = store.completed().select("batch_id", "total_rows")
    states = batch_states(spark, folder, store) if logged else store.current().select("batch_id", "status")
    known = counts.join(states, "batch_id", "left").join(loaded, "batch_id", "left")
    unfinished = F.coalesce(F.col("status"), F.lit("QUEUED")) != "COMPLETED"
    return known.where(unfinished | (F.col("lines") > F.col("total_rows"))).select("batch_id")


def overtaken(store: OrderStore, lines: DataFrame, arrival: DataFrame, key: str) -> DataFrame:
    """Loaded batches that hold an order which an earlier-arriving batch among ``lines`` brings as well:
    they have to be judged again. Only the keys of these lines are looked up in the store."""
    stored = store.orders()
    if stored is None:
        return lines.select("batch_id").limit(0)
    own = F.struct(F.lit(None).cast("timestamp").alias("at"), F.col("batch_id").alias("id"))
    arrived = lambda frame: frame.join(arrival, "batch_id", "left").withColumn("arrival", F.coalesce("arrival", own))
    since = (arrived(lines.select("batch_id", F.upper(trim_ws(F.col(key))).alias(key)))
             .groupBy(key).agg(F.min("arrival").alias("since")))
    return (arrived(stored.select("batch_id", key)).join(since, key)
            .where(F.col("arrival") > F.col("since")).select("batch_id").distinct())


def with_stored(store: OrderStore, inputs: ol.LoadInputs, batches: DataFrame, key: str) -> ol.LoadInputs:
    """``inputs`` whose history also holds what the store has from all but these ``batches``."""
    stored = store.orders()
    if stored is None:
        return inputs
    others = stored.join(batches, "batch_id", "left_anti").select(key, "batch_id")
    return replace(inputs, history=inputs.history.select(key, "batch_id").union(others))


def reload(store: OrderStore, inputs: ol.LoadInputs, changed: DataFrame, today: date = ol.TODAY, profile: DatasetProfile | None = None) -> None:
    """Load the ``changed`` batches, and again every batch that they overtake, as one run.

    Only these batches are cleaned. The orders that the store holds from all others count as
    stored, like the history, so an order id is never stored twice, in whatever order batches
    or their lines are delivered."""
    profile = profile or load_profile()
    changed = materialize(changed)
    if changed.isEmpty():
        return
    if store.orders() is not None:
        new = inputs.lines.join(changed, "batch_id", "left_semi")
        changed = materialize(changed.union(overtaken(store, new, inputs.arrival, profile.key)).distinct())
    inputs = replace(with_stored(store, inputs, changed, profile.key), lines=inputs.lines.join(changed, "batch_id", "left_semi"))
    write_run(store, inputs, changed, profile, today)


def read_rejected_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.schema(schema).options(**CSV_QUOTING).option("multiLine", True)
            .option("nullValue", NULL_TEXT).csv(path))


def load_batches(spark: SparkSession, folder: str, store_root: str,
                 batch_ids: list[int] | None = None, today: date = ol.TODAY,
                 inputs: ol.LoadInputs | None = None, profile: DatasetProfile | None = None) -> DataFrame:
    """Load every batch of order rows (or only ``batch_ids``) that is not COMPLETED or has
    gained lines since, judged in arrival order against the stored history and earlier batches.
    Idempotent: a second run over the same lines writes nothing. Returns the ledger's accounting
    of every batch present in the order rows.

    ``profile`` says what the lines hold (by default, orders). Each profile needs a store of its own, and
    the status log tells of orders only."""
    store = OrderStore(spark, store_root)
    inputs = inputs or ol.order_inputs(spark, folder, profile)
    changed = changed_batches(spark, folder, store, inputs.lines, logged=profile is None)
    if batch_ids is not None:
        changed = changed.where(F.col("batch_id").isin(batch_ids))
    reload(store, inputs, changed, today, profile)
    return accounting_of(spark, store, inputs.lines.select("batch_id").distinct())


def accounting_of(spark: SparkSession, store: OrderStore, batches: DataFrame) -> DataFrame:
    return store.completed().select(*STATS_COLUMNS).join(batches, "batch_id", "left_semi")


def retry_batches(spark: SparkSession, folder: str, store_root: str,
                  batch_ids: list[int] | None = None) -> DataFrame:
    """Retry failed batches: only batches whose latest status is FAILED are accepted
    (others are refused with an error). Their earlier outputs are hidden by a QUEUED
    ledger entry, then they are loaded again as a new run."""
    store = OrderStore(spark, store_root)
    failed = batch_states(spark, folder, store).where(F.col("status") == "FAILED").select("batch_id")
    if batch_ids is not None:
        asked = spark.createDataFrame([(b,) for b in batch_ids], "batch_id BIGINT")
        refused = [r["batch_id"] for r in asked.join(failed, "batch_id", "left_anti").collect()]
        if refused:
            raise ValueError(f"only failed batches can be retried; refused: {refused}")
        failed = asked
    inputs = ol.order_inputs(spark, folder)
    todo = materialize(failed.join(inputs.lines, "batch_id", "left_semi"))
    store.append_ledger(_entries(todo, None, "QUEUED", "queued", event_id=0, message="retry"))
    reload(store, inputs, todo)
    return accounting_of(spark, store, todo)


def reset_batch(spark: SparkSession, store_root: str, batch_id: int) -> None:
    """Hide one batch's stored output (orders, rejects, issues) and clear its counts: a
    QUEUED ledger entry without a run. Resetting twice equals resetting once."""
    store = OrderStore(spark, store_root)
    batch = spark.createDataFrame([(batch_id,)], "batch_id BIGINT")
    store.append_ledger(_entries(batch, None, "QUEUED", "reset", event_id=0))


def all_orders(spark: SparkSession, folder: str, store_root: str) -> DataFrame:
    """The history together with the published orders of a store.

    The load never stores an order id that either of them holds, so ids stay unique. Dashboard
    results of this frame (``kpis_of`` and the like) cover what was just loaded."""
    history = tables.loaded_orders(spark, folder).select(*tables.ORDER_COLUMNS)
    loaded = OrderStore(spark, store_root).orders()
    return history if loaded is None else history.unionByName(loaded.select(*tables.ORDER_COLUMNS))


# ---- jobs --------------------------------------------------------------------

def loaded_orders_merge(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load what is new (if anything), then return all orders: the history and the loaded ones."""
    root = store_root or store_root_for(spark, folder)
    load_batches(spark, folder, root)
    return all_orders(spark, folder, root)


def multi_batch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per loading batch of the merged order set: orders, units, revenue and origin."""
    hist = tables.loaded_orders(spark, folder)
    merged = hist.withColumn("_h", F.lit(True)).select(*tables.ORDER_COLUMNS, "_h").unionByName(
        ol.clean_orders(spark, folder).join(hist.select("order_id"), "order_id", "left_anti")
        .select(*tables.ORDER_COLUMNS).withColumn("_h", F.lit(False)))
    return merged.groupBy("batch_id").agg(
        F.when(F.max("_h"), "history").otherwise("new").alias("origin"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(24,2)").alias("revenue"))


def batch_reset(spark: SparkSession, folder: str, batch_id: int | None = None,
                store_root: str | None = None) -> DataFrame:
    """Reset one batch (default: the smallest id of the history) and return the history without
    it. What the store holds of the batch is hidden as well: orders, rejected rows and counts."""
    orders = tables.loaded_orders(spark, folder)
    if batch_id is None:
        batch_id = orders.agg(F.min("batch_id")).first()[0]
    if batch_id is None:
        return orders
    reset_batch(spark, store_root or store_root_for(spark, folder), batch_id)
    return orders.where(F.col("batch_id") != F.lit(batch_id))


def batch_resume(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load the batches that were queued or interrupted; returns them in the order they are run.

    They are loaded in one run with all others that wait, each judged against those before it."""
    load_batches(spark, folder, store_root or store_root_for(spark, folder))
    return pending_batches(spark, folder)


def interrupted_batches_load(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """After a restart, load only the batches that were queued or cut off, into a store of their
    own; failed batches are left alone and their order ids stay free. Returns the accounting of
    each loaded batch with its place in the queue. What an attempt left unpublished is never
    visible, and a second start finds nothing to do."""
    waiting = materialize(pending_batches(spark, folder).select("batch_id", "resume_rank"))
    inputs = ol.order_inputs(spark, folder)
    inputs = replace(inputs, lines=inputs.lines.join(waiting, "batch_id", "left_semi"))
    root = store_root or store_root_for(spark, folder, "resumed-store")
    return (load_batches(spark, folder, root, inputs=inputs).join(waiting, "batch_id")
            .select("batch_id", "resume_rank", *STATS_COLUMNS[1:]))


def order_batch_load(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load all new order batches into the store; per-batch accounting from the ledger."""
    return load_batches(spark, folder, store_root or store_root_for(spark, folder))


CLEAN_CSV_SCHEMA = ("order_id STRING, order_date DATE, region STRING, state STRING, city STRING, "
                    "category STRING, product STRING, quantity INT, unit_price DECIMAL(12,2), "
                    "status STRING, delivery_days INT, revenue DECIMAL(14,2), order_month STRING, "
                    "sla_breached BOOLEAN, run_id STRING, batch_id BIGINT")


def clean_csv_export(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load (if needed), then read back the published clean CSV files: the rows written."""
    root = store_root or store_root_for(spark, folder)
    load_batches(spark, folder, root)
    store = OrderStore(spark, root)
    if not store._exists("processed"):
        return spark.createDataFrame([], CLEAN_CSV_SCHEMA).drop("run_id")
    rows = (spark.read.schema(CLEAN_CSV_SCHEMA).options(**CSV_QUOTING).option("multiLine", True)
            .option("dateFormat", "yyyy-MM-dd").csv(store.path("processed")))
    return (rows.join(store.published(), ["batch_id", "run_id"], "left_semi")
            .select("batch_id", *CSV_CLEAN_COLUMNS))


def rejected_csv_export(spark: SparkSession, folder: str,
                        store_root: str | None = None) -> DataFrame:
    """Load (if needed), then read back the published rejected CSV files."""
    profile = load_profile()
    root = store_root or store_root_for(spark, folder)
    load_batches(spark, folder, root)
    store = OrderStore(spark, root)
    schema = ("row_number BIGINT, kind STRING, reasons STRING, "
              + ", ".join(f"{c} STRING" for c in profile.column_names)
              + ", run_id STRING, batch_id BIGINT")
    if not store._exists("rejected_csv"):
        return spark.createDataFrame([], schema).drop("run_id")
    rows = read_rejected_csv(spark, store.path("rejected_csv"), schema)
    return (rows.join(store.published(), ["batch_id", "run_id"], "left_semi")
            .select("batch_id", "row_number", "kind", "reasons", *profile.column_names))


def batch_retry(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Retry every batch whose logged status is FAILED and that has order rows; returns
    their accounting. They are queued, which hides what the store holds of them, and loaded
    together with all others that wait, so that each is judged against those before it. Batches
    that were loaded since they failed are not loaded again."""
    root = store_root or store_root_for(spark, folder)
    store = OrderStore(spark, root)
    logged = batch_status_of(tables.batches(spark, folder), tables.batch_events(spark, folder))
    failed = (logged.where(F.col("status") == "FAILED").select("batch_id")
              .join(tables.order_rows(spark, folder).select("batch_id"), "batch_id", "left_semi"))
    still = (failed.join(batch_states(spark, folder, store), "batch_id")
             .where(F.col("status") == "FAILED").select("batch_id"))
    store.append_ledger(_entries(still, None, "QUEUED", "queued", event_id=0, message="retry"))
    load_batches(spark, folder, root)
    return accounting_of(spark, store, failed)


def ledger_shares(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Per batch of the load: lines loaded, rejected as invalid and dropped as duplicates,
    as counts and percentage shares."""
    return ol.ledger_shares_of(order_batch_load(spark, folder, store_root))


BATCH_RESET_SQL = """
SELECT * FROM loaded_orders WHERE batch_id <> (SELECT MIN(batch_id) FROM loaded_orders)
"""
