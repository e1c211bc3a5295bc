"""Upload ledger: the current state of every batch from its status log.

The log has repeated rows and arrives out of order; the latest event of a batch is the
one with the greatest (event_at, event_id). Everything is one grouped aggregate per
batch (``max_by`` over an ordered struct), so the log is never sorted as a whole."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropwise.sources import tables

MESSAGE_MAX = 2000
PENDING = ("QUEUED", "PROCESSING")


def distinct_events(events: DataFrame) -> DataFrame:
    """Repeated deliveries of an event (same event_id) count once."""
    return events.dropDuplicates(["event_id"])


def latest_status_of(events: DataFrame) -> DataFrame:
    """(batch_id, status, stage, event_at, message, started_at, attempts, events) per batch."""
    order = F.struct("event_at", "event_id")
    failed = F.col("status") == "FAILED"
    return events.groupBy("batch_id").agg(
        F.max_by(F.struct("status", "stage", "event_at", "message"), order).alias("last"),
        F.max_by(F.when(failed, F.col("message")), F.when(failed, order)).alias("fail_msg"),
        F.min(F.when(F.col("status") == "PROCESSING", F.col("event_at"))).alias("started_at"),
        F.count_distinct(F.when(F.col("status") == "QUEUED", F.col("event_id"))).alias("queued"),
        F.count_distinct("event_id").alias("events"))


def batch_status_of(batch_table: DataFrame, events: DataFrame) -> DataFrame:
    st = latest_status_of(distinct_events(events))
    j = batch_table.select("batch_id", "received_at").join(st, "batch_id", "left")
    status = F.coalesce(F.col("last.status"), F.lit("QUEUED"))
    return j.select(
        "batch_id", status.alias("status"), F.col("last.stage").alias("stage"),
        F.when(status == "FAILED", F.substring(F.col("fail_msg"), 1, MESSAGE_MAX)).alias("error_message"),
        "received_at", "started_at",
        F.when(status == "COMPLETED", F.col("last.event_at")).alias("completed_at"),
        F.greatest(F.coalesce(F.col("queued"), F.lit(0)), F.lit(1)).cast("int").alias("attempts"))


def batch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest status, stage, failure message, start/finish times and attempts per batch."""
    return batch_status_of(tables.batches(spark, folder), tables.batch_events(spark, folder))


def pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches whose work was queued or interrupted, in the order they must be re-run."""
    st = batch_status(spark, folder).where(F.col("status").isin(*PENDING))
    w = Window.orderBy("received_at", "batch_id")
    return st.select("batch_id", F.col("status").alias("latest_status"),
                     F.col("stage").alias("latest_stage"), "received_at",
                     F.row_number().over(w).cast("int").alias("resume_rank"))


def upload_history(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """The newest uploads with their status; the status log is aggregated for those
    batches only."""
    b = tables.batches(spark, folder)
    top = b.orderBy(F.desc("received_at"), F.desc("batch_id")).limit(limit)
    ev = tables.batch_events(spark, folder).join(
        F.broadcast(top.select("batch_id")), "batch_id", "left_semi")
    st = batch_status_of(top, ev).select("batch_id", "status")
    w = Window.orderBy(F.desc("received_at"), F.desc("batch_id"))
    return (top.join(st, "batch_id")
            .select(F.row_number().over(w).cast("int").alias("rank"), "batch_id", "file_name",
                    "received_at", "status", "size_bytes"))


# ---- the same result stated in SQL over the status log (cross-check) ----------------

BATCH_STATUS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM batch_events),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY event_at DESC, event_id DESC) AS rn
      FROM ev),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY event_at DESC, event_id DESC) AS rn
      FROM ev WHERE status = 'FAILED'),
a AS (SELECT batch_id, MIN(event_at) FILTER (WHERE status = 'PROCESSING') AS started_at,
             COUNT(DISTINCT event_id) FILTER (WHERE status = 'QUEUED') AS queued
      FROM ev GROUP BY batch_id)
SELECT b.batch_id, COALESCE(r.status, 'QUEUED') AS status, r.stage,
       CASE WHEN r.status = 'FAILED' THEN substring(f.message, 1, 2000) END AS error_message,
       b.received_at, a.started_at,
       CASE WHEN r.status = 'COMPLETED' THEN r.event_at END AS completed_at,
       CAST(GREATEST(COALESCE(a.queued, 0), 1) AS INTEGER) AS attempts
FROM batches b
LEFT JOIN r ON r.batch_id = b.batch_id AND r.rn = 1
LEFT JOIN f ON f.batch_id = b.batch_id AND f.rn = 1
LEFT JOIN a ON a.batch_id = b.batch_id
"""

PENDING_BATCHES_SQL = f"""
WITH s AS ({BATCH_STATUS_SQL})
SELECT batch_id, status AS latest_status, stage AS latest_stage, received_at,
       CAST(ROW_NUMBER() OVER (ORDER BY received_at, batch_id) AS INTEGER) AS resume_rank
FROM s WHERE status IN ('QUEUED', 'PROCESSING')
"""

UPLOAD_HISTORY_SQL = f"""
WITH s AS ({BATCH_STATUS_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY b.received_at DESC, b.batch_id DESC) AS INTEGER) AS rank,
       b.batch_id, b.file_name, b.received_at, s.status, b.size_bytes
FROM batches b JOIN s ON s.batch_id = b.batch_id
ORDER BY b.received_at DESC, b.batch_id DESC
LIMIT 20
"""
