"""Which outputs of load runs are still needed, and which only take up space."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropwise.plans.ledger import distinct_events
from dropwise.sources import tables

GRACE_DAYS = 7
"""A run that was queued less than so many days ago may still be working."""


def run_actions(events: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """(run_id, batch_id, action) of every run in a status log.

    A run starts with a QUEUED event, whose id it has, and lasts until the batch is queued again. Readers
    see the latest run of a batch that completed: 'keep'. Others are to 'wait' for while they may still be
    working, counted from the newest event of the log, and after that to 'remove'."""
    events = distinct_events(events)
    queued, place = F.col("status") == "QUEUED", F.struct("event_at", "event_id")
    in_order = Window.partitionBy("batch_id").orderBy("event_at", "event_id")
    runs = (events.withColumn("run", F.last(F.when(queued, place), ignorenulls=True).over(in_order)).where(F.col("run").isNotNull())
            .groupBy("batch_id", "run").agg(F.max(F.col("status") == "COMPLETED").alias("completed")))
    seen = runs.where("completed").groupBy("batch_id").agg(F.max("run").alias("visible"))
    now = events.agg(F.max("event_at").alias("now"))  # a single row
    waits = F.col("run.event_at") > F.col("now") - F.expr(f"INTERVAL {int(grace_days)} DAYS")
    return (runs.join(seen, "batch_id", "left").join(F.broadcast(now))
            .select(F.col("run.event_id").alias("run_id"), "batch_id",
                    F.when(F.col("run") == F.col("visible"), "keep").when(waits, "wait").otherwise("remove").alias("action")))


def store_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """What a clean-up of the store does with each run's output, and how many rows that output holds.

    This is the plan only: nothing is deleted. The store's owner removes the outputs and staged lines of
    the runs marked 'remove', and keeps uploaded files and ledger entries. An output holds the batch's stored
    orders or, without any, its delivered lines."""
    stored = tables.loaded_orders(spark, folder).groupBy("batch_id").agg(F.count("*").alias("stored"))
    lines = (tables.order_rows(spark, folder).select("batch_id", "row_no").distinct()
             .groupBy("batch_id").agg(F.count("*").alias("lines")))
    return (run_actions(tables.batch_events(spark, folder)).join(stored, "batch_id", "left").join(lines, "batch_id", "left")
            .select("run_id", "batch_id", F.coalesce("stored", "lines", F.lit(0)).cast("bigint").alias("output_rows"), "action"))


STORE_CLEANUP_SQL = """
WITH events AS (SELECT DISTINCT * FROM batch_events),
runs AS (SELECT event_id AS run_id, batch_id, event_at,
                LEAD((event_at, event_id)) OVER (PARTITION BY batch_id ORDER BY event_at, event_id) AS next_run
         FROM events WHERE status = 'QUEUED'),
ended AS (SELECT r.*, EXISTS (SELECT 1 FROM events e WHERE e.batch_id = r.batch_id AND e.status = 'COMPLETED'
                              AND (e.event_at, e.event_id) > (r.event_at, r.run_id)
                              AND (r.next_run IS NULL OR (e.event_at, e.event_id) < r.next_run)) AS completed FROM runs r),
ranked AS (SELECT *, completed AND ROW_NUMBER() OVER (PARTITION BY batch_id, completed ORDER BY event_at DESC, run_id DESC) = 1 AS visible FROM ended)
SELECT run_id, batch_id,
       COALESCE(NULLIF((SELECT COUNT(*) FROM loaded_orders o WHERE o.batch_id = r.batch_id), 0),
                (SELECT COUNT(DISTINCT row_no) FROM order_rows l WHERE l.batch_id = r.batch_id)) AS output_rows,
       CASE WHEN visible THEN 'keep' WHEN event_at > (SELECT MAX(event_at) FROM events) - INTERVAL 7 DAYS THEN 'wait' ELSE 'remove' END AS action
FROM ranked r
"""
