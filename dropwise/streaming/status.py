"""Batch status maintained continuously from the status log read as a stream.

Stateful plan: ``dropDuplicates(event_id)`` ignores replayed events, and a grouped
aggregate keeps, per batch, the event with the greatest (event_at, event_id) and the count
of distinct events; a late, older event never replaces the latest one. State is
checkpointed, so a restart continues from it. Each trigger's full snapshot is written to
its own epoch folder; the latest epoch is the current status.

The deduplication state holds one entry per event id (the status log is small: a few
events per upload)."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.session import store_root_for
from dropwise.streaming.ingest import stream_source

SNAPSHOT_SCHEMA = "batch_id BIGINT, status STRING, stage STRING, event_at TIMESTAMP, events BIGINT"


def _write_snapshot(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
    return write


def batch_status_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current status, stage and event time per batch after consuming the status log."""
    root = root or store_root_for(spark, folder, "status-stream")
    events = stream_source(spark, folder, "batch_events")
    state = (events.dropDuplicates(["event_id"]).groupBy("batch_id").agg(
        F.max_by(F.struct("status", "stage", "event_at"), F.struct("event_at", "event_id")).alias("last"),
        F.count(F.lit(1)).alias("events")))
    snap = f"{root}/snapshots"
    q = (state.writeStream.outputMode("complete").foreachBatch(_write_snapshot(snap))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    latest = spark.read.parquet(snap)
    last_epoch = latest.agg(F.max("epoch")).first()[0]
    return (latest.where(F.col("epoch") == last_epoch)
            .select("batch_id", F.col("last.status").alias("status"),
                    F.col("last.stage").alias("stage"), F.col("last.event_at").alias("event_at"),
                    F.col("events").cast("bigint").alias("events")))
