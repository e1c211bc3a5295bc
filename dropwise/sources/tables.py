"""Parquet tables of the order domain, read with fixed schemas (never inferred).

Every reader takes the folder holding the tables, so the same code runs on a laptop
folder or a cluster's object store. Column pruning and filters applied by callers reach
the Parquet scan through Catalyst.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE_TEXT_COLUMNS = ("order_id", "order_date", "region", "state", "city", "category",
                        "product", "quantity", "unit_price", "status", "delivery_days")

ORDER_ROWS_SCHEMA = ("batch_id BIGINT, row_no BIGINT, "
                     + ", ".join(f"{c} STRING" for c in PROFILE_TEXT_COLUMNS))
BATCHES_SCHEMA = ("batch_id BIGINT, file_name STRING, source STRING, received_at TIMESTAMP, "
                  "size_bytes BIGINT")
BATCH_EVENTS_SCHEMA = ("event_id BIGINT, batch_id BIGINT, event_at TIMESTAMP, status STRING, "
                       "stage STRING, message STRING")
BATCH_MANIFESTS_SCHEMA = "manifest_id BIGINT, batch_id BIGINT, line_count BIGINT"
DROP_FILES_SCHEMA = "file_id BIGINT, file_name STRING, received_at TIMESTAMP, content BINARY"
ORDERS_SCHEMA = ("order_id STRING, batch_id BIGINT, order_date DATE, region STRING, "
                 "state STRING, city STRING, category STRING, product STRING, quantity INT, "
                 "unit_price DECIMAL(12,2), status STRING, delivery_days INT, "
                 "revenue DECIMAL(14,2), order_month STRING, sla_breached BOOLEAN")

SCHEMAS = {
    "order_rows": ORDER_ROWS_SCHEMA,
    "batches": BATCHES_SCHEMA,
    "batch_events": BATCH_EVENTS_SCHEMA,
    "batch_manifests": BATCH_MANIFESTS_SCHEMA,
    "drop_files": DROP_FILES_SCHEMA,
    "resend_files": DROP_FILES_SCHEMA,
    "loaded_orders": ORDERS_SCHEMA,
}
ORDER_COLUMNS = [f.split()[0] for f in ORDERS_SCHEMA.split(", ")]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the domain tables, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_rows")


def batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "batches")


def batch_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "batch_events")


def batch_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "batch_manifests")


def drop_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drop_files")


def resend_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded files that send stored orders again."""
    return read_table(spark, folder, "resend_files")


def loaded_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loaded_orders")


def input_lines(rows: DataFrame) -> DataFrame:
    """Distinct input lines: a re-delivered (batch_id, row_no) pair is one line.

    A pair always carries the same values, so any one copy stands for the line. The
    aggregate is partial per task, so heavily repeated pairs are collapsed before the
    shuffle."""
    return rows.distinct()


def arrival_order(batch_table: DataFrame, id_col: str = "batch_id") -> DataFrame:
    """(batch_id, arrival) where arrival sorts batches by (received_at, id)."""
    return batch_table.select(F.col(id_col).alias("batch_id"),
                              F.struct(F.col("received_at").alias("at"),
                                       F.col(id_col).alias("id")).alias("arrival"))
