"""All stored orders as numbered CSV files in one continuous order, with a list to check them against."""
from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.operators.numbering import numbered_in_order
from dropwise.plans.store import CSV_QUOTING
from dropwise.session import stage, store_root_for
from dropwise.sources import tables

ORDERS_PER_FILE = 5_000


def export_all(orders: DataFrame, path: str, orders_per_file: int = ORDERS_PER_FILE) -> DataFrame:
    """Write every order below the new folder ``path``; returns the list of files.

    Orders are sorted by date and id and cut into files of ``orders_per_file``, of which only the last
    may hold fewer. File n is the one CSV file in ``orders/file_no=n``. The list is written last, as
    ``files``: an export without it is not complete."""
    columns = [c for c in tables.ORDER_COLUMNS if c != "batch_id"]
    place = numbered_in_order(orders.select(*columns), "order_date", "order_id")
    rows = stage(place.withColumn("file_no", F.ceil(F.col("position") / orders_per_file).cast("int")))
    (rows.repartitionByRange("file_no").sortWithinPartitions("file_no", "position").drop("position")
     .write.partitionBy("file_no").options(**CSV_QUOTING).option("dateFormat", "yyyy-MM-dd").csv(f"{path}/orders"))
    ends = [f("order_" + part, "position").alias(f"{end}_order_{part}") for part in ("id", "date")
            for end, f in (("first", F.min_by), ("last", F.max_by))]
    files = rows.groupBy("file_no").agg(F.min("position").alias("first_position"), F.count("*").alias("orders"), *ends,
                                        F.sum("revenue").cast("decimal(24,2)").alias("revenue"))
    return stage(files, f"{path}/files")


def full_order_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Hand over all stored orders as CSV files; one row per file, with what it must hold."""
    return export_all(tables.loaded_orders(spark, folder), path or f"{store_root_for(spark, folder, 'full-export')}/{uuid.uuid4().hex}")


FULL_ORDER_EXPORT_SQL = """
WITH placed AS (SELECT *, ROW_NUMBER() OVER (ORDER BY order_date NULLS FIRST, order_id NULLS FIRST) AS place FROM loaded_orders)
SELECT CAST((place - 1) // 5000 + 1 AS INT) AS file_no, MIN(place) AS first_position, COUNT(*) AS orders,
       ARG_MIN(order_id, place) AS first_order_id, ARG_MAX(order_id, place) AS last_order_id,
       ARG_MIN(order_date, place) AS first_order_date, ARG_MAX(order_date, place) AS last_order_date,
       CAST(SUM(revenue) AS DECIMAL(24,2)) AS revenue
FROM placed GROUP BY ALL
"""
