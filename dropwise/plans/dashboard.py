"""Composite read-side results: the dashboard bundle under one filter, the dataset's
metadata, and the load report of a set of batches."""
from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropwise.operators import accounting
from dropwise.operators.dedupe import with_buckets
from dropwise.plans import analytics as A
from dropwise.plans import order_load as ol
from dropwise.plans.records import RecordFilters
from dropwise.profile import load_profile
from dropwise.sources import tables


def dashboard(spark: SparkSession, folder: str,
              filters: RecordFilters = RecordFilters()) -> dict[str, DataFrame]:
    """Every dashboard result set over one filtered base of stored orders.

    The base is pruned to the columns the results use and persisted once, so the nine
    aggregates scan it instead of the table nine times."""
    cols = ["order_date", "order_month", "region", "city", "category", "status", "quantity",
            "revenue", "delivery_days", "sla_breached"]
    base = filters.apply(tables.loaded_orders(spark, folder)).select(*cols).persist(
        StorageLevel.MEMORY_AND_DISK)
    return {
        "kpis": A.kpis_of(base),
        "monthly": A.monthly_of(base),
        "by_category": A.revenue_by_of(base, "category"),
        "by_region": A.revenue_by_of(base, "region"),
        "top_cities": A.revenue_by_of(base, "city", 10),
        "by_status": A.count_by_of(base, "status"),
        "sla_by_region": A.sla_by_region_of(base),
        "date_range": base.agg(F.min("order_date").alias("min_date"),
                               F.max("order_date").alias("max_date")),
        "category_month": A.category_month_of(base),
    }


def dataset_meta(spark: SparkSession, folder: str) -> dict:
    """The profile's columns and title with the filter options and date range."""
    profile = load_profile()
    return {
        "name": profile.name, "title": profile.title, "key": profile.key,
        "columns": [{"name": c.name, "type": c.type, "required": c.required}
                    for c in profile.columns],
        "filter_options": A.filter_options(spark, folder),
        "date_range": A.date_range(spark, folder),
    }


def load_report(spark: SparkSession, folder: str, sample_rejects: int = 8) -> dict[str, DataFrame]:
    """What a load of the order rows would do: per-batch accounting, issues by column and
    type, and the first rejected lines of each batch (a fixed-size sample per batch)."""
    profile = load_profile()
    lines, duplicates = ol.judged_lines(ol.order_inputs(spark, folder), profile)
    summary = accounting.batch_summary(lines, profile, duplicates)
    rej = ol.rejected_rows_of(with_buckets(lines, duplicates), profile)
    first = rej.withColumn("_n", F.row_number().over(
        Window.partitionBy("batch_id").orderBy("row_number"))).where(F.col("_n") <= sample_rejects)
    return {"accounting": accounting.batch_stats(summary),
            "issues": accounting.issue_counts(summary),
            "first_rejects": first.drop("_n")}
