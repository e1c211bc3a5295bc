"""Dashboard analytics over stored orders: KPIs, grouped and monthly series, SLA metrics,
filter options and cross-checks.

Every result is a grouped aggregate (partial aggregation before the shuffle, so a hot
city or category costs one partial row per task); money is summed as exact decimals.
Rankings are computed on the aggregated rows, whose count is bounded by the number of
distinct labels, never on the orders themselves."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropwise.functions.dates import month_label
from dropwise.functions.numbers import pct_half_up, round_half_even
from dropwise.plans.records import RecordFilters
from dropwise.sources import tables

COMPLETE_STATUSES = ("Delivered", "Returned")
CANCEL_STATUSES = ("Cancelled", "Returned")
LATE_TOLERANCE_PCT = 10


def _orders(spark: SparkSession, folder: str, filters: RecordFilters | None) -> DataFrame:
    o = tables.loaded_orders(spark, folder)
    return filters.apply(o) if filters is not None else o


def _money_sum(c: str = "revenue") -> Column:
    return F.coalesce(F.sum(F.col(c)), F.lit(0).cast("decimal(24,2)")).cast("decimal(24,2)")


def _avg_half_up(total: Column, n: Column, places: int = 2) -> Column:
    """total / n in exact decimals, half-up, as double; null when n is 0."""
    q = total.cast("decimal(30,6)") / n.cast("decimal(20,0)")
    return F.when(n > 0, F.round(q, places).cast("double"))


def kpi_totals() -> list[Column]:
    """The sums and counts that the headline figures of a group of orders are made of."""
    s = F.col("status")
    return [
        F.count(F.lit(1)).alias("orders"), _money_sum().alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.count_if(s == "Delivered").alias("delivered"),
        F.count_if(s.isin(*CANCEL_STATUSES)).alias("cancel_return"),
        F.sum(F.when(s.isin(*COMPLETE_STATUSES), F.col("delivery_days"))).alias("days_sum"),
        F.count(F.when(s.isin(*COMPLETE_STATUSES), F.col("delivery_days"))).alias("days_n"),
        F.count_if(F.col("sla_breached")).alias("breached"),
        F.count("sla_breached").alias("measured")]


def kpi_columns() -> list[str | Column]:
    """The headline figures, from :func:`kpi_totals`."""
    return [
        "orders", "revenue", "units",
        F.coalesce(_avg_half_up(F.col("revenue"), F.col("orders")), F.lit(0.0)).alias("avg_order_value"),
        pct_half_up(F.col("delivered"), F.col("orders")).alias("delivered_pct"),
        pct_half_up(F.col("cancel_return"), F.col("orders")).alias("cancel_return_pct"),
        _avg_half_up(F.col("days_sum"), F.col("days_n")).alias("avg_delivery_days"),
        pct_half_up(F.col("breached"), F.col("measured"), zero=None).alias("sla_breach_pct")]


def kpis_of(orders: DataFrame) -> DataFrame:
    return orders.agg(*kpi_totals()).select(*kpi_columns())


def kpis(spark: SparkSession, folder: str, filters: RecordFilters | None = None) -> DataFrame:
    """Headline KPIs: orders, revenue, units, order value, delivered / cancelled+returned
    shares, average delivery days, SLA breach share."""
    return kpis_of(_orders(spark, folder, filters))


def monthly_of(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.col("order_month").alias("month")).agg(
        _money_sum().alias("revenue"), F.count(F.lit(1)).alias("orders"))


def monthly_revenue(spark: SparkSession, folder: str,
                    filters: RecordFilters | None = None) -> DataFrame:
    """Revenue and orders per month present in the data."""
    return monthly_of(_orders(spark, folder, filters))


def _ranked(agg: DataFrame, order: list[Column]) -> DataFrame:
    return agg.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def revenue_by_of(orders: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    agg = orders.groupBy(F.col(column).alias("label")).agg(
        _money_sum().alias("revenue"), F.count(F.lit(1)).alias("orders"))
    order = [F.desc("revenue"), F.asc("label")]
    if limit is not None:
        agg = agg.orderBy(*order).limit(limit)
    return _ranked(agg, order).select("rank", "label", "revenue", "orders")


def revenue_by_category(spark: SparkSession, folder: str,
                        filters: RecordFilters | None = None) -> DataFrame:
    """Revenue and orders per category, largest revenue first."""
    return revenue_by_of(_orders(spark, folder, filters), "category")


def revenue_by_region(spark: SparkSession, folder: str,
                      filters: RecordFilters | None = None) -> DataFrame:
    """Revenue and orders per region, largest revenue first."""
    return revenue_by_of(_orders(spark, folder, filters), "region")


def top_cities(spark: SparkSession, folder: str, filters: RecordFilters | None = None,
               limit: int = 10) -> DataFrame:
    """The cities with the highest revenue (a top-k over the per-city aggregate)."""
    return revenue_by_of(_orders(spark, folder, filters), "city", limit)


def count_by_of(orders: DataFrame, column: str) -> DataFrame:
    agg = orders.groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("orders"))
    return _ranked(agg, [F.desc("orders"), F.asc("label")]).select("rank", "label", "orders")


def count_by_status(spark: SparkSession, folder: str,
                    filters: RecordFilters | None = None) -> DataFrame:
    """Orders per status, most frequent first."""
    return count_by_of(_orders(spark, folder, filters), "status")


def sla_by_region_of(orders: DataFrame) -> DataFrame:
    agg = orders.groupBy("region").agg(
        F.count("sla_breached").alias("delivered"),
        F.count_if(F.col("sla_breached")).alias("breached"),
        F.sum("delivery_days").alias("days_sum"), F.count("delivery_days").alias("days_n"))
    avg = _avg_half_up(F.col("days_sum"), F.col("days_n"))
    return agg.select(
        "region", "delivered", "breached",
        pct_half_up(F.col("breached"), F.col("delivered")).alias("breach_pct"),
        F.when((F.col("days_n") > 0) & (F.col("days_sum") != 0), avg).alias("avg_delivery_days"))


def sla_by_region(spark: SparkSession, folder: str,
                  filters: RecordFilters | None = None) -> DataFrame:
    """Per region: deliveries measured and breached, breach share, average days."""
    return sla_by_region_of(_orders(spark, folder, filters))


def late_regions(spark: SparkSession, folder: str,
                 filters: RecordFilters | None = None) -> DataFrame:
    """Regions with measured deliveries ranked by breach share, flagged above tolerance."""
    s = sla_by_region_of(_orders(spark, folder, filters)).where(F.col("delivered") > 0)
    return _ranked(s, [F.desc("breach_pct"), F.asc("region")]).select(
        "rank", "region", "breach_pct", "delivered", "breached",
        (F.col("breach_pct") > LATE_TOLERANCE_PCT).alias("over_limit"))


def sla_by_region_month_of(orders: DataFrame) -> DataFrame:
    return orders.groupBy("region", F.col("order_month").alias("month")).agg(
        F.count("sla_breached").alias("measured"),
        F.count_if(F.col("sla_breached")).alias("breached"))


def sla_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries measured and breached per region and month."""
    return sla_by_region_month_of(tables.loaded_orders(spark, folder))


def category_month_of(orders: DataFrame) -> DataFrame:
    return orders.groupBy("category", F.col("order_month").alias("month")).agg(
        _money_sum().alias("revenue"), F.count(F.lit(1)).alias("orders"))


def category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per category and month."""
    return category_month_of(tables.loaded_orders(spark, folder))


def date_range(spark: SparkSession, folder: str,
               filters: RecordFilters | None = None) -> DataFrame:
    """First and last order date."""
    return _orders(spark, folder, filters).agg(F.min("order_date").alias("min_date"),
                                               F.max("order_date").alias("max_date"))


FILTER_COLUMNS = ("region", "category", "status", "city")


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty values of the filterable columns, sorted by code point."""
    o = tables.loaded_orders(spark, folder)
    long = o.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in FILTER_COLUMNS])).alias("s")).select("s.*")
    distinct = long.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w).cast("int"))


def consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row cross-checking order and revenue totals of the KPI row, the category and
    month series and the records. The four figures are stacked as rows and folded by one
    aggregate."""
    o = tables.loaded_orders(spark, folder)
    k = kpis_of(o).select(F.lit("kpi").alias("src"), "orders", "revenue")
    cat = revenue_by_of(o, "category").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), _money_sum().alias("revenue")
    ).select(F.lit("category").alias("src"), "orders", "revenue")
    mon = monthly_of(o).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), _money_sum().alias("revenue")
    ).select(F.lit("month").alias("src"), "orders", "revenue")
    rec = o.agg(F.count(F.lit(1)).alias("orders")).select(
        F.lit("records").alias("src"), "orders", F.lit(None).cast("decimal(24,2)").alias("revenue"))
    rows = k.unionByName(cat).unionByName(mon).unionByName(rec)

    def pick(src: str, col: str) -> Column:
        return F.max(F.when(F.col("src") == src, F.col(col)))
    out = rows.agg(
        pick("records", "orders").cast("bigint").alias("records"),
        pick("kpi", "orders").cast("bigint").alias("kpi_orders"),
        pick("category", "orders").cast("bigint").alias("category_orders"),
        pick("month", "orders").cast("bigint").alias("month_orders"),
        pick("kpi", "revenue").alias("kpi_revenue"),
        pick("category", "revenue").alias("category_revenue"),
        pick("month", "revenue").alias("month_revenue"))
    ok = ((F.col("records") == F.col("kpi_orders")) & (F.col("kpi_orders") == F.col("category_orders"))
          & (F.col("category_orders") == F.col("month_orders"))
          & (F.col("kpi_revenue") == F.col("category_revenue"))
          & (F.col("category_revenue") == F.col("month_revenue")))
    return out.withColumn("consistent", F.coalesce(ok, F.lit(False)))


def money_label(v: Column) -> Column:
    """Rupee amount text: crore (2 decimals) from 1e7, lakh (1 decimal) from 1e5, else a
    whole number with thousands separators. Rounds half to even on the double value."""
    cr = F.format_string("%.2f", round_half_even(v / F.lit(1e7), 2))
    lakh = F.format_string("%.1f", round_half_even(v / F.lit(1e5), 1))
    whole = F.format_number(round_half_even(v, 0), 0)
    body = (F.when(v >= F.lit(1e7), F.concat(cr, F.lit(" Cr")))
            .when(v >= F.lit(1e5), F.concat(lakh, F.lit(" L")))
            .otherwise(whole))
    return F.concat(F.lit("₹"), body)


def monthly_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with a 'Mon YYYY' label and a rupee amount in Cr / L / grouped units."""
    m = monthly_of(tables.loaded_orders(spark, folder))
    return m.select("month", month_label(F.col("month")).alias("month_label"),
                    money_label(F.col("revenue").cast("double")).alias("money"))


def batch_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders and revenue per loading batch with the batch's file and arrival.
    Orders are aggregated per batch before the (small) join to the batch table."""
    per_batch = tables.loaded_orders(spark, folder).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum().alias("revenue"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    b = tables.batches(spark, folder).select("batch_id", "file_name", "source", "received_at")
    return per_batch.join(b, "batch_id").select(
        "batch_id", "file_name", "source", "received_at", "orders", "revenue",
        "first_order_date", "last_order_date")


# ---- the same results stated in SQL over the stored tables (cross-checks) -----------

MONTHLY_REVENUE_SQL = """
SELECT order_month AS month, SUM(revenue) AS revenue, COUNT(*) AS orders
FROM loaded_orders GROUP BY order_month
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(revenue) DESC, category ASC) AS INTEGER) AS rank,
       category AS label, SUM(revenue) AS revenue, COUNT(*) AS orders
FROM loaded_orders GROUP BY category
"""

REVENUE_BY_REGION_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(revenue) DESC, region ASC) AS INTEGER) AS rank,
       region AS label, SUM(revenue) AS revenue, COUNT(*) AS orders
FROM loaded_orders GROUP BY region
"""

TOP_CITIES_SQL = """
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(revenue) DESC, city ASC) AS INTEGER) AS rank,
         city AS label, SUM(revenue) AS revenue, COUNT(*) AS orders
  FROM loaded_orders GROUP BY city) t
WHERE rank <= 10
"""

COUNT_BY_STATUS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, status ASC) AS INTEGER) AS rank,
       status AS label, COUNT(*) AS orders
FROM loaded_orders GROUP BY status
"""

SLA_BY_REGION_MONTH_SQL = """
SELECT region, order_month AS month, COUNT(sla_breached) AS measured,
       COUNT(*) FILTER (WHERE sla_breached) AS breached
FROM loaded_orders GROUP BY region, order_month
"""

CATEGORY_MONTH_SQL = """
SELECT category, order_month AS month, SUM(revenue) AS revenue, COUNT(*) AS orders
FROM loaded_orders GROUP BY category, order_month
"""

DATE_RANGE_SQL = """
SELECT MIN(order_date) AS min_date, MAX(order_date) AS max_date FROM loaded_orders
"""

BATCH_LINEAGE_SQL = """
SELECT o.batch_id, b.file_name, b.source, b.received_at, COUNT(*) AS orders,
       SUM(o.revenue) AS revenue, MIN(o.order_date) AS first_order_date,
       MAX(o.order_date) AS last_order_date
FROM loaded_orders o JOIN batches b ON o.batch_id = b.batch_id
GROUP BY o.batch_id, b.file_name, b.source, b.received_at
"""

FILTER_OPTIONS_SQL = """
SELECT column_name, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS position
FROM (
  SELECT DISTINCT 'region' AS column_name, region AS value FROM loaded_orders
  UNION SELECT DISTINCT 'category', category FROM loaded_orders
  UNION SELECT DISTINCT 'status', status FROM loaded_orders
  UNION SELECT DISTINCT 'city', city FROM loaded_orders) v
WHERE value IS NOT NULL AND value <> ''
"""
