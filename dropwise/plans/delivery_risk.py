"""How likely recent orders are to arrive late, before their delivery days are known.

Rates of late deliveries by region, and by city within it, with recent orders counting more. A group
with few examples leans on the larger one around it. All figures are plain aggregates, so the same
orders give the same estimates, at any size."""
from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.sources import tables

CUTOFF = date(2026, 10, 1)
HALF_LIFE_DAYS = 14
"""An example counts half as much as one that is so many days younger."""
PRIOR = 20.0
"""A group's own rate counts as much as that around it once its examples weigh so much."""


def late_probabilities(orders: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """(order_id, late_probability) of the orders from ``cutoff`` on, learnt from those before it.

    Status and delivery days of the scored orders are not looked at. Without any example, every order
    gets one half."""
    orders = orders.na.fill("", ["region", "city"])
    examples = orders.where((F.col("order_date") < F.lit(cutoff)) & F.col("sla_breached").isNotNull())
    # counts by day are exact; few rows are left to be weighted
    days = (examples.groupBy("region", "city", "order_date")
            .agg(F.count("*").alias("examples"), F.count_if("sla_breached").alias("late")))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(cutoff), "order_date") / HALF_LIFE_DAYS)

    def total(count: str, name: str) -> Column:
        # as whole millionths, so that the order of summing makes no difference
        return F.sum(F.round(F.col(count) * weight * 1_000_000).cast("decimal(38,0)")).cast("double").alias(name)

    def rates(group: list[str], name: str) -> DataFrame:
        return days.groupBy(*group).agg(total("examples", f"{name}_weight"), total("late", f"{name}_late"))

    def leaning(name: str, around: Column) -> Column:
        own = lambda part: F.coalesce(F.col(f"{name}_{part}") / 1_000_000, F.lit(0.0))
        return (own("late") + PRIOR * around) / (own("weight") + PRIOR)

    recent = orders.where(F.col("order_date") >= F.lit(cutoff)).select("order_id", "region", "city")
    scored = (recent.join(F.broadcast(rates([], "all")))  # a single row
              .join(rates(["region"], "region"), "region", "left").join(rates(["region", "city"], "city"), ["region", "city"], "left"))
    overall = F.coalesce(F.col("all_late") / F.col("all_weight"), F.lit(0.5))
    return scored.select("order_id", leaning("city", leaning("region", overall)).alias("late_probability"))


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated probability that each recent order takes longer than agreed."""
    return late_probabilities(tables.loaded_orders(spark, folder))
