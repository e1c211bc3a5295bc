"""What refused order lines can still tell: values that changed in orders sent again, and
unlisted values that a synonym would rescue."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.plans import order_load as ol
from dropwise.profile import DatasetProfile, load_profile
from dropwise.session import materialize
from dropwise.sources import tables


def changes_of(bucketed: DataFrame, history: DataFrame, profile: DatasetProfile) -> DataFrame:
    """Every value of a refused repeat that differs from the stored order of the same key.

    ``bucketed`` holds the lines of a load and is read twice, ``history`` the orders stored
    before it. Texts are equal when their lower case is, and a missing optional text is its
    default; null differs from every value but null."""
    key, columns = profile.key, [c for c in profile.column_names if c != profile.key]
    defaults = {c.name: c.fill for c in profile.columns if c.type == "string" and c.fill is not None}

    def texts(orders: DataFrame, *ids: str) -> DataFrame:
        values = F.array(*(F.col(c).cast("string") for c in columns))
        return orders.na.fill(defaults).select(key, *ids, values.alias("values"))

    kept = ol.clean_orders_of(bucketed, profile)
    stored = texts(history.select("batch_id", *profile.column_names).union(kept.select("batch_id", *profile.column_names)), "batch_id")
    repeats = bucketed.where("dup_kind in ('conflict', 'already_loaded')").withColumn("bucket", F.lit("valid"))
    sent = texts(ol.clean_orders_of(repeats, profile), "batch_id", "row_no")
    names = F.array(*map(F.lit, columns))
    pairs = F.explode(F.arrays_zip(names.alias("column_name"), F.col("old.values").alias("stored_value"),
                                   F.col("new.values").alias("sent_value"))).alias("pair")
    return (sent.alias("new").join(stored.alias("old"), key)
            .select("new.batch_id", "new.row_no", key, F.col("old.batch_id").alias("stored_by"), pairs)
            .select("batch_id", "row_no", key, F.col("pair")["column_name"].alias("column_name"), "stored_by",
                    F.col("pair")["stored_value"].alias("stored_value"), F.col("pair")["sent_value"].alias("sent_value"))
            .where(~F.lower("stored_value").eqNullSafe(F.lower("sent_value"))))


def resent_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in orders that were sent again: the store keeps the first version."""
    profile = load_profile()
    bucketed = materialize(ol.bucketed_lines(ol.order_inputs(spark, folder), profile).where("bucket != 'invalid'")
                           .select("batch_id", "row_no", *(f"v_{c}" for c in profile.column_names), "bucket", "dup_kind"))
    return changes_of(bucketed, tables.loaded_orders(spark, folder), profile)


def unlisted_values_of(cleaned: DataFrame, profile: DatasetProfile) -> DataFrame:
    """Values outside the allowed ones of their column, with the lines and batches they cost.

    ``rescued_lines`` break no other rule, so a synonym alone would let them pass."""
    listed = [c.name for c in profile.columns if c.allowed]
    value = F.explode(F.array_compact(F.array(*(
        F.when(F.col(f"ve_{c}"), F.struct(F.lit(c).alias("column_name"), F.lower(f"v_{c}").alias("value")))
        for c in listed)))).alias("unlisted")
    # counted for each batch first, which spreads a frequent value over many tasks
    per_batch = (cleaned.where("invalid").select("batch_id", (F.size("reasons") == 1).alias("alone"), value)
                 .groupBy("unlisted", "batch_id").agg(F.count("*").alias("lines"), F.count_if("alone").alias("rescued")))
    return (per_batch.groupBy("unlisted")
            .agg(F.sum("lines").alias("n_lines"), F.count("*").alias("n_batches"), F.sum("rescued").alias("rescued_lines"))
            .select("unlisted.*", "n_lines", "n_batches", "rescued_lines"))


def synonym_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The unlisted regions, categories and statuses that order lines were refused for."""
    profile = load_profile()
    keep = ["batch_id", "invalid", "reasons", *(f"{part}_{c.name}" for c in profile.columns if c.allowed for part in ("v", "ve"))]
    return unlisted_values_of(ol.cleaned_lines(ol.order_inputs(spark, folder).lines, profile, keep=keep), profile)
