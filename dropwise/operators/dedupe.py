"""Duplicate detection and the one-bucket-per-line rule.

Among a batch's lines that broke no rule, in line order:
  exact           an earlier line has the same cleaned values in every profile column
  conflict        an earlier non-exact line has the same key
  already_loaded  the key is stored in the history table, or an earlier-arriving batch
                  holds a valid line with it
Every line ends in exactly one bucket: invalid, duplicate or valid.

The first non-invalid line of a key in a batch (its "first row") is never exact, and every
later one is exact or a conflict; so the surviving line of a key in a batch is its first
row, and the valid holder of a key across batches is the earliest-arriving batch with a
survivor. That makes the cross-batch rule an aggregate instead of a sequential loop, so all
batches are judged in one job.

Plan: most keys occur once and are new. One aggregate with a map-side combine finds the others, and
only their lines are judged, by aggregates that are joined among themselves. So one key or one
group of identical lines may hold a large share of the rows: a skewed partition of a join is split
at run time, because its other side has one row per group. The result lists the duplicate lines
only.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.profile import DatasetProfile
from dropwise.session import stage


def bucket_columns(profile: DatasetProfile) -> list[str]:
    """Columns of the cleaned lines that these rules need."""
    return ["batch_id", "row_no", "invalid", *(f"v_{c}" for c in profile.column_names)]


def find_duplicates(cleaned: DataFrame, arrival: DataFrame, history: DataFrame, profile: DatasetProfile) -> DataFrame:
    """The duplicate lines: batch_id, row_no, dup_kind, first_row, dup_source, loaded_by, dup_reason,
    and needs_fix if the lines have it.

    ``cleaned`` is read twice, so pass a stored frame. ``arrival``: (batch_id, arrival) with an orderable
    arrival struct. ``history``: stored orders with their key column and batch_id."""
    key, fixes = f"v_{profile.key}", [c for c in cleaned.columns if c == "needs_fix"]
    # text of all values; nulls are left out of it, under names that tell which
    values = F.md5(F.to_json(F.struct(*(f"v_{c}" for c in profile.column_names))))
    passed = cleaned.where(~F.col("invalid"))
    stored = history.select(F.col(profile.key).alias(key), F.col("batch_id").alias("history_batch"))
    contested = (passed.groupBy(key).agg(F.count("*").alias("lines")).join(stored, key, "left")
                 .where("lines > 1 or history_batch is not null").select(key, "history_batch"))
    lines = stage(passed.join(contested, key).select("batch_id", "row_no", key, "history_batch", *fixes, values.alias("values")))

    same = lines.groupBy("batch_id", key, "values").agg(F.min("row_no").alias("first_same"))
    firsts = same.groupBy("batch_id", key).agg(F.min("first_same").alias("first_row"))
    owners = (firsts.join(arrival, "batch_id", "left")
              .withColumn("arrival", F.coalesce("arrival", F.struct(F.lit(None).cast("timestamp").alias("at"), F.col("batch_id").alias("id"))))
              .groupBy(key).agg(F.min_by("batch_id", "arrival").alias("owner")))
    judged = lines.join(same.join(firsts, ["batch_id", key]).join(owners, key), ["batch_id", key, "values"])

    row, k = F.col("row_no"), F.col(key)
    kind = (F.when(row > F.col("first_same"), "exact").when(row > F.col("first_row"), "conflict")
            .when(F.col("history_batch").isNotNull() | (F.col("owner") != F.col("batch_id")), "already_loaded"))
    first = F.col("first_row").cast("string")
    reason = (F.when(kind == "exact", F.concat(F.lit("exact duplicate of row "), first))
              .when(kind == "conflict", F.concat(F.lit(f"{profile.key} "), k, F.lit(" already appears on row "), first, F.lit(" with different values")))
              .otherwise(F.concat(F.lit(f"{profile.key} "), k, F.lit(" was already loaded by a previous upload"))))
    loaded = kind == "already_loaded"
    return judged.where(kind.isNotNull()).select(
        "batch_id", "row_no", kind.alias("dup_kind"), "first_row",
        F.when(loaded, F.when(F.col("history_batch").isNotNull(), "history").otherwise("batch")).alias("dup_source"),
        F.when(loaded, F.coalesce("history_batch", "owner")).alias("loaded_by"), reason.alias("dup_reason"), *fixes)


def with_buckets(cleaned: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Every cleaned line with its bucket, and why it is a duplicate if it is one."""
    return (cleaned.join(duplicates.drop("needs_fix"), ["batch_id", "row_no"], "left")
            .withColumn("bucket", F.when(F.col("invalid"), "invalid").when(F.col("dup_kind").isNotNull(), "duplicate").otherwise("valid")))
