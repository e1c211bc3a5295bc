"""Per-batch accounting over bucketed lines: row buckets, success rate, quality score and
issue counts, all from one partial aggregate per batch (no explode of lines)."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.functions.numbers import pct_half_up
from dropwise.profile import DatasetProfile

ISSUE_TYPES = ("missing", "invalid_type", "invalid_value", "duplicate", "standardized",
               "filled", "malformed")


def _issue_exprs(profile: DatasetProfile) -> dict[tuple[str, str], F.Column]:
    out = {}
    for c in profile.columns:
        n = c.name
        missing = F.col(f"m_{n}") if c.required else F.col(f"exp_{n}")
        out[(n, "missing")] = missing
        out[(n, "filled")] = F.col(f"fill_{n}")
        out[(n, "invalid_type")] = F.col(f"te_{n}")
        out[(n, "invalid_value")] = F.col(f"ve_{n}")
        out[(n, "standardized")] = F.col(f"st_{n}")
    out[(profile.key, "duplicate")] = F.col("bucket") == "duplicate"
    return out


_AGGS: dict = {}


def batch_summary(lines: DataFrame, profile: DatasetProfile, duplicates: DataFrame | None = None, issues: bool = True) -> DataFrame:
    """One row per batch: bucket counts, valid lines needing a fix, and every issue count
    as column ``i|<column>|<type>``. The aggregate expressions are built once per profile.

    With ``duplicates``, the lines are cleaned ones without a bucket, and the duplicate lines are
    counted apart, so that the lines need no join. Without ``issues``, these are not counted, and the
    lines need no flags of single columns."""
    if (profile, issues) not in _AGGS:
        _AGGS[profile, issues] = _summary_aggs(profile, issues)
    aggs = _AGGS[profile, issues]
    if duplicates is None:
        return lines.groupBy("batch_id").agg(*aggs)
    summary = lines.withColumn("bucket", F.when(F.col("invalid"), "invalid").otherwise("valid")).groupBy("batch_id").agg(*aggs)
    repeated = duplicates.groupBy("batch_id").agg(F.count("*").alias("_lines"), F.count_if("needs_fix").alias("_fixed"))
    issue = f"i|{profile.key}|duplicate"
    return (summary.join(repeated, "batch_id", "left").na.fill(0, ["_lines", "_fixed"])
            .withColumns({"valid_rows": F.col("valid_rows") - F.col("_lines"), "duplicate_rows": F.col("_lines"), issue: F.col("_lines"),
                          "valid_fixed_rows": F.col("valid_fixed_rows") - F.col("_fixed")}).drop("_lines", "_fixed"))


def _summary_aggs(profile: DatasetProfile, issues: bool) -> list:
    b = F.col("bucket")
    aggs = [F.count(F.lit(1)).alias("total_rows"),
            F.count_if(b == "valid").alias("valid_rows"),
            F.count_if(b == "invalid").alias("invalid_rows"),
            F.count_if(b == "duplicate").alias("duplicate_rows"),
            F.count_if((b == "valid") & F.col("needs_fix")).alias("valid_fixed_rows")]
    if issues:
        aggs += [F.count_if(e).alias(f"i|{c}|{t}") for (c, t), e in _issue_exprs(profile).items()]
    return aggs


def batch_stats(summary: DataFrame, extra_invalid: DataFrame | None = None) -> DataFrame:
    """Row accounting with success rate and quality score (half-up, 2 places).

    ``extra_invalid``: (batch_id, n) lines rejected before cleaning (malformed lines),
    counted as invalid."""
    s = summary
    if extra_invalid is not None:
        s = (s.join(extra_invalid.withColumnRenamed("n", "extra"), "batch_id", "full")
             .na.fill(0, ["total_rows", "valid_rows", "invalid_rows", "duplicate_rows",
                          "valid_fixed_rows", "extra"])
             .withColumn("total_rows", F.col("total_rows") + F.col("extra"))
             .withColumn("invalid_rows", F.col("invalid_rows") + F.col("extra")))
    return s.select(
        "batch_id", "total_rows", "valid_rows", "invalid_rows", "duplicate_rows",
        pct_half_up(F.col("valid_rows"), F.col("total_rows")).alias("success_rate"),
        pct_half_up(F.col("valid_rows") - F.col("valid_fixed_rows"),
                    F.col("total_rows")).alias("quality_score"))


def issue_counts(summary: DataFrame, malformed: DataFrame | None = None) -> DataFrame:
    """(batch_id, column_name, issue_type, issue_count), non-zero counts only.

    ``malformed``: (batch_id, n) malformed lines, reported as ('_row', 'malformed')."""
    cols = [c for c in summary.columns if c.startswith("i|")]
    long = (summary.unpivot(["batch_id"], cols, "k", "issue_count")
            .select("batch_id", F.split("k", r"\|").getItem(1).alias("column_name"),
                    F.split("k", r"\|").getItem(2).alias("issue_type"),
                    F.col("issue_count").cast("bigint").alias("issue_count")))
    if malformed is not None:
        long = long.unionByName(malformed.select(
            "batch_id", F.lit("_row").alias("column_name"), F.lit("malformed").alias("issue_type"),
            F.col("n").cast("bigint").alias("issue_count")))
    return long.where(F.col("issue_count") > 0)
