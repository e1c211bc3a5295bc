"""Draft the profile of a new dataset from its raw lines, so that it can be loaded without new code."""
from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.functions.text import collapse_ws, is_missing, trim_ws
from dropwise.operators.clean import clean, prepare
from dropwise.plans.order_load import TODAY
from dropwise.profile import DatasetProfile, DateRule, DecimalRule, IntegerRule
from dropwise.session import stage, store_root_for
from dropwise.sources import tables

FORMATS = ("%Y-%m-%d", "%d/%m/%Y", "%d-%b-%Y")
KINDS = DatasetProfile("kinds", "integer", (IntegerRule(name="integer"), DecimalRule(name="decimal"), DateRule(name="date", formats=FORMATS)))
"""Kinds of values that a column is tried for, in this order."""


def draft_columns(lines: DataFrame, columns: list[str]) -> DataFrame:
    """What each of some text columns seems to hold: one row per column.

    ``type`` is the first kind that 95 % of its values fit, or else string. A column is required if 98 % of
    the lines have it, and a key if nine in ten of its values differ as well. ``allowed`` lists the values that
    make up 1 % each, if they are 90 % together. Values that differ in case or white space only are the same.

    Lines are first reduced to distinct values, which are then judged."""
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.when(~is_missing(F.col(c)), trim_ws(F.col(c))).alias("value"))
                                 for c in columns))).alias("v")
    counts = stage(lines.select(values).groupBy("v.column_name", "v.value").agg(F.count("*").alias("lines")))
    found = counts.where("value is not null")
    tried = prepare(found.select(F.col("column_name").alias("batch_id"), F.struct("value", "lines").alias("row_no"),
                                 *(F.col("value").alias(kind) for kind in KINDS.column_names)), KINDS)
    fits = clean(tried, KINDS, TODAY).select(
        F.col("batch_id").alias("column_name"), F.col("row_no.value").alias("value"), F.col("row_no.lines").alias("lines"),
        *(F.when(~F.col(f"te_{kind}"), F.col("row_no.lines")).otherwise(0).alias(kind) for kind in KINDS.column_names))
    spelled = fits.groupBy("column_name", collapse_ws(F.col("value")).alias("spelling")).agg(
        *(F.sum(c).alias(c) for c in ("lines", *KINDS.column_names)))
    alike = stage(spelled.groupBy("column_name", F.lower("spelling").alias("value")).agg(
        F.min_by("spelling", F.struct(-F.col("lines"), F.col("spelling"))).alias("spelling"),
        *(F.sum(c).alias(c) for c in ("lines", *KINDS.column_names))))

    totals = alike.groupBy("column_name").agg(F.sum("lines").alias("present"), F.count("*").alias("distinct_values"),
                                              *(F.sum(kind).alias(kind) for kind in KINDS.column_names))
    common = (alike.select("column_name", "spelling", "lines").join(F.broadcast(totals.select("column_name", "present")), "column_name")
              .where(100 * F.col("lines") >= F.col("present")).groupBy("column_name")  # at most 100 values each
              .agg(F.array_sort(F.collect_list("spelling")).alias("common"), F.sum("lines").alias("covered")))
    every = counts.groupBy("column_name").agg(F.sum("lines").alias("lines"))
    names = lines.sparkSession.createDataFrame([(c,) for c in columns], "column_name STRING")
    present = F.coalesce("present", F.lit(0))
    kind = reduce(lambda other, k: F.when(100 * F.col(k) >= 95 * F.col("present"), k).otherwise(other), reversed(KINDS.column_names), F.lit("string"))
    required = (present > 0) & (100 * present >= 98 * F.col("lines"))
    return (names.join(every, "column_name", "left").join(totals, "column_name", "left").join(common, "column_name", "left")
            .select("column_name", present.alias("present"), F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), kind.alias("type"),
                    F.coalesce(required, F.lit(False)).alias("required"),
                    F.coalesce(required & (10 * F.col("distinct_values") >= 9 * present), F.lit(False)).alias("is_key"),
                    F.when((kind == "string") & (10 * F.col("covered") >= 9 * present), F.col("common")).alias("allowed")))


def profile_text(draft: DataFrame, name: str, columns: list[str]) -> str:
    """The draft as the JSON text of a profile. Its key is the column with most distinct values among the likeliest."""
    found = {r.column_name: r for r in draft.collect()}  # a row for each column
    key = max(columns, key=lambda c: (found[c].is_key, found[c].required, found[c].distinct_values))
    rules = []
    for column in columns:
        rule = {"name": column, "type": found[column].type, "required": found[column].required}
        if column == key:
            rule["case"] = "upper"
        elif found[column].allowed:
            rule |= {"case": "title", "allowed": found[column].allowed}
        if rule["type"] == "date":
            rule["formats"] = FORMATS
        rules.append(rule)
    return json.dumps({"name": name, "key": key, "columns": rules}, indent=2, ensure_ascii=False)


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a small new file, on whatever file system the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    file.write(bytearray(text.encode()))
    file.close()


def profile_draft(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Draft a profile for the order lines as if nothing were known of them, and write it as a profile file."""
    columns = tables.PROFILE_TEXT_COLUMNS
    draft = stage(draft_columns(tables.input_lines(tables.order_rows(spark, folder)), columns))
    path = path or f"{store_root_for(spark, folder, 'profile-drafts')}/{uuid.uuid4().hex}.json"
    write_text(spark, profile_text(draft, "draft", columns), path)
    return draft
