"""Canonical spelling: per batch and text column, spellings that differ only by case or
spacing share one form.

The form is the allowed value when the profile lists one with that lower case; else the
most frequent spelling that is in proper case (ties: earliest line); else the most
frequent spelling (ties: earliest line) in smart title case. Every input line counts,
including lines later rejected.

Plan: one partial aggregate over (batch, column, spelling) of the text columns (unpivoted with
``explode`` before the map-side combine, so the shuffle carries one row per distinct spelling per
task, not per line). What follows runs on spellings. Only those that are not canonical themselves
are joined back to the lines."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwise.functions.text import collapse_ws, is_proper_case, smart_title, trim_ws
from dropwise.profile import ColumnRule, DatasetProfile

SEP = "\u0001"


def title_columns(profile: DatasetProfile) -> list[str]:
    return [c.name for c in profile.columns if c.case == "title"]


def open_columns(profile: DatasetProfile) -> list[str]:
    """Title-case columns without a list of allowed values: their forms depend on the batch."""
    return [c.name for c in profile.columns if c.case == "title" and not c.allowed]


def allowed_form(rule: ColumnRule, key: Column) -> Column:
    """The allowed value of a column whose lower case equals ``key``, else null."""
    if not rule.allowed:
        return F.lit(None).cast("string")
    return F.try_element_at(F.create_map(*[x for a in rule.allowed for x in (F.lit(a.lower()), F.lit(a))]), key)


def _spellings(prepared: DataFrame, columns: list[str]) -> DataFrame:
    """(batch_id, column_name, form, form_key, n, rank): how often each spelling occurs, and how it ranks."""
    stacked = (prepared
               .select("batch_id", "row_no", F.explode(F.array(*[
                   F.struct(F.lit(c).alias("column_name"), F.col(f"f_{c}").alias("form"))
                   for c in columns])).alias("s"))
               .select("batch_id", "row_no", "s.column_name", "s.form")
               .where(F.col("form").isNotNull()))
    return (stacked.groupBy("batch_id", "column_name", "form")
            .agg(F.count(F.lit(1)).alias("n"), F.min("row_no").alias("first_row"))
            .select("batch_id", "column_name", "form", F.lower("form").alias("form_key"), "n",
                    F.struct(is_proper_case(F.col("form")).alias("proper"), F.col("n"),
                             (-F.col("first_row")).alias("earliest"), F.col("form")).alias("rank")))


def _canonical(profile: DatasetProfile, best: str) -> Column:
    """The canonical form of a spelling whose group's best one is ``best``."""
    allowed = F.coalesce(F.lit(None).cast("string"), *(
        F.when(F.col("column_name") == c.name, allowed_form(c, F.col("form_key"))) for c in profile.columns if c.case == "title"))
    return F.coalesce(allowed, F.when(F.col(f"{best}.proper"), F.col(f"{best}.form")).otherwise(smart_title(F.col(f"{best}.form"))))


def canonical_map(prepared: DataFrame, profile: DatasetProfile) -> DataFrame:
    """(batch_id, column_name, form_key, canonical, n_lines) from prepared lines.

    ``prepared`` carries ``f_<col>``: the present value with white-space runs collapsed."""
    return (_spellings(prepared, title_columns(profile)).groupBy("batch_id", "column_name", "form_key")
            .agg(F.max("rank").alias("best"), F.sum("n").alias("n_lines"))
            .select("batch_id", "column_name", "form_key", _canonical(profile, "best").alias("canonical"), "n_lines"))


def respellings(prepared: DataFrame, profile: DatasetProfile, columns: list[str]) -> DataFrame:
    """(batch_id, spelling, canonical) of every spelling in these columns that is not canonical itself.

    ``spelling`` starts with the column's name."""
    best = F.max("rank").over(Window.partitionBy("batch_id", "column_name", "form_key"))
    return (_spellings(prepared, columns).withColumn("best", best).withColumn("canonical", _canonical(profile, "best"))
            .where("canonical != form")
            .select("batch_id", F.concat_ws(SEP, "column_name", "form").alias("spelling"), "canonical"))


def respell(lines: DataFrame, respelled: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``form_<col>`` for these columns of raw lines: the value with single white space, in its canonical spelling.

    ``respelled`` should be a stored table: the planner then broadcasts it, once for all columns, if
    its files are small enough, and joins by shuffle otherwise. Raw lines are narrow, so either is cheap."""
    out = lines.select("*", *(collapse_ws(trim_ws(F.col(c))).alias(f"form_{c}") for c in columns))
    for c in columns:
        side = respelled.toDF("cb", "ck", "cc")
        key = F.concat(F.lit(f"{c}{SEP}"), out[f"form_{c}"])
        out = (out.join(side, (out["batch_id"] == side["cb"]) & (key == side["ck"]), "left")
               .withColumn(f"form_{c}", F.coalesce("cc", f"form_{c}")).drop("cb", "ck", "cc"))
    return out
