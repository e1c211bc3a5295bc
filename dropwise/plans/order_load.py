"""The order batch load: raw order lines -> cleaned, bucketed lines -> clean orders,
rejected rows, issue counts and per-batch accounting.

``bucketed_lines`` is the single plan all outputs derive from:
  distinct lines -> trim/missing projection -> changed spellings (aggregate + join)
  -> profile rules (one projection) -> stored lines -> duplicates among repeated keys.
No Python runs per row; every step is a Catalyst expression or relational operator.
"""
from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.functions.numbers import amount_text
from dropwise.operators import accounting
from dropwise.operators.canonical import canonical_map, open_columns, respell, respellings, title_columns
from dropwise.operators.clean import clean, prepare
from dropwise.operators.dedupe import bucket_columns, find_duplicates, with_buckets
from dropwise.plans.records import page_of
from dropwise.profile import DatasetProfile, load_profile
from dropwise.session import heavy_projections, stage
from dropwise.sources import tables

TODAY = date(2026, 12, 31)


@dataclass
class LoadInputs:
    """What a load reads: raw lines, batch arrival order and the keys already stored."""
    lines: DataFrame        # batch_id, row_no, the profile's text columns; lines may be repeated
    arrival: DataFrame      # batch_id, arrival (orderable struct)
    history: DataFrame      # stored orders: profile key + batch_id


def order_inputs(spark: SparkSession, folder: str, profile: DatasetProfile | None = None) -> LoadInputs:
    """The order rows and the stored history, with the columns that the profile names."""
    profile = profile or load_profile()
    return LoadInputs(
        lines=tables.order_rows(spark, folder).select("batch_id", "row_no", *profile.column_names),
        arrival=tables.arrival_order(tables.batches(spark, folder)),
        history=tables.loaded_orders(spark, folder).select("order_id", "batch_id"))


def canonical_spellings(lines: DataFrame, profile: DatasetProfile) -> DataFrame:
    return canonical_map(prepare(lines, profile), profile)


def cleaned_lines(lines: DataFrame, profile: DatasetProfile, today: date = TODAY, all_spellings: bool = False,
                  keep: Sequence[str] = ("*",), path: str | None = None, spelled_like: DataFrame | None = None) -> DataFrame:
    """Every distinct line with every rule evaluated (see :mod:`dropwise.operators.clean`), stored with
    the columns to ``keep``. A filter on stored results is cheap; one on the rules would repeat them.

    A first pass over the text columns without allowed values finds the spellings to change; they are
    stored, and joined to the lines in the second. With ``all_spellings``, unlisted values of the other
    columns are spelled alike as well: no rule depends on it. Lines that are only a part of their batches
    are ``spelled_like`` all lines of these."""
    columns, distinct = title_columns(profile) if all_spellings else open_columns(profile), tables.input_lines(lines)
    with heavy_projections(lines.sparkSession):
        if columns:
            texts, source = profile.only(*columns), lines if spelled_like is None else spelled_like
            spellings = prepare(tables.input_lines(source.select("batch_id", "row_no", *columns)), texts)
            distinct = respell(distinct, stage(respellings(spellings, texts, columns)), columns)
        return stage(clean(prepare(distinct, profile, columns), profile, today).select(*keep), path)


def refusal_columns(profile: DatasetProfile) -> list[str]:
    """Columns of the cleaned lines that tell why a line is refused."""
    return [*profile.column_names, "reasons"]


def issue_columns(profile: DatasetProfile) -> list[str]:
    """Columns of the cleaned lines that the issue counts read."""
    return [f"{p}_{c}" for c in profile.column_names for p in ("m", "exp", "fill", "te", "ve", "st")]


def kept_columns(profile: DatasetProfile) -> list[str]:
    """Columns of the cleaned lines that the duplicate rules and the load outputs read."""
    return [*refusal_columns(profile), *issue_columns(profile), "needs_fix", *bucket_columns(profile)]


def judged_lines(inputs: LoadInputs, profile: DatasetProfile, today: date = TODAY, folder: str | None = None,
                 keep: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The cleaned lines and the duplicates among them, both stored (below ``folder``, if given).

    The lines are written once; everything else reads from there the columns that it needs. With
    ``keep``, they get only these columns and those of the duplicate rules: what no output reads is
    neither worked out nor written."""
    place = lambda name: folder and f"{folder}/{name}"
    columns = kept_columns(profile) if keep is None else [*keep, *bucket_columns(profile)]
    cleaned = cleaned_lines(inputs.lines, profile, today, keep=columns, path=place("lines"))
    return cleaned, stage(find_duplicates(cleaned, inputs.arrival, inputs.history, profile), place("duplicates"))


def bucketed_lines(inputs: LoadInputs, profile: DatasetProfile, today: date = TODAY, keep: Sequence[str] | None = None) -> DataFrame:
    """Cleaned lines with their bucket."""
    return with_buckets(*judged_lines(inputs, profile, today, keep=keep))


def derived_columns(profile: DatasetProfile) -> dict[str, F.Column]:
    """What follows from the columns of an order, as far as the profile gives them their parts:
    revenue = quantity x unit_price (exact, 2 places), order_month 'yyyy-MM', and sla_breached =
    delivery_days > SLA days (null when days are null)."""
    value = {part: F.col(f"v_{name}") for part, name in profile.roles.items()}
    derived = {}
    if {"quantity", "price"} <= value.keys():
        derived["revenue"] = (value["quantity"].cast("decimal(10,0)") * value["price"]).cast("decimal(14,2)")
    if "date" in value:
        derived["order_month"] = F.date_format(value["date"], "yyyy-MM")
    if "delivery_days" in value:
        derived["sla_breached"] = value["delivery_days"] > F.lit(profile.sla_days)
    return derived


def clean_orders_of(bucketed: DataFrame, profile: DatasetProfile) -> DataFrame:
    """Valid lines as typed orders with derived metrics."""
    typed = [F.col(f"v_{c.name}").cast(c.spark_type).alias(c.name) for c in profile.columns]
    derived = [column.alias(name) for name, column in derived_columns(profile).items()]
    return bucketed.where(F.col("bucket") == "valid").select("batch_id", "row_no", *typed, *derived)


def rejected_rows_of(bucketed: DataFrame, profile: DatasetProfile) -> DataFrame:
    """Invalid and duplicate lines with every reason and the raw values as received."""
    raw = F.create_map(*[x for c in profile.column_names for x in (F.lit(c), F.col(c))])
    return (bucketed.where(F.col("bucket") != "valid")
            .select("batch_id", F.col("row_no").alias("row_number"),
                    F.col("bucket").alias("kind"),
                    F.when(F.col("bucket") == "duplicate", F.array("dup_reason"))
                    .otherwise(F.col("reasons")).alias("reasons"),
                    raw.alias("raw_data")))


def batch_summary_of(inputs: LoadInputs, profile: DatasetProfile, issues: bool = True) -> DataFrame:
    """The counts of every batch, with or without those of each issue."""
    lines, duplicates = judged_lines(inputs, profile, keep=["needs_fix", *(issue_columns(profile) if issues else ())])
    return accounting.batch_summary(lines, profile, duplicates, issues)


# ---- jobs over the order tables: (spark, folder) -> DataFrame ----------------------

def _bucketed(spark: SparkSession, folder: str, refusals: bool = False) -> tuple[DataFrame, DatasetProfile]:
    """The lines with their bucket and cleaned values; raw values and reasons only if ``refusals`` are asked for."""
    profile = load_profile()
    return bucketed_lines(order_inputs(spark, folder), profile, keep=refusal_columns(profile) if refusals else ()), profile


def trim_and_missing(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line and profile column: trimmed value (null when missing), missing,
    and whether trimming removed padding."""
    profile = load_profile()
    prep = prepare(tables.input_lines(tables.order_rows(spark, folder)), profile)
    stack = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"t_{c}").alias("value"),
        F.col(f"m_{c}").alias("missing"), F.col(f"w_{c}").alias("ws_fixed"))
        for c in profile.column_names])).alias("s")
    return prep.select("batch_id", "row_no", stack).select("batch_id", "row_no", "s.*")


def canonical_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, text column and lower-cased spelling: the canonical form and its lines."""
    profile = load_profile()
    return canonical_spellings(tables.input_lines(tables.order_rows(spark, folder)), profile)


def _cleaned(spark: SparkSession, folder: str, *parts: str, keep: Sequence[str] = ("*",), all_spellings: bool = False) -> tuple[DataFrame, DatasetProfile]:
    """The cleaned lines, with the columns to ``keep``; only ``parts`` of an order are cleaned, if any are named."""
    profile = load_profile()
    if parts:
        profile = profile.only(*(profile.role(part) for part in parts))
    return cleaned_lines(order_inputs(spark, folder, profile).lines, profile, all_spellings=all_spellings, keep=keep), profile


def clean_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text columns per line: upper-cased id, canonical spellings with synonyms,
    state filled with its default."""
    cols = [c.name for c in load_profile().columns if c.type == "string"]
    df, _ = _cleaned(spark, folder, all_spellings=True, keep=("batch_id", "row_no", *(f"v_{c}" for c in cols)))
    return df.select("batch_id", "row_no", *[F.col(f"v_{c}").alias(c) for c in cols])


def clean_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-number columns per line with a value: parsed value, type, range and change flags."""
    df, profile = _cleaned(spark, folder, "quantity", "delivery_days")
    cols = profile.column_names
    stack = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"v_{c}").alias("value"),
        F.col(f"te_{c}").alias("type_error"), F.col(f"ve_{c}").alias("range_error"),
        (F.col(f"t_{c}").isNotNull() & ~F.col(f"te_{c}")
         & (F.regexp_replace(F.col(f"t_{c}"), ",", "") != F.col(f"t_{c}"))).alias("changed"),
        F.col(f"m_{c}").alias("m")) for c in cols])).alias("s")
    return (df.select("batch_id", "row_no", stack).where(~F.col("s.m"))
            .select("batch_id", "row_no", "s.column_name",
                    F.when(~F.col("s.type_error"), F.col("s.value")).alias("value"),
                    "s.type_error", "s.range_error", "s.changed"))


def clean_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price per line with a value: two-place amount, type and range errors, changed."""
    df, profile = _cleaned(spark, folder, "price")
    c = profile.role("price")
    t = F.col(f"t_{c}")
    text = amount_text(t)
    return (df.where(~F.col(f"m_{c}"))
            .select("batch_id", "row_no", F.col(f"v_{c}").cast("decimal(12,2)").alias("value"),
                    F.col(f"te_{c}").alias("type_error"), F.col(f"ve_{c}").alias("range_error"),
                    (~F.col(f"te_{c}") & (text != t)).alias("changed")))


def clean_date(spark: SparkSession, folder: str) -> DataFrame:
    """Order date per line with a value: date, format index, type/before/future errors."""
    df, profile = _cleaned(spark, folder, "date")
    c = profile.role("date")
    return (df.where(~F.col(f"m_{c}"))
            .select("batch_id", "row_no", F.col(f"v_{c}").alias("value"),
                    F.col(f"fmt_{c}").alias("format_index"), F.col(f"te_{c}").alias("type_error"),
                    F.col(f"before_{c}").alias("before_min"), F.col(f"future_{c}").alias("future"),
                    (F.coalesce(F.col(f"fmt_{c}") > 0, F.lit(False)) & ~F.col(f"te_{c}")
                     & ~F.col(f"ve_{c}")).alias("changed")))


def fill_and_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: optional state filled with its default; delivery days expected but missing."""
    df, profile = _cleaned(spark, folder, keep=("batch_id", "row_no", "fill_state", "exp_delivery_days"))
    return df.select("batch_id", "row_no", F.col("fill_state").alias("state_filled"),
                     F.col(f"exp_{profile.role('delivery_days')}").alias("days_expected_missing"))


def row_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Lines breaking at least one rule, with every message in profile order."""
    df, _ = _cleaned(spark, folder, keep=("batch_id", "row_no", "reasons", "invalid"))
    return df.where(F.col("invalid")).select("batch_id", "row_no", "reasons")


def standardized_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: repaired columns in profile order and whether the line needed any fix."""
    return _cleaned(spark, folder, keep=("batch_id", "row_no", "standardized_columns", "needs_fix"))[0]


def row_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every line in exactly one bucket: valid, invalid or duplicate (with its kind)."""
    df, _ = _bucketed(spark, folder)
    return df.select("batch_id", "row_no", "bucket", "dup_kind")


def derive_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, order month and SLA flag of every valid line."""
    df, profile = _bucketed(spark, folder)
    return clean_orders_of(df, profile).select("batch_id", "row_no", "revenue", "order_month",
                                               "sla_breached")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeating an earlier line of their batch after cleaning, citing the key's
    first valid row."""
    df, _ = _bucketed(spark, folder)
    return df.where(F.col("dup_kind") == "exact").select("batch_id", "row_no", "first_row")


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose key appeared earlier in the batch with other values."""
    df, _ = _bucketed(spark, folder)
    return df.where(F.col("dup_kind") == "conflict").select(
        "batch_id", "row_no", F.col("v_order_id").alias("order_id"), "first_row")


def already_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving lines whose key was stored before: in history or by an earlier batch."""
    df, _ = _bucketed(spark, folder)
    return df.where(F.col("dup_kind") == "already_loaded").select(
        "batch_id", "row_no", F.col("v_order_id").alias("order_id"),
        F.col("dup_source").alias("source"), "loaded_by")


def duplicate_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """One message per duplicate line."""
    df, _ = _bucketed(spark, folder)
    return df.where(F.col("bucket") == "duplicate").select(
        "batch_id", "row_no", F.col("dup_reason").alias("reason"))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The clean, typed, de-duplicated orders a load stores."""
    df, profile = _bucketed(spark, folder)
    return clean_orders_of(df, profile)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rejected lines with raw values and every reason."""
    df, profile = _bucketed(spark, folder, refusals=True)
    return rejected_rows_of(df, profile)


def issue_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, column and issue type: lines with that issue (rejected lines included)."""
    return accounting.issue_counts(batch_summary_of(order_inputs(spark, folder), load_profile()))


def batch_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: total, valid, invalid and duplicate lines, success rate, quality score."""
    return accounting.batch_stats(batch_summary_of(order_inputs(spark, folder), load_profile(), issues=False))


def issue_matrix_of(issues: DataFrame) -> DataFrame:
    """Column x issue-type pivot of issue counts summed over batches, with a total."""
    types = list(accounting.ISSUE_TYPES)
    piv = (issues.groupBy("column_name").pivot("issue_type", types).agg(F.sum("issue_count"))
           .na.fill(0, types))
    total = sum((F.col(t) for t in types[1:]), F.col(types[0]))
    return piv.select("column_name", *[F.col(t).cast("bigint").alias(t) for t in types],
                      total.cast("bigint").alias("total"))


def issue_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Issue counts of all new batches as a column-by-type matrix."""
    return issue_matrix_of(issue_counts(spark, folder))


def quality_report_of(issues: DataFrame, rejected: DataFrame) -> DataFrame:
    by_type = (issues.groupBy("batch_id", F.col("issue_type").alias("name"))
               .agg(F.sum("issue_count").cast("bigint").alias("value"))
               .select("batch_id", F.lit("issue_type").alias("measure"), "name", "value"))
    kind = F.when(F.col("kind") == "duplicate", "duplicate").otherwise("invalid")
    by_kind = (rejected.groupBy("batch_id", kind.alias("name")).agg(F.count(F.lit(1)).alias("value"))
               .select("batch_id", F.lit("rejected_kind").alias("measure"), "name", "value"))
    return by_type.unionByName(by_kind).where(F.col("value") > 0)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: issue totals by type and rejected lines by kind."""
    profile = load_profile()
    lines, duplicates = judged_lines(order_inputs(spark, folder), profile)
    issues = accounting.issue_counts(accounting.batch_summary(lines, profile, duplicates))
    return quality_report_of(issues, rejected_rows_of(with_buckets(lines, duplicates), profile))


def ledger_shares_of(stats: DataFrame) -> DataFrame:
    """Three rows per batch: lines per bucket and their share of the batch in percent."""
    long = stats.select("batch_id", "total_rows", F.explode(F.array(
        F.struct(F.lit("valid").alias("bucket"), F.col("valid_rows").alias("n")),
        F.struct(F.lit("invalid").alias("bucket"), F.col("invalid_rows").alias("n")),
        F.struct(F.lit("duplicate").alias("bucket"), F.col("duplicate_rows").alias("n")))).alias("s"))
    return long.select("batch_id", "s.bucket", "s.n", F.when(
        F.col("total_rows") > 0, F.lit(100.0) * F.col("s.n") / F.col("total_rows")
    ).otherwise(F.lit(0.0)).alias("share_pct"))


def rejected_page(spark: SparkSession, folder: str, kind: str = "invalid", page: int = 2,
                  page_size: int = 50) -> DataFrame:
    """One page of the most-rejected batch's rejected rows, ordered by line, filtered by kind
    ('invalid' = every kind but duplicate), with the filtered total and page count."""
    df, profile = _bucketed(spark, folder, refusals=True)
    rej = rejected_rows_of(df, profile).persist()
    top = (rej.groupBy("batch_id").count()
           .orderBy(F.desc("count"), F.asc("batch_id")).limit(1).withColumnRenamed("batch_id", "b"))
    sel = rej.join(F.broadcast(top.select("b")), rej["batch_id"] == F.col("b")).drop("b")
    if kind == "invalid":
        sel = sel.where(F.col("kind") != "duplicate")
    elif kind == "duplicate":
        sel = sel.where(F.col("kind") == "duplicate")
    return page_of(sel, [F.asc("row_number"), F.asc("kind")], page, page_size).select(
        "batch_id", "row_number", "kind", "reasons", "raw_data", "total", "pages")
