"""Raw CSV upload ingest: screen every file, parse accepted ones, and run their records
through the same cleaning and bucketing as order batches (one file = one batch, line
number = row number), with malformed lines counted as invalid.

Keys already loaded for a file are the stored history plus valid records of files that
completed earlier in arrival order (received_at, then file_id) - the same aggregate rule as
the batch load, so all files are judged in one job."""
from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropwise.functions.numbers import pct_half_up
from dropwise.functions.text import safe_file_name
from dropwise.operators import accounting
from dropwise.operators.dedupe import with_buckets
from dropwise.plans import insights as I
from dropwise.plans import order_load as ol
from dropwise.plans import store as S
from dropwise.profile import DatasetProfile, load_profile
from dropwise.sources import csv_files as cf
from dropwise.session import materialize, stage, store_root_for
from dropwise.sources import tables


@dataclass
class ParsedFiles:
    facts: DataFrame      # per file: names, sizes, flags, encoding, delimiter
    tokens: DataFrame     # per record: file_id, rec_no, line, fields, error
    info: DataFrame       # per file: normalized header names, width, header error
    body: DataFrame       # records after the header with kind blank / malformed / data
    screening: DataFrame  # per file: error_code, status


def parse_files(files: DataFrame, profile: DatasetProfile) -> ParsedFiles:
    """Facts and tokens are checkpointed: the tokens come from Python and feed every later
    branch, and the facts (without the bytes) feed the screening and duplicate checks."""
    facts_full = cf.with_delimiter(cf.file_facts(files))
    tokens = materialize(cf.tokenize(facts_full, cf.passes_byte_checks(facts_full)))
    facts = materialize(facts_full.withColumn("fingerprint", F.sha2(F.col("content"), 256))
                        .drop("content"))
    info = cf.header_info(tokens, profile)
    body = cf.body_records(tokens, info)
    screening = cf.screening_codes(facts, tokens, info, body)
    return ParsedFiles(facts, tokens, info, body, screening)


def _parsed(spark: SparkSession, folder: str) -> tuple[ParsedFiles, DatasetProfile]:
    profile = load_profile()
    return parse_files(tables.drop_files(spark, folder), profile), profile


def accepted_ids(p: ParsedFiles) -> DataFrame:
    return p.screening.where(F.col("status") == "accepted").select("file_id")


def records_of(p: ParsedFiles, profile: DatasetProfile) -> DataFrame:
    data = p.body.where(F.col("kind") == "data").join(accepted_ids(p), "file_id", "left_semi")
    return cf.project_records(data, p.info, profile)


def malformed_of(p: ParsedFiles) -> DataFrame:
    m = (p.body.where(F.col("kind") == "malformed").join(accepted_ids(p), "file_id", "left_semi")
         .select("file_id", "line", F.col("width").cast("int").alias("expected"),
                 F.size("fields").cast("int").alias("found"), "fields"))
    return m.withColumn("reason", F.format_string("malformed row: expected %d fields, found %d",
                                                  F.col("expected"), F.col("found")))


def duplicate_files_of(p: ParsedFiles) -> DataFrame:
    """Accepted files whose bytes equal an earlier accepted file's (SHA-256 identity)."""
    acc = (p.facts.join(accepted_ids(p), "file_id", "left_semi")
           .select("file_id", "file_name", "received_at", "fingerprint"))
    first = acc.groupBy("fingerprint").agg(F.min_by(F.struct("file_id", "file_name"),
                                                    F.struct("received_at", "file_id")).alias("f"))
    return (acc.join(first, "fingerprint").where(F.col("file_id") != F.col("f.file_id"))
            .select("file_id", F.col("f.file_id").alias("first_file_id"),
                    F.col("f.file_name").alias("first_file_name"), "fingerprint"))


# ---- jobs -------------------------------------------------------------------------

def file_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: accepted, or failed with the first failing check's code."""
    p, _ = _parsed(spark, folder)
    return p.screening.select("file_id", "status", "error_code")


def file_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-empty file: 'utf-8', 'cp1252' or null, and whether it starts with a BOM."""
    files = tables.drop_files(spark, folder)
    return cf.file_facts(files).where(F.col("size_bytes") > 0).select("file_id", "encoding",
                                                                      "has_bom")


def file_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """Per decodable file: the field delimiter picked from its first line."""
    facts = cf.with_delimiter(cf.file_facts(tables.drop_files(spark, folder)))
    return facts.where(F.col("encoding").isNotNull()).select("file_id", "delimiter")


def file_header_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per header cell of each decodable file: raw and normalized name, contract or extra."""
    p, profile = _parsed(spark, folder)
    return cf.header_cells(p.tokens, profile)


def file_records(spark: SparkSession, folder: str) -> DataFrame:
    """One text record per data line of each accepted file, on the profile's columns."""
    p, profile = _parsed(spark, folder)
    return records_of(p, profile)


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Records of accepted files whose field count differs from the header's."""
    p, _ = _parsed(spark, folder)
    return malformed_of(p)


def file_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted file: data, malformed and blank line counts, extra columns, encoding
    and delimiter."""
    p, _ = _parsed(spark, folder)
    counts = p.body.groupBy("file_id").agg(
        F.count_if(F.col("kind") == "data").alias("data_rows"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_rows"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"))
    return (accepted_ids(p).join(counts, "file_id", "left")
            .join(p.info.select("file_id", "extra_columns"), "file_id", "left")
            .join(p.facts.select("file_id", "encoding", "delimiter"), "file_id", "left")
            .na.fill(0, ["data_rows", "malformed_rows", "blank_lines"])
            .select("file_id", "data_rows", "malformed_rows", "blank_lines", "extra_columns",
                    "encoding", "delimiter"))


def duplicate_file_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted files that repeat an earlier accepted file byte for byte."""
    p, _ = _parsed(spark, folder)
    return duplicate_files_of(p)


def safe_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Safe stored names of uploaded files and order batches."""
    f = tables.drop_files(spark, folder).select(F.lit("drop_files").alias("source"),
                                                F.col("file_id").alias("id"), "file_name")
    b = tables.batches(spark, folder).select(F.lit("batches").alias("source"),
                                             F.col("batch_id").alias("id"), "file_name")
    return f.unionByName(b).select("source", "id", safe_file_name(F.col("file_name")).alias("safe_name"))


@dataclass
class ScreenedFiles:
    status: DataFrame       # per file: completed, or failed with its error_code
    accepted: DataFrame     # files that passed all checks: file_id, received_at, fingerprint
    records: DataFrame      # raw records of completed files (batch_id = file_id, row_no = line)
    malformed: DataFrame    # malformed lines of completed files


def screen_files(files: DataFrame, profile: DatasetProfile, earlier: DataFrame | None = None) -> ScreenedFiles:
    """Check and parse uploaded files. One whose bytes equal those of a file that was received before it,
    among ``files`` or the accepted ones of ``earlier`` loads, fails as a duplicate upload."""
    p = parse_files(files, profile)
    accepted = stage(p.facts.join(accepted_ids(p), "file_id", "left_semi").select("file_id", "received_at", "fingerprint"))
    known = accepted if earlier is None else accepted.unionByName(earlier)
    first = known.groupBy("fingerprint").agg(F.min_by("file_id", F.struct("received_at", "file_id")).alias("first"))
    repeated = accepted.join(first, "fingerprint").where("file_id != first").select("file_id", F.lit("duplicate_upload").alias("repeated"))
    status = stage(p.screening.join(repeated, "file_id", "left").withColumn("error_code", F.coalesce("error_code", "repeated"))
                   .select("file_id", F.when(F.col("error_code").isNull(), "completed").otherwise("failed").alias("status"), "error_code"))
    completed = status.where("status = 'completed'").select("file_id")
    records = stage(records_of(p, profile).join(completed, "file_id", "left_semi")
                    .select(F.col("file_id").alias("batch_id"), F.col("line").alias("row_no"), *profile.column_names))
    return ScreenedFiles(status, accepted, records, stage(malformed_of(p).join(completed, "file_id", "left_semi")))


@dataclass
class IngestResult:
    status: DataFrame       # per file: status, error_code and accounting
    bucketed: DataFrame     # bucketed records of completed files (batch_id = file_id)
    malformed: DataFrame    # malformed lines of completed files
    issues: DataFrame       # issue counts per completed file incl. malformed


def ingest(spark: SparkSession, folder: str) -> IngestResult:
    return ingest_files(spark, folder, tables.drop_files(spark, folder))


def ingest_files(spark: SparkSession, folder: str, drop: DataFrame) -> IngestResult:
    """Ingest the given upload rows without a store; ``folder`` supplies the stored history."""
    profile = load_profile()
    files = screen_files(drop, profile)
    inputs = ol.LoadInputs(lines=files.records, arrival=tables.arrival_order(drop.select("file_id", "received_at"), "file_id"),
                           history=tables.loaded_orders(spark, folder).select("order_id", "batch_id"))
    lines, duplicates = ol.judged_lines(inputs, profile)
    summary = accounting.batch_summary(lines, profile, duplicates)
    mal_n = files.malformed.groupBy(F.col("file_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("n"))
    stats = accounting.batch_stats(summary, mal_n).withColumnRenamed("batch_id", "file_id")
    status = files.status.join(stats, "file_id", "left").select(*STATUS_COLUMNS)
    issues = accounting.issue_counts(summary, mal_n).withColumnRenamed("batch_id", "file_id")
    return IngestResult(status, with_buckets(lines, duplicates), files.malformed, issues)


STATUS_COLUMNS = ["file_id", "status", "error_code", *S.STATS_COLUMNS[1:]]


def csv_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: completed or failed (with code) and its row accounting."""
    return ingest(spark, folder).status


def file_quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issue counts per loaded file, column and type, malformed lines as ('_row', ...)."""
    return ingest(spark, folder).issues.select("file_id", "column_name", "issue_type",
                                               "issue_count")


def data_quality_kpis_of(status: DataFrame) -> DataFrame:
    done = F.col("status") == "completed"

    def total(c: str):
        return F.coalesce(F.sum(F.when(done, F.col(c))), F.lit(0)).cast("bigint")
    agg = status.agg(F.count_if(done).alias("uploads_completed"),
                     F.count_if(F.col("status") == "failed").alias("uploads_failed"),
                     total("total_rows").alias("records_received"),
                     total("valid_rows").alias("records_valid"),
                     total("invalid_rows").alias("records_invalid"),
                     total("duplicate_rows").alias("records_duplicate"))
    return agg.withColumn("success_rate", pct_half_up(F.col("records_valid"),
                                                      F.col("records_received"), zero=None))


def data_quality_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline data-quality figures over all uploaded files."""
    return data_quality_kpis_of(csv_file_ingest(spark, folder))


def latest_quality_of(spark: SparkSession, folder: str, result: IngestResult) -> DataFrame:
    files = tables.drop_files(spark, folder).select("file_id", "file_name", "received_at")
    done = result.status.where(F.col("status") == "completed").join(files, "file_id")
    latest = done.withColumn("_r", F.row_number().over(
        Window.orderBy(F.desc("received_at"), F.desc("file_id")))).where(F.col("_r") == 1)
    real = result.issues.where(~F.col("issue_type").isin("standardized", "filled"))
    top = (real.join(latest.select("file_id"), "file_id", "left_semi")
           .withColumn("_r", F.row_number().over(Window.partitionBy("file_id").orderBy(
               F.desc("issue_count"), F.asc("column_name"), F.asc("issue_type"))))
           .where(F.col("_r") == 1)
           .select("file_id", F.col("column_name").alias("top_column"),
                   F.col("issue_type").alias("top_issue_type"),
                   F.col("issue_count").alias("top_count")))
    return latest.join(top, "file_id", "left").select(
        "file_id", "file_name", "valid_rows", "total_rows", "success_rate", "top_column",
        "top_issue_type", "top_count", F.lit("info").alias("kind"))


def insight_latest_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Data quality of the most recently completed upload and its most common problem."""
    return latest_quality_of(spark, folder, ingest(spark, folder))


def insights_all(spark: SparkSession, folder: str) -> DataFrame:
    """Business rules 1-4 and the latest-upload quality rule, ordered warning, positive,
    info."""
    orders = tables.loaded_orders(spark, folder)
    q = latest_quality_of(spark, folder, ingest(spark, folder))
    problem = F.format_string(" Seen most: %s in %s, %d times.", F.translate("top_issue_type", "_", " "), "top_column", "top_count")
    detail = F.concat(F.format_string("File %s: %.2f %% success, with %d lines stored out of %d.", "file_name", "success_rate", "valid_rows", "total_rows"),
                      F.when(F.col("top_count").isNotNull(), problem).otherwise(""))
    rule5 = q.select(F.lit("info").alias("kind"), F.lit(5).alias("rule"),
                     F.col("file_name").alias("subject"), F.col("success_rate").alias("metric"),
                     F.lit("Quality of the newest upload").alias("title"), detail.alias("detail"),
                     F.lit(0).alias("sub_order"))
    return I.ordered_insights(I.business_insights(orders).unionByName(rule5), orders)


def malformed_rejects(mal: DataFrame) -> DataFrame:
    """Malformed lines as rejected rows: kind 'malformed', the reason, and the raw fields
    keyed field_1..field_n."""
    keys = F.transform(F.sequence(F.lit(1), F.size("fields")),
                       lambda i: F.concat(F.lit("field_"), i.cast("string")))
    return mal.select(F.col("file_id").alias("batch_id"), F.col("line").alias("row_number"),
                      F.lit("malformed").alias("kind"), F.array("reason").alias("reasons"),
                      F.map_from_arrays(keys, F.col("fields")).alias("raw_data"))


def load_files(spark: SparkSession, folder: str, store_root: str, drop: DataFrame | None = None) -> DataFrame:
    """Load uploaded files into a store of their own (see :func:`load_uploads`); every file's status and
    accounting."""
    drop = drop if drop is not None else tables.drop_files(spark, folder)
    inputs = ol.LoadInputs(lines=tables.order_rows(spark, folder).limit(0), arrival=tables.arrival_order(drop.select("file_id", "received_at"), "file_id"),
                           history=tables.loaded_orders(spark, folder).select("order_id", "batch_id"))
    store = S.OrderStore(spark, store_root)
    load_uploads(store, inputs, drop)
    return upload_status(store).join(drop.select("file_id"), "file_id", "left_semi")


def load_uploads(store: S.OrderStore, inputs: ol.LoadInputs, files: DataFrame, changed: DataFrame | None = None) -> None:
    """Load new ``files`` and the ``changed`` batches among ``inputs.lines`` into one store, as one run.

    Files and batches share one range of ids and one arrival order. Only new files are parsed. Uploads
    are judged in the order they were received, whichever was delivered first: stored ones are loaded
    again when a new one takes over some of their orders, and a stored file is refused when the same
    bytes turn out to have been received before. Bytes of accepted files are kept; refused files get a
    FAILED entry with their error code."""
    spark, profile = store.spark, load_profile()
    finished = store.current().where("status = 'COMPLETED' or (status = 'FAILED' and run_id is null)")
    new = files.join(finished.select(F.col("batch_id").alias("file_id")), "file_id", "left_anti")
    waiting = materialize(new.select("file_id"))
    changed = materialize(changed) if changed is not None else waiting.select(F.col("file_id").alias("batch_id")).limit(0)
    if waiting.isEmpty() and changed.isEmpty():
        return
    earlier = store.accepted_files()
    if earlier is not None:
        earlier = stage(earlier.join(waiting, "file_id", "left_anti"))
    found = screen_files(new, profile, earlier)
    new.join(found.accepted.select("file_id", "fingerprint"), "file_id").write.parquet(store.path(f"raw/run_id=r{uuid.uuid4().hex}"))

    failed = found.status.where("status = 'failed'").select(F.col("file_id").alias("batch_id"), "error_code")
    displaced = failed.select("batch_id").limit(0)
    if earlier is not None:
        place = F.struct("received_at", "file_id")
        first = found.accepted.groupBy("fingerprint").agg(F.min(place).alias("first"))
        displaced = materialize(earlier.join(first, "fingerprint").where(place > F.col("first")).select(F.col("file_id").alias("batch_id")))
    refused = S.refusals(failed, displaced)

    lines = inputs.lines.join(changed, "batch_id", "left_semi").unionByName(found.records)
    batches = changed.union(found.status.where("status = 'completed'").select("file_id"))
    again = materialize(S.overtaken(store, lines, inputs.arrival, profile.key).join(batches.union(displaced), "batch_id", "left_anti"))
    malformed = found.malformed
    if not again.isEmpty():
        more = screen_files(files.join(again.select(F.col("batch_id").alias("file_id")), "file_id", "left_semi"), profile)
        lines = lines.unionByName(inputs.lines.join(again, "batch_id", "left_semi")).unionByName(more.records)
        malformed = malformed.unionByName(more.malformed)
    batches = materialize(batches.union(again))
    if batches.isEmpty():
        store.append_ledger(refused)
        return
    inputs = S.with_stored(store, inputs, batches.union(displaced), profile.key)
    S.write_run(store, replace(inputs, lines=lines), batches, profile, malformed=malformed_rejects(malformed), refused=refused)


def upload_status(store: S.OrderStore) -> DataFrame:
    """Status, error code and accounting of every upload that the store has finished with."""
    done = store.completed().select(F.col("batch_id").alias("file_id"), F.lit("completed").alias("status"),
                                    F.lit(None).cast("string").alias("error_code"), *S.STATS_COLUMNS[1:])
    failed = store.current().where("status = 'FAILED' and run_id is null")
    return done.unionByName(failed.select(F.col("batch_id").alias("file_id"), F.lit("failed").alias("status"),
                                          F.col("message").alias("error_code"), *S.STATS_COLUMNS[1:]))


def csv_file_load(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Ingest every upload into the working folder's file store; per-file status and
    accounting (the same rows as :func:`csv_file_ingest`)."""
    return load_files(spark, folder, store_root or store_root_for(spark, folder, "files"))
