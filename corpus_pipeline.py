"""Clean a folder of documents and pack it into training sequences, stage by stage.

Each stage gets what the one before it kept, and its result is written before the next one starts.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropwise.llm.decontamination import remove_contaminated
from dropwise.llm.frames import filtered, read_table, stored
from dropwise.llm.line_quality import LIKELY_GOOD, learn_quality, score_quality
from dropwise.llm.near_duplicates import near_duplicates
from dropwise.llm.packing import pack_documents
from dropwise.llm.quality_rules import corpus_ratios, judge


def keep_regular(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the length and repetition limits and read like trusted ones."""
    ratios = corpus_ratios(docs, read_table(spark, folder, "labels", "doc_id", "quality"))
    return filtered(docs, "text", keep=lambda texts: judge(texts, ratios).where("kept"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line model finds likely to be good.

    The model learns from the folder's own documents, as the stages before have removed most of
    the bad examples."""
    model = learn_quality(read_table(spark, folder, "documents", "doc_id", "text"), read_table(spark, folder, "labels", "doc_id", "quality"))
    return filtered(docs, "text", keep=lambda texts: score_quality(texts, model).where(f"score >= {LIKELY_GOOD}"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, by runs of five words."""
    # the kept ids have no size bound, so they are never broadcast
    kept = near_duplicates(docs).where("kept").select("doc_id").hint("shuffle_hash")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark texts."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark", "item_id", "text"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents, tokenised and packed into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_regular),
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
