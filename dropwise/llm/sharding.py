"""Shards of a corpus that are balanced in bytes, tokens and rows at once.

Documents of equal text form a group and stay together, unless the group alone would fill much
of a shard. Groups are vectors (bytes, tokens, rows), and each goes, large ones first, to the
shard whose remaining capacity has the highest dot product with it. Small groups are first
combined into a fixed number of bundles by the hash of their text, so what is placed one by one
is bounded by the number of shards, not by the corpus.
"""
from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.frames import buckets_for, numbered, read_table, stored, utf8_bytes

ROW_OVERHEAD = 8
"""Bytes that a stored row takes besides its text."""
WEIGHTS = (1.0, 0.3, 0.3)
"""How much bytes, tokens and rows count in the dot product; bytes are to be nearly equal."""
BUNDLES = 512
"""Bundles of small groups for each shard."""
OWN_SHARE = 1 / 64
"""A group of at least this part of a shard is placed by itself."""
LARGEST_SHARE = 1 / 2
"""A group of more than this part of a shard is split into pieces of about this size."""


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each load vector, given as parts of one shard's capacity.

    A shard whose bytes would overflow is only taken when all would."""
    room, weights = np.ones((shards, loads.shape[1])), np.array(WEIGHTS)
    chosen = np.zeros(len(loads), np.int64)
    for item in np.argsort(-(loads * weights).max(axis=1), kind="stable"):
        score = room @ (weights * loads[item])
        chosen[item] = best = np.argmax(np.where(room[:, 0] >= loads[item, 0], score + shards, score))
        room[best] -= loads[item]
    return chosen


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Deal ``documents`` (doc_id, text; other columns are ignored) into shards 0 to shards - 1.

    Returns doc_id, size (UTF-8 bytes and the row overhead), text_crc32, tokens (words between
    white space), shard and slot (from 0 without gaps in each shard). Null texts count as empty.
    Repeated rows each get a slot. Without documents there are no rows."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select(
        "doc_id", (utf8_bytes("text") + ROW_OVERHEAD).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"), F.xxhash64(text).alias("_text")))
    total = rows.agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).first()
    share = np.maximum([total["size"] or 0, total["tokens"] or 0, total["rows"]], 1) / shards
    of_shard = F.greatest(F.sum("size") / float(share[0]), F.count("*") / float(share[2]))
    # at most 2 * shards / OWN_SHARE groups can be so large
    large = rows.groupBy("_text").agg(of_shard.alias("_part")).where(F.col("_part") >= OWN_SHARE)
    dealt = rows.join(F.broadcast(large), "_text", "left").select(
        "doc_id", "size", "text_crc32", "tokens",
        F.when(F.col("_part").isNull(), F.pmod("_text", F.lit(shards * BUNDLES))).otherwise(F.col("_text")).alias("_bundle"),
        F.when(F.col("_part").isNull(), -1).otherwise(F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("_part") / LARGEST_SHARE))).alias("_piece"))
    bundles = dealt.groupBy("_bundle", "_piece").agg(F.sum("size"), F.sum("tokens"), F.count("*")).orderBy("_bundle", "_piece").collect()
    chosen = place(np.array([b[2:] for b in bundles], float).reshape(-1, 3) / share, shards)
    places = documents.sparkSession.createDataFrame(
        [(b[0], b[1], int(s)) for b, s in zip(bundles, chosen)], "_bundle long, _piece long, shard int")
    placed = dealt.join(F.broadcast(places), ["_bundle", "_piece"]).drop("_bundle", "_piece")
    return numbered(placed, "shard", ["doc_id", "text_crc32"], "slot", buckets_for(total["rows"] // shards))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder in 24 shards of nearly equal bytes."""
    return (shard_documents(read_table(spark, folder, "documents", "doc_id", "text"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
