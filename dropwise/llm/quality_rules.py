"""Rule-based quality: fixed limits on repetition and length, then likeness to trusted text.

Likeness is the log-likelihood ratio of a document's word and word-pair counts under two
multinomials: one of trusted documents, one of the whole corpus. N-grams are hashed into a fixed
number of buckets, so both multinomials are small vectors at any corpus size. The ratio is
divided by the number of n-grams, and a document is kept if it reaches a fixed threshold.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.frames import read_table
from dropwise.llm.words import NOT_SPACE, Block, Words, blocks, byte_classes, find_words, windows

BUCKETS = 1 << 16
THRESHOLD = -0.15
"""Least mean log ratio of an n-gram in a kept document."""
PRIOR = 1.0
LEAST_WORDS = 10
MOST_REPEATED = 20
"""Percentage of words that may lie in repeated windows."""
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

CLASSES = byte_classes(NOT_SPACE, lower=False)
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word and every pair of neighbouring words."""
    first, pairs = windows(words, 2)
    return (np.r_[words.row, words.row[first]],
            (np.r_[words.hash, pairs] >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64))


def ngram_counts(documents: DataFrame) -> DataFrame:
    """Counts of hashed n-grams in ``documents`` (text, trusted): bucket, corpus, trusted.

    Each task adds up its own documents, so at most one row for each bucket and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            trusted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for block in blocks(batch.column(0)):
                row, bucket = _ngrams(find_words(block, CLASSES))
                totals[0] += np.bincount(bucket, minlength=BUCKETS)
                totals[1] += np.bincount(bucket[trusted[row + block.first_row]], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *totals[:, seen])], names=["bucket", "corpus", "trusted"])

    return (documents.select("text", "trusted").mapInArrow(count, "bucket long, corpus long, trusted long")
            .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log of trusted over corpus probability for each bucket, 0 for all where nothing is trusted.

    PRIOR occurrences as the corpus has them are added to the trusted ones of every bucket, so
    the ratio of a rare n-gram stays near 0 until there is evidence for another one."""
    totals = np.zeros((2, BUCKETS))
    for bucket, corpus, trusted in counts.collect():  # one row for each bucket at most
        totals[:, bucket] = corpus, trusted
    if not totals[1].any():
        return np.zeros(BUCKETS)
    corpus, trusted = totals
    expected = corpus * (trusted.sum() / corpus.sum())
    return np.log(trusted + PRIOR) - np.log(expected + PRIOR)


def _repeated_words(words: Words, rows: int) -> np.ndarray:
    """For each row, its words in windows of REPEAT_WINDOW words that occur twice or more."""
    first, hashes = windows(words, REPEAT_WINDOW)
    key = (words.row[first].astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20))
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    change = np.zeros(len(words.hash) + 1, np.int64)
    repeated = first[count[which] > 1]
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + REPEAT_WINDOW, -1)
    return np.bincount(words.row[np.cumsum(change[:-1]) > 0], minlength=rows)


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _measure(block: Block, ratios: np.ndarray) -> list[np.ndarray]:
    """The base counts (but for repeated lines) and the mean log ratio of each row."""
    rows = len(block.offsets) - 1
    words = find_words(block, CLASSES)
    marks = np.zeros((2, len(block.data) + 1), np.int64)
    begins = (block.data & 0xC0) != 0x80  # continuation bytes start no character
    np.cumsum(begins & CLASSES[0][block.data], out=marks[0, 1:])
    np.cumsum(np.isin(block.data, np.frombuffer(SYMBOLS, np.uint8)), out=marks[1, 1:])
    chars, symbols = np.diff(marks[:, block.offsets])
    row, bucket = _ngrams(words)
    total = np.bincount(row, weights=ratios[bucket], minlength=rows)
    mean = total / np.maximum(np.bincount(row, minlength=rows), 1)
    return [np.bincount(words.row, minlength=rows), chars, symbols, _repeated_words(words, rows), mean]


def judge(documents: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Add the base counts, base_failed, log_ratio and kept to documents with a ``text`` column.

    Columns of these names are replaced. Null and empty texts have no words and fail the base
    rules. A document whose log ratio equals the threshold is kept."""
    shared = documents.sparkSession.sparkContext.broadcast(ratios)
    added = [*BASE, "base_failed", "log_ratio", "kept"]
    kept = [c for c in documents.columns if c not in added]
    text = kept.index("text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_measure(block, shared.value) for block in blocks(batch.column(text))]
            if not parts:
                continue
            n, chars, symbols, repeated, ratio = (np.concatenate(x) for x in zip(*parts))
            lines = np.array([_repeated_lines(t.as_py() or "") for t in batch.column(text)], np.int64)
            failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n)
            new = [n, chars, symbols, lines, repeated, failed, ratio, ~failed & (ratio >= threshold)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new)], names=[*kept, *added])

    schema = documents.select(*kept, *(F.lit(0).cast("long").alias(c) for c in BASE), F.lit(True).alias("base_failed"),
                              F.lit(0.0).alias("log_ratio"), F.lit(True).alias("kept")).schema
    return documents.select(*kept).mapInArrow(measure, schema)


def corpus_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """The log ratios that all ``documents`` and those labelled good among them give."""
    # the trusted ids have no size bound, so they are never broadcast
    trusted = labels.where("quality = 1").select("doc_id").distinct().withColumn("trusted", F.lit(True)).hint("shuffle_hash")
    marked = documents.select("doc_id", "text").join(trusted, "doc_id", "left")
    return log_ratios(ngram_counts(marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    ratios = corpus_ratios(documents, read_table(spark, folder, "labels", "doc_id", "quality"))
    return judge(documents, ratios).drop("text")
