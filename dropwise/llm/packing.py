"""Best-fit packing of tokenised documents into training sequences.

A sequence has three capacities: tokens, documents, and attention cost (the sum of the squared
piece lengths, which is what attention within documents costs). Pieces are placed from long to
short, each into the open sequence that it fits best under all three.

Pieces of one length are interchangeable, so the choice needs only the count of each length: a
table of at most ``tokens`` rows, whatever the size of the corpus. Sequences with the same room
left are filled as one run, and every piece then looks up its place by its length and its number
among the pieces of that length.
"""
from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.frames import buckets_for, numbered, read_table, stored

WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The split pattern that belongs to the byte-pair vocabulary."""
SPECIAL = {"<|endoftext|>": 50256}
"""Strings that are one id wherever a text holds them."""
END_OF_DOCUMENT = 2
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
"""White space that is tokenised apart: the split pattern would track back over each character of it."""


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each resource counts when sequences are compared.

    The defaults limit tokens alone: 1024 pieces, and the cost of one piece of 1024 tokens, are
    never exceeded by pieces of 1024 tokens in all."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"


def load_vocabulary(folder: str | None = None) -> tiktoken.Encoding:
    """The byte-pair vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def encoder(vocabulary: tiktoken.Encoding) -> Callable[[str], list[int]]:
    """The ids of a text with this vocabulary, however long its white space is.

    As in the split pattern, a run of white space is one piece, but for its last character where a word follows."""
    whole = tiktoken.Encoding("white_space", pat_str=r"\s+", mergeable_ranks=vocabulary._mergeable_ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(tuple(SPECIAL), end):
                end -= 1
            ids += vocabulary.encode(text[done:run.start()], allowed_special="all") + whole.encode_ordinary(text[run.start():end])
            done = end
        return ids + vocabulary.encode(text[done:], allowed_special="all")

    return encode


def token_pieces(documents: DataFrame, size: int, vocabulary: str | None = None) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text), end each with id 2 and cut it into pieces.

    A document of more than ``size`` ids is cut so that only its first piece is shorter than
    ``size``. Null and empty texts consist of the end id. Repeated rows are packed once each.
    Returns doc_id, piece, start, length and ids_crc32 (of the ids as little-endian 32 bits)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(load_vocabulary(vocabulary))
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, long ones first.

    Returns runs (length, first, last, sequence, offset): the pieces numbered first to last of
    that length lie at ``offset`` of the sequences from ``sequence`` on, one in each. Among the
    sequences with room, rule "dot" takes the one with the least weighted dot product of the
    piece's needs and what is left, rule "norm" the one with the least weighted norm of what
    would be left."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.int64)
    scale = np.array(capacity.weights) / limits
    runs, opened = [], 0
    left, first, count = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    smallest = min(counts, default=0)
    for length in sorted(counts, reverse=True):
        need, placed, todo = np.array([length, 1, length * length]), 0, counts[length]
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens fits into no sequence")
        while todo:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if not len(fits):
                each = int((limits // need).min())
                whole, rest = divmod(todo, each)
                for bins, depth in ((whole, each), (1, rest)):
                    if not bins or not depth:
                        continue
                    for k in range(depth):
                        runs.append((length, placed, placed + bins - 1, opened, k * length))
                        placed += bins
                    left = np.vstack([left, limits - depth * need])
                    first, count, opened = np.r_[first, opened], np.r_[count, bins], opened + bins
                break
            room = left[fits]
            score = (room * scale) @ (need * scale) if capacity.rule == "dot" else (((room - need) * scale) ** 2).sum(axis=1)
            best = fits[np.argmin(score)]
            taken = min(todo, int(count[best]))
            runs.append((length, placed, placed + taken - 1, int(first[best]), int(limits[0] - left[best, 0])))
            if taken < count[best]:
                left = np.vstack([left, left[best]])
                first, count = np.r_[first, first[best] + taken], np.r_[count, count[best] - taken]
                count[best] = taken
            left[best] -= need
            placed, todo = placed + taken, todo - taken
        usable = (left >= [smallest, 1, smallest * smallest]).all(axis=1)
        left, first, count = left[usable], first[usable], count[usable]
    return runs


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Give every row of ``pieces`` (doc_id, piece, start, length, ids_crc32) a sequence and an offset.

    Reads ``pieces`` more than once, so pass a stored frame. No pieces give no rows. Which of
    several equally long pieces lies where follows from their hashes, and is the same each time."""
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = pieces.sparkSession.createDataFrame(
        best_fit(counts, capacity), "length long, first long, last long, sequence long, offset long")
    number = numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_number", buckets_for(max(counts.values(), default=0)))
    # a few runs for each possible length, so their number is bounded by the capacity
    return (number.join(F.broadcast(runs), "length")
            .where(F.col("_number").between(F.col("first"), F.col("last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("_number") - F.col("first")).alias("sequence_id"), "offset"))


def pack_documents(documents: DataFrame, capacity: Capacity = Capacity(), vocabulary: str | None = None) -> DataFrame:
    """Tokenise, cut and pack all ``documents`` (doc_id, text; other columns are ignored)."""
    return pack(stored(token_pieces(documents, capacity.tokens, vocabulary)), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder, packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents", "doc_id", "text"))
