"""Document quality from line labels: a linear-chain conditional random field.

Every line is good or bad. How well each label suits a line depends on features of the line and
of its two neighbours, and neighbouring labels depend on each other. The forward-backward
algorithm gives each line's probability of being good, and their mean, weighted by line length,
is mapped to the probability that the whole document is good.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.frames import read_table
from dropwise.llm.words import NOT_SPACE, Block, blocks, byte_classes, find_words, windows

SAMPLE_ROWS = 4_000
"""The model learns from at most so many labelled documents, chosen by the hash of their id,"""
SAMPLE_BYTES = 100_000
"""none of them longer than this. Every document is scored, whole."""
STEPS = 200
LIKELY_GOOD = 0.3
"""Score from which a document counts as good."""

CLASSES = byte_classes(NOT_SPACE, lower=False)
_KINDS = np.zeros((8, 256), np.int64)
for _kind, _bytes in enumerate((b"#*$%&|<>", b"!?", b".,;:", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz",
                                b"0123456789", b" \t", bytes(range(128, 256)))):
    _KINDS[_kind, list(_bytes)] = 1


class Lines(NamedTuple):
    """Lines in text order: the first line of each document, line lengths, and line features."""

    starts: np.ndarray
    length: np.ndarray
    features: np.ndarray


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    change: np.ndarray
    curve: np.ndarray


def read_lines(block: Block) -> Lines:
    """The lines with a word of every document in a block; a document without any has one empty line."""
    data, offsets = block.data, block.offsets
    words = find_words(block, CLASSES)
    breaks = np.flatnonzero(data == 10)
    edges = np.unique(np.r_[offsets[:-1], breaks + 1, offsets[-1]])
    line = np.searchsorted(edges, words.start, "right") - 1
    full = np.unique(line)
    begin, end = edges[full], edges[np.minimum(full + 1, len(edges) - 1)]
    row = np.searchsorted(offsets, begin, "right") - 1
    empty = np.setdiff1d(np.arange(len(offsets) - 1), row)
    order = np.argsort(np.r_[row, empty], kind="stable")
    begin, end, row = (np.r_[a, b][order] for a, b in ((begin, offsets[empty]), (end, offsets[empty]), (row, empty)))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    line = place[np.searchsorted(full, line)]

    size = np.maximum(end - begin, 1)
    shares = []
    for kind in _KINDS:
        sums = np.r_[0, np.cumsum(kind[data])]
        shares.append((sums[end] - sums[begin]) / size)
    count = np.bincount(line, minlength=len(begin))
    per_word = lambda which: np.bincount(line[which], minlength=len(begin)) / np.maximum(count, 1)
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1])) + 1
    first, triples = windows(words, 3)
    key = (words.row[first].astype(np.uint64) << np.uint64(44)) | (triples >> np.uint64(20))
    _, which, often = np.unique(key, return_inverse=True, return_counts=True)
    features = np.stack([*shares, np.log1p(end - begin), np.log1p(count), (end - begin) / np.maximum(count, 1) / 10, per_word(again),
                         per_word(first[often[which] > 1])], axis=1)
    return Lines(np.searchsorted(row, np.arange(len(offsets) - 1)), size, features)


def _with_neighbours(lines: Lines, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Scaled features of each line, its predecessor and its successor within the document, and 1."""
    own = np.clip((lines.features - mean) / scale, -5, 5)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[lines.starts] = 0
    after[np.r_[lines.starts[1:], len(own)] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))])


def forward_backward(scores: np.ndarray, starts: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and of each pair of neighbouring labels (summed).

    ``scores`` says how much better "good" suits each line than "bad"; ``change[a, b]`` how well
    label b follows a. All documents advance together, a line at a time."""
    sizes = np.diff(np.r_[starts, len(scores)])
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), "right")
    own = np.stack([np.zeros(len(scores)), scores], axis=1)
    forward, backward = own.copy(), np.zeros_like(own)
    join = lambda x: np.logaddexp(x[:, 0], x[:, 1])
    for step in range(1, len(active)):
        at = starts[:active[step]] + step
        forward[at] += join(forward[at - 1][:, :, None] + change)
    for step in range(len(active) - 1, 0, -1):
        at = starts[:active[step]] + step
        backward[at - 1] = join((change.T[None] + (own[at] + backward[at])[:, :, None]))
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    later = np.setdiff1d(np.arange(len(scores)), starts)
    pairs = np.exp(forward[later - 1][:, :, None] + change + (own[later] + backward[later])[:, None, :] - total[later][:, None, None])
    return np.exp(both[:, 1] - total), pairs.sum(axis=0)


def _document_share(good: np.ndarray, lines: Lines) -> np.ndarray:
    """Log odds of the length-weighted mean of the line probabilities."""
    share = np.add.reduceat(good * lines.length, lines.starts) / np.add.reduceat(lines.length, lines.starts)
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def _adam(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Climb a concave function whose gradient is given."""
    value, mean, square = start, np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        slope = gradient(value)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return value


def fit(lines: Lines, good: np.ndarray, steps: int = STEPS) -> Model:
    """Learn from documents of known quality; all lines of a document carry its label."""
    mean, scale = lines.features.mean(axis=0), lines.features.std(axis=0) + 1e-3
    inputs = _with_neighbours(lines, mean, scale)
    sizes = np.diff(np.r_[lines.starts, len(inputs)])
    label = np.repeat(good, sizes).astype(float)
    seen = np.diag([(sizes - 1)[~good].sum(), (sizes - 1)[good].sum()]).astype(float)
    # each document weighs the same, however many lines it has
    weight = np.repeat(1 / sizes, sizes) / len(good)

    def gradient(x: np.ndarray) -> np.ndarray:
        likely, pairs = forward_backward(inputs @ x[:-4], lines.starts, x[-4:].reshape(2, 2))
        return np.r_[inputs.T @ ((label - likely) * weight), ((seen - pairs) / max(seen.sum(), 1)).ravel()] - 1e-4 * x

    learned = _adam(gradient, np.zeros(inputs.shape[1] + 4), steps, 0.05)
    weights, change = learned[:-4], learned[-4:].reshape(2, 2)
    odds = _document_share(forward_backward(inputs @ weights, lines.starts, change)[0], lines)
    terms = np.stack([odds, np.ones(len(odds))], axis=1)
    slope = lambda x: terms.T @ (good - 1 / (1 + np.exp(-terms @ x))) / len(good) - 1e-3 * x
    return Model(mean, scale, weights, change, _adam(slope, np.array([1.0, 0.0]), 500, 0.02))


def score(lines: Lines, model: Model) -> np.ndarray:
    """The probability that each document is good."""
    good, _ = forward_backward(_with_neighbours(lines, model.mean, model.scale) @ model.weights, lines.starts, model.change)
    return 1 / (1 + np.exp(-(model.curve[0] * _document_share(good, lines) + model.curve[1])))


def learn_quality(documents: DataFrame, labels: DataFrame) -> Model | float:
    """Fit the model to ``documents`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    If the sample lacks one of the two labels, returns the share of good ones instead (0.5 for
    no labels at all), which is then every document's score."""
    chosen = labels.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    short = documents.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_BYTES)
    rows = short.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text").orderBy("doc_id", "quality", "text").toArrow()
    good = rows["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return float(good.mean()) if len(good) else 0.5
    parts = [read_lines(block) for block in blocks(rows["text"].combine_chunks())]
    before = np.cumsum([0, *(len(p.length) for p in parts)])
    return fit(Lines(np.concatenate([p.starts + n for p, n in zip(parts, before)]), *(np.concatenate(x) for x in list(zip(*parts))[1:])), good)


def score_quality(documents: DataFrame, model: Model | float) -> DataFrame:
    """Add ``score``, the probability that the text is good, to documents, replacing such a column.

    Only ``text`` is looked at; null reads as empty, and an empty text is scored as one empty line."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("score")
    text = kept.columns.index("text")

    def add_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if isinstance(shared.value, float):
                scores = [np.full(batch.num_rows, shared.value)]
            else:
                scores = [score(read_lines(block), shared.value) for block in blocks(batch.column(text))] or [np.zeros(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], names=[*batch.schema.names, "score"])

    return kept.mapInArrow(add_score, kept.withColumn("score", F.lit(0.0)).schema)


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the fifth that is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels that are not held out."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    model = learn_quality(documents, read_table(spark, folder, "labels", "doc_id", "quality").where(~held_out("doc_id")))
    return score_quality(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= LIKELY_GOOD).cast("int").alias("predicted"))
