"""Periodic runs of words, found by catching squares as a text grows.

A run is a stretch of words that repeats itself with some period, at least twice and over at least
twelve words. For periods from 2**k up to twice that, every completed block of 2**(k-1) words has a
catcher. It compares its block with the last words of the text as each further word is appended,
while they are one period away. Equal blocks that follow one another at one distance grow into a
square, and squares merge into the run around them. The catchers of one size do all their
comparisons as one array operation, over many texts at once.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.words import NOT_SPACE, Block, Words, blocks, byte_classes, find_words, mixed

LEAST_WORDS = 12
"""Words in the shortest run."""
SHORT = 8
"""Below this period, words are compared one by one."""
CELLS = 1 << 22
"""Comparisons made in one step."""
PRIMES = (2147483647, 2147483629)


class _Stretches:
    """Compares stretches of words of any length, by prefix sums modulo two primes."""

    def __init__(self, words: np.ndarray):
        self.sums = []
        for prime, base in zip(PRIMES, (911382323, 972663749)):
            powers, step = np.ones(1, np.uint64), base
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * np.uint64(step) % np.uint64(prime)])
                step = step * step % prime
            terms = words % np.uint64(prime) * powers[:len(words)] % np.uint64(prime)
            self.sums.append((np.uint64(prime), powers, np.r_[np.uint64(0), np.cumsum(terms) % np.uint64(prime)]))

    def equal(self, first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``first`` on are those from the later ``second`` on."""
        same = np.ones(len(first), bool)
        for prime, powers, sums in self.sums:
            a = (sums[first + size] + prime - sums[first]) % prime * powers[second - first] % prime
            same &= a == (sums[second + size] + prime - sums[second]) % prime
        return same

    def reach(self, first: np.ndarray, second: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words agree from two places on, or before them, up to ``most``."""
        low, high = np.zeros(len(first), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if back else 0
            same = self.equal(first - shift, second - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _short_runs(words: np.ndarray, row: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for period in range(1, min(SHORT, len(words))):
        same = np.r_[False, (words[period:] == words[:-period]) & (row[period:] == row[:-period]), False]
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= max(LEAST_WORDS, 2 * period)
        yield start[long], end[long], np.full(long.sum(), period)


def _caught(suffixes: np.ndarray, size: int, row: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that are met again 2 to 4 times their size later: places and distances.

    ``suffixes`` has a hash of the words from each place on. What lies within one known run, up to
    ``reach``, only repeats that run's shorter period and is left out."""
    near, far, found = 2 * size, 4 * size, [np.zeros((2, 0), np.int64)]
    padded = np.concatenate([suffixes, np.zeros(far, np.uint64)])
    later = np.lib.stride_tricks.sliding_window_view(padded[near:], near)[:len(suffixes):size]
    own = suffixes[::size]
    for first in range(0, len(own), max(1, CELLS // near)):
        part = slice(first, first + max(1, CELLS // near))
        block, distance = np.nonzero(later[part] == own[part, None])
        place, distance = (block + first) * size, distance + near
        end = place + distance + size
        inside = end <= len(row)
        place, distance, end = place[inside], distance[inside], end[inside]
        new = (row[place] == row[end - 1]) & (reach[place] < end)
        found.append(np.stack([place[new], distance[new]]))
    return tuple(np.concatenate(found, axis=1))


def find_runs(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of hashed words, none of which leaves its row: start, end and smallest period, by start and period."""
    runs = [np.zeros((3, 0), np.int64), *map(np.stack, _short_runs(words, row))]
    edges = np.flatnonzero(np.r_[True, row[1:] != row[:-1], True][:len(row) + 1])
    longest, stretches = int(np.diff(edges).max(initial=0)), None
    size, suffixes = 1, words
    while 4 * size <= longest:
        if 2 * size >= SHORT:
            start, end, period = np.concatenate(runs, axis=1)
            reach, small = np.zeros(len(words), np.int64), period <= size
            np.maximum.at(reach, start[small], end[small])
            place, distance = _caught(suffixes, size, row, np.maximum.accumulate(reach))
            if len(place):
                order = np.lexsort((place, distance))
                place, distance = place[order], distance[order]
                begins = np.r_[True, (distance[1:] != distance[:-1]) | (place[1:] != place[:-1] + size)]
                first, last = place[begins], place[np.r_[begins[1:], True]] + size
                period = distance[begins]
                near = last - first + 2 * size > period  # a neighbouring block differs, so a stretch grows by less than one
                first, last, period = first[near], last[near], period[near]
                if len(first):
                    stretches = stretches or _Stretches(words)
                    begin, end = edges[np.searchsorted(edges, first, "right") - 1], edges[np.searchsorted(edges, first, "right")]
                    start = first - stretches.reach(first, first + period, np.minimum(first - begin, size), True)
                    end = last + stretches.reach(last, last + period, np.minimum(end - last - period, size), False)
                    square = end - start >= period
                    runs.append(np.stack([start, end + period, period])[:, square])
        suffixes = mixed(suffixes[:-size] * np.uint64(0x9E3779B97F4A7C15) + suffixes[size:]) if size < len(suffixes) else suffixes[:0]
        size *= 2
    start, end, period = np.concatenate(runs, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    least = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]  # a multiple of a period has the same run
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _joined(block: Block, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each row with one space between them."""
    row, start, end = words.row[keep], words.start[keep], words.end[keep]
    followed = np.r_[row[1:] == row[:-1], False][:len(row)]
    data, edge = block.data.copy(), np.zeros(len(block.data) + 2, np.int8)
    data[end[followed]] = 32
    edge[start] += 1
    edge[end + followed] -= 1
    inside = np.cumsum(edge, dtype=np.int8)[:len(data)] > 0
    offsets = np.r_[0, np.cumsum(inside)][block.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[inside]))


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of every text of ``documents`` (doc_id, text; other columns are ignored).

    Returns one row for each: doc_id, ``runs`` (start word from 0, length and smallest period, by
    start and period) and ``collapsed``, the text with the first period of each run only and single
    spaces. Words lie between white space. Null and empty texts have no runs and an empty collapsed
    text; repeated rows are treated alike. A text of any length is searched as a whole."""
    classes = byte_classes(NOT_SPACE, lower=False)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words, rows = find_words(block, classes), len(block.offsets) - 1
                start, end, period = find_runs(words.hash, words.row)
                edge = np.zeros(len(words.row) + 1, np.int64)
                np.add.at(edge, start + period, 1)
                np.add.at(edge, end, -1)
                first = np.searchsorted(words.row, np.arange(rows + 1))
                own = words.row[start]
                found = pa.StructArray.from_arrays([pa.array(start - first[own]), pa.array(end - start), pa.array(period)], fields=list(RUN))
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.arange(rows + 1)), pa.int32()), found)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, rows), runs, _joined(block, words, np.cumsum(edge[:-1]) == 0)],
                                                 names=["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(
        search, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
                "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summaries(documents: DataFrame) -> DataFrame:
    """The number of runs of every document, its longest run, and digests of all runs and of the collapsed text.

    The longest run is the first one of its length, with the smaller period at the same start. A document
    without runs has nulls there. Digests are SHA-256 over lines of start, length and period, and over the text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return (repeated_runs(documents).withColumn("most", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length",
                    (-F.col("most.period")).alias("period"), F.floor(1000 * F.col("most.length") / -F.col("most.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
