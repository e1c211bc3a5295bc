"""Find and remove documents that repeat benchmark texts verbatim.

Each task turns its documents into shards of a few megabytes with a suffix array over the words
of each, and binary-searches every suffix of every benchmark text in every shard. A suffix that
shares a whole window of words with a document is a match; it is reported with its location and
its full length. Documents never move between tasks.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.frames import filtered, read_table
from dropwise.llm.suffix_arrays import match_suffixes, suffix_array
from dropwise.llm.words import LETTERS_AND_DIGITS, Block, blocks, byte_classes, find_words

WINDOW = 13
"""Words in a row that make a match; a benchmark text of fewer words matches as a whole."""
SHARE = 20
"""A document is contaminated when at least one word in so many is part of a match."""
SHARD_BYTES = 4 << 20
BENCHMARK_WORDS = 4_000_000
"""Benchmark words that tasks hold at once; a larger benchmark is searched in several parts."""

PLACES = 1 << 21
"""Places in a shard that are looked at together."""

CLASSES = byte_classes(LETTERS_AND_DIGITS, lower=True)
MATCHES = "array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"


class Items(NamedTuple):
    """Words of some benchmark texts, and of each suffix its text, start and length."""

    names: list[str]
    words: np.ndarray
    item: np.ndarray
    length: np.ndarray
    word: np.ndarray


def _items(rows: list[tuple[str, str]]) -> Items:
    texts = pa.array([text for _, text in rows], pa.large_string())
    found = [(find_words(block, CLASSES), block.first_row) for block in blocks(texts)]
    words = np.concatenate([w.hash for w, _ in found] or [np.zeros(0, np.uint64)])
    item = np.concatenate([w.row + first for w, first in found] or [np.zeros(0, np.int64)]).astype(np.int64)
    sizes = np.bincount(item, minlength=len(rows))
    word = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return Items([name for name, _ in rows], words, item, sizes[item] - word, word)


def _parts(benchmark: DataFrame, most_words: int) -> Iterator[Items]:
    """The benchmark in parts of bounded size, read one partition at a time."""
    rows, size = [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        rows.append((name, text))
        size += len(text) // 2 + 1
        if size >= most_words:
            yield _items(rows)
            rows, size = [], 0
    if rows:
        yield _items(rows)


def _beginnings(words: np.ndarray, order: np.ndarray, items: Items, suffix: np.ndarray, low: np.ndarray,
                high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each suffix is met in order[low:high], unless the match also holds one word earlier.

    Suffixes with one range and one word before them are looked up together, so that a word repeated in
    a document and in a benchmark text doesn't pair all its places."""
    inner = items.word[suffix] > 0
    before = np.where(inner, items.words[suffix - 1], np.uint64(0))
    by_range = np.lexsort((before, inner, high, low))
    suffix, low, high, inner, before = (x[by_range] for x in (suffix, low, high, inner, before))
    same = np.all([x[1:] == x[:-1] for x in (low, high, inner, before)], axis=0)
    first = np.flatnonzero(np.r_[True, ~same][:len(suffix)])
    sizes = np.diff(np.r_[first, len(suffix)])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    reach = np.cumsum(high[first] - low[first])
    for part in np.split(np.arange(len(first)), np.searchsorted(reach, np.arange(PLACES, reach[-1], PLACES))) if len(first) else []:
        own = first[part]
        count = high[own] - low[own]
        group = np.repeat(part, count)
        place = order[np.repeat(low[own] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        begins = ~inner[first[group]] | (place == 0) | (words[place - 1] != before[first[group]])
        group, place = group[begins], place[begins]
        times = sizes[group]
        member = np.repeat(first[group] - np.cumsum(times) + times, times) + np.arange(times.sum())
        found.append((suffix[member], np.repeat(place, times)))
    return tuple(map(np.concatenate, zip(*found)))


def _search(block: Block, items: Items, window: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Words of each row of a shard, and its matches: row, item, item_word, doc_word, n_words."""
    found = find_words(block, CLASSES)
    rows = len(block.offsets) - 1
    sizes = np.bincount(found.row, minlength=rows)
    # an empty word after each document ends every match there
    words = np.zeros(len(found.hash) + rows, np.uint64)
    words[np.arange(len(found.hash)) + found.row] = found.hash
    first = np.cumsum(sizes + 1) - sizes - 1
    wanted = np.minimum(window, items.length + items.word)
    suffix = np.flatnonzero(items.length >= wanted)
    order = suffix_array(words, int(wanted.max(initial=1)))
    _, low, high = match_suffixes(words, order, items.words, suffix, wanted[suffix], wanted[suffix])
    suffix, place = _beginnings(words, order, items, suffix[high > low], low[high > low], high[high > low])
    length = wanted[suffix].copy()
    grows = np.arange(len(place))
    while grows.size:
        grows = grows[(length[grows] < items.length[suffix[grows]])]
        grows = grows[words[place[grows] + length[grows]] == items.words[suffix[grows] + length[grows]]]
        length[grows] += 1
    row = np.searchsorted(first, place, "right") - 1
    return sizes, (row, items.item[suffix], items.word[suffix], place - first[row], length)


def find_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, benchmark_words: int = BENCHMARK_WORDS) -> DataFrame:
    """Add n_words and ``matches`` to documents (doc_id, text), replacing columns of these names.

    A match names the benchmark text (item_id), the word it starts at in that text (item_word)
    and in the document (doc_word), and its n_words, which is as long as the two agree. Words are
    runs of letters and digits, with A-Z in lower case. Null and empty texts have no words and no
    matches; benchmark texts that are null or have no word match nothing; repeated benchmark rows
    repeat their matches."""
    context = documents.sparkSession.sparkContext
    kept = [c for c in documents.columns if c not in ("n_words", "matches")]
    found = documents.select(*kept, F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"))
    parts = (context.broadcast(part) for part in _parts(benchmark, benchmark_words))
    for part in [*parts] or [context.broadcast(_items([]))]:
        found = found.mapInArrow(_searcher(part, window, found.columns.index("text")), found.schema)
    return found


def _searcher(part, window: int, text: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = part.value
        for batch in batches:
            sizes, matches = [], [[] for _ in range(5)]
            for block in blocks(batch.column(text), SHARD_BYTES):
                n, found = _search(block, items, window)
                sizes.append(n)
                for column, values in zip(matches, (found[0] + block.first_row, *found[1:])):
                    column.append(values)
            row, item, *numbers = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in matches)
            before = batch.column(batch.num_columns - 1)
            old = np.repeat(np.arange(batch.num_rows), before.value_lengths().to_numpy(zero_copy_only=False))
            order = np.argsort(np.r_[old, row], kind="stable")
            names = pa.array(items.names, pa.string()).take(pa.array(item, pa.int64()))
            fields = before.type.value_type
            fresh = pa.StructArray.from_arrays([names, *(pa.array(x, pa.int32()) for x in numbers)], fields=[fields.field(i) for i in range(4)])
            values = pa.concat_arrays([before.flatten(), fresh]).take(pa.array(order, pa.int64()))
            ends = np.r_[0, np.cumsum(np.bincount(np.r_[old, row], minlength=batch.num_rows))]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, type=before.type)
            total = pa.array(np.concatenate(sizes) if sizes else [], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], total, lists], names=batch.schema.names)
    return search


def words_hit(matches: str) -> Column:
    """How many words of a document lie in any of its matches."""
    def step(done, match):
        end = match["doc_word"] + match["n_words"]
        return F.struct((done["hit"] + F.greatest(F.lit(0), end - F.greatest(done["end"], match["doc_word"]))).alias("hit"),
                        F.greatest(done["end"], end).alias("end"))
    by_place = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_word"].alias("doc_word"), m["n_words"].alias("n_words"))))
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    return F.aggregate(by_place, start, step, lambda done: done["hit"]).cast("long")


def contaminated(n_hit: str, n_words: str) -> Column:
    return (F.col(n_hit) > 0) & (F.col(n_hit) * SHARE >= F.col(n_words))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, without those that are contaminated."""
    def keep(texts: DataFrame) -> DataFrame:
        found = find_matches(texts, benchmark).withColumn("n_hit", words_hit("matches"))
        return found.where(~contaminated("n_hit", "n_words"))
    return filtered(documents, "text", keep=keep)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it repeats benchmark texts, and which of them."""
    found = find_matches(read_table(spark, folder, "documents", "doc_id", "text"),
                         read_table(spark, folder, "benchmark", "item_id", "text"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return (found.select("doc_id", "n_words", words_hit("matches").alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                    contaminated("n_hit", "n_words").alias("contaminated")))
