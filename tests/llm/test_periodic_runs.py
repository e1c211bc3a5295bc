"""Periodic runs against a brute-force search, on made-up texts."""
import hashlib
import random
import time

import numpy as np
import pytest

from dropwise.llm.periodic_runs import find_runs, repeated_runs, run_summaries


def brute_force(words):
    """(start, length, period) of every run, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(rng, kind):
    text = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(0, 60))]
    for _ in range(kind % 4):
        unit = [rng.choice("abcxyz") for _ in range(rng.randint(1, 40))]
        text += unit * rng.randint(1, 6) + unit[:rng.randint(0, len(unit))] + [rng.choice("abq")] * rng.randint(0, 15)
    return text


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = [made_up(rng, k) for k in range(300)]
    words = np.array([hash(w) & 0xFFFFFFFF for t in texts for w in t], np.uint64)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    begins = np.cumsum([0, *map(len, texts)])
    found = [[] for _ in texts]
    for start, end, period in zip(*find_runs(words, row)):
        found[row[start]].append((start - begins[row[start]], end - start, period))
    for text, runs in zip(texts, found):
        assert runs == brute_force(text)


def test_long_repetition_is_fast():
    started = time.perf_counter()
    for text in (["a"] * 300_000, ["a", "b", "c"] * 100_000, (["a"] * 999 + ["b"]) * 150 + (["a"] * 500 + ["c"]) * 200, ["a"] * 150_000 + ["b"] + ["a"] * 150_000):
        runs = find_runs(np.array([hash(w) & 0xFFFFFFFF for w in text], np.uint64), np.zeros(len(text), int))
        assert len(runs[0])
    assert time.perf_counter() - started < 60


def test_texts_are_collapsed(spark, documents, no_documents):
    texts = {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}
    rng = random.Random(9)
    texts |= {1000 + k: "  ".join(made_up(rng, k)) + "\n" for k in range(40)}
    frame = spark.createDataFrame([(i, t if i % 7 else t + " ", "extra") for i, t in texts.items()], "doc_id BIGINT, text STRING, runs STRING")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    summaries = {r.doc_id: r for r in run_summaries(frame).collect()}
    for row in repeated_runs(frame).collect():
        words = texts[row.doc_id].split()
        runs = brute_force(words) if len(words) < 3000 else []
        assert [tuple(r) for r in row.runs] == runs and row.collapsed == collapsed(words, runs)
        told = summaries.pop(row.doc_id)
        assert told.runs_sha256 == digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)) and told.collapsed_sha256 == digest(row.collapsed)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (told.n_runs, told.start, told.length, told.period) == (len(runs), *best)
        assert told.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert not summaries and repeated_runs(no_documents).isEmpty()
    assert run_summaries(spark.createDataFrame([(1, None)], "doc_id INT, text STRING")).first().collapsed_sha256 == digest("")
