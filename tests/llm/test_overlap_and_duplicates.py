"""Benchmark matches and near duplicates against brute force over small made-up texts."""
import re

import numpy as np

from dropwise.llm import near_duplicates as nd
from dropwise.llm.decontamination import find_matches, remove_contaminated, words_hit


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def test_matches_equal_brute_force(spark, documents, no_documents):
    texts = dict(documents.select("doc_id", "text").collect())
    items = [("a", " ".join(_words(texts[0])[5:30])), ("b", "ONE"), ("c", None), ("d", "..."), ("e", "same " * 20), ("e", "same " * 20),
             ("f", " ".join(_words(texts[22])[4000:4013])), ("g", "never seen anywhere")]
    benchmark = spark.createDataFrame(items, "item_id STRING, text STRING")
    for most_words in (4_000_000, 20):  # at once, and in several parts
        found = find_matches(documents, benchmark, benchmark_words=most_words)
        for row in found.withColumn("hit", words_hit("matches")).collect():
            words, hit, names = _words(texts[row.doc_id]), set(), set()
            for name, item in items:
                item = _words(item)
                size = min(13, len(item))
                for k in range(len(item) - size + 1 if item else 0):
                    for at in range(len(words) - size + 1):
                        if words[at:at + size] == item[k:k + size]:
                            hit |= set(range(at, at + size))
                            names.add(name)
            assert (row.n_words, row.hit, {m.item_id for m in row.matches}) == (len(words), len(hit), names)
    longest = [m.n_words for m in found.where("doc_id = 0").first().matches]
    assert longest == [25]
    left = remove_contaminated(documents, benchmark)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == set(texts) - {0, 12, 13, 18, 19, 20}
    assert remove_contaminated(no_documents, benchmark).isEmpty()
    assert remove_contaminated(documents, benchmark.limit(0)).count() == len(texts)


def test_words_repeated_on_both_sides_are_matched_in_little_memory(spark):
    # made-up texts of one or two words
    texts = {1: "no " * 60_000, 2: "yes no " * 20_000, 3: "no " * 12 + "yes"}
    frame = spark.createDataFrame([*texts.items()], "doc_id INT, text STRING")
    items = spark.createDataFrame([("a", "no " * 5_000), ("b", "no yes " * 3_000)], "item_id STRING, text STRING")
    found = {r.doc_id: (r.hit, {m.item_id for m in r.matches}) for r in find_matches(frame, items).withColumn("hit", words_hit("matches")).collect()}
    assert found == {1: (60_000, {"a"}), 2: (40_000, {"b"}), 3: (0, set())}


def _groups(texts, size, percent):
    sets, low = {}, bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    for i, text in texts.items():
        words = (text or "").encode().translate(low).split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def _found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def test_near_duplicates_equal_brute_force(documents, no_documents):
    texts = dict(documents.select("doc_id", "text").collect())
    result = nd.near_duplicates(documents, shingle=2)
    assert _found(result) == _groups(texts, 2, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in result.collect())
    assert nd.near_duplicates(no_documents).isEmpty()


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    # tiny limits, so that a chain of edits is a node, a cluster and a set of blocks too large for one go
    for name, value in (("NODE", 4), ("DEPTH", 3), ("BLOCK", 5)):
        monkeypatch.setattr(nd, name, value)
    rng, texts = np.random.default_rng(5), {}
    for start in range(3):
        words = [f"s{start}w{k}" for k in range(60)]
        for k in range(20):
            words[rng.integers(60)] = f"edit{start}x{k}"
            texts[start * 20 + k] = " ".join(words)
    frame = spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING")
    assert _found(nd.near_duplicates(frame, shingle=2)) == _groups(texts, 2, 80)
