"""Packing and sharding keep every row, fill gaplessly and respect their limits."""
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dropwise.llm import packing, sharding
from dropwise.llm.packing import Capacity, best_fit, pack_documents


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("documents, attention", [(100, 10_000), (3, 10_000), (100, 2_000)])
def test_best_fit_respects_every_capacity(rule, documents, attention):
    rng = np.random.default_rng(3)
    counts = {int(length): int(n) for length, n in zip(*np.unique(rng.integers(1, 40, 3000), return_counts=True))}
    used, seen = {}, {length: [] for length in counts}
    for length, first, last, sequence, offset in best_fit(counts, Capacity(100, documents, attention, (1, 1, 1), rule)):
        seen[length] += range(first, last + 1)
        for k in range(last - first + 1):
            used.setdefault(sequence + k, []).append((offset, length))
    assert all(sorted(seen[length]) == list(range(n)) for length, n in counts.items())
    for pieces in used.values():
        pieces.sort()
        ends = np.cumsum([0, *(n for _, n in pieces)])
        assert [at for at, _ in pieces] == list(ends[:-1]) and ends[-1] <= 100
        assert len(pieces) <= documents and sum(n * n for _, n in pieces) <= attention
    if documents == 100 and attention == 10_000:
        assert len(used) == -(-sum(length * n for length, n in counts.items()) // 100)


def test_piece_that_fits_nowhere():
    with pytest.raises(ValueError):
        best_fit({50: 1}, Capacity(tokens=100, attention=2_000))


def test_long_white_space_is_tokenised_like_short_one(monkeypatch):
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.encoder(packing.load_vocabulary())
    assert len(encode("a" + " " * 2_000_000 + "b" + "\n" * 2_000_000)) > 2
    monkeypatch.setattr(packing, "LONG_SPACE", re.compile(packing.LONG_SPACE.pattern.replace("100000", "3")))
    for space in (" " * 50, "\n" * 7, " \t\n\xa0\u3000" * 9, "\n\n "):
        for text in (f"a{space}b", f"{space}b", f"a{space}", space, f"a.{space}<|endoftext|>{space}1{space}漢", f"{space}'s{space}\x1fx"):
            assert encode(text) == vocabulary.encode(text, add_special_tokens=False).ids


def test_packed_documents_are_whole(spark, documents, no_documents):
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(documents.select("*", documents.n_words.alias("length")), Capacity(tokens=256, attention=256**2)).collect()
    pieces = {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
    for doc_id, text in documents.select("doc_id", "text").collect():
        ids = np.array([*vocabulary.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own, at = sorted(pieces.pop(doc_id), key=lambda r: r.piece), 0
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 256 for r in own[1:])
        for row in own:
            assert row.start == at and row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    assert not pieces
    places = {}
    for row in rows:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for own in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [at for at, _ in sorted(own)] == list(ends[:-1]) and ends[-1] <= 256
    assert pack_documents(no_documents).isEmpty()


def test_shards_are_even_and_gapless(spark, no_documents):
    # made-up rows: a third of them share one text
    rows = [(i, "copy of a text" if i % 3 == 0 else f"{i} " * (i % 50)) for i in range(3000)] + [(9999, None)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), 8).toPandas()
    shards = placed.groupby("shard")
    size = shards["size"].sum()
    assert len(placed) == 3001 and len(size) == 8 and size.max() < 1.01 * size.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards["slot"])
    texts = {i: text or "" for i, text in rows}
    assert all(s == len(texts[i]) + 8 and c == zlib.crc32(texts[i].encode()) for i, s, c in zip(placed.doc_id, placed["size"], placed.text_crc32))
    assert sharding.shard_documents(no_documents).isEmpty()
