"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Each document is a set of shingles and has a signature of minwise tokens. Documents of equal sets
count as one. Several independent trees then branch the documents: a node selects one or two
signature positions, by its own path, and hands each document on to the children named by its
tokens there, on average 1/similarity of them, so that a similar pair stays together somewhere
with a good chance at any depth while unlike documents part. Nodes that are small enough are
compared exhaustively; larger ones branch on. The number of trees sets the recall.

Signatures only propose clusters of documents. Whether two documents are linked is decided on
their full sets, within each cluster. Links are never listed for all pairs: whatever is compared
returns just enough of them to connect what is linked.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.components import components
from dropwise.llm.frames import read_table, stored
from dropwise.llm.words import NOT_SPACE, blocks, byte_classes, find_words, mixed, windows

SIMILARITY = 80
"""Least percentage of the union of two sets that both share."""
TREES = 10
TOKENS = 64
"""Minwise tokens in a signature."""
NODE = 100
"""Documents that a node may hold to be compared exhaustively."""
DEPTH = 5
"""A node that is still larger at this depth is a candidate cluster as a whole."""
PROPOSED = 0.6
"""Share of equal tokens from which two documents are candidates: four standard errors below the
share expected at a similarity of 0.8."""
BLOCK = 200
"""Documents of a cluster that are compared in one go; larger clusters take several."""
BLOCK_BYTES = 16 << 20
"""Bytes of shingle sets that make a cluster take several blocks as well."""

CLASSES = byte_classes(NOT_SPACE, lower=True)
_FACTORS = np.random.default_rng(7).integers(1, 2**64, TOKENS, dtype=np.uint64) | np.uint64(1)


def _sets(text: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, start of each row's part, and sorted distinct 48-bit shingles, for blocks of rows."""
    for block in blocks(text):
        words = find_words(block, CLASSES)
        first, hashes = windows(words, size, whole_if_shorter=True)
        keys = np.unique((words.row[first].astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
        rows = (keys >> np.uint64(48)).astype(np.int64)
        starts = np.searchsorted(rows, np.arange(len(block.offsets)))
        yield block.first_row, starts, keys & np.uint64(2**48 - 1)


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """For each document: doc_id, n_shingles, a digest of its set, and its minwise signature.

    Digest and signature are null where there are no words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signatures = [], [], []
            for _, starts, keys in _sets(batch.column(1), size):
                counts += np.diff(starts).tolist()
                digests += [hashlib.md5(keys[a:b]).digest() if b > a else None for a, b in zip(starts, starts[1:])]
                full = np.flatnonzero(np.diff(starts))
                tokens = np.zeros((len(starts) - 1, TOKENS), "<u4")
                if len(full):
                    spread = mixed(keys)
                    for k, factor in enumerate(_FACTORS):
                        tokens[full, k] = np.minimum.reduceat((spread * factor) >> np.uint64(32), starts[full])
                signatures += [row.tobytes() if b > a else None for row, a, b in zip(tokens, starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(signatures, pa.binary())], names=["doc_id", "n_shingles", "digest", "signature"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, signature binary")


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, TOKENS)


def _descend(nodes: np.ndarray, tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Which row goes on to which child. The positions are chosen by the node alone."""
    position = mixed(nodes + np.uint64(1)) % np.uint64(TOKENS)
    other = (position + np.uint64(1) + mixed(nodes + np.uint64(2)) % np.uint64(TOKENS - 1)) % np.uint64(TOKENS)
    twice = np.flatnonzero(mixed(nodes + np.uint64(3)) < np.uint64((1 / similarity - 1) * 2**64))
    row = np.r_[np.arange(len(nodes)), twice]
    position = np.r_[position, other[twice]].astype(np.int64)
    return row, mixed(mixed(nodes[row] + position.astype(np.uint64)) + tokens[row, position])


def _branch(members: DataFrame, similarity: float, levels: int = 1) -> DataFrame:
    """Send members (node, doc_id, signature) down so many levels of their trees."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, tokens = batch.column(0).to_numpy().view(np.uint64), _tokens(batch.column(2))
            rows = np.arange(len(nodes))
            for _ in range(levels):
                row, nodes = _descend(nodes, tokens[rows], similarity)
                rows = rows[row]
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch.column(1).take(pa.array(rows))], names=["node", "doc_id"])

    return members.select("node", "doc_id", "signature").mapInArrow(descend, "node long, doc_id long").distinct()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Whole runs of equal first columns from sorted batches, with the edges of the runs."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        keys = held.column(0).to_numpy()
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(edges):
            yield held.slice(0, edges[-1]), np.r_[0, edges]
            held = held.slice(edges[-1])
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


class _Forest:
    """Remembers what is connected, and the links that were needed for it."""

    def __init__(self, size: int):
        self.parent, self.links = list(range(size)), []

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, others: np.ndarray) -> None:
        for y in others.tolist():
            if (a := self.root(x)) != (b := self.root(y)):
                self.parent[b] = a
                self.links.append((x, y))


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the signatures in each node (node, doc_id, signature) exhaustively."""
    for batch, edges in _groups(batches):
        ids, tokens, found = batch.column(1).to_numpy(), _tokens(batch.column(2)), []
        for a, b in zip(edges, edges[1:]):
            alike = np.array([(tokens[a:b] == row).mean(axis=1) for row in tokens[a:b]])
            forest = _Forest(b - a)
            for x in np.argsort(-(alike * (alike >= PROPOSED)).sum(axis=1), kind="stable").tolist():  # the most central first
                forest.join(x, np.flatnonzero(alike[x] >= PROPOSED))
            found += [(ids[a + x], ids[a + y]) for x, y in forest.links]
        yield _links(found)


def candidate_links(classes: DataFrame, similarity: float, trees: int) -> DataFrame:
    """Links that join all documents (doc_id, signature) which may be similar, and some others."""
    roots = F.explode(F.array(*(F.lit(int(x)) for x in mixed(np.arange(trees, dtype=np.uint64)).view(np.int64))))
    members = stored(_branch(classes.select(roots.alias("node"), "doc_id", "signature"), similarity, levels=2))
    leaves, found, depth = [], [], 2
    while True:
        sized = members.join(members.groupBy("node").count().where("count > 1"), "node")
        leaves.append(sized.where(F.col("count") <= NODE).select("node", "doc_id"))
        large = sized.where(F.col("count") > NODE).select("node", "doc_id")
        if depth == DEPTH or large.isEmpty():
            break
        members, depth = stored(_branch(large.join(classes, "doc_id"), similarity)), depth + 1
    found.append(large.join(large.groupBy("node").agg(F.min("doc_id").alias("b")), "node").select(F.col("doc_id").alias("a"), "b"))
    small = leaves[0]
    for more in leaves[1:]:
        small = small.union(more)
    found.append(small.join(classes, "doc_id").select("node", "doc_id", "signature")
                 .repartition("node").sortWithinPartitions("node").mapInArrow(_propose, "a long, b long"))
    return found[0].union(found[1])


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    """Links within groups of rows (part, doc_id, asks, is_member, shingles).

    Rows that ask are compared with all members of their part, on their full sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, edges in _groups(batches):
            ids, asks, member = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2, 3))
            found = []
            for a, b in zip(edges, edges[1:]):
                sets = [np.frombuffer(x.as_buffer(), "<u8") for x in batch.column(4).slice(a, b - a)]
                sizes = np.array([len(x) for x in sets])
                values, place = np.unique(np.concatenate(sets), return_inverse=True)
                starts, forest = np.cumsum(sizes) - sizes, _Forest(b - a)
                for x in np.flatnonzero(asks[a:b]):
                    mine = np.zeros(len(values), np.int64)
                    mine[place[starts[x]:starts[x] + sizes[x]]] = 1
                    shared = np.add.reduceat(mine[place], starts)
                    forest.join(int(x), np.flatnonzero((100 * shared >= percent * (sizes[x] + sizes - shared)) & member[a:b]))
                found += [(ids[a + x], ids[a + y]) for x, y in forest.links]
            yield _links(found)

    return (rows.select("part", "doc_id", "asks", "is_member", "shingles").repartition("part").sortWithinPartitions("part")
            .mapInArrow(compare, "a long, b long"))


def _shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [keys[a:b].tobytes() for _, starts, keys in _sets(batch.column(1), size) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary()), batch.column(2)], names=["doc_id", "shingles", "cluster"])

    return documents.select("doc_id", "text", "cluster").mapInArrow(sets, "doc_id long, shingles binary, cluster long")


def confirmed_links(documents: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect exactly the documents connected by pairs of similar sets.

    Only pairs within a cluster of candidates are looked at. A small cluster is compared in one
    go. In a large one, all documents are first compared with its most central one; then those
    not linked to it are compared with all others, block by block."""
    clusters = components(candidates)
    ends = candidates.select("a").union(candidates.select("b")).groupBy("a").count()
    central = (clusters.join(ends, clusters["node"] == ends["a"]).groupBy("component")
               .agg(F.max_by("node", F.struct("count", -F.col("node"))).alias("centre")))
    # the clustered ids have no size bound, so they are never broadcast
    clustered = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).hint("shuffle_hash")
    sets = stored(_shingle_sets(documents.join(clustered, "doc_id"), size))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.octet_length("shingles")) / BLOCK_BYTES)).cast("long")
    sizes = stored(sets.groupBy("cluster").agg(parts.alias("blocks"))
                   .join(central.withColumnRenamed("component", "cluster"), "cluster"))
    rows = sets.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    part = lambda *more: F.xxhash64("cluster", *more).alias("part")
    everyone = rows.select(part("block"), "doc_id", (F.col("blocks") == 1).alias("asks"), F.lit(True).alias("is_member"), "shingles")
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    centres = (rows.where("blocks > 1 and doc_id = centre").withColumn("block", numbers("blocks"))
               .select(part("block"), "doc_id", F.lit(True).alias("asks"), F.lit(False).alias("is_member"), "shingles"))
    links = stored(_compare(everyone.union(centres), percent))
    large = rows.where("blocks > 1")
    if sizes.where("blocks > 1").isEmpty():
        return links
    near = links.select(F.col("a").alias("centre"), F.col("b").alias("doc_id"))
    asking = stored(large.where("doc_id != centre").join(near, ["centre", "doc_id"], "left_anti").select("cluster", "doc_id", "shingles", "blocks"))
    slices = asking.groupBy("cluster").agg(parts.alias("slices"))
    asking = (asking.join(slices, "cluster").withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
              .withColumn("block", numbers("blocks"))
              .select(part("block", "slice"), "doc_id", F.lit(True).alias("asks"), F.lit(False).alias("is_member"), "shingles"))
    others = (large.join(slices, "cluster").withColumn("slice", numbers("slices"))
              .select(part("block", "slice"), "doc_id", F.lit(False).alias("asks"), F.lit(True).alias("is_member"), "shingles"))
    return links.union(stored(_compare(asking.union(others), percent)))


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = SIMILARITY, trees: int = TREES) -> DataFrame:
    """Group ``documents`` (doc_id, text; other columns are ignored) that are near copies.

    Two documents are linked when their sets of ``shingle``-word runs share at least ``percent``
    of their union. Words lie between white space, with A-Z in lower case; a text of fewer words
    has them all as its one shingle; null and empty texts have none and no links. Returns one row
    for each row of documents: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether that is its own). Ids are whole numbers and should be unique."""
    sketched = stored(sketches(documents, shingle))
    classes = stored(sketched.where("digest is not null").groupBy("digest", "signature").agg(F.min("doc_id").alias("doc_id")))
    candidates = stored(candidate_links(classes.select("doc_id", "signature"), percent / 100, trees).distinct())
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    linked = components(confirmed_links(texts, candidates, shingle, percent))
    groups = (classes.join(linked, classes["doc_id"] == linked["node"], "left")
              .select("digest", F.coalesce("component", "doc_id").alias("component_id")))
    return (sketched.join(groups, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on pairs of words."""
    return near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"), shingle=2)
