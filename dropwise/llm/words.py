"""Words of text columns as numpy arrays: spans, 64-bit hashes and hashed word windows.

Arrow hands a task its texts as one buffer of UTF-8 bytes, so words are found and hashed for
thousands of rows at once, without a Python object for any of them. Two words or windows count
as equal when their 64-bit hashes are.
"""
from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
"""Rows are taken together up to so many bytes of text; a longer text forms a block alone."""

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)


class Block(NamedTuple):
    """Some consecutive rows: their bytes, and where each row begins (and the last one ends)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block in text order: row within the block, byte span and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The rows of a string column in blocks; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        part = offsets[first:last + 1]
        yield Block(first, data[part[0]:part[-1]], part - part[0])
        first = last


def byte_classes(word_bytes: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: whether it belongs to a word, and the value it adds to a hash."""
    inside = np.zeros(256, bool)
    inside[list(word_bytes)] = True
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    return inside, values


NOT_SPACE = bytes(b for b in range(256) if b != 32 and not 9 <= b <= 13)
"""Words are runs of anything but ASCII white space."""
LETTERS_AND_DIGITS = bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
"""Words are runs of ASCII letters and digits and of all characters beyond ASCII."""


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_FACTOR), -1, 2**64))
    return tuple(np.concatenate([[np.uint64(1)], np.full(size - 1, f, np.uint64)]).cumprod(dtype=np.uint64)
                 for f in (_FACTOR, inverse))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(block: Block, classes: tuple[np.ndarray, np.ndarray]) -> Words:
    """All words of a block; no word reaches from one row into the next."""
    word_byte, values = classes
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    inside = word_byte[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    start, end = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    size = BLOCK_BYTES if len(data) <= BLOCK_BYTES else 1 << len(data).bit_length()
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, mixed((sums[end] - sums[start]) * down[start]))


def windows(words: Words, size: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the index of each run's first word.

    With ``whole_if_shorter``, a row of fewer words gives one window of all its words."""
    n = len(words.hash)
    first, hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if n >= size:
        first = np.flatnonzero(words.row[:n - size + 1] == words.row[size - 1:])
        value = words.hash[first]
        for k in range(1, size):
            value = value * _FACTOR + words.hash[first + k]
        hashes = mixed(value)
    if whole_if_shorter and n:
        begins = np.flatnonzero(np.r_[True, words.row[1:] != words.row[:-1]])
        counts = np.diff(np.r_[begins, n])
        begins, counts = begins[counts < size], counts[counts < size]
        value = words.hash[begins]
        for k in range(1, size - 1):
            more = counts > k
            value[more] = value[more] * _FACTOR + words.hash[begins[more] + k]
        first, hashes = np.r_[first, begins], np.r_[hashes, mixed(value + counts.astype(np.uint64))]
        order = np.argsort(first, kind="stable")
        first, hashes = first[order], hashes[order]
    return first, hashes
