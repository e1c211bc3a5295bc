"""Suffix arrays over word hashes, and the longest matches of query suffixes in them."""
from __future__ import annotations

import numpy as np


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth`` words.

    Sorts by one word, then repeatedly doubles the number of words compared, each time only
    among the suffixes that are still tied."""
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    fresh = np.r_[True, ordered[1:] != ordered[:-1]][:len(words)]
    begins = np.flatnonzero(fresh)
    rank = np.empty(len(words), np.int64)
    rank[order] = begins[np.cumsum(fresh) - 1]
    slots, reach = np.arange(len(words)), 1
    while reach < depth:
        slots = slots[~(fresh & np.r_[fresh[1:], True])]
        if not len(slots):
            break
        at = order[slots]
        follow = at + reach
        key = rank[at] * (len(words) + 1) + np.where(follow < len(words), rank[np.minimum(follow, len(words) - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        at, key = at[by_key], key[by_key]
        order[slots] = at
        fresh = np.r_[True, key[1:] != key[:-1]]
        rank[at] = slots[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        reach *= 2
    return order


def _bound(words, order, low, high, depth, wanted, after):
    """First place in order[low:high] whose word at ``depth`` is not before (or is after) ``wanted``."""
    low, high = low.copy(), high.copy()
    while (left := np.flatnonzero(low < high)).size:
        middle = (low[left] + high[left]) // 2
        at = order[middle] + depth
        word = np.where(at < len(words), words[np.minimum(at, len(words) - 1)], np.uint64(0))
        further = word <= wanted[left] if after else word < wanted[left]
        low[left] = np.where(further, middle + 1, low[left])
        high[left] = np.where(further, high[left], middle)
    return low


def match_suffixes(words: np.ndarray, order: np.ndarray, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                   wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary-search the suffixes query[start:start + length] in a suffix array, all at once.

    Returns for each the length of its longest match, and the range of ``order`` that holds the
    suffixes sharing its first ``wanted`` words (empty where there are none)."""
    longest = np.zeros(len(starts), np.int64)
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order), np.int64)
    from_, to = np.zeros((2, len(starts)), np.int64)
    alive = np.flatnonzero(lengths > 0)
    depth = 0
    while alive.size:
        word = query[starts[alive] + depth]
        a = _bound(words, order, low[alive], high[alive], depth, word, False)
        b = _bound(words, order, a, high[alive], depth, word, True)
        low[alive], high[alive] = a, b
        alive = alive[a < b]
        depth += 1
        longest[alive] = depth
        done = alive[wanted[alive] == depth]
        from_[done], to[done] = low[done], high[done]
        alive = alive[lengths[alive] > depth]
    return longest, from_, to
