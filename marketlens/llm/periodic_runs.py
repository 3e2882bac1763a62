"""Passages that repeat themselves: maximal runs of a period of words, four periods or more long.

Every text is cut into aligned blocks of 2, 4, 8, ... words.  A run of period
``q`` holds a whole block of ``q`` to ``2q`` words that occurs again ``q``
words further on or back, and nowhere nearer: occurrences of such a block in a
window of its own length form a progression whose step is the period.  So the
nearest occurrence on each side of a block gives all candidate periods.  The
places of a block are one interval of the text's suffix array, and a wavelet
tree over the array finds the next smaller and larger place in it.  Candidates
are extended both ways by comparing blocks of halving length.

All texts of a batch are searched at once, as arrays.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import text_runs

MIN_PERIODS = 4
MIN_WORDS = 6


def wavelet_tree(values: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """From the highest bit down: how many of the first i values have a zero bit, and how many of all."""
    levels = []
    for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
        zero = (values >> bit) & 1 == 0
        before = np.r_[0, np.cumsum(zero)]
        levels.append((before, int(before[-1])))
        values = np.r_[values[zero], values[~zero]]
    return levels


def count_below(tree: list[tuple[np.ndarray, int]], low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each query, how many of the values at ``low`` to ``high`` are smaller than ``limit``."""
    found = np.zeros_like(low)
    for level, (before, zeros) in enumerate(tree):
        one = (limit >> (len(tree) - 1 - level)) & 1 == 1
        a, b = before[low], before[high]
        found += np.where(one, b - a, 0)
        low, high = np.where(one, zeros + low - a, a), np.where(one, zeros + high - b, b)
    return found


def nth_smallest(tree: list[tuple[np.ndarray, int]], low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each query, the value with ``n`` smaller ones among those at ``low`` to ``high``."""
    value = np.zeros_like(low)
    for before, zeros in tree:
        a, b = before[low], before[high]
        one = n >= b - a
        n = np.where(one, n - (b - a), n)
        value = 2 * value + one
        low, high = np.where(one, zeros + low - a, a), np.where(one, zeros + high - b, b)
    return value


def block_ranks(words: np.ndarray, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of all texts, and for blocks of 1, 2, 4, ... words each block's first place in it.

    Two places have the same rank at a level if the blocks there are equal,
    complete and in the same text.
    """
    _, rank = np.unique(words + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True)
    suffixes = np.argsort(rank, kind="stable")
    ordered = rank[suffixes]
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    slots = np.arange(len(words))
    ranks = []
    size = 1
    while True:
        # ``slots`` are the places of the suffix array still in question, in order, and ``first`` where groups begin.
        starts = np.flatnonzero(first)
        lengths = np.diff(np.r_[starts, len(slots)])
        rank = ranks[-1].copy() if ranks else np.empty(len(words), np.int64)
        rank[suffixes[slots]] = np.repeat(slots[starts], lengths)
        ranks.append(rank)
        slots = slots[np.repeat(lengths > 1, lengths)]
        if not len(slots):
            return suffixes, ranks
        members = suffixes[slots]
        after = members + size
        inside = after < ends[text[members]]
        key = rank[members] * (len(words) + 1) + np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
        order = np.argsort(key, kind="stable")
        suffixes[slots] = members[order]
        key = key[order]
        first = np.r_[True, key[1:] != key[:-1]]
        size *= 2


def _candidates(suffixes: np.ndarray, ranks: list[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``x`` and periods ``d`` such that an aligned block at ``x`` or ``x + d`` occurs at the other, too."""
    tree = wavelet_tree(place[suffixes])
    at, period = [], []
    for level, rank in enumerate(ranks[1:], 1):
        size = 1 << level
        count = np.bincount(rank, minlength=len(rank))
        block = np.flatnonzero((place % size == 0) & (count[rank] > 1))
        low = rank[block]
        high = low + count[low]
        smaller = count_below(tree, low, high, place[block])
        for step in (-1, 1):
            some = (smaller + step >= 0) & (smaller + step < high - low)
            x = block[some]
            apart = step * (nth_smallest(tree, low[some], high[some], smaller[some] + step) - place[x])
            near = apart <= size
            at.append(x[near] - (apart[near] if step < 0 else 0))
            period.append(apart[near])
    return np.concatenate(at or [np.arange(0)]), np.concatenate(period or [np.arange(0)])


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, length and period of every run, in this order; text i has ``words[bounds[i]:bounds[i + 1]]``."""
    if not len(words):
        return (np.arange(0),) * 4
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    begins, ends = bounds[:-1], bounds[1:]
    suffixes, ranks = block_ranks(words, text, ends)
    x, period = np.unique(np.array(_candidates(suffixes, ranks, np.arange(len(words)) - begins[text])), axis=1)
    low, high = begins[text[x]], ends[text[x]]
    left, right = x.copy(), x + period
    for level in range(len(ranks) - 1, -1, -1):
        size, rank = 1 << level, ranks[level]
        more = right < high
        more[more] = rank[right[more] - period[more]] == rank[right[more]]
        right += size * more
        more = left - size >= low
        more[more] = rank[left[more] - size] == rank[left[more] - size + period[more]]
        left -= size * more
    long = right - left >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    found = np.unique(np.array([text[x], left - low, period, right - left])[:, long], axis=1)
    return found[0], found[1], found[3], found[2]


def with_runs(docs: DataFrame, text: str) -> DataFrame:
    """Each ``row`` of ``docs`` with ``n_words``, its ``runs`` and the text ``collapsed`` to one period of each run.

    Words are what ASCII white space separates.  ``runs`` lists ``start``,
    ``length`` and ``period`` in words, by start and period.  ``collapsed``
    joins by single spaces all words but those that some run holds after its
    first period.  A null or blank text has no words, no runs and an empty
    collapsed text.
    """

    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        sizes, found, collapsed = [], [], []
        for done, part in text_runs(texts.cast(pa.binary()).to_pylist()):
            words = [t.split() for t in part]
            size = np.fromiter(map(len, words), np.int64, len(words))
            flat = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words), repeat(0)), np.uint64, size.sum())
            runs = periodic_runs(flat, np.r_[0, np.cumsum(size)])
            for i, start, length, period in np.array(runs).T.tolist():
                words[i][start + period:start + length] = repeat(None, length - period)
            sizes.append(size)
            found.append(np.array(runs) + np.array([[done], [0], [0], [0]]))
            collapsed += (b" ".join(filter(None, w)) for w in words)
        number, *fields = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
        runs = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
        bounds = pa.array(np.searchsorted(number, np.arange(len(texts) + 1)).astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.arange(0), *sizes])), pa.ListArray.from_arrays(bounds, runs),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])

    return docs.select(F.struct("*").alias("row"), search(F.col(text)).alias("found")).select("row", "found.*")
