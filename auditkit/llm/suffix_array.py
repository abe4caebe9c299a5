"""Suffix arrays by induced sorting, bucket by bucket.

Only some suffixes are sorted directly: those of type S (smaller than the suffix
after them) that follow one of type L (larger).  All others follow by induction:
once the suffixes of a bucket, those with one first symbol, are in order, each
tells where the suffix one symbol before it goes.  A bucket is a queue: what it
gets while it is read is read next.  One step moves all that a queue holds, so
the work is done in arrays.
"""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray, sorted_seeds: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, given the order of the seeds; of equal symbols the seeds' order decides."""
    symbols = len(starts) - 1
    order = np.full(len(text), -1, np.int64)
    seeds = sorted_seeds[np.argsort(text[sorted_seeds], kind="stable")]
    seed_bounds = np.concatenate([[0], np.cumsum(np.bincount(text[seeds], minlength=symbols))])
    filled = starts[:-1].copy()

    def move(queue: np.ndarray, type_s: bool) -> None:
        before = queue[queue > 0] - 1
        before = before[smaller[before] == type_s]
        if not len(before):
            return
        first = text[before]
        by_symbol = np.argsort(first, kind="stable")
        count = np.bincount(first, minlength=symbols)
        within = np.arange(len(before)) - np.repeat(np.cumsum(count) - count, count)
        symbol = first[by_symbol]
        if type_s:
            order[filled[symbol] - 1 - within] = before[by_symbol]
            filled[:] -= count
        else:
            order[filled[symbol] + within] = before[by_symbol]
            filled[:] += count

    for symbol in range(symbols):
        read = starts[symbol]
        while read < filled[symbol]:
            read, queue = filled[symbol], order[read : filled[symbol]]
            move(queue.copy(), False)
        move(seeds[seed_bounds[symbol] : seed_bounds[symbol + 1]], False)
    larger_ends = filled.copy()
    filled = starts[1:].copy()
    order[starts[0]] = len(text) - 1  # the end mark, which nothing induces
    for symbol in range(symbols - 1, -1, -1):
        read = starts[symbol + 1]
        while read > filled[symbol]:
            read, queue = filled[symbol], order[filled[symbol] : read]
            move(queue[::-1].copy(), True)
        move(order[starts[symbol] : larger_ends[symbol]][::-1].copy(), True)
    return order


def _by_doubling(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a short string of names."""
    rank, length = names.astype(np.int64), 1
    while True:
        later = np.zeros(len(rank), np.int64)
        later[:-length] = rank[length:] + 1
        order = np.lexsort((later, rank))
        new = np.ones(len(rank), np.int64)
        new[1:] = (rank[order[1:]] != rank[order[:-1]]) | (later[order[1:]] != later[order[:-1]])
        rank = np.empty(len(rank), np.int64)
        rank[order] = np.cumsum(new) - 1
        length *= 2
        if rank.max() == len(rank) - 1 or length >= len(rank):
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of the suffixes of ``text`` in order.  Symbols are small numbers; the last is 0 and occurs once."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    differs = np.append(text[1:] != text[:-1], True)
    change = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]  # the last symbol of each run
    smaller = text[np.minimum(change + 1, n - 1)] > text
    smaller[-1] = True
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
    order = _induce(text, smaller, starts, seeds)
    is_seed = np.zeros(n, bool)
    is_seed[seeds] = True
    by_first_part = order[is_seed[order]]
    # The part of a seed runs to the next seed.  Equal parts get one name; the order of the names sorts the seeds.
    end = np.append(seeds[1:], n - 1)
    length = np.zeros(n, np.int64)
    length[seeds] = end - seeds + 1
    one, two = by_first_part[:-1], by_first_part[1:]
    equal = length[one] == length[two]
    open_, step = np.flatnonzero(equal), 0
    while len(open_):
        same = text[one[open_] + step] == text[two[open_] + step]
        equal[open_[~same]] = False
        open_, step = open_[same], step + 1
        open_ = open_[length[one[open_]] > step]
    name = np.zeros(n, np.int64)
    name[by_first_part] = np.concatenate([[0], np.cumsum(~equal)])
    return _induce(text, smaller, starts, seeds[_by_doubling(name[seeds])])
