"""Quality rules on the text that a document repeats within itself.

A suffix array over a document's words puts equal passages side by side, and
the longest common prefix of neighbours tells how far they agree.  From these
follow, for every word, the longest passage starting there that occurs again in
the document.  Passages of ``least`` words or more are joined into spans; a
document fails when the spans cover too much of it, or when one passage that
occurs again is too large a part of it.

Documents are independent, so this needs no shuffle.  The suffix arrays of many
short texts are built at once by prefix doubling, over whole texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditkit.llm.columns import free_name
from auditkit.llm.words import Words, find_words, run_hashes, text_slices

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RepetitionLimits:
    """``least``: words from which a repeated passage counts.  ``covered``: greatest share of
    words in such passages.  ``longest``: greatest share of words that one passage may have."""

    least: int = 10
    covered: float = 0.3
    longest: float = 0.2
    fewest_words: int = 50
    short_repeats: float = 0.5


def longest_repeats(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each token the length of the longest run from it that also begins elsewhere in the same document."""
    n = len(values)
    if not n:
        return np.zeros(0, np.int64)
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][document]
    order = np.lexsort((values, document))
    new = np.ones(n, bool)
    new[1:] = (values[order[1:]] != values[order[:-1]]) | (document[order[1:]] != document[order[:-1]])
    # A rank is the place of a group's first suffix in the suffix array; groups split until each has one suffix.
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, length = [rank], 1
    while True:
        shared = np.bincount(rank, minlength=n)[rank] > 1
        active = np.flatnonzero(shared)
        if not len(active):
            break
        later = active + length
        following = np.where(later < end[active], rank[np.minimum(later, n - 1)] + 1, 0)
        order = np.lexsort((following, rank[active]))
        active, following = active[order], following[order]
        head = np.ones(len(active), bool)
        head[1:] = rank[active[1:]] != rank[active[:-1]]
        split = head.copy()
        split[1:] |= following[1:] != following[:-1]
        place = np.arange(len(active))
        moved = np.maximum.accumulate(np.where(split, place, 0)) - np.maximum.accumulate(np.where(head, place, 0))
        rank = rank.copy()
        rank[active] += moved
        levels.append(rank)
        length *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    same = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    one, two = suffixes[same], suffixes[same + 1]
    common = np.zeros(len(same), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = one + common, two + common
        inside = (a < end[one]) & (b < end[two])
        equal = inside & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)])
        common += equal * (1 << level)
    out = np.zeros(n, np.int64)
    np.maximum.at(out, one, common)
    np.maximum.at(out, two, common)
    return out


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _covered(repeats: np.ndarray, least: int) -> np.ndarray:
    """Whether each word lies in a repeated run of ``least`` words or more."""
    place = np.arange(len(repeats))
    return np.maximum.accumulate(np.where(repeats >= least, place + repeats, 0)) > place if len(place) else np.zeros(0, bool)


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line."""
    size = len(words.raw)
    begins = np.zeros(size + 1, bool)
    begins[words.text_bounds] = True
    begins[np.flatnonzero(words.raw == 10) + 1] = True
    start = np.flatnonzero(begins[:size])
    end = np.append(start[1:], size)[: len(start)]
    end = end - (words.raw[end - 1] == 10)
    with_word = np.searchsorted(words.first, end) > np.searchsorted(words.first, start)
    start, end = start[with_word], end[with_word]
    text = np.searchsorted(words.text_bounds, start, "right") - 1
    hashes = run_hashes(words.raw, start, end - start)
    order = np.lexsort((hashes, text))
    again = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    return np.bincount(text[order[1:]][again], minlength=len(words.text_bounds) - 1)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


def _measured(least: int):
    def measures(texts: pa.Array) -> list[np.ndarray]:
        words = find_words(texts)
        repeats = longest_repeats(words.values(), words.bounds)
        characters = np.concatenate([[0], np.cumsum((words.raw & 0xC0) != 0x80)])
        count = np.diff(words.bounds)
        longest = np.zeros(len(count), np.int64)
        if len(repeats):
            longest[count > 0] = np.maximum.reduceat(repeats, words.bounds[:-1][count > 0])
        sizes = np.concatenate([[0], np.cumsum(characters[words.end] - characters[words.first])])[words.bounds]
        return [count, np.diff(sizes), _sums(_SYMBOL[words.raw], words.text_bounds), _repeated_lines(words),
                _sums(_covered(repeats, 3), words.bounds), _sums(_covered(repeats, least), words.bounds), longest]

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [measures(part) for _, part in text_slices(texts)]
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(COUNTS)
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], COUNTS)
    return run


def passes(measures: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """Whether a document whose words suffice repeats little enough."""
    words = measures["n_words"]
    return (measures["covered_words"] <= limits.covered * words) & (
        (measures["longest_repeat"] < limits.least) | (measures["longest_repeat"] <= limits.longest * words))


def fails_base(measures: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """Whether a document has too few words, or too many of them in three-word runs that it repeats."""
    return (measures["n_words"] < limits.fewest_words) | (measures["n_repeat_words"] > limits.short_repeats * measures["n_words"])


def with_measures(documents: DataFrame, name: str, text_col: str = "text", limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """``documents`` with a struct column ``name`` of :data:`COUNTS`; a null text counts as empty."""
    return documents.withColumn(name, _measured(limits.least)(text_col))


def acceptable(documents: DataFrame, text_col: str = "text", limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The rows of ``documents`` that pass all rules, unchanged; null and empty texts fail."""
    name = free_name(documents, "repetition")
    measured = with_measures(documents, name, text_col, limits)
    return measured.where(~fails_base(F.col(name), limits) & passes(F.col(name), limits)).select(*documents.columns)
