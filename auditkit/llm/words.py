"""Texts as arrays: their bytes, and their words with a 64-bit value for each.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return.  All of these are single bytes in UTF-8, so
words are found on bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from auditkit.llm.regions import scrambled

#: A word and a gap as regular expressions that Java and Python read alike.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


#: Masks that keep the first 0 to 8 bytes of a number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Steps of eight bytes that all runs take together; what is left of longer ones is hashed run by run.
_STEPS = 32


def run_hashes(raw: np.ndarray, start: np.ndarray, length: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit value for each run of bytes ``raw[start:start + length]``.

    Eight bytes at a time are mixed into the value, which is scrambled after
    each step, so no pattern in a text makes values collide.  Runs of up to
    eight bytes differ whenever their lengths are equal and their bytes are not.
    """
    values = scrambled(length.astype(np.uint64) + np.uint64(seed))
    padded = np.append(raw, np.zeros(8, np.uint8))
    eights = np.ndarray(len(raw) + 1, np.dtype("<u8"), padded, strides=(1,))
    active, at, left = np.arange(len(start)), start.astype(np.int64), length.astype(np.int64)
    for _ in range(_STEPS):
        values[active] = scrambled(values[active] ^ (eights[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        if not more.any():
            return values
        active, at, left = active[more], at[more] + 8, left[more] - 8
    rest = [xxhash.xxh3_64_intdigest(padded[a : a + n], seed) for a, n in zip(at.tolist(), left.tolist())]
    values[active] = scrambled(values[active] ^ np.array(rest, np.uint64))
    return values


@dataclass(frozen=True)
class Words:
    """``first`` and ``end``: bytes of each word in ``raw``.  ``bounds``: words of text i are bounds[i] to bounds[i + 1]."""

    raw: np.ndarray
    text_bounds: np.ndarray
    first: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def values(self) -> np.ndarray:
        """A 64-bit value for each word, the same in every task."""
        return run_hashes(self.raw, self.first, self.end - self.first)


def find_words(texts: pa.Array) -> Words:
    raw, text_bounds = text_bytes(texts)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = _IN_WORD[raw]
    first = np.flatnonzero((inside[1:-1] == 1) & ((inside[:-2] == 0) | _is_start(text_bounds, len(raw))))
    end = np.flatnonzero((inside[1:-1] == 1) & ((inside[2:] == 0) | _is_start(text_bounds - 1, len(raw)))) + 1
    return Words(raw, text_bounds, first, end, np.searchsorted(first, text_bounds))


def _is_start(places: np.ndarray, length: int) -> np.ndarray:
    marked = np.zeros(length, bool)
    marked[places[(places >= 0) & (places < length)]] = True
    return marked


def text_slices(texts: pa.Array, most_bytes: int = 1 << 18):
    """Consecutive slices (offset, part) of about ``most_bytes``, which fit the processor's cache; a longer text is alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield first, texts.slice(first, last - first)
        first = last
