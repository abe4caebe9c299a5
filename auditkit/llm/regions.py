"""Cut token sequences into regions, so that equal windows of two texts meet under one key.

A *window* is ``width`` consecutive tokens of one document (bytes or words).
Each window picks, among the ``gram``-token sequences that start inside it, the
one with the smallest hash, the leftmost on ties.  A *region* is a maximal run
of windows that pick the same one.  What a window picks depends on its tokens
alone, so two equal windows lie in regions with the same *key* (that hash), at
the same distance from the picked sequence.  Two equal windows of one document
pick different positions, so a region never holds a window twice.

On random text a region covers about ``(width - gram) / 2`` windows: a corpus
is compared through one row for each region instead of one for each token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: 256 pseudo-random 64-bit values, one for each byte value.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class Regions:
    """One entry per region; ``start`` counts tokens from the start of the concatenated sequence."""

    document: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    content: np.ndarray


def scrambled(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads them evenly."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def sequence_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` tokens, by the position of its first token."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    piece, size, power, out, done = values, 1, _BASE, None, 0
    while True:
        if length & size:
            if out is None:
                out = piece
            else:
                out = out[: len(piece) - done] * power + piece[done:] if done else piece
            done += size
        if done == length:
            return scrambled(out[:n])
        piece = piece[: len(piece) - size] * power + piece[size:]
        power = np.uint64(int(power) ** 2 % (1 << 64))
        size *= 2


def _leftmost_minima(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each position the place of the smallest of the ``span`` hashes that start there."""
    best, place, size = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while size < span:
        step = min(size, span - size)
        right, right_place = best[step:], place[step:]
        best, place = best[: len(right)], place[: len(right)]
        later = right < best
        best, place = np.where(later, right, best), np.where(later, right_place, place)
        size += step
    return place


def find_regions(values: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> Regions:
    """Regions of the documents ``values[bounds[i]:bounds[i + 1]]``; a document shorter than a window has none."""
    empty = np.zeros(0, np.int64)
    if len(values) < width:
        return Regions(empty, empty, empty, empty, empty)
    hashes = sequence_hashes(values, gram)
    picked = _leftmost_minima(hashes, width - gram + 1)
    lengths = np.diff(bounds)
    document = np.repeat(np.arange(len(lengths)), lengths)[: len(picked)]
    whole = np.arange(len(picked)) + width <= bounds[1:][document]
    new = np.empty(len(picked), bool)
    new[0] = True
    np.not_equal(picked[1:], picked[:-1], out=new[1:])
    new[1:] |= (document[1:] != document[:-1]) | (whole[1:] != whole[:-1])
    start = np.flatnonzero(new)
    windows = np.diff(np.append(start, len(picked)))
    kept = whole[start]
    start, windows = start[kept], windows[kept]
    return Regions(document[start], start, windows, hashes[picked[start]].view(np.int64),
                   content_hashes(values, start, windows + width - 1).view(np.int64))


_POWERS: dict[str, np.ndarray] = {}


def _powers(name: str, base: np.uint64, length: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64, kept for the next call."""
    if len(_POWERS.get(name, ())) < length:
        powers = np.full(max(length, 1 << 19), base, np.uint64)
        powers[0] = 1
        _POWERS[name] = np.multiply.accumulate(powers)
    return _POWERS[name][:length]


def content_hashes(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The hash of each token run ``values[start:start + length]``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers("base", _BASE, len(values)), out=sums[1:])
    inverse = _powers("inverse", _BASE_INVERSE, len(values) + 1)[start]
    return scrambled((sums[start + length] - sums[start]) * inverse + length.astype(np.uint64))
