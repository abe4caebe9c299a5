"""Token ids of texts by a byte-level BPE tokenizer file, each distinct word encoded once.

Byte-level BPE never joins a word to the white space or punctuation after it.
Texts are therefore cut there, and only cuts that a task has not met yet go
through the tokenizer.  The ids are those of the whole text.  A string that
names a special token, like ``<|endoftext|>``, is a cut of its own and gets the
id of that token, as the tokenizer does it.
"""

from __future__ import annotations

import os
import re
import secrets
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from auditkit.llm.words import run_hashes, text_bytes

#: Distinct cuts that a task remembers before it starts anew.
REMEMBERED = 2_000_000
#: Bytes of text to encode at a time, and cuts to give to the tokenizer at once; both bound a task's memory.
SLICE, CUTS = 1 << 19, 20_000

_GAP, _LETTER, _PUNCTUATION = np.zeros((3, 256), bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_PUNCTUATION[0x21:0x7F] = ~_LETTER[0x21:0x7F]
_PUNCTUATION[0x30:0x3A] = False


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenEncoder:
    """Encodes columns of texts, each as the tokenizer encodes it without adding special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None
        # Cuts are known by their hashes; nobody can prepare texts that collide under a seed drawn here.
        self.seed = secrets.randbits(63)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of cuts
        self.place = np.zeros(0, np.int64)  # where the ids of each begin in the pool
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, cuts: list[str]) -> None:
        count, ids = np.zeros(len(cuts), np.int64), [self.pool]
        for i in range(0, len(cuts), CUTS):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(cuts[i : i + CUTS], add_special_tokens=False)]
            count[i : i + CUTS] = [len(f) for f in found]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        place = len(self.pool) + np.cumsum(count) - count
        self.pool = np.concatenate(ids)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")  # merges two sorted runs
        self.known = known[order]
        self.place = np.concatenate([self.place, place])[order]
        self.count = np.concatenate([self.count, count])[order]

    def _added_tokens(self, raw: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Where texts name tokens that are never split; the end of one text and the beginning of the next name none."""
        if not self.added or not self.added.search(raw):
            return []
        return [m.span() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()) for m in self.added.finditer(raw, a, b)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and end; null has none."""
        raw, bounds = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        begins = _cut_places(raw)
        begins[bounds[:-1][bounds[:-1] < len(raw)]] = True
        for a, b in self._added_tokens(raw, bounds):
            begins[a : b + 1] = False
            begins[a] = True
            begins[b : b + 1] = True
        start = np.flatnonzero(begins)
        length = np.diff(np.append(start, len(raw)))
        hashes, first, of = np.unique(run_hashes(raw, start, length, self.seed), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            data = raw.tobytes()
            self._learn(hashes[new], [data[a : a + n].decode() for a, n in zip(start[first[new]].tolist(), length[first[new]].tolist())])
            at = np.searchsorted(self.known, hashes)
        place, count = self.place[at][of], self.count[at][of]
        ends = np.cumsum(count)
        ids = self.pool[np.repeat(place - (ends - count), count) + np.arange(ends[-1])]
        return ids, np.append(ends - count, ends[-1])[np.searchsorted(start, bounds)]


def _cut_places(raw: np.ndarray) -> np.ndarray:
    """Where white space begins after a character that is surely none, or punctuation after a letter.

    Characters of two bytes from C2 and of three from E1, E2 and E3 may be
    white space too; no cut comes after these.
    """
    before = np.zeros(len(raw), bool)
    before[1:] = (raw[:-1] > 0x20) & (raw[:-1] < 0x7F) | (raw[:-1] >= 0x80)
    before[2:] &= ~((raw[1:-1] >= 0x80) & (raw[:-2] == 0xC2))
    before[3:] &= ~((raw[2:-1] >= 0x80) & (raw[:-3] >= 0xE1) & (raw[:-3] <= 0xE3))
    before &= _GAP[raw]
    before[1:] |= _LETTER[raw[:-1]] & _PUNCTUATION[raw[1:]]
    return before


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """The encoder of this process for a tokenizer file."""
    return TokenEncoder(path)
