"""Ids of cut texts against the tokenizer's own ids of whole texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from auditkit.llm.tokens import TokenEncoder, default_tokenizer
from auditkit.llm.words import find_words, run_hashes


def test_ids_equal_those_of_whole_texts():
    rng = random.Random(1)
    parts = ["a", "It's", " ", "  ", "\n", "\r\n", "\t", " ", "　", " ", "é", "日本", "12", "..", "'ll", "\x85", "\x1c", "\x00",
             "​", "<|endoftext|>", "<|endof", "text|>", "😀", "the", "word", "\x0b", " ", "ß", "'"]
    texts = [None, "", " ", "  x", "x  "] + ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(3000)]
    whole = Tokenizer.from_file(default_tokenizer())
    own = TokenEncoder(default_tokenizer())
    for chunk in (texts[:1500], texts[1500:], texts[:5]):
        ids, bounds = own.encode(pa.array(chunk, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [
            whole.encode(t or "", add_special_tokens=False).ids for t in chunk]


def patterned_words():
    """Two words of 1,024 letters, a for b and b for a, whose pattern defeats hashes by powers."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_patterned_words_keep_their_own_ids_and_values():
    one, two = patterned_words()
    whole, own = Tokenizer.from_file(default_tokenizer()), TokenEncoder(default_tokenizer())
    ids, bounds = own.encode(pa.array([one, two, f"{one} {two}"]))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [whole.encode(t).ids for t in (one, two, f"{one} {two}")]
    assert len(set(find_words(pa.array([f"{one} {two} {one} {one}x {one[:-1]}"])).values().tolist())) == 4


def test_runs_of_bytes_differ_where_their_bytes_do():
    rng = random.Random(2)
    runs = {bytes(rng.choices(b"\x00ab", k=rng.choice([0, 1, 3, 7, 8, 9, 16, 300]))) for _ in range(4000)}
    raw = np.frombuffer(b"".join(runs), np.uint8)
    length = np.array([len(r) for r in runs])
    start = np.cumsum(length) - length
    values = run_hashes(raw, start, length)
    assert len(set(values.tolist())) == len(runs)
    alone = [run_hashes(np.frombuffer(r, np.uint8), np.array([0]), np.array([len(r)]))[0] for r in runs]
    assert values.tolist() == alone
