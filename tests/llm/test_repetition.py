"""Repetition measures against a direct count over all pairs of words."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditkit.llm.repetition import COUNTS, acceptable, longest_repeats, with_measures
from auditkit.llm.words import WORD


def plain_repeats(words):
    def common(i, j):
        n = 0
        while max(i, j) + n < len(words) and words[i + n] == words[j + n]:
            n += 1
        return n
    return [max([0, *(common(i, j) for j in range(len(words)) if j != i)]) for i in range(len(words))]


@pytest.mark.parametrize("seed", range(20))
def test_longest_repeats_equal_brute_force(seed):
    rng = random.Random(seed)
    documents = [[rng.randrange(rng.choice([1, 2, 4, 50])) for _ in range(rng.randrange(60))] for _ in range(6)] + [[], [1] * 33]
    bounds = np.cumsum([0, *map(len, documents)])
    found = longest_repeats(np.array(sum(documents, []), np.uint64), bounds)
    assert found.tolist() == sum(map(plain_repeats, documents), [])


def test_measures_equal_their_definitions(spark):
    rng = random.Random(2)
    pieces = ["ab", "é#", "日本", "c", " ", "\n", "\n\n", "\t", "\r\n", "ab c\n", "ab c\n", "%"]
    texts = [None, "", "\n \n \n", "x", "a\na\na ", "a\na\na"] + ["".join(rng.choices(pieces, k=rng.randrange(1, 120))) for _ in range(80)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in with_measures(documents, "m").collect():
        text = texts[row.doc_id] or ""
        words, lines = re.findall(WORD, text), text.split("\n")
        repeats = plain_repeats(words)
        inside = lambda least: len({p for i, n in enumerate(repeats) if n >= least for p in range(i, i + n)})
        assert [row.m[c] for c in COUNTS] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(re.search(WORD, x)) and x in lines[:i] for i, x in enumerate(lines)),
            inside(3), inside(10), max([0, *repeats])], text


def test_clean_texts_stay_and_repetitive_ones_go(spark):
    clean = " ".join(f"word{i * i % 997}" for i in range(300))
    line = " ".join(f"again{i}" for i in range(30)) + "\n"
    rows = [(1, clean, 0), (1, clean, 0), (2, clean + "\n" + line, 0), (3, line * 5, 0), (4, clean[:1500] + "\n" + clean[:1400], 0),
            (5, "too short", 0), (6, None, 0), (None, clean, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, repetition int")
    kept = acceptable(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1, 2]
    assert acceptable(documents.where(F.lit(False))).count() == 0
