"""Copied passages against a brute-force comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest

from auditkit.llm.substring_dedup import copied_factors, remove_copied_passages
from auditkit.llm.words import WORD

# Invented texts: random words with passages copied between them.


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "c", "é", "日本", "x-y", "the"]) + str(rng.randrange(60))
    passages = [[word() for _ in range(n)] for n in (12, 15, 16, 30, 70)] + [["same"] * 40]
    texts = [(0, None), (1, ""), (2, " \t\n"), (3, "one")]
    for i in range(4, 60):
        words = []
        for _ in range(rng.randrange(1, 6)):
            words += [word() for _ in range(rng.randrange(12))]
            passage = list(rng.choice(passages))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "changed"
            words += passage[rng.randrange(3):]
        texts.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    return texts + [(100, texts[9][1]), (101, texts[9][1])]


def expected(texts, width):
    first, out = {}, {}
    split = {i: re.findall(WORD, t or "") for i, t in texts}
    for i in sorted(split):
        for s in range(len(split[i]) - width + 1):
            first.setdefault(tuple(split[i][s:s + width]), i)
    for i, words in split.items():
        gone = set()
        for s in range(len(words) - width + 1):
            if first[tuple(words[s:s + width])] < i:
                gone.update(range(s, s + width))
        out[i] = [w for p, w in enumerate(words) if p not in gone]
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    texts = made_up_texts(seed)
    documents = spark.createDataFrame([(t, i, "x") for i, t in texts], "text string, doc_id long, start string").repartition(5)
    left = {r.doc_id: r.text for r in remove_copied_passages(documents, width=15, gram=6).collect()}
    want = expected(texts, 15)
    assert {i: re.findall(WORD, t or "") for i, t in left.items()} == want
    assert left[0] is None and left[2] == " \t\n"
    assert any(len(want[i]) < len(re.findall(WORD, t or "")) for i, t in texts)


def test_factors_name_a_source_with_the_same_words(spark):
    texts = dict(made_up_texts(3)) | {200 + n: " ".join(["again"] * n + ["and"] + ["on", "end"] * n) for n in (40, 90, 20)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    factors = copied_factors(documents, width=15, gram=6).collect()
    assert factors
    for f in factors:
        own, source = (re.findall(WORD, texts[i]) for i in (f.doc_id, f.source_id))
        assert f.source_id < f.doc_id and f.length >= 15
        assert own[f.start:f.start + f.length] == source[f.source_start:f.source_start + f.length]


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    long = " ".join(f"w{i}" for i in range(80))
    schema = "doc_id long, text string, COPIED_ID int"
    rows = [(1, long, None), (1, long, None), (None, long, 3), (2, long, 4)]
    left = remove_copied_passages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, long), (1, long), (1, long), (2, "")]
    assert remove_copied_passages(spark.createDataFrame([], schema)).count() == 0
