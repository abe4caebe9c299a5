"""Repeated substrings against a brute-force comparison of all byte windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from auditkit.llm.suffix_dedup import without_repeats


def made_up_texts(seed):
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choice("abcdeé日 \n\0") for _ in range(n))
    passages = [letters(n) for n in (19, 20, 25, 40, 90)] + ["ab" * 30, "x" * 50]
    texts = [(0, None), (1, ""), (2, "short")]
    for i in range(3, 70):
        text = ""
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            text += letters(rng.randrange(15)) + (passage if rng.random() < 0.6 else passage[:cut] + "#" + passage[cut:])
        texts.append((i, text))
    return texts + [(90, texts[9][1])]


def expected(texts, width):
    seen, out = set(), {}
    for i, text in sorted(texts, key=lambda t: t[0]):
        data, gone = (text or "").encode(), set()
        for s in range(len(data) - width + 1):
            window = data[s:s + width]
            if window in seen:
                gone.update(range(s, s + width))
            seen.add(window)
        out[i] = (bytes(b for p, b in enumerate(data) if p not in gone), len(gone), sum(p - 1 not in gone for p in gone))
    return out


@pytest.mark.parametrize("limits", [{}, {"most_blocks": 2}, {"piece": 300}])
def test_equals_brute_force(spark, limits):
    texts = made_up_texts(len(limits) + limits.get("piece", 0))
    documents = spark.createDataFrame([(t, i, 0) for i, t in texts + texts[5:30]], "text string, doc_id long, start int").repartition(5)
    left = without_repeats(documents, width=20, gram=7, **limits).collect()
    assert {r.doc_id: (bytes(r.left.kept), r.left.n_removed, r.left.n_spans) for r in left} == expected(texts, 20)


def test_missing_ids_and_an_empty_table(spark):
    text = "0123456789" * 3 + "".join(map(str, range(60)))
    documents = spark.createDataFrame([(None, text, 1), (4, text, 1), (5, text, 1)], "doc_id long, text string, REPEATED_ID int")
    rows = without_repeats(documents).collect()
    assert {r.doc_id: r.left.n_removed for r in rows} == {None: 0, 4: 0, 5: len(text)}
    assert without_repeats(documents.where(F.lit(False))).count() == 0
