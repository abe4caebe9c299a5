"""Ranked search against scores of all documents, computed term by term."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from auditkit.llm import lexical_search
from auditkit.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(documents, queries, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    counts = [(d, c) for d, c in counts if c]
    total, length = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        found = []
        for doc_id, count in counts:
            norm = 75 + 25 * count.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * norm))
                        for t in terms(text) if count[t])
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if missing else d, -s) for rank, (s, missing, d) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


def corpus(size, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "straße", "A1", "a1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [(i, rng.choice([" ", ", ", "\n", "_"]).join(rng.choices(words, weights, k=rng.choice([1, 3, 20, 80])))) for i in range(size)]


@pytest.mark.parametrize("block, cells, part", [(64, 1 << 22, 1 << 20), (3, 600, 40)])
def test_equals_the_scores_of_all_documents(spark, monkeypatch, block, cells, part):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "PART", part)
    documents = corpus(700, 1) + [(900, None), (901, ""), (902, "\x00 --"), (None, "w3 w50 É"), (903, "w1 " * 3000), (5, "w3 w50 É")]
    queries = [(1, "w3, W50 w3 É"), (2, "straße a1 A1 nowhere"), (3, None), (4, "nowhere"), (None, "w59"), (6, " ".join(f"w{i}" for i in range(60)))]
    rows = search(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(queries + queries[:1], "item_id long, text string"),
                  k=20, block=block).collect()
    assert sorted(map(tuple, rows), key=repr) == ranked(documents, queries, 20)


def test_many_queries_are_answered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_COUNT", 4)
    documents = [(str(i), text) for i, text in corpus(200, 2)]
    queries = [(i, f"w{i} w{i + 1}") for i in range(11)]
    rows = search(spark.createDataFrame(documents, "doc_id string, text string"), spark.createDataFrame(queries, "item_id int, text string"), k=3).collect()
    wanted = []
    for item, rank, doc_id, score in ranked([(i, t) for i, t in documents if t], queries, 200):
        wanted.append((item, score, doc_id))
    assert len(rows) == 33 and {(r.item_id, r.score, r.doc_id) for r in rows} <= set(wanted)


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert search(documents, queries).count() == 0
    assert search(queries.selectExpr("item_id AS doc_id", "text"), queries.limit(0)).count() == 0
