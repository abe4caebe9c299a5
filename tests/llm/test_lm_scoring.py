"""Cross-entropy difference: the models against plain counts, and accuracy on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from auditkit.llm import lm_scoring
from auditkit.llm.lm_scoring import KNOWN, cross_entropy_difference, with_label
from auditkit.llm.storage import shared_folder


def plain_losses(texts, wanted, halves):
    """The mean loss of each text that has words, by models of the wanted texts and of all texts in the other half."""
    words = [(t or "").lower().split() for t in texts]
    often = Counter(w for ws, good in zip(words, wanted) if good for w in ws)
    tokens = [[w if often[w] >= KNOWN else w.encode()[-2:] for w in ws] for ws in words]
    vocabulary = {w for ws in tokens for w in ws}

    def losses(half, only_wanted):
        learned = [ws for ws, good, own in zip(tokens, wanted, halves) if own != half and (good or not only_wanted)]
        pairs = Counter(p for ws in learned for p in zip(["<start>"] + ws, ws))
        context, alone, kinds = Counter(), Counter(), Counter(a for a, _ in pairs)
        for (a, b), n in pairs.items():
            context[a] += n
            alone[b] += n
        total = sum(alone.values()) + len(vocabulary)
        weight = lambda a: max(kinds[a], 1)
        loss = lambda a, b: -math.log((pairs[a, b] + weight(a) * (alone[b] + 1) / total) / (context[a] + weight(a)))
        return [sum(map(loss, ["<start>"] + ws, ws)) / len(ws) if ws else None for ws in tokens]
    by_half = [list(zip(losses(half, True), losses(half, False))) for half in (0, 1)]
    return [by_half[half][i] for i, half in enumerate(halves)]


def test_losses_equal_plain_counts(spark):
    rng = random.Random(3)
    rows = [(1, "The cat sat. The cat ran", True), (2, "a dog É ran", None), (3, "the cat", True), (3, "the the the dog", False), (5, " \n", True),
            (6, None, True), (None, "", False), (None, "cat the", False)]
    rows += [(i, " ".join(rng.choices("the cat dog ran É x y z".split(), k=rng.randrange(40))), i % 3 == 0) for i in range(10, 60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean").withColumn("row", F.lit("clash"))
    found = cross_entropy_difference(documents, "wanted").collect()
    rows = [tuple(r) for r in documents.select("doc_id", "text", "wanted", F.pmod(F.xxhash64("text"), F.lit(2))).collect()]
    assert {half for *_, half in rows} == {0, 1}
    expected = [(i, len((text or "").split()), *losses) for (i, text, *_), losses in zip(rows, plain_losses(*list(zip(*rows))[1:]))]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    for row, (doc_id, n_tokens, target, background) in zip(sorted(found, key=order), sorted(expected, key=order), strict=True):
        assert (row.doc_id, row.n_tokens) == (doc_id, n_tokens)
        if n_tokens:
            assert (row.target_loss, row.background_loss, row.score) == pytest.approx((target, background, target - background))
        else:
            assert row.target_loss is row.background_loss is row.score is None


def test_held_out_texts_are_told_from_the_same_words_shuffled(spark):
    rng = random.Random(1)
    names = [f"w{i}" for i in range(80)]
    follows = {w: rng.sample(names, 4) for w in names}

    def text(shuffled):
        words = [rng.choice(names)]
        while len(words) < 80:
            words.append(rng.choice(follows[words[-1]]))
        if shuffled:
            rng.shuffle(words)
        return " ".join(words)

    documents = spark.createDataFrame([(i, text(i % 2)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(0, 1)], "doc_id long, quality int")
    scores = cross_entropy_difference(with_label(documents, labels, "quality = 1", "good"), "good").collect()
    held_out = [r for r in scores if r.doc_id >= 200]
    assert len(scores) == 600
    assert max(r.score for r in held_out if r.doc_id % 2 == 0) < min(r.score for r in held_out if r.doc_id % 2)


def random_texts(spark, texts, words):
    rng = random.Random(5)
    names = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(rng.choices(names, k=words)), i % 3 == 0) for i in range(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, wanted boolean").repartition(3)


def test_pairs_in_many_buckets_score_alike(spark, monkeypatch):
    documents = random_texts(spark, 200, 50)
    scores = lambda: {r.doc_id: tuple(r)[1:] for r in cross_entropy_difference(documents, "wanted").collect()}
    one_bucket = scores()
    monkeypatch.setattr(lm_scoring, "BUCKET", 2000)
    many = scores()
    assert many.keys() == one_bucket.keys()
    assert all(many[i] == pytest.approx(one_bucket[i]) for i in many)


def test_intermediate_tables_take_less_room_than_texts_of_rare_pairs(spark):
    documents = random_texts(spark, 2000, 400)
    size = lambda: sum(f.stat().st_size for f in Path(shared_folder(spark)).rglob("*") if f.is_file())
    before = size()
    assert cross_entropy_difference(documents, "wanted").count() == 2000
    assert size() - before < documents.agg(F.sum(F.octet_length("text"))).first()[0]


@pytest.mark.parametrize("size", [0, 1, 70, 150, 10_000])
def test_vocabulary_holds_the_most_frequent_words(spark, monkeypatch, size):
    rng = random.Random(2)
    counts = [(rng.getrandbits(64) - 2**63, 2 + i % 5 * (i % 3)) for i in range(300)]
    slices = spark.createDataFrame([(b"",)], "documents binary")
    monkeypatch.setattr(lm_scoring, "_counted", lambda batches: (pa.record_batch(dict(zip(("word", "times"), map(list, zip(*counts))))) for _ in batches))
    wanted = sorted(counts, key=lambda c: (-c[1], c[0]))[:size]
    assert lm_scoring._vocabulary(slices, size, 2).view(np.int64).tolist() == sorted((w for w, _ in wanted), key=lambda w: w % 2**64)


def test_empty_table_and_no_wanted_texts(spark):
    documents = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert cross_entropy_difference(documents.where("false"), F.lit(True)).count() == 0
    assert cross_entropy_difference(documents, F.lit(None).cast("boolean")).first().n_tokens == 2
