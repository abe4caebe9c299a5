"""Mixing: targets against repeated sharing, and each source's taken words near its target."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from auditkit.llm.mixing import cycled_weights, fair_queue, mixed, source_targets, word_count


def shared_by_weight(sizes, weights, repeats=3):
    targets, open_, budget = {}, dict(weights), sum(sizes.values())
    while open_:
        level = budget / sum(open_.values())
        full = [s for s in open_ if open_[s] * level > repeats * sizes[s]]
        if not full:
            return targets | {s: w * level for s, w in open_.items()}
        for s in full:
            targets[s] = repeats * sizes[s]
            budget -= targets[s]
            del open_[s]
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 5, 40, 700, 9000]) for name in ["a", "B", "é", "", None, "zz", "b"]} | {"x": 3}
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    weights = cycled_weights(table)
    assert {r.source: r.weight for r in weights.collect()} == {s: i % 3 + 1 for i, s in enumerate(order)}
    found = {r.source: r.target for r in source_targets(table, weights).collect()}
    assert found == pytest.approx(shared_by_weight(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}))


def test_sources_come_near_their_targets(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["hot"] * 9 + ["b", "c", None, ""]), " ".join("w" * rng.choice([0, 3, 20, 90])), 1) for i in range(3000)]
    rows += [(3000 + i, "tiny", "a b c", 1) for i in range(5)] + [(4000, "none", None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, target int")
    queue = fair_queue(documents.repartition(7), word_count("text"))
    found = queue.collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in sorted(rows)]
    assert sorted(found) == sorted(fair_queue(documents.repartition(3), word_count("text")).collect())
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 3 and r.size == len(rows[r.doc_id][2].split()) if r.doc_id < 3000 else True
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    for source in target:
        assert target[source] - 90 <= taken[source] <= target[source] + 1e-6
    blend = mixed(documents, word_count("text"))
    assert blend.columns == documents.columns
    assert blend.groupBy("doc_id").count().join(queue, "doc_id").where("count != copies").count() == 0
    assert blend.count() == sum(r.copies for r in found)
    first = [r.source for r in blend.limit(400).collect()]
    assert len(set(first)) >= 5


def test_empty_table_and_missing_values(spark):
    schema = "doc_id long, source string, text string"
    assert fair_queue(spark.createDataFrame([], schema), word_count("text")).count() == 0
    odd = spark.createDataFrame([(1, None, None), (None, None, None), (1, None, None)], schema)
    assert [(r.size, r.target) for r in fair_queue(odd, word_count("text")).collect()] == [(0, 0.0)] * 3
    assert mixed(odd, word_count("text")).count() == 3
    assert mixed(odd.where(F.lit(False)), word_count("text")).count() == 0


def test_rows_without_an_id_and_repeated_ids_meet_the_targets(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, None, 1, 2, i]), rng.choice("abc"), " ".join(f"w{i}" for _ in range(rng.choice([1, 5, 9]))), "x") for i in range(1200)]
    rows += [(None, "a", "the same words", "x")] * 300 + [(None, "b", "", "y"), (7, "b", None, "y")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, row_draw string")
    blend = mixed(documents, word_count("text"))
    assert blend.columns == documents.columns
    taken = {r.source: r.words for r in blend.groupBy("source").agg(F.sum(word_count("text")).alias("words")).collect()}
    target = {r.source: r.target for r in fair_queue(documents, word_count("text")).collect()}
    assert all(target[s] - 9 <= taken[s] <= target[s] + 1e-6 for s in target)
    assert blend.where("row_draw = 'y'").count() <= 2
