"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditkit.llm.embedding_dedup import FILTERS, _filter_codes, _filters, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links int"


@pytest.mark.parametrize("block", [1000, 30])
def test_equals_brute_force(spark, block):
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 64))
    vectors = np.concatenate([random.normal(size=(700, 64)), centres[random.integers(0, 40, 500)] + random.normal(size=(500, 64)) * 0.12,
                              centres[0] + random.normal(size=(90, 64)) * 0.1]).astype(np.float32)
    labels = random.integers(0, 2, len(vectors))
    rows = [(i, v.tolist(), int(x), 0) for i, (v, x) in enumerate(zip(vectors, labels))]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block=block).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    component = np.arange(len(near))
    for _ in range(50):
        component = np.minimum(component, np.where(near, component[None, :], len(near)).min(1))
    assert near.sum() > 300
    n_links = np.array([found[i].n_links for i in range(len(near))])
    assert (n_links <= near.sum(1)).all() and n_links.sum() >= 0.999 * near.sum()
    assert np.mean([found[i].component_id == component[i] for i in range(len(near))]) > 0.999
    assert all(found[i].kept == (found[i].component_id == i) for i in found)


@pytest.mark.parametrize("block", [1000, 30])
def test_one_link_joins_two_groups_of_copies(spark, block):
    random = np.random.default_rng(2)
    rows = []
    for label in range(10):
        # Two centres at a cosine of 0.983; the copies around them are near their own centre alone and have the smaller ids.
        axes = np.linalg.qr(random.normal(size=(64, 64)))[0]
        centres = [axes[0], 0.983 * axes[0] + np.sqrt(1 - 0.983**2) * axes[1]]
        copies = [0.995 * centres[i % 2] + np.sqrt(1 - 0.995**2) * axes[2 + i] for i in range(60)]
        rows += [(100 * label + i, v.tolist(), label, 0) for i, v in enumerate(copies + centres)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block=block).collect()
    assert {r.vec_id: r.component_id for r in found} == {i: i // 100 * 100 for i, *_ in rows}


def test_very_many_equal_vectors(spark):
    vector = "transform(sequence(1, 64), i -> double(IF(id % 3 = 0, cos(i), sin(i * i))))"
    table = spark.range(100_000).selectExpr("id AS vec_id", f"{vector} AS embedding", "1 AS label")
    groups = near_duplicate_vectors(table).groupBy("component_id", "n_links").count().collect()
    assert sorted(map(tuple, groups)) == [(0, 33_333, 33_334), (1, 66_665, 66_666)]


@pytest.mark.parametrize("rows", [10_000, 10_000_000, 1_000_000_000])
@pytest.mark.parametrize("size", [4, 8, 16, 64])
def test_close_vectors_share_a_filter_in_tables_of_any_size(rows, size):
    random = np.random.default_rng(3)
    codes, found = _filter_codes(rows, FILTERS), 0
    for _ in range(2000):
        one, other = np.linalg.qr(random.normal(size=(size, 2)))[0].T
        pair = [_filters(v, codes, FILTERS, 0) for v in (one, 0.98 * one + np.sqrt(1 - 0.98**2) * other)]
        assert min(map(len, pair)) >= min(FILTERS, codes**2)
        found += len(np.intersect1d(*pair)) > 0
    assert found >= 0.999 * 2000


def test_odd_vectors_have_no_links(spark):
    good, nan = [1.0, 2.0, 3.0], float("nan")
    rows = [(1, good, 1, 0), (2, [x * 1e30 for x in good], 1, 0), (3, good, None, 0), (4, None, 1, 0), (5, [0.0] * 3, 1, 0), (6, [1.0, None, 3.0], 1, 0),
            (7, [1.0, nan, 3.0], 1, 0), (8, [1.0, float("inf"), 3.0], 1, 0), (9, [], 1, 0), (10, good[:2], 1, 0), (11, good, 2, 0), (12, [-1.0, -2.0, -3.0], 1, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    assert found == {i: (0, i, True) for i in range(3, 13)} | {1: (1, 1, True), 2: (1, 1, False)}
    assert near_duplicate_vectors(table.where(F.lit(False))).count() == 0
