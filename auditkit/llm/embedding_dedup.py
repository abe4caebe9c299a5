"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector is in it when it points far enough that way,
and always in a fixed number of the filters closest to it, so that no more pairs
are missed in a large table than in a small one.  Vectors at a small angle are
in much the same filters, others in different ones, so only vectors that share a
filter are compared.

The directions are structured: each joins one of ``codes`` random directions of
the vector's first half with one of its second half.  ``codes`` squared filters
take no more room than two lists of codes, and those that a vector is in are
found by sorting its products with the second list and cutting that at what each
product with the first one still needs.

Every pair that is found is verified by its cosine in double precision.  A pair
that shares several filters counts in the first of them alone.

Equal vectors take part as one, with their number, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.llm.components import connected_components
from auditkit.llm.storage import materialized

COSINE = 0.98
#: Filters that a vector is in at least.  At a cosine of 0.98, at least 99.9 % of all pairs share one, whatever the size of the table.
FILTERS = 40
#: Vectors of a filter that are compared in one step; a larger filter is compared block by block.
BLOCK = 1000


@lru_cache(maxsize=8)
def _directions(size: int, codes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([seed, size])
    halves = random.normal(size=(codes, size // 2)), random.normal(size=(codes, size - size // 2))
    return tuple(h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12) * np.sqrt(h.shape[1] / size) for h in halves)


def _filter_codes(rows: int, filters: int) -> int:
    """So many codes that a filter holds a few hundred vectors, whatever the size of the table."""
    return int(np.clip(np.sqrt(rows * filters / 2000), 24, 4096))


def _filters(vector: np.ndarray, codes: int, filters: int, seed: int) -> np.ndarray:
    """The filters that a vector is in, in order."""
    # Short vectors have few directions: with more codes, close vectors would be in different filters.
    codes = min(codes, len(vector) ** 2)
    vector = vector / np.abs(vector).max()
    vector = vector / np.linalg.norm(vector)
    first, second = _directions(len(vector), codes, seed)
    one, two = first @ vector[: first.shape[1]], second @ vector[first.shape[1] :]
    order = np.argsort(-two)
    closest = np.add.outer(np.sort(one)[-filters:], two[order[:filters]]).ravel()
    limit = NormalDist().inv_cdf(1 - min(0.5, filters / codes**2)) / np.sqrt(len(vector))
    least = min(filters, len(closest))
    # A little less than the last of the closest filters needs, so that rounding leaves none out.
    limit = min(limit, np.partition(closest, -least)[-least] - 1e-12)
    count = np.searchsorted(-two[order], one - limit, "right")
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.sort(np.repeat(np.arange(codes), count) * codes + order[within])


def _filters_of(codes: int, filters: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_filters(v, codes, filters, seed) for v in batch.column("vector").to_numpy(zero_copy_only=False)]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "filters"])
    return run


def _smallest_reached(near: np.ndarray) -> np.ndarray:
    """The first vector that each one reaches by any number of links."""
    reached, before = np.arange(len(near)), None
    while before is None or (reached != before).any():
        before = reached
        reached = np.minimum(reached, np.where(near, reached[None, :], len(near)).min(1, initial=len(near)))
        reached = reached[reached]
    return reached


def _compared(cosine: float):
    """Counts each vector's links that a cell is the first to hold, and links it to the smallest vector that it reaches there."""
    def run(key: tuple, cell: pa.Table) -> pa.Table:
        here, one, two = (k.as_py() for k in key[-3:])
        cell = cell.sort_by("vec_id").combine_chunks()
        vectors = np.stack(cell["vector"].to_numpy(zero_copy_only=False)).astype(np.float64)
        vectors /= np.abs(vectors).max(1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        near = vectors @ vectors.T >= cosine
        np.fill_diagonal(near, False)
        if one != two:
            block = cell["block"].to_numpy()
            near &= block[:, None] != block[None, :]
        joined = near.any(1)
        chosen = np.flatnonzero(joined)
        smallest = chosen[_smallest_reached(near[np.ix_(chosen, chosen)])]
        if joined.any():
            lists = cell["filters"].combine_chunks()
            values, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            earlier = (values < here) & joined[row]
            names, place = np.unique(values[earlier], return_inverse=True)
            shares = np.zeros((len(near), len(names)), np.float32)
            shares[row[earlier], place] = 1
            near &= (shares @ shares.T) == 0
        ids = cell["vec_id"].combine_chunks()
        links = (near[joined] * cell["times"].to_numpy()).sum(1)
        return pa.table({"vec_id": ids.take(pa.array(chosen)), "links": links.astype(np.int64), "other": ids.take(pa.array(smallest))})
    return run


def near_duplicate_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                           cosine: float = COSINE, filters: int = FILTERS, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """One row for each vector: vec_id, n_links, component_id, kept.

    Vectors of one group are linked at a cosine of ``cosine`` or more.
    component_id is the smallest id within reach by links; kept marks the vector
    with that id.  Vectors that are null, empty or zero or hold null, infinite or
    undefined numbers, and those without a group, have no links.  Ids should be
    unique; repeated rows count as links of each other.
    """
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.col(group_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    compared = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    same = ["one_hash", "two_hash"]
    usable = rows.where(compared).withColumns({name: F.xxhash64(F.lit(i), "label", "vector") for i, name in enumerate(same)})
    distinct = materialized(usable.groupBy(*same).agg(
        F.min("vec_id").alias("vec_id"), F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("times")))
    codes = _filter_codes(distinct.count(), filters)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    found = materialized(distinct.drop(*same).mapInArrow(
        _filters_of(codes, filters, seed), f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector array<double>, times long, filters array<long>"))
    cells = found.withColumn("size", F.size("vector")).withColumn("filter", F.explode("filters"))
    keys = ["label", "size", "filter"]
    blocks = cells.groupBy(*keys).count().where("count > 1").select(*keys, F.ceil(F.col("count") / block).alias("blocks"))
    cells = cells.join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = cells.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
    links = materialized(cells.groupBy("label", "size", "filter", "one", "two").applyInArrow(
        _compared(cosine), f"vec_id {kinds['vec_id']}, links long, other {kinds['vec_id']}"))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("others"))
    components = connected_components(links.where("vec_id != other"), "vec_id", "other")
    grouped = distinct.select(*same, "vec_id", "times").join(counts, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
    grouped = grouped.select(*same, (F.coalesce("others", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    alone = rows.where(~compared).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    out = usable.select("vec_id", *same).join(grouped, same).select("vec_id", "n_links", "component_id").unionByName(alone)
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
