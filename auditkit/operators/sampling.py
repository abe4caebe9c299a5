"""Gates and per-group quotas.

* :func:`gate` counts candidates per key (partial aggregation before the
  shuffle, so hot keys cost one row per map task) and compares the count
  with a minimum.  The result is tiny and is applied with a semi-join.
* :func:`quota_sample` keeps the first *k* rows per group; the literal bound
  lets Spark cut every group to *k* rows per map task before the shuffle.
* :func:`seeded_sample` draws a uniform random subset of *k* rows per group,
  reproducibly: each row's rank is a hash of (seed, group, row key), which
  does not depend on partitioning or input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditkit.operators.ranking import sequence_over, top_k


def gate(candidates: DataFrame, keys: Sequence[str], minimum: Column, count_name: str = "candidate_count") -> DataFrame:
    """One row per key with its candidate count, the minimum and whether the count reaches it."""
    counts = candidates.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return counts.select(
        *keys,
        F.col(count_name).cast("bigint").alias(count_name),
        minimum.cast("int").alias("minimum"),
    ).withColumn("passed", F.col(count_name) >= F.col("minimum"))


def quota_sample(candidates: DataFrame, group: Sequence[str], order: Sequence[Column], quota: Column,
                 max_quota: int) -> DataFrame:
    """Rows numbered 1..n per group in ``order``; keep those within the row's quota."""
    return top_k(candidates, group, order, max_quota, quota, "sample_sequence")


def value_band(value: Column) -> Column:
    """A number that never falls as ``value`` rises: sixteen steps for each doubling.

    NaN, which sorts as the highest value, shares the last band with infinity.
    """
    steps = F.signum(value) * F.log2(F.abs(value) + 1) * 16
    return F.floor(F.greatest(F.least(steps, F.lit(1e6)), F.lit(-1e6)))


def sequence(candidates: DataFrame, group: Sequence[str], order: Sequence[Column], band: Column,
             name: str = "sample_sequence") -> DataFrame:
    """Every row with its exact 1-based position in its group (no cut).

    ``band`` never falls along ``order`` and has a bounded number of values.
    Rows are numbered within each band of a group, then moved by the sizes of
    the bands before it, so the rows of a very large group are spread over tasks.
    """
    banded = candidates.withColumn("_band", band)
    keys = [*group, "_band"]
    sizes = banded.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                          F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys))
    numbered = banded.withColumn("_seq", sequence_over(keys, order)).join(before, same)
    return numbered.withColumn(name, F.col("_seq") + F.col("_before")).drop("_seq", "_before", "_band", *[f"_of_{k}" for k in keys])


def running_total(rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], band: Column, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the earlier rows of their group in the column ``name``.

    ``order`` is total within a group and ``band`` never falls along it.  Sums
    are taken within each band and moved by those of earlier bands, so a very
    large group is spread over tasks.  Whole numbers and decimals add up exactly.
    """
    keys = [*group, "_band"]
    banded = rows.withColumn("_band", band)
    sums = banded.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = banded.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0))).join(before, same)
    return summed.withColumn(name, F.col("_within") + F.col("_before")).drop("_within", "_before", "_band", *[f"_of_{k}" for k in keys])


def medians(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """The exact median of ``value`` per group, without its nulls: the group's columns and ``value``."""
    known = rows.where(F.col(value).isNotNull()).select(*group, value)
    sizes = known.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    placed = sequence(known, group, [F.col(value)], value_band(F.col(value)), "_place").join(sizes, list(group))
    middle = placed.where(F.col("_place").isin(F.floor((F.col("_rows") + 1) / 2), F.floor((F.col("_rows") + 2) / 2)))
    return middle.groupBy(*group).agg(F.avg(value).alias(value))


def seeded_sample(candidates: DataFrame, group: Sequence[str], row_key: str, seed: int, k: Column,
                  max_k: int) -> DataFrame:
    """A uniform random subset of ``min(k, n)`` rows per group, fixed by ``seed``.

    Rows are ordered by a 64-bit hash of (seed, group, key); taking the first
    k of a random permutation makes every k-subset equally likely.
    """
    draw = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in group], F.col(row_key))
    ranked = candidates.withColumn("_draw", draw)
    return top_k(ranked, group, [F.col("_draw"), F.col(row_key)], max_k, k, "_draw_seq").drop("_draw", "_draw_seq")
