"""Deterministic ranking within groups.

Selection is never random: every window has a total order, so reruns and
different partitionings give the same rows.  Top-k filters always compare the
row number with a literal bound, which lets Spark insert a partial
``WindowGroupLimit`` before the shuffle: each map task keeps at most k rows
per group, so one very large group (a rep with a third of all trades) never
reaches a single task in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sequence_over(keys: Sequence[Column | str], order: Sequence[Column | str]) -> Column:
    """``row_number()`` over the given group and order."""
    return F.row_number().over(Window.partitionBy(*_cols(keys)).orderBy(*_cols(order)))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key under ``order``."""
    return top_k(df, keys, order, 1).drop("_seq")


def top_k(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str], k: int,
          per_row_limit: Column | None = None, sequence_name: str = "_seq") -> DataFrame:
    """Rows numbered 1..n within each group; keep ``seq <= k`` (and ``seq <= per_row_limit`` when given).

    ``k`` must be the largest limit any group uses, so the literal bound
    stays visible to the optimizer.
    """
    seq = sequence_over(keys, order)
    out = df.withColumn(sequence_name, seq).where(F.col(sequence_name) <= F.lit(int(k)))
    if per_row_limit is not None:
        out = out.where(F.col(sequence_name) <= per_row_limit)
    return out
