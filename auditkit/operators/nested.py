"""Flattening nested lists into rows.

Approval grants live in a list on each branch and loans in a list on each
plan.  ``posexplode`` turns them into one row per element in the same task
(no shuffle), keeping the element's 1-based position as part of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_list(df: DataFrame, keys: Sequence[str], list_col: str, fields: Sequence[str],
                 rename: dict[str, str] | None = None) -> DataFrame:
    """One row per element of ``list_col``: keys, ``position`` (1-based) and the element's fields.

    NULL and empty lists give no rows.
    """
    rename = rename or {}
    exploded = df.select(*keys, F.posexplode(list_col).alias("_pos", "_el"))
    return exploded.select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col(f"_el.{f}").alias(rename.get(f, f)) for f in fields],
    )


def explode_or_keep(df: DataFrame, list_col: str, fields: Sequence[str], prefix: str = "") -> DataFrame:
    """One row per list element, or one row with NULL fields when the list is NULL or empty."""
    others = [c for c in df.columns if c != list_col]
    exploded = df.select(*others, F.explode_outer(list_col).alias("_el"))
    return exploded.select(*others, *[F.col(f"_el.{f}").alias(f"{prefix}{f}") for f in fields])
