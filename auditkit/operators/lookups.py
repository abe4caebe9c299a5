"""Code-to-label lookups.

``code_label`` is a small fixed table holding several domains (trade codes,
plan codes, risk, salary, net worth, horizon, asset class).  Each lookup is
one domain, deduplicated on its code and joined as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditkit.functions.codes import code_key


def domain(code_label: DataFrame, name: str, prefix: str) -> DataFrame:
    """One row per code of a domain: ``{prefix}_key``, ``{prefix}_label``, ``{prefix}_extra``."""
    rows = code_label.where(code_key("domain") == name.upper()).select(
        code_key("code").alias(f"{prefix}_key"),
        F.col("label").alias(f"{prefix}_label"),
        F.col("extra").alias(f"{prefix}_extra"),
    )
    # Rows equal in (domain, code) are copies, so any one represents the code.
    return rows.dropDuplicates([f"{prefix}_key"])


def join_optional(df: DataFrame, other: DataFrame, key: str, other_key: str) -> DataFrame:
    """Left join on a key that many rows of ``df`` lack.

    Those rows match nothing.  A second key, a hash of the whole row for them,
    spreads them over all tasks; hashed by the missing key they would meet in one.
    """
    spread = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*[c for c, t in df.dtypes if "map<" not in t]))
    rows, others = df.withColumn("_spread", spread), other.withColumn("_other_spread", F.xxhash64(other_key))
    matches = (F.col(key) == F.col(other_key)) & (F.col("_spread") == F.col("_other_spread"))
    return rows.join(others, matches, "left").drop(other_key, "_spread", "_other_spread")


def attach(df: DataFrame, code_label: DataFrame, name: str, prefix: str, code: Column, how: str = "left") -> DataFrame:
    """Join a domain's label and extra onto ``df`` by ``code`` (compared as a code key)."""
    d = domain(code_label, name, prefix)
    out = df.join(F.broadcast(d), code_key(code) == F.col(f"{prefix}_key"), how)
    return out.drop(f"{prefix}_key")
