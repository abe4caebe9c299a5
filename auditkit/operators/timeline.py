"""Joining rows by time: what was in force at a moment, and what came next.

Both sides are sorted together within a key and a month.  What a month inherits
from earlier and later ones is carried over as one row for each month, so a key
with a very long history is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def microseconds(at: Column | str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, in any session time zone."""
    since = (F.col(at) if isinstance(at, str) else at) - F.lit("1970-01-01").cast("timestamp_ntz")
    part = lambda unit: F.date_part(F.lit(unit), since)
    seconds = (part("DAY") * 24 + part("HOUR")) * 3600 + part("MINUTE") * 60
    return seconds.cast("bigint") * 1_000_000 + (part("SECOND") * 1_000_000).cast("bigint")


def _month(at: Column) -> Column:
    return F.year(at) * 12 + F.month(at)


def with_versions(rows: DataFrame, versions: DataFrame, key: str, at: str, version_at: str) -> DataFrame:
    """``rows`` with ``current``, the version of their key in force at the time ``at``, and ``next_at``, the time of the next one.

    ``versions`` has the columns ``key`` and ``version_at`` and at most one row
    for each pair of them; ``current`` is a struct of its other columns and
    ``version_at``.  A version is in force from its own time on.  Both are null
    where there is none; a row without a key has neither.
    """
    payload = F.struct(version_at, *[c for c in versions.columns if c not in (key, version_at)])
    held = versions.where(F.col(key).isNotNull() & F.col(version_at).isNotNull()).select(
        F.col(key).alias("_key"), _month(F.col(version_at)).alias("_month"), F.col(version_at).alias("_at"), F.lit(0).alias("_kind"), payload.alias("_version"))
    # Rows without a key are spread over all months that fit no date.
    month = F.when(F.col(key).isNotNull(), _month(F.col(at))).otherwise(-F.pmod(F.xxhash64(*[c for c, t in rows.dtypes if "map<" not in t]), F.lit(9973)))
    asking = rows.select(F.col(key).alias("_key"), month.cast("int").alias("_month"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    together = held.unionByName(asking, allowMissingColumns=True)

    place = Window.partitionBy("_key", "_month")
    earlier = place.orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    later = place.orderBy(F.col("_at").desc(), F.col("_kind").desc()).rowsBetween(Window.unboundedPreceding, 0)
    version_time = F.when(F.col("_kind") == 0, F.col("_at"))
    found = together.select("*", F.last("_version", ignorenulls=True).over(earlier).alias("_current"), F.last(version_time, ignorenulls=True).over(later).alias("_next"))

    months = together.groupBy("_key", "_month").agg(F.max_by("_version", version_time).alias("_last"), F.min(version_time).alias("_first"))
    before = Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("_key").orderBy(F.col("_month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = months.where(F.col("_key").isNotNull()).select(
        F.col("_key").alias("_of_key"), F.col("_month").alias("_of_month"),
        F.last("_last", ignorenulls=True).over(before).alias("_carried"), F.last("_first", ignorenulls=True).over(after).alias("_coming"))
    found = found.where(F.col("_kind") == 1).join(carried, (F.col("_key") == F.col("_of_key")) & (F.col("_month") == F.col("_of_month")), "left")
    return found.select("_row.*", F.coalesce("_current", "_carried").alias("current"), F.coalesce("_next", "_coming").alias("next_at"))
