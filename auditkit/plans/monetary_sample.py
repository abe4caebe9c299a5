"""Monetary-unit sampling: every dollar traded has the same chance to be audited.

The amounts of a scope are laid end to end, and points at equal distances pick
the trades that they fall on.  A trade as large as that distance is never missed.
"""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.functions.periods import DEFAULT_AS_OF
from auditkit.operators.sampling import running_total
from auditkit.plans.trade_sample import TradeSampling, preset
from auditkit.session import materialize
from auditkit.sources.tables import Tables

#: Stretches of trade ids in which amounts are added up apart.
BANDS = 4096


def monetary_unit_sample(t: Tables, requests: DataFrame | None = None, as_of: datetime = DEFAULT_AS_OF, size: int = 25, start: float = 0.5) -> DataFrame:
    """The trades of the year-to-date population on which at least one of ``size`` points for each scope falls.

    ``start`` (at least 0, below 1) places the first point within its interval.
    Positions are whole numbers of cents times the number of points, so nothing
    is rounded.
    """
    if size < 1 or not 0 <= start < 1:
        raise ValueError("size must be at least 1, start at least 0 and below 1")
    offset = Fraction(str(start))
    cents = (F.abs("gross").cast("decimal(18,2)") * 100).cast("decimal(20,0)")
    trades = materialize(TradeSampling(t, requests, preset("default", as_of)).population.select(
        "scope_id", "trade_id", "rep_code", "client_id", "traded_at", cents.alias("_cents")).where("_cents > 0"))
    ends = trades.agg(F.min("trade_id").alias("low"), F.max("trade_id").alias("high")).first()
    width = ((ends.high or 0) - (ends.low or 0)) // BANDS + 1
    placed = running_total(trades, ["scope_id"], ["trade_id"], F.expr(f"(trade_id - {ends.low or 0}L) DIV {width}L"), "_cents", "_start")
    totals = trades.groupBy("scope_id").agg(F.sum("_cents").alias("_total"))
    placed = placed.join(totals, "scope_id")

    number = lambda value: F.lit(value).cast("decimal(6,0)")
    step = (F.col("_total") * number(offset.denominator)).cast("decimal(38,0)")

    def points_before(cents: F.Column) -> F.Column:
        """Points below a position: the position in intervals, less the start, rounded up."""
        place = (cents.cast("decimal(26,0)") * number(size * offset.denominator)).cast("decimal(38,0)") - F.col("_total") * number(offset.numerator)
        return F.call_function("div", (place + step - 1).cast("decimal(38,0)"), step)

    hits = points_before(F.col("_start") + F.col("_cents")) - points_before(F.col("_start"))
    return placed.withColumn("hits", hits.cast("int")).where("hits > 0").select(
        "scope_id", "trade_id", "rep_code", "client_id", "traded_at", (F.col("_cents") / 100).cast("double").alias("amount"), "hits",
        (F.col("_total").cast("double") / (100 * size)).alias("sampling_interval"))
