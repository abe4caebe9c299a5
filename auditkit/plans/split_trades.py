"""Orders split to stay below a review threshold: small trades that reach it together.

Each small trade is summed with those its client made in the days before it.
Clients with long histories are cut into stretches as long as that window; a
trade is also handed to the next stretch, whose windows may reach back to it.
Hits that share a trade are one episode.  Two hits in one stretch always do, so
episodes are joined along a few rows for each client, whatever their trades.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditkit.functions.periods import DEFAULT_AS_OF
from auditkit.operators.timeline import microseconds
from auditkit.plans.trade_sample import TradeSampling, preset
from auditkit.sources.tables import Tables

#: Trade codes whose amounts add up.
KINDS = {"BUY": (2111, 2211), "SWITCH_IN": (4611, 4711, 4910, 4911), "REDEEM": (7111, 7211, 7312, 7313, 7314, 7315)}
GROUP = ["scope_id", "client_id", "trade_kind"]


def _small_trades(population: DataFrame, threshold: float) -> DataFrame:
    kind = F.lit(None).cast("string")
    for name, codes in KINDS.items():
        kind = F.when(F.col("trade_code").isin(*codes), F.lit(name)).otherwise(kind)
    small = population.withColumn("trade_kind", kind).where(F.col("trade_kind").isNotNull() & (F.col("gross") > 0) & (F.col("gross") < threshold))
    return small.select("scope_id", "trade_id", "client_id", "plan_id", "rep_code", "trade_kind", "traded_at", "gross",
                        microseconds("traded_at").alias("_at"), F.col("gross").cast("decimal(18,2)").alias("_amount"))


def find_episodes(small: DataFrame, threshold: float, days: int) -> DataFrame:
    """The rows of ``small`` that belong to a hit, with ``_episode``, a number within their group."""
    window = days * 86_400_000_000
    small = small.withColumn("_stretch", F.floor(F.col("_at") / window))
    spread = small.select(*GROUP, "_at", "_amount", "_stretch", F.explode(F.array(F.col("_stretch"), F.col("_stretch") + 1)).alias("_in"))
    back = Window.partitionBy(*GROUP, "_in").orderBy("_at").rangeBetween(-(window - 1), 0)
    sums = spread.withColumn("_sum", F.sum("_amount").over(back)).where((F.col("_stretch") == F.col("_in")) & (F.col("_sum") >= threshold))

    stretches = sums.groupBy(*GROUP, "_stretch").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    along = Window.partitionBy(*GROUP).orderBy("_stretch")
    apart = F.coalesce(F.col("_first") - F.lag("_last").over(along) >= window, F.lit(True)).cast("int")
    stretches = stretches.withColumn("_apart", apart).withColumn("_episode", F.sum("_apart").over(along))
    # A trade belongs to the next hit: in its own stretch, or in the following one if that is near enough.
    own = stretches.select(*GROUP, "_stretch", F.col("_last").alias("_own_last"), F.col("_episode").alias("_own"), F.lit(None).cast("bigint").alias("_next_first"), F.lit(None).cast("bigint").alias("_next"))
    following = stretches.select(*GROUP, (F.col("_stretch") - 1).alias("_stretch"), F.lit(None).cast("bigint").alias("_own_last"), F.lit(None).cast("bigint").alias("_own"),
                                 F.col("_first").alias("_next_first"), F.col("_episode").alias("_next"))
    near = own.unionByName(following).groupBy(*GROUP, "_stretch").agg(*(F.max(c).alias(c) for c in ("_own_last", "_own", "_next_first", "_next")))
    episode = F.when(F.col("_at") <= F.col("_own_last"), F.col("_own")).when(F.col("_next_first") - F.col("_at") < window, F.col("_next"))
    return small.join(near, [*GROUP, "_stretch"]).withColumn("_episode", episode).where(F.col("_episode").isNotNull())


def split_trades(t: Tables, requests: DataFrame | None = None, as_of: datetime = DEFAULT_AS_OF, threshold: float = 10_000, days: int = 7) -> DataFrame:
    """Trades of the year-to-date population below ``threshold`` that reach it with others of their client and kind within ``days`` days."""
    small = _small_trades(TradeSampling(t, requests, preset("default", as_of)).population, threshold)
    found = find_episodes(small, threshold, days)
    episodes = found.groupBy(*GROUP, "_episode").agg(
        F.min("traded_at").alias("episode_from"), F.max("traded_at").alias("episode_to"), F.count("*").alias("episode_trades"),
        F.sum("_amount").cast("double").alias("episode_total"))
    return found.join(episodes, [*GROUP, "_episode"]).select(
        "scope_id", "trade_id", "client_id", "plan_id", "rep_code", "trade_kind", "traded_at", "gross",
        "episode_from", "episode_to", "episode_trades", "episode_total")
