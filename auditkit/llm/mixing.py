"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order.  A document leaves
its queue at a virtual time: the size of all that its source has sent by then,
divided by the source's target.  Sorted by this time the queues blend evenly,
every source at its own rate.  All targets together are the budget, so it is
spent at virtual time 1, and the mix ends there.

A source whose target exceeds its size starts again from its first document, at
most ``repeats`` times.  Everything is built from DataFrame functions.  Running
sums are taken within slices of the shuffled order and carried from slice to
slice as one number each, so a source with most of the corpus is shared out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditkit.llm.columns import free_name
from auditkit.llm.words import WORD

REPEATS = 3


def word_count(text: str | Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources in code-point order, null last; for tables without weights."""
    sources = sizes.select("source").distinct()
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)
    return sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in cycle)), (place + 1).cast("int")))


def source_targets(sizes: DataFrame, weights: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """How much to take from each source: (source, source_size, target).

    The budget is the size of all documents.  Sources share it by weight; one
    that would need more than ``repeats`` times its size stops there, and the
    others share the excess by weight in the same way.  So there is a level at
    which each source takes its weight times the level, or its limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.join(weights.withColumnRenamed("source", "weighted"), F.col("source").eqNullSafe(F.col("weighted")))
    totals = totals.withColumn("limit", F.col("source_size") * F.lit(float(repeats)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before, after, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy(F.lit(0))
    levels = totals.withColumn("spent", F.coalesce(F.sum("limit").over(before), F.lit(0.0))).withColumn("sharing", F.sum("weight").over(after))
    levels = levels.withColumn("level", (F.sum("source_size").over(everything) - F.col("spent")) / F.col("sharing"))
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _row_hashes(documents: DataFrame, seed: int) -> list[Column]:
    """Two numbers that stand for the content of a row; a column of a map type has no part in them."""
    columns = [F.col(f"`{f.name}`") for f in documents.schema if "map<" not in f.dataType.simpleString()]
    return [F.xxhash64(F.lit(seed + i), *columns) for i in range(2)]


def _queued(sizes: DataFrame, weights: DataFrame | None, repeats: int) -> DataFrame:
    """``sizes`` (doc_id, source, size, draw, check) with source_size, target, copies and first_time."""
    sizes = sizes.withColumn("slice", F.shiftright("draw", 52))
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("earlier", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    targets = source_targets(sizes, cycled_weights(sizes) if weights is None else weights, repeats)
    of_slice = slices.select(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"), "earlier").join(
        targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source")
    queued = sizes.join(of_slice, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
    in_slice = Window.partitionBy("source", "slice").orderBy("draw", "check", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = queued.withColumn("sent", F.col("earlier") + F.sum("size").over(in_slice))
    # Copy k leaves when k * source_size + sent words are out; the mix takes what has left by the target.
    copies = F.floor((F.col("target") - F.col("sent")) / F.nullif("source_size", F.lit(0))) + 1
    most = F.when(F.col("size") == 0, 1).otherwise(repeats)
    copies = F.greatest(F.lit(0), F.least(most, F.coalesce(copies, F.lit(1)))).cast("int")
    return queued.withColumn("copies", copies).withColumn("first_time", F.coalesce(F.col("sent") / F.nullif("target", F.lit(0.0)), F.lit(0.0)))


def fair_queue(documents: DataFrame, size: Column, weights: DataFrame | None = None, id_col: str = "doc_id",
               source_col: str = "source", repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document, and when.

    Returns doc_id, source, size, source_size, target (its source's), copies and
    first_time, the virtual time of the first copy; the next follow at steps of
    source_size / target.  ``weights`` has columns source and weight above
    zero; sources without a weight are left out.  A null source is a source.
    Documents of size zero are taken once where their turn comes.  Rows are
    queued one by one, whatever their ids.
    """
    draw, check = _row_hashes(documents, seed)
    sizes = documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.cast("long").alias("size"), draw.alias("draw"), check.alias("check"))
    return _queued(sizes, weights, repeats).select("doc_id", "source", "size", "source_size", "target", "copies", "first_time")


def mixed(documents: DataFrame, size: Column, weights: DataFrame | None = None, id_col: str = "doc_id",
          source_col: str = "source", repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """The rows of ``documents`` that the mix takes, once for each copy, range-sorted by virtual time.

    Rows are told apart by their whole content, so missing and repeated ids
    change nothing; equal rows are taken as often as their places ask for.
    """
    draw, check, time = (free_name(documents, name) for name in ("row_draw", "row_check", "virtual_time"))
    one, two = _row_hashes(documents, seed)
    rows = documents.withColumns({draw: one, check: two})
    sizes = rows.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.cast("long").alias("size"), F.col(draw).alias("draw"), F.col(check).alias("check"))
    queue = _queued(sizes, weights, repeats).where("copies > 0")
    step = F.coalesce(F.col("source_size") / F.nullif("target", F.lit(0.0)), F.lit(0.0))
    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: F.col("first_time") + k * step)
    queue = queue.select(F.col("draw").alias(draw), F.col("check").alias(check), F.explode(times).alias(time))
    taken = rows.dropDuplicates([draw, check]).join(queue, [draw, check])
    return taken.repartitionByRange(F.col(time), F.col(id_col)).sortWithinPartitions(time, id_col).select(*documents.columns)
