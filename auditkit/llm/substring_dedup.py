"""Remove passages that a document copies from earlier documents.

Every document is parsed against all documents with a smaller id, in the way
of relative Lempel-Ziv compression:

1. *Index.* Each text is cut into blocks whose borders follow from its words
   (:mod:`auditkit.llm.regions`), so a copied passage is cut the same way in
   both texts.  The index holds every block of every document by its hash.
2. *Factors.* A block that an earlier document holds too is a copy of it.
   Neighbouring copies from one place of one source join into a factor.
3. *Borders.* Where a factor ends, the passage may go on for part of the next
   block.  Blocks there are compared window by window.

The result is exact: a word goes if, and only if, it lies in ``width``
consecutive words that also occur in a document with a smaller id.

Nothing is gathered by passage: blocks meet in aggregations that Spark begins
before the shuffle and in joins whose large partitions it splits.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from auditkit.llm.columns import free_name
from auditkit.llm.passages import block_windows, repeated_blocks, word_tokens
from auditkit.llm.words import WORD

WIDTH = 50
GRAM = 20


def copied_factors(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """Every passage of ``width`` words or more that a document shares with one of a smaller id.

    Returns doc_id, start, length (in words), source_id, source_start; factors
    of one document may overlap.  Together they cover exactly the words that
    lie in a shared window.  Rows without an id are left out; repeated rows
    are no copies of each other.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    index = repeated_blocks(texts, word_tokens, width, gram)
    sources = index.groupBy("key", "content").agg(F.min(F.struct("doc_id", "start", "times")).alias("source"))
    varied = sources.groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("varied"))
    parsed = index.join(sources.join(varied, "key", "left"), ["key", "content"])
    columns = ("doc_id", "start", "windows", F.col("source.doc_id").alias("source_id"),
               F.col("source.start").alias("source_start"))
    # A run of equal blocks is copied from the source's run, time and again if that is shorter.
    copies = parsed.where("source.doc_id < doc_id").withColumn("done", F.explode(F.expr("sequence(0, times - 1, source.times)")))
    copies = copies.withColumn("start", F.expr("start + done * windows")).withColumn(
        "windows", F.expr("windows * least(source.times, times - done)")).select(*columns)

    own = parsed.where("source.doc_id = doc_id and varied").withColumn("windows", F.expr("windows * times"))
    windows = block_windows(texts, own, word_tokens, width)
    first = windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("source"), F.max("doc_id").alias("last"))
    first = first.where("source.doc_id < last").drop("last")
    at_borders = windows.join(first, "window").where("source.doc_id < doc_id").select(
        "doc_id", "start", F.lit(1).alias("windows"), *columns[3:])

    one_source = Window.partitionBy("doc_id", "source_id", F.expr("source_start - start")).orderBy("start")
    runs = copies.unionByName(at_borders).withColumn(
        "begins", F.coalesce(F.col("start") > F.lag(F.expr("start + windows")).over(one_source), F.lit(True)).cast("int"))
    runs = runs.withColumn("factor", F.sum("begins").over(one_source))
    return runs.groupBy("doc_id", "source_id", F.expr("source_start - start").alias("shift"), "factor").agg(
        F.min("start").alias("start"), F.max(F.expr("start + windows")).alias("end")).select(
        "doc_id", "start", (F.col("end") - F.col("start") + width - 1).alias("length"),
        "source_id", (F.col("start") + F.col("shift")).alias("source_start"))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts without the words from starts[i] to ends[i]; a text without such pairs stays as it is."""
    def shortened(text, first, last):
        if text is None or first is None:
            return text
        words = re.findall(WORD, text)
        keep = np.ones(len(words), bool)
        for a, b in zip(first, last):
            keep[a:b] = False
        return " ".join(compress(words, keep))
    return pd.Series([shortened(*row) for row in zip(texts, starts, ends)], dtype=object)


def remove_copied_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           width: int = WIDTH, gram: int = GRAM, into: str | None = None) -> DataFrame:
    """``documents`` without the passages that they copy from documents with a smaller id.

    All rows and columns stay; the new text replaces the old one, or goes to the
    column ``into``.  A text that loses words has the rest joined by single
    spaces; all other texts, null and empty ones too, stay as they are.  Ids
    should be unique; rows without one are not compared.
    """
    spans = copied_factors(documents, id_col, text_col, width, gram)
    spans = spans.withColumn("end", F.expr("start + length")).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    key, starts, ends = (free_name(documents, c) for c in ("copied_id", "copied_starts", "copied_ends"))
    spans = spans.select(F.col("doc_id").alias(key), F.col("spans.start").alias(starts), F.col("spans.end").alias(ends))
    # With the same filter as in the comparison, Spark can use one shuffle of the texts for both.
    joined = documents.where(F.col(id_col).isNotNull()).join(spans, F.col(id_col) == F.col(key), "left")
    target = into or text_col
    columns = [*documents.columns, *([into] if into else [])]
    shortened = joined.withColumn(target, _without(text_col, starts, ends)).select(*columns)
    return shortened.union(documents.where(F.col(id_col).isNull()).withColumn(target, F.col(text_col)).select(*columns))
