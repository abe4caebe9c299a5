"""Token totals of a corpus by source, language and tokenizer version, kept up to date by changes.

A change is a signed number of documents and tokens: plus for an inserted
document, minus for a deleted one, the difference for a revised one.  Totals are
sums of changes, so no document is counted twice to learn what one change does.

The rollup is a folder of batches, each holding the sums of its own changes.  A
batch is written aside and renamed when complete, and a batch number that is
there already is left alone: a job can repeat a batch after any failure.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from auditkit.llm.tokens import SLICE, default_tokenizer, encoder
from auditkit.llm.words import text_slices

KEYS = ("source", "lang", "tokenizer_version")


def token_count(text: str | Column, tokenizer: str | None = None) -> Column:
    """The number of token ids of a text; null has none."""
    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        coder = encoder(tokenizer or default_tokenizer())
        parts = [np.diff(coder.encode(part)[1]) for _, part in text_slices(texts, SLICE)]
        return pa.array(np.concatenate(parts or [np.zeros(0)]).astype(np.int64))
    return count(text)


def inserted(documents: DataFrame, tokens: str = "n_tokens") -> DataFrame:
    """The changes that add ``documents`` (KEYS and a token count)."""
    return documents.select(*KEYS, F.lit(1).cast("long").alias("documents"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))


def deleted(documents: DataFrame, tokens: str = "n_tokens") -> DataFrame:
    """The changes that take ``documents`` away."""
    return inserted(documents, tokens).select(*KEYS, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame, tokens: str = "n_tokens") -> DataFrame:
    """The changes that replace documents by new versions, which may have another source, language or count."""
    return deleted(before, tokens).union(inserted(after, tokens))


def commit(changes: DataFrame, folder: str, batch: int) -> bool:
    """Add ``changes`` to the rollup as number ``batch``; False, and no effect, if that batch was committed before."""
    spark = changes.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    target = path(f"{folder}/batch={batch}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return False
    aside = f"{folder}/_unfinished-{uuid.uuid4()}"
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.parquet(aside)
    if not files.rename(path(aside), target):
        raise OSError(f"{target} could not be committed")
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of each source, language and tokenizer version; combinations without documents are left out."""
    changes = spark.read.option("basePath", folder).parquet(f"{folder}/batch=*")
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")
