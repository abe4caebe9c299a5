"""From raw documents to packed training sequences.

Each stage is a function of (spark, documents, folder of tables).  All but the
last return documents with the columns that came in, so stages can be left out
or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditkit.llm.mixing import mixed, word_count
from auditkit.llm.packing import pack, token_pieces
from auditkit.llm.repetition import acceptable
from auditkit.llm.simhash import one_of_each_group
from auditkit.llm.storage import stored
from auditkit.llm.substring_dedup import remove_copied_passages


def quality_rules(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents with 50 words or more that repeat little within themselves; null and empty texts go."""
    return acceptable(documents)


def near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; repeated rows count once."""
    return one_of_each_group(documents)


def copied_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of 50 words that an earlier document has; n_chars follows the text.

    A document that copies everything stays as an empty one.
    """
    left = remove_copied_passages(documents)
    if "n_chars" in documents.columns:
        left = left.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(documents.schema["n_chars"].dataType))
    return left


def source_mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Sources in the shares that their weights ask for, blended; a document comes up to three times."""
    return mixed(documents, word_count("text"))


def packing(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024; a null or empty text is its end token."""
    return pack(token_pieces(documents))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("copied passages", copied_passages),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored before the next one starts."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, folder))
    return documents
