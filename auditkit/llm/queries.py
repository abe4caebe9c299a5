"""Corpus jobs as functions of (spark, folder of tables), each over its whole table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditkit.llm.embedding_dedup import near_duplicate_vectors
from auditkit.llm.lexical_search import search
from auditkit.llm.lm_scoring import cross_entropy_difference, with_label
from auditkit.llm.mixing import fair_queue, word_count
from auditkit.llm.packing import pack, token_pieces
from auditkit.llm.repetition import COUNTS, fails_base, passes, with_measures
from auditkit.llm.secret_scan import with_secrets
from auditkit.llm.simhash import near_duplicate_groups
from auditkit.llm.storage import shared_folder
from auditkit.llm.substring_dedup import remove_copied_passages
from auditkit.llm.suffix_dedup import without_repeats
from auditkit.llm.token_counts import commit, deleted, inserted, token_count, totals
from auditkit.llm.token_files import read_token_files, write_token_files
from auditkit.llm.words import GAP


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _words(text: str) -> Column:
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), GAP), lambda word: word != "")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    queue = fair_queue(_table(spark, folder, "documents"), word_count("text"))
    return queue.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles those labelled as good, against the whole corpus."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return cross_entropy_difference(with_label(documents, _table(spark, folder, "labels"), "quality = 1", "good"), "good")


def copied_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-word passages that it copies from earlier ones."""
    left = remove_copied_passages(_table(spark, folder, "documents").select("doc_id", "text"), into="kept")
    left = left.select("doc_id", word_count("text").alias("n_words"), _words("kept").alias("kept"))
    return left.select("doc_id", "n_words", (F.col("n_words") - F.size("kept")).alias("n_removed"),
                       F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from token files of the whole corpus."""
    files = f"{shared_folder(spark)}/{uuid.uuid4()}"
    write_token_files(_table(spark, folder, "documents"), files)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of a document in training sequences of 1024 tokens."""
    return pack(token_pieces(_table(spark, folder, "documents")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of each document."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for each document."""
    measured = with_measures(_table(spark, folder, "documents").select("doc_id", "text"), "found")
    found = F.col("found")
    return measured.select("doc_id", *(f"found.{name}" for name in COUNTS[:5]), fails_base(found).alias("base_failed"),
                           (~fails_base(found) & passes(found)).alias("kept"), *(f"found.{name}" for name in COUNTS[5:]))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of each vector among those with its label."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def repeated_substrings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier in the corpus."""
    left = without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "left.n_removed", "left.n_spans", F.sha2("left.kept", 256).alias("kept_sha256"))


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, after toxic documents were withdrawn from the rollup."""
    documents = _table(spark, folder, "documents").withColumn("tokenizer_version", F.lit("byte_bpe_50k"))
    toxic = with_label(documents, _table(spark, folder, "labels"), "toxic = 1", "toxic").where("toxic")
    rollup = f"{shared_folder(spark)}/{uuid.uuid4()}"
    commit(inserted(documents.withColumn("n_tokens", token_count("text"))), rollup, 0)
    commit(deleted(toxic.withColumn("n_tokens", token_count("text"))), rollup, 1)
    return totals(spark, rollup)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in each document: counts of those of known shape, and the places of all."""
    found = with_secrets(_table(spark, folder, "documents").select("doc_id", "text"), "found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("found", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
