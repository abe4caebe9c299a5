"""The corpus jobs and the pipeline over a folder of made-up tables with missing, empty, repeated and clashing values."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from auditkit.llm import queries
from auditkit.llm.tokens import default_tokenizer

COLUMNS = {
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "copied_passages_removed": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "token_file_index": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "near_duplicate_documents": "doc_id bigint, fingerprint string, component_id bigint",
    "repetition_rules": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, covered_words bigint, longest_repeat bigint",
    "repeated_substrings_removed": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "secret_spans": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    "benchmark_matches": "item_id bigint, rank int, doc_id bigint, score bigint",
}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    words = [f"word{i}" for i in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = text(70)
    texts = [text(rng.choice([3, 60, 200])) for _ in range(60)] + [f"{text(60)} {shared} {text(60)}" for _ in range(5)]
    texts += [texts[1]] * 4 + [None, "", " \n", "one <|endoftext|> two", 'token = "abcdefgh12345678"']
    return [(i, t, ("a", "b", None)[i % 3], 7, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus, "doc_id long, text string, source string, n_chars long, found string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, corpus[1][1]), (1, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_rows(spark, folder, corpus, name):
    out = getattr(queries, name)(spark, folder)
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in out.schema) == COLUMNS[name]
    ids = [r.doc_id for r in out.select("doc_id").collect()]
    assert len(ids) == 20 if name == "benchmark_matches" else sorted(ids) == [r[0] for r in corpus]


def test_token_checksums(spark, folder, corpus):
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    found = {r.doc_id: tuple(r)[1:] for r in queries.token_file_index(spark, folder).collect()}
    for doc_id, text, *_ in corpus:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_counts_leave_out_toxic_documents(spark, tmp_path):
    rows = [(i, "some words " * i, ("a", None)[i % 2], "en") for i in range(9)] + [(None, "no id", "a", "en"), (3, "same id", "b", "fr"), (9, None, "a", "fr")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(2, 1), (2, 1), (3, 1), (4, 0), (5, None), (None, 1), (77, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    tokenizer, wanted = Tokenizer.from_file(default_tokenizer()), {}
    for doc_id, text, *key in rows:
        if doc_id not in (2, 3):
            documents, tokens = wanted.get(tuple(key), (0, 0))
            wanted[tuple(key)] = documents + 1, tokens + len(tokenizer.encode(text or "").ids)
    found = queries.corpus_token_counts(spark, str(tmp_path)).collect()
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in found} == wanted and len(found) == len(wanted)


def test_copied_passages_by_window(spark, folder, corpus):
    seen, wanted = set(), {}
    for doc_id, text, *_ in corpus:
        words = (text or "").split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        wanted[doc_id] = (len(words), len(gone), hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in queries.copied_passages_removed(spark, folder).collect()} == wanted


def test_every_stage_keeps_the_columns_of_documents(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    odd = documents.union(documents.where("doc_id = 1")).union(documents.limit(5).withColumn("doc_id", F.lit(None).cast("long")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        odd = stage(spark, odd, folder)
        assert odd.columns == documents.columns and odd.count() > 0
    packed = corpus_pipeline.run(spark, folder)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("used > 1024 OR used != end").count() == 0 and packed.count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).count() == 0
