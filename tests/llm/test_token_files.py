"""Token files: exact round trip, order, and access to single documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from auditkit.llm.token_files import _passage, ids_of, read_token_files, write_token_files
from auditkit.llm.tokens import default_tokenizer


def test_round_trip(spark, scratch):
    rng = random.Random(1)
    texts = {i * 3: " ".join(rng.choice(["some", "words", "é", "12"]) for _ in range(rng.choice([0, 3, 40, 400]))) for i in range(300)} | {5: None}
    documents = spark.createDataFrame([(t, i, 0) for i, t in texts.items()], "text string, doc_id long, ids int").repartition(6)
    write_token_files(documents, f"{scratch}/files")
    rows = sorted(read_token_files(spark, f"{scratch}/files").collect())
    whole, start = Tokenizer.from_file(default_tokenizer()), 0
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        ids = whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert ids_of(f"{scratch}/files", 5).tolist() == [0] and ids_of(f"{scratch}/files", 4) is None
    assert ids_of(f"{scratch}/files", 9).tolist() == np.frombuffer(rows[4].ids, "<u4").tolist()


def test_other_dictionary_is_refused(spark, scratch):
    documents = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    write_token_files(documents, f"{scratch}/odd")
    assert [r.doc_id for r in sorted(read_token_files(spark, f"{scratch}/odd").collect(), key=lambda r: r.start)] == [None, 1, 1]
    with open(f"{scratch}/odd/dictionary", "ab") as out:
        out.write(b"changed")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_files(spark, f"{scratch}/odd")


def test_samples_come_from_anywhere_in_a_text(spark):
    text = "".join(f"{i:04d}" for i in range(100))
    rows = spark.createDataFrame([(i, text) for i in range(500)] + [(500, "short"), (501, None), (502, "")], "doc_id long, text string")
    found = [r[0] for r in rows.orderBy("doc_id").select(_passage("text", "doc_id", 40)).collect()]
    assert found[500:] == ["short", None, ""] and all(len(p) == 40 and p in text for p in found[:500])
    places = [text.index(p) for p in found[:500]]
    assert min(places) < 20 and max(places) > 340


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([(1, "a")], "doc_id long, text string").where(F.lit(False)), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
