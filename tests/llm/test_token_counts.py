"""Token totals after changes equal those of the documents that are left."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from auditkit.llm.token_counts import commit, deleted, inserted, revised, token_count, totals
from auditkit.llm.tokens import default_tokenizer


def test_totals_follow_inserts_deletes_and_revisions(spark, scratch):
    rows = [(i, ["a", "b", None][i % 3], "en", "some words " * (i % 7) if i else None) for i in range(60)]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").withColumn(
        "tokenizer_version", F.lit("v1")).withColumn("n_tokens", token_count("text"))
    new = [(i, "moved", "fr", "other text") for i in range(20, 30)]
    steps = [inserted(table(rows)), deleted(table(rows[:10])), revised(table(rows[20:30]), table(new)), deleted(table(rows[:0]))]
    for _ in range(2):
        assert [commit(changes, f"{scratch}/rollup", i) for i, changes in enumerate(steps)] == [_ == 0] * 4
    whole = Tokenizer.from_file(default_tokenizer())
    documents, tokens = Counter(), Counter()
    for _, source, lang, text in rows[10:20] + new + rows[30:]:
        documents[source, lang] += 1
        tokens[source, lang] += len(whole.encode(text or "").ids)
    found = totals(spark, f"{scratch}/rollup").collect()
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in found} == {k: (documents[k], tokens[k]) for k in documents}
