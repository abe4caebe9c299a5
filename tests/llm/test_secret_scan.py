"""Secret scans against plain pattern searches, and random strings against names.

All passwords, keys and tokens here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import string

from auditkit.llm.secret_scan import Novelty, candidates, identifier_dictionary, known_spans, lower_case, with_secrets

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_known_shapes_equal_plain_searches():
    rng = random.Random(1)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "ApiKey", "=", ":", " ", '"', "'", "abc", "Xy9+/", "12345678", "AKIA", "ABCD1234",
             "0123456789abcdef", "É", "K", "ſ", "\n", "=="]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        assert [s[:3] for s in known_spans(text, lower_case(text))] == plain_spans(text)


def test_candidates_are_free_strings_near_sensitive_words():
    text = "bearer: " + "a1" * 10 + " token=" + "b2" * 10 + " and much later, after far more than forty characters of text, " + "c3" * 10
    known = known_spans(text, lower_case(text))
    assert [text[s:e] for s, _, e, _, _ in candidates(text, lower_case(text), known)] == ["a1" * 10]
    assert len(candidates("token1" * 50_000, "token1" * 50_000, [])) == 1


def key(rng, length):
    return "".join(rng.choices(string.ascii_letters + string.digits, k=length - 1)) + "7"


def test_random_strings_are_novel_and_names_are_not(spark):
    rng = random.Random(2)
    words = ["service", "account", "storage", "primary", "backup", "client", "region", "server", "worker", "bucket"]
    name = lambda: "_".join(rng.sample(words, 4)) + "_2"
    keys = [key(rng, 32) for _ in range(200)]
    names = [name() for _ in range(200)]
    texts = [f"{' '.join(rng.sample(words, 5))} credential {value} for {name()} {' '.join(rng.sample(words, 5))}" for value in keys + names]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dictionary = identifier_dictionary(documents)
    assert not any(k.encode() in dictionary for k in keys) and b"storage" in dictionary
    found = {r.doc_id for r in with_secrets(documents, dictionary=dictionary).where("size(secrets) > 0").collect()}
    assert len([i for i in found if i < 200]) >= 190 and len([i for i in found if i >= 200]) <= 4


def test_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, "", "b"), (2, 'É token = "abcdefgh1"', None), (3, "secret: " + "ab" * 500_000, "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, secrets_ string")
    out = with_secrets(documents)
    assert out.columns == ["doc_id", "text", "secrets_", "secrets"]
    found = {(r.doc_id, len(r.text or "")): [(s.kind, s.start, s.end) for s in r.secrets] for r in out.collect()}
    assert found == {(1, 0): [], (None, 0): [], (2, 21): [("assign", 2, 20)], (3, 1_000_008): [("assign", 0, 1_000_008), ("hex", 8, 1_000_008)]}
    assert out.count() == 5 and with_secrets(documents.limit(0)).count() == 0
    assert Novelty(b"").added_bytes("password x9", (9, 3, 11, 9, 11)) >= 0
