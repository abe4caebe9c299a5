"""Packing: exact round trip of the ids, gapless sequences, and as few as plain best-fit needs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from auditkit.llm.packing import best_fit_sweeps, pack, token_pieces
from auditkit.llm.tokens import default_tokenizer


def plain_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, g in enumerate(gaps) if g >= length]
        if fitting:
            gaps[min(fitting, key=gaps.__getitem__)] -= length
        else:
            gaps.append(capacity - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(30))
def test_sweeps_need_as_few_sequences_as_plain_best_fit(seed):
    rng = random.Random(seed)
    lengths = [min(64, max(1, int(rng.choice([rng.gauss(20, 9), rng.uniform(1, 64), 22, 64])))) for _ in range(rng.randrange(1, 500))]
    rows = best_fit_sweeps({n: lengths.count(n) for n in set(lengths)}, 64)
    held, rank = defaultdict(list), 0
    for r in rows.itertuples():
        assert r.first == rank
        rank += r.count
        for k in range(r.count):
            held[r.sequence + k // r.each].append((r.offset + k % r.each * r.length, r.length))
    assert rank == len(lengths) and len(held) == plain_best_fit(lengths, 64)
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_packed_ids_are_those_of_the_documents(spark):
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choice(["some", "words", "é", "12"]) for _ in range(rng.choice([0, 3, 40, 90, 400])))) for i in range(80)]
    texts += [(90, None), (7, texts[7][1])]
    documents = spark.createDataFrame([(t, i, 0) for i, t in texts], "text string, doc_id long, sequence_id int").repartition(6)
    rows = pack(token_pieces(documents, capacity=100, with_ids=True), 100).collect()
    whole, got, sequences = Tokenizer.from_file(default_tokenizer()), defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
        got[r.doc_id, r.piece, r.start].append(np.frombuffer(r.ids, "<u4").tolist())
    assert max(sequences.values()) <= 100
    for i, text in texts:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted(k for k in got if k[0] == i)
        assert sum((got[k][0] for k in pieces), []) == ids
        assert len(pieces) == -(-len(ids) // 100) and all(len(got[k]) == (2 if i == 7 else 1) for k in pieces)
    assert pack(token_pieces(documents.where("doc_id < 0"))).count() == 0
