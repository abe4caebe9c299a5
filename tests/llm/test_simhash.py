"""SimHash groups against direct formulations and a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from auditkit.llm.components import connected_components
from auditkit.llm.simhash import covering_masks, fingerprint, near_duplicate_groups, near_fingerprints, one_of_each_group


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def classes(nodes, links):
    of = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_fingerprint_equals_its_definition():
    rng = random.Random(4)
    texts = [None, "", " \n", "One", "one TWO", "É a É a É a", " ".join(rng.choice("abcDEF") for _ in range(500))]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_some_mask_hides_any_three_bits():
    masks = covering_masks(3)
    assert len(masks) == 15
    assert all(any(not m >> a & 1 and not m >> b & 1 and not m >> c & 1 for m in masks) for a, b, c in combinations(range(64), 3))


def test_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    rng.shuffle(links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    nodes = {n for pair in links for n in pair}
    assert len(rows) == len({r.node for r in rows}) and {r.node: r.component for r in rows} == classes(nodes, links)
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize("group", [1000, 5])
def test_close_fingerprints_are_linked_and_no_others(spark, group):
    rng = random.Random(6)
    values = [0, -1, 1 << 62] + [rng.getrandbits(64) - (1 << 63) for _ in range(40)]
    for _ in range(260):
        value = rng.choice(values)
        for bit in rng.sample(range(63), rng.choice([1, 2, 3, 4, 5])):
            value ^= 1 << bit
        values.append(value)
    values = sorted(set(values))
    close = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    found = near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), group=group).collect()
    assert classes(values, [tuple(r) for r in found]) == classes(values, close)


def test_many_fingerprints_that_differ_in_few_places(spark):
    # All combinations of twelve bits: every one has neighbours, so no choice of fixed bits makes small groups.
    places = [0, 1, 2, 3, 16, 17, 18, 19, 32, 33, 34, 35]
    values = [sum(1 << p for i, p in enumerate(places) if n >> i & 1) for n in range(1 << 12)]
    found = near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), group=64)
    components = connected_components(found, "high", "low").collect()
    assert {r.node: r.component for r in components} == dict.fromkeys(values, 0)


def test_groups_with_missing_repeated_and_empty_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, 1), (3, text + " more", 1), (9, "a b c d e", 1), (9, "a b c d e", 1), (7, None, 1), (8, "", 1),
            (None, text, 2), (None, "other words in here", 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept_id int")
    groups = near_duplicate_groups(documents)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups.collect()) == [
        (0, 0), (0, 3), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 7, 9]
    assert one_of_each_group(documents.where(F.lit(False))).count() == 0


def test_different_texts_stay_without_an_id_or_under_a_repeated_one(spark):
    texts = [" ".join(f"{name}{i}" for i in range(100)) for name in "abcdefg"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (4, texts[2]), (5, texts[3]), (5, texts[4]), (5, texts[4]),
            (6, texts[5]), (None, texts[5] + " more"), (None, texts[6]), (None, texts[6] + " more")]
    kept = [tuple(r) for r in one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(kept) == 7
    assert {(i, t.removesuffix(" more")) for i, t in kept} == {
        (None, texts[0]), (None, texts[1]), (4, texts[2]), (5, texts[3]), (5, texts[4]), (6, texts[5]), (None, texts[6])}
