"""Induced sorting against plain sorting of all suffixes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from auditkit.llm.suffix_array import suffix_array


@pytest.mark.parametrize("seed", range(60))
def test_equals_sorted_suffixes(seed):
    rng = random.Random(seed)
    text = [rng.randrange(1, rng.choice([2, 3, 5, 200])) for _ in range(rng.randrange(0, 300))]
    text = text * rng.choice([1, 1, 2, 3]) + [0]
    found = suffix_array(np.array(text, np.int64))
    assert found.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
