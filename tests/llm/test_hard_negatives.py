"""Mined hard negatives against a search of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from mydex.llm import hard_negatives as module
from mydex.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, score string"


def expected(rows, is_anchor, positives=5, negatives=5, percent=80):
    best = {}
    for i, label, vector, *_ in rows:
        if i is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, vector)
        best[i] = min(best.get(i, row), row)
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in best.items()}
    out = set()
    for a in filter(is_anchor, whole):
        label, x = whole[a]
        scored = sorted((-sum(p * q for p, q in zip(x, v)), i, other == label) for i, (other, v) in whole.items()
                        if i != a and len(v) == len(x))
        for minus, p, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and percent * -minus <= 100 * -s[0] <= 100 * -minus][:negatives]
            out |= {(a, p, rank, n, -minus, -score) for rank, (score, n, _) in enumerate(fits, 1)}
    return out


def vectors(rng, n, dims, labels):
    """Vectors made up for the test: uniform ones with steps coarse enough for ties."""
    return [(i, rng.randrange(labels), [rng.randrange(-8, 9) / 8 for _ in range(dims)], "x") for i in range(n)]


@pytest.mark.parametrize("shard", [8192, 50])
def test_equals_search_of_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD_VECTORS", shard)
    rng = random.Random(3)
    rows = vectors(rng, 400, 20, 3)
    rows += [(1000, 1, None, None), (1001, None, [0.5] * 20, None), (None, 1, [0.5] * 20, None), (1002, 1, [], None),
             (1010, 2, [float("nan")] * 20, None), (1020, 2, [None] * 20, None), (1030, 1, [0.25] * 7, None),
             (1031, 2, [0.25] * 7, None), (1032, 1, [0.25] * 7, None), (1040, 0, [0.0] * 20, None),
             rows[10], (20, 2, [1.0] * 20, None), (1050, 9, [1.0] * 20, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(table, table.filter("vec_id % 10 = 0"))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, lambda i: i % 10 == 0)
    assert len(got) > 500


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(table, table).count() == 0
