"""Exact search against all inner products of a small table."""

from __future__ import annotations

import numpy as np

from mydex.llm import top_k


def test_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_VECTORS", 150)
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=6).tolist() for i in range(700)}
    vectors |= {i: vectors[i % 7] for i in range(700, 760)}                      # repeated vectors tie
    odd = {800: None, 801: [None] * 6, 802: [float("nan")] * 6, 803: [float("inf")] * 6, 804: [1.0, 2.0], 850: [3.0, 1.0]}
    table = spark.createDataFrame([(i, v, "x") for i, v in (vectors | odd).items()],
                                  "vec_id long, vector array<double>, query string")
    got = {}
    for r in top_k.top_inner_products(table, table.filter("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    ids = np.array(list(vectors))
    whole = np.floor(256 * np.array(list(vectors.values()))).astype(int)
    want = {850: [(1, 804, 256 * 3 * 256 + 256 * 512)]}
    for q in range(0, 760, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want[q] = [(n, int(ids[i]), int(scores[i])) for n, i in enumerate(order, 1)]
    assert {q: sorted(rows) for q, rows in got.items()} == want


def test_fewer_than_k_and_empty(spark):
    table = spark.createDataFrame([(0, [1.0]), (50, [2.0])], "vec_id long, vector array<float>")
    assert top_k.top_inner_products(table, table).count() == 2
    assert top_k.top_inner_products(table.limit(0), table.limit(0)).count() == 0
