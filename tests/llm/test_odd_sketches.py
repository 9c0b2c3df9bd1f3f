"""Near copies found with odd sketches, against all pairs of small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from mydex.llm import odd_sketches as module
from mydex.llm.odd_sketches import SAMPLES, SKETCH_BITS, most_flips, odd_sketch, sketched_components

ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent=85):
    sets = {doc: shingles(text) for doc, text in rows}
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {(d, len(s), root[d], root[d] == d) for d, s in sets.items()}


def test_components_equal_all_pairs(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert {tuple(r) for r in sketched_components(odd_documents).collect()} == expected(rows)


@pytest.mark.parametrize("documents, elements", [(4096, 1_000_000), (7, 500)])
def test_groups_without_a_centre(spark, monkeypatch, documents, elements):
    """Made-up texts of rising distance from one another: chains, and copies that are similar only to some others."""
    monkeypatch.setattr(module, "BLOCK_DOCUMENTS", documents)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", elements)
    rng = random.Random(2)
    texts = []
    for group in range(4):
        words = [f"w{group}x{i}" for i in range(150)]
        for i in range(20):                                       # each changes one more word than the last
            words[(i * 7) % 150] = f"edit{group}x{i}"
            texts.append(" ".join(words))
        for i in range(20):                                       # copies with two words changed each
            other = list(words)
            for at in rng.sample(range(150), 2):
                other[at] = f"own{group}x{i}x{at}"
            texts.append(" ".join(other))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = sketched_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {tuple(r) for r in got.collect()} == expected(rows)


def test_sketches_tell_similarity():
    rng = np.random.default_rng(4)
    one = rng.integers(1 << 32, size=(200, SAMPLES)).astype(np.uint32)
    for similarity in (0.95, 0.85, 0.7):
        two = np.where(rng.random(one.shape) < similarity, one, one + np.uint32(1))
        flips = np.bitwise_count((odd_sketch(one) ^ odd_sketch(two)).view(np.uint64)).sum(axis=1)
        estimate = 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(1 - 2 * flips / SKETCH_BITS)
        assert abs(estimate.mean() - similarity) < 0.01
        assert similarity < 0.85 or flips.max() <= most_flips(85)


def test_empty_table(spark):
    assert sketched_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
