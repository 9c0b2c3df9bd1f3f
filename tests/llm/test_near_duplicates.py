"""The shingle join against all pairs of small tables."""

from __future__ import annotations

import random
import re

import pytest

from mydex.llm import near_duplicates
from mydex.llm.near_duplicates import drop_near_duplicates, near_duplicate_components

ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """(doc_id, set size, component, links) by comparing every pair."""
    sets = {doc: shingles(text) for doc, text in rows}
    root, links = {d: d for d in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {(d, len(s), root[d], links[d]) for d, s in sets.items()}


def test_components_equal_all_pairs(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert {tuple(r) for r in near_duplicate_components(odd_documents).collect()} == expected(rows)


def test_chain_of_edits_is_one_component(spark):
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(30):                       # made-up near copies: each changes one more word than the last
        words[i * 2] = f"edit{i}"
        rows.append((i, " ".join(words)))
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == expected(rows)


def test_one_of_each_component_stays(spark, odd_documents):
    kept = {r.doc_id for r in drop_near_duplicates(odd_documents).collect()}
    assert kept == {c for _, _, c, _ in expected([(r.doc_id, r.text) for r in odd_documents.collect()])}
    assert drop_near_duplicates(odd_documents).columns == odd_documents.columns


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("limits", [{}, {"BLOCK_DOCUMENTS": 6, "STRIP": 4, "LIST_COLUMNS": 3, "LISTED": 5}])
def test_texts_around_a_common_passage(spark, monkeypatch, limits):
    """Made-up texts that quote a passage at any length, next to near copies of them."""
    for name, value in limits.items():
        monkeypatch.setattr(near_duplicates, name, value)
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for i in range(50):
        words = [f"t{i}x{k}" for k in range(rng.choice((3, 12, 15, 40)))] + passage[:rng.choice((0, 30, 60))]
        texts += [words, [*words[:-1], "end"], words[rng.randrange(4):]]
    rng.shuffle(texts)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {tuple(r) for r in got.collect()} == expected(rows)


def test_chance_words_in_common_join_no_candidate_groups(spark):
    """Made-up keys: each document shares one with the next, and two pairs share all they need to."""
    rows = [(i, 1000 + i + k, 5) for i in range(40) for k in (0, 1)]
    rows += [(i, 5000 + k, 5) for i in (3, 30) for k in range(5)]
    rows += [(i, 6000 + k, 5) for i in range(100, 140) for k in range(5)]      # under keys that many have
    edges = near_duplicates.candidate_links(spark.createDataFrame(rows, "doc_id long, key long, least long"))
    assert {tuple(sorted(r)) for r in edges.collect()} == {(3, 30)} | {(100, i) for i in range(101, 140)}
