"""Spelling forms against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from mydex.llm import spellings as module
from mydex.llm.spellings import spelling_forms, words_of

ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, letters=5, count=3):
    n = {w: c for w, c in Counter(w for w in words if w is not None and len(w) >= letters).items() if c >= count}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


@pytest.mark.parametrize("block, split", [(8192, 32768), (40, 60)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, block, split):
    monkeypatch.setattr(module, "BLOCK_LETTERS", block)
    monkeypatch.setattr(module, "SPLIT_LETTERS", split)
    rng = random.Random(11)
    # Words made up for the test: few letters, so that many are one edit apart, in an uneven number.
    words = ["".join(rng.choices("abé", k=rng.choice((4, 5, 6, 7)))) for _ in range(900)]
    chain = [w for k, w in enumerate(("stone", "stones", "stonex", "atonex", "atonexy")) for _ in range(3 * 2 ** k)]
    words = [w for w in words for _ in range(rng.choice((1, 1, 2, 9)))] + chain + [None, "", "漢字漢字漢", "漢字漢字字"] * 4
    words += ["z" * 3000, "z" * 2999 + "y"] * 3
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string").repartition(4)
    got = [tuple(r) for r in spelling_forms(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(words)


def test_words_of_whole_texts(spark, odd_documents):
    got = Counter((r.doc_id, r.word) for r in words_of(odd_documents).collect())
    want = Counter((r.doc_id, w) for r in odd_documents.collect()
                   for w in re.findall("[A-Za-zÀ-ÿ]+", (r.text or "").translate(ASCII_LOWER)))
    assert got == want


def test_empty_table(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0
