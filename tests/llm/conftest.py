"""Rows shared by the tests of the training-data operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, repeated, near copies, one very long one."""
    rng = random.Random(5)
    words = ["the", "Of", "and", "inn", "tion", "where's", "été", "für", "x1", "a\tb", "¡no!", "<|endoftext|>", "漢字"]
    base = [" ".join(rng.choices(words, k=k)) for k in (1, 2, 4, 5, 6, 7, 9, 12, 40, 150)]
    near = [" ".join(t.split(" ")[:-1] + ["changed"]) for t in base]
    return [None, "", "  \n ", *base, *base[3:], *near, " \n".join(base), " ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The texts as documents, with nulls in the other columns and an extra column of a clashing name."""
    rows = [(7 * i, t, None if i % 3 else "en", None, 1, "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, length long, start string"
                                 ).repartition(5)
