"""The recurrent word model: exact counts, gradients and held-out gain."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mydex.llm.language_model import document_scores, score_documents
from mydex.llm.recurrent import ClassNetwork


def tokens(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_base_scores_equal_counting(spark, odd_documents):
    rows = odd_documents.collect()
    got = {r.doc_id: r for r in score_documents(odd_documents, F.col("doc_id") % 2 == 0).collect()}
    count = Counter(t for r in rows if r.doc_id % 2 == 0 for t in tokens(r.text))
    total = sum(count.values())
    for r in rows:
        own = tokens(r.text)
        want = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in own)
        found = got[r.doc_id]
        assert (found.n_tokens, found.n_known, found.train_tokens) == (len(own), sum(t in count for t in own), total)
        assert found.base_score == pytest.approx(want, rel=1e-9)
        assert found.score < 0


def test_model_beats_counts_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [r for r in document_scores(spark, folder).collect() if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_learning_follows_the_gradient():
    rng = np.random.default_rng(0)
    words, bounds, classes = rng.integers(0, 6, 40), np.array([0, 12, 12, 20, 40]), np.array([0, 1, 2, 0, 1, 2])
    network = ClassNetwork(6, 3)
    network.flat = network.flat.astype(np.float64)
    found = {}
    network._update = lambda gradient, weight: found.update(gradient=gradient)
    network._learn_window(words, np.array([20, 0, 12]), np.array([20, 12, 8]), 0, np.zeros((3, 16)), classes)
    for i in rng.integers(0, len(network.flat), 25):
        network.flat[i] += 1e-5
        up = network.score(words, bounds, classes).sum()
        network.flat[i] -= 2e-5
        down = network.score(words, bounds, classes).sum()
        network.flat[i] += 1e-5
        assert found["gradient"][i] == pytest.approx(-(up - down) / 2e-5 / 40, abs=1e-4)


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(table, F.lit(True)).count() == 0
