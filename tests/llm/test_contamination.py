"""Benchmark leaks: planted copies and rewordings are found, other documents are left alone."""

from __future__ import annotations

import random

import numpy as np

from mydex.llm.contamination import benchmark_leaks, common_subsequence, drop_contaminated


def made_up(rng, words):
    syllables = "ka lo mi ne ru so ta vi xe zu bar den fol gim".split()
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def test_planted_items_are_found(spark):
    # Made-up passages; every third document quotes one, every sixth with a fifth of its words changed.
    rng = random.Random(3)
    items = {i: made_up(rng, rng.randint(18, 50)) for i in range(60)}
    rows, planted = [(900, None, 1), (901, "", 1), (902, "ka", 1)], set()
    for doc in range(240):
        text = made_up(rng, rng.randint(1, 300))
        if doc % 3 == 0:
            item = doc // 3 % 60
            quoted = items[item].split()
            if doc % 6 == 0:
                for i in range(2, len(quoted) - 5, 6):
                    quoted[i] = "reworded"
            text = f"{text} {' '.join(quoted).title()}, {made_up(rng, 60)}"
            planted.add((doc, item))
        rows.append((doc, text, doc))
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items.items(), (98, None), (99, "ka lo")], "item_id long, text string")
    # The two words of item 99 also meet by chance; that is told, but drops no document.
    by_chance = {(doc, 99) for doc, text, _ in rows if " ka lo " in f" {text or ''} ".lower().replace(",", "")}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()} == planted | by_chance
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {doc for doc, _ in planted}


def test_copies_are_found_among_thousands_of_items(spark):
    # Made-up passages; every document quotes one word for word.
    rng = random.Random(4)
    items = {i: made_up(rng, rng.randint(18, 50)) for i in range(4000)}
    planted = {(doc, 20 * doc) for doc in range(200)}
    rows = [(doc, f"{made_up(rng, 150)} {items[item]} {made_up(rng, 150)}") for doc, item in sorted(planted)]
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                            spark.createDataFrame([*items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted


def test_common_subsequence_equals_table():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(0, 80)), rng.integers(0, 5, rng.integers(0, 90))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]


def test_leak_behind_a_fragment_is_found(spark):
    # Made-up passages; a fragment of each stands word for word before the whole one with changed words.
    rng = random.Random(6)
    items = {i: made_up(rng, rng.randint(30, 50)) for i in range(200)}
    rows = []
    for i, item in items.items():
        words = item.split()
        fragment = " ".join(words[:len(words) * 55 // 100])
        words[2:-5:6] = ["reworded"] * len(words[2:-5:6])
        rows.append((i, f"{made_up(rng, 50)} {fragment} {made_up(rng, 400)} {' '.join(words)} {made_up(rng, 50)}"))
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                            spark.createDataFrame([*items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in items}


def test_no_benchmark_drops_nothing(spark, odd_documents):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(odd_documents, empty).count() == 0
    assert drop_contaminated(odd_documents, empty).count() == odd_documents.count()


def test_leaks_equal_a_comparison_of_every_place(spark):
    # Made-up passages of few different words, so that parts of items turn up by chance, some with repeated words.
    rng = random.Random(7)
    words = "the of in to a is it on at as by or be an we so if up no do".split() + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    items = {i: rng.choices(words, weights, k=rng.randint(5, 30)) for i in range(80)}
    rows = []
    for doc in range(60):
        quoted = [w for w in items[rng.randrange(80)] if rng.random() < 0.8]
        rows.append((doc, " ".join(rng.choices(words, weights, k=rng.randint(0, 150)) + quoted)))

    def leaks(text, item):
        step = (2 * len(item) + 32 + 3) // 4
        for low in range(0, len(text), step):
            part = text[low:low + 4 * step]
            covered = subsequence(item, part) / len(item)
            if covered >= 0.8 or covered >= 0.6 and subsequence(item[-4:], part) == len(item[-4:]):
                return True
        return False

    def subsequence(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            before, row = row, [0]
            for j, y in enumerate(b):
                row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
        return row[-1]

    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                            spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()],
                                                  "item_id long, text string"))
    expected = {(doc, i) for doc, text in rows for i, item in items.items() if leaks(text.split(), item)}
    assert len(expected) > 60
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_scripts_without_blanks_and_short_items(spark):
    # Made-up questions; document 1 changes one character of the first, document 2 only shares some characters.
    items = [(1, "水在标准大气压下的沸点是多少摄氏度？一百度。"), (2, "ภาษาไทยเขียนโดยไม่เว้นวรรคระหว่างคำใช่หรือไม่"),
             (3, "Who wrote Hamlet?"), (4, "?!")]
    rows = [(0, "前言。水在标准大气压下的沸点是多少摄氏度？一百度。后记。", 0), (1, "水在标准大气压下的沸点为多少摄氏度,一百度", 0),
            (2, "标准的水是多少？", 0), (3, "ก่อน ภาษาไทยเขียนโดยไม่เว้นวรรคระหว่างคำใช่หรือไม่ หลัง", 0),
            (4, "“Who wrote Hamlet?” they asked.", 0), (5, "Who really wrote Hamlet?", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()}
    assert found == {(0, 1), (1, 1), (3, 2), (4, 3)}
    assert {r.doc_id for r in drop_contaminated(documents, benchmark).collect()} == {2, 4, 5}
