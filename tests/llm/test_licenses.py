"""Licence labels against a word-by-word search in plain Python."""

from __future__ import annotations

import re

from mydex.llm.licenses import PHRASES, license_labels, word_rarity

# Notices with changes made up for the test, next to texts without any.
TEXTS = [
    None, "", " .,! ", "Under the MIT License", "under the\n\nMIT-License; under THE mit license. Apache License, Version 2.0",
    "é under the mit licensed", "CC BY-NC 4.0", "Licensed under the GNU Lesser General Public License, version 3 or later",
    "licensed under the gnu general public license", "general public license", "under the Kmit license İ under the miT License",
    "Redistribution and use in source and binary forms, with or without any modification, are permitted",
    "the mit license " * 3 + "x " * 5000 + "licensed under cc by sa 4.0",
]


def base(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def labelled(spark):
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, words int")
    return {r.doc_id: r for r in license_labels(table, word_rarity(table)).collect()}


def test_phrases_equal_plain_search(spark):
    got = labelled(spark)
    assert {i: tuple(r)[1:6] for i, r in got.items()} == {i: base(t) for i, t in enumerate(TEXTS)}
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in got.values())


def test_changed_notices_are_found_and_other_texts_are_not(spark):
    got = {i: r.labels for i, r in labelled(spark).items()}
    assert (got[8], got[9], got[11], got[12]) == ("gpl-3", "", "bsd", "cc-by-sa")
    assert got[0] == got[1] == got[2] == ""


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert license_labels(table, word_rarity(table)).count() == 0
