"""Licence notices in whole texts, found through their rarest words.

Every notice is a sequence of words.  How rare a notice's words are is counted
over all documents.  Where one of the rarest occurs in a text, its place in
the notice says where the rest must stand; the share of words that do stand
there, and the phrase that the notice cannot do without, decide.  So a notice
with some changed words is still found, and texts without any rare licence
word cost no more than splitting them into words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that alone name a licence.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# (label, notice, phrase it must hold): common short notices of public licences.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "free of charge"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license"),
    ("gpl-3", "licensed under the gnu general public license version 3", "general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
]
COVERAGE = 0.75              # share of a notice's words that must stand in place

# Everything below 0x80 that is not a digit or a lower-case letter parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, joined by single blanks; empty for null."""
    # lower() turns two letters outside ASCII into ASCII ones; they are replaced by another letter first.
    lower = F.lower(F.replace(F.replace(text, F.lit("K"), F.lit("ß")), F.lit("İ"), F.lit("ß")))
    return F.coalesce(F.trim(F.regexp_replace(lower, SEPARATORS, " ")), F.lit(""))


def word_rarity(documents: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every word of the notices, counted over all documents."""
    vocabulary = sorted({w for _, notice, _ in NOTICES for w in notice.split()})
    held = F.array_intersect(F.split(text_words(F.col("text")), " "), F.array(*map(F.lit, vocabulary)))
    found = documents.select(F.explode(F.concat(F.array(F.lit("")), held)).alias("word")).groupBy("word").count()
    count = {r["word"]: r["count"] for r in found.collect()}
    return {w: math.log((count.get("", 0) + 1) / (count.get(w, 0) + 1)) for w in vocabulary}


def _places(words: Column, phrase: str) -> Column:
    """Where the words of a phrase stand one after the other."""
    parts = phrase.split()

    def here(word: Column, i: Column) -> Column:
        out = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            out = out & (F.get(words, i + k) == part)
        return F.when(out, i)

    return F.filter(F.transform(words, here), lambda i: i.isNotNull())


def _coverage(words: Column, notice: str, rarity: dict[str, float]) -> Column:
    """The largest share of a notice's words in place, over all places that its rarest words point to.

    One more word is looked up than may be missing, so no place with enough
    words is passed over.
    """
    parts = notice.split()
    anchors = math.floor((1 - COVERAGE) * len(parts)) + 1
    places: dict[str, list[int]] = {}
    for k in sorted(range(len(parts)), key=lambda i: (-rarity[parts[i]], i))[:anchors]:
        places.setdefault(parts[k], []).append(k)

    def starts(word: Column, i: Column) -> Column:
        return F.coalesce(*[F.when(word == part, F.array(*[i - k for k in ks])) for part, ks in places.items()])

    def share(start: Column) -> Column:
        return sum((F.when(F.when(start + k >= 0, F.get(words, start + k)) == part, 1).otherwise(0)
                    for k, part in enumerate(parts)), F.lit(0)) / len(parts)

    found = F.array_distinct(F.flatten(F.filter(F.transform(words, starts), lambda s: s.isNotNull())))
    return F.coalesce(F.array_max(F.transform(found, share)), F.lit(0.0))


def license_labels(documents: DataFrame, rarity: dict[str, float]) -> DataFrame:
    """Licence labels of every whole text of a table (doc_id, text); other columns are ignored.

    Returns doc_id, n_words, n_base (places of PHRASES), first_word and
    last_word (their smallest and largest start, from 0; null without any),
    base_labels, labels (those and the notices' labels; sorted, joined by
    commas, empty for none) and score (1 for a phrase, else the best share of a
    notice in place that was accepted, else 0).  A null text has no words.
    """
    def holds(phrase: str) -> Column:
        return F.contains(F.concat(F.lit(" "), F.col("joined"), F.lit(" ")), F.lit(f" {phrase} "))

    keys = sorted({*PHRASES, *(key for _, _, key in NOTICES)})
    texts = documents.select("doc_id", text_words(F.col("text")).alias("joined")).select(
        "doc_id", "joined", F.filter(F.array(*[F.when(holds(k), F.lit(k)) for k in keys]),
                                     lambda k: k.isNotNull()).alias("keys"))
    # Only texts that hold a needed phrase are looked at word by word.
    words = texts.select(
        "doc_id", "keys", F.when(F.col("joined") == "", 0).otherwise(
            F.length("joined") - F.length(F.replace("joined", F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words"),
        F.when(F.size("keys") > 0, F.split("joined", " ")).otherwise(F.array().cast("array<string>")).alias("words"))

    def when_held(key: str, value: Column, otherwise: Column) -> Column:
        return F.when(F.array_contains("keys", key), value).otherwise(otherwise)

    places = F.concat(*[when_held(p, _places(F.col("words"), p), F.array().cast("array<int>")) for p in PHRASES])
    named = F.concat(*[when_held(p, F.array(F.lit(label)), F.array().cast("array<string>")) for p, label in PHRASES.items()])
    noticed = F.array(*[F.struct(F.lit(label).alias("label"), when_held(
        key, _coverage(F.col("words"), notice, rarity), F.lit(0.0)).alias("share")) for label, notice, key in NOTICES])
    return (words.select("doc_id", "n_words", places.alias("places"), named.alias("named"),
                         F.filter(noticed, lambda n: n["share"] >= COVERAGE).alias("noticed"))
            .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min("places").cast("long").alias("first_word"),
                    F.array_max("places").cast("long").alias("last_word"),
                    F.array_join(F.array_sort(F.array_distinct("named")), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("named", "noticed.label")), ",").alias("labels"),
                    F.when(F.size("named") > 0, 1.0).otherwise(
                        F.coalesce(F.array_max("noticed.share"), F.lit(0.0))).alias("score")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of the ``documents`` table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return license_labels(documents, word_rarity(documents))
