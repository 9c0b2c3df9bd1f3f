"""Language identification: held-out accuracy, odd texts and rejection."""

from __future__ import annotations

import os
from itertools import product

from mydex.llm.languages import document_languages, drop_unknown_languages, identified, learn_languages


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(truth, "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 150
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_defined_results(spark, odd_documents):
    model = learn_languages(odd_documents)
    got = {r.doc_id: r.identified for r in identified(odd_documents, model).collect()}
    assert [tuple(got[i]) for i in (0, 7, 14)] == [("und", 0.0, True)] * 3
    assert {r.language for i, r in got.items() if i > 14} == {"en"}


def test_only_foreign_texts_are_dropped(spark):
    # Made-up texts: two languages, a short one of them, and noise of neither.
    rows = [(i, f"the cat and the dog number {i} sat there", "en", i) for i in range(40)]
    rows += [(100 + i, f"der hund und die katze nummer {i} schliefen", "de", i) for i in range(40)]
    rows += [(200, "the cat", None, 0), (201, "漢字漢字漢字", None, 0), (202, "12 34", "en", 0), (203, None, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, rejected int")
    kept = drop_unknown_languages(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if r[0] <= 200}


def test_other_latin_languages_are_rejected_despite_odd_labels(spark):
    # Labelled texts of the test data, odd words made up for the test, and a sentence in languages without a label.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").filter("doc_id % 4 = 0")
    foreign = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja "
        "omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler ve birbirlerine "
        "karşı kardeşlik zihniyeti ile hareket etmelidirler.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i "
        "sumieniem i powinni postępować wobec innych w duchu braterstwa."]
    words = ["zqxwv", "kjqy", "wvvzk", "xjxjq", "qpqgw", "ykzzj"]
    odd = [(-1 - i, word, lang) for i, (word, lang) in enumerate(product(words, ("en", "de", "fr", "es")))]
    model = learn_languages(texts.union(spark.createDataFrame(odd, texts.schema)))
    table = spark.createDataFrame(list(enumerate(foreign)), "doc_id long, text string")
    assert [r.identified.rejected for r in identified(table, model).collect()] == [True] * len(foreign)
    own = identified(texts.filter("lang is not null and length(text) > 3"), model)
    assert own.filter("identified.rejected").count() <= 0.002 * own.count()


def test_long_runs_are_learned_from(spark):
    # Made-up texts; one has more equal trigrams than a half-precision number can count.
    rows = [(i, f"the cat and the dog number {i} sat there", "en") for i in range(40)]
    rows += [(100 + i, f"der hund und die katze nummer {i} schliefen", "de") for i in range(40)]
    rows += [(200, "the cat and the dog" + " " * 70_000 + "sat there", "en"), (201, "漢字漢字漢字", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.identified for r in identified(table, learn_languages(table)).collect()}
    assert all(got[i].language == lang and 0 < got[i].score <= 1 for i, _, lang in rows if lang)
    assert got[201].rejected


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert learn_languages(table) is None
    assert drop_unknown_languages(table).count() == 0
