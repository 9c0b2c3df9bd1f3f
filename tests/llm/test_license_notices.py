"""Labels of changed licence notices, against a comparison with every place of a text."""

import random

from mydex.llm.licenses import COVERAGE, NOTICES, PHRASES, license_labels, word_rarity


def expected(text):
    words, labels = text.split(), set()
    for phrase, label in PHRASES.items():
        labels |= {label} if f" {phrase} " in f" {text} " else set()
    for label, notice, key in NOTICES:
        parts = notice.split()
        best = max(sum(0 <= at + k < len(words) and words[at + k] == part for k, part in enumerate(parts))
                   for at in range(-len(parts), len(words) + 1))
        if best >= COVERAGE * len(parts) and f" {key} " in f" {text} ":
            labels.add(label)
    return ",".join(sorted(labels))


def test_changed_notices(spark):
    """Notices with some words replaced, made up for the test, at any place of a text and cut at its ends."""
    rng, texts = random.Random(5), []
    for i in range(150):
        words = rng.choice(NOTICES)[1].split()
        for at in rng.sample(range(len(words)), rng.randint(0, len(words) // 3)):
            words[at] = rng.choice(["other", "and", "the", "license"])
        around = [rng.choices(["code", "the", "license", "or", "free"], k=rng.randint(0, 6)) for _ in range(2)]
        texts.append(" ".join([*around[0], *words[rng.randint(0, 1) * (i % 3 == 0):], *around[1]]))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_labels(documents, word_rarity(documents)).collect()}
    assert got == {i: expected(text) for i, text in enumerate(texts)}
    assert len({label for label in got.values() if label}) > 4
