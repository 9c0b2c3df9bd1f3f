"""Spelling variants: words one letter apart, each led to the form that is used most.

Two words one edit apart have the same first half or the same rest, so words
of adjacent lengths meet in blocks that share a half.  A block is compared with
products of its letter counts: they give the squared distances of all its
words, one edit changes at most two counts by one, and only pairs at most two
apart have their letters compared.  Blocks have a bounded size however large
the vocabulary grows; a half that very many words share is dealt over several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mydex.llm.blocks import dealt, grouped, whole_groups
from mydex.session import scratch_path

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_LETTERS = 8192         # letters of the words of a block, on average,
SPLIT_LETTERS = 32768        # and those from which a block is split
CLASSES = 32                 # letters are counted in this many classes, those of a to z apart
STRIP = 256
NEAR = "word string, n_near long, form_n long, form string"


def words_of(documents: DataFrame) -> DataFrame:
    """(doc_id, word) of every run of Latin letters in whole texts, A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"([{LETTERS}]+)"), F.lit(1))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def near_pairs(words: np.ndarray, base: int, side: str, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of words one edit apart, the shorter of ``base`` letters, each pair once.

    ``words`` have ``base`` letters or one more.  Blocks of side ``first`` give
    the pairs with an equal first half, those of side ``last`` all others.
    Where ``own`` names two blocks, pairs within one are left out.
    """
    size = np.char.str_len(words)
    codes = words.view(np.uint32).reshape(len(words), -1)
    from_end = np.zeros_like(codes)
    for length in (base, base + 1):
        from_end[size == length, :length] = codes[size == length, :length][:, ::-1]
    row, column = np.nonzero(codes)
    counts = np.bincount(row * CLASSES + codes[row, column] % CLASSES, minlength=len(words) * CLASSES)
    counts = counts.reshape(len(words), CLASSES).astype(np.float32)
    squares = (counts ** 2).sum(axis=1)
    two_blocks = (own != own[0]).any()
    shorter = np.flatnonzero(size == base)
    for at in range(0, len(shorter), STRIP):
        strip = shorter[at:at + STRIP]
        distance = squares[strip][:, None] + squares[None, :] - 2 * (counts[strip] @ counts.T)
        one, two = np.nonzero(distance <= 2)
        one = strip[one]
        once = (one < two) | (size[two] > base)
        if two_blocks:
            once &= own[one] != own[two]
        one, two = one[once], two[once]
        same_first = _shared(codes[one], codes[two])
        near = same_first + _shared(from_end[one], from_end[two]) >= size[two] - 1
        near &= (same_first >= base // 2) == (side == "first")
        yield one[near], two[near]


def _shared(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many leading letters the rows of two tables have in common (rows are never equal)."""
    return (one != two).argmax(axis=1)


def _near_words(blocks: DataFrame) -> DataFrame:
    """Per block and word: how many near words it has there, and the most used of them."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            words = np.array(table.column("word").to_pylist(), dtype=str)
            n = table.column("n").to_numpy()
            preferred = np.lexsort((words, -n))
            place = np.argsort(preferred)
            found, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
            for one, two in near_pairs(words, table.column("base")[0].as_py(), table.column("side")[0].as_py(),
                                       table.column("own").to_numpy()):
                for a, b in ((one, two), (two, one)):
                    found += np.bincount(a, minlength=len(words))
                    np.minimum.at(best, a, place[b])
            held = np.flatnonzero(found)
            form = preferred[best[held]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[held].tolist(), pa.string()), pa.array(found[held]), pa.array(n[form]),
                 pa.array(words[form].tolist(), pa.string())], ["word", "n_near", "form_n", "form"])

    return grouped(blocks, "block").mapInArrow(compare, NEAR)


def _blocks(words: DataFrame) -> DataFrame:
    """Every word in the blocks of its own length and of one letter less, by its first half and by the rest."""
    letters = words.groupBy(F.length("word").alias("base")).agg(F.sum(F.length("word")).alias("letters"))
    parts = letters.select("base", F.ceil(F.col("letters") / BLOCK_LETTERS).alias("parts"))
    half = F.floor(F.col("base") / 2).cast("int")
    placed = (words.withColumn("base", F.explode(F.array(F.length("word"), F.length("word") - 1)))
              .join(parts, "base")
              .withColumn("side", F.explode(F.array(F.lit("first"), F.lit("last"))))
              .withColumn("_shared", F.when(F.col("side") == "first", F.left("word", half))
                          .otherwise(F.right("word", F.col("base") - half))))
    block = F.xxhash64("base", "side", F.pmod(F.xxhash64("_shared"), F.col("parts")))
    return dealt(placed.select("word", "n", "base", "side", block.alias("block")), "block", "word",
                 F.length("word"), SPLIT_LETTERS)


def _roots(forms: DataFrame, path: str) -> DataFrame:
    """(word, root) by following (word, form) to the end.

    Every round doubles the steps taken.  A form is used at least twice as
    often as its word, so a chain has at most 62 steps and six rounds end it.
    """
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{path}/0")
    step = 0
    while True:
        current = spark.read.parquet(f"{path}/{step}")
        if current.filter("moved").isEmpty():
            return current.drop("moved")
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step += 1
        (current.join(onward, "root", "left")
         .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved"))
         .write.parquet(f"{path}/{step}"))


def spelling_forms(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Lead each word to the usual spelling it is one edit away from.

    Takes one row per occurrence with ``word``; other columns and null words
    are ignored.  Words of fewer than ``least_letters`` code points or
    ``least_count`` occurrences are left out.  Two words are near when one
    inserted, deleted or replaced code point makes them equal.  Returns per
    word: form, its near word with the most occurrences (ties: smallest in
    code-point order) if those are at least twice its own, else null; root, the
    last word on the way of forms, the word itself where there is none; n, its
    occurrences; n_near, the number of near words; form_n, the form's n.
    """
    spark = words.sparkSession
    path = scratch_path(spark, "spellings")
    (words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
     .filter(F.col("n") >= least_count).write.parquet(f"{path}/words"))
    counted = spark.read.parquet(f"{path}/words")
    near = (_near_words(_blocks(counted)).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("minus"), "form")).alias("_best")))
    usual = -F.col("_best.minus") >= 2 * F.col("n")
    (counted.join(near, "word", "left")
     .select("word", F.when(usual, F.col("_best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
             F.when(usual, -F.col("_best.minus")).alias("form_n")).write.parquet(f"{path}/forms"))
    forms = spark.read.parquet(f"{path}/forms")
    roots = _roots(forms.filter("form is not null"), f"{path}/roots")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
