"""Log-probabilities of whole documents under a recurrent word model.

The probability of a word is that of its class, which a gated recurrent
network predicts from all words before it, times its share of the class, which
comes from counting every word of the training documents.  Frequent words are
known to the network by themselves, others by how they end; classes gather
words that occur in the same documents.

Counts are exact for every word.  The most frequent are sent to the tasks as a
table of fixed size; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mydex.llm.languages import unit_rows
from mydex.llm.partials import SCHEMA as PARTIAL_SCHEMA
from mydex.llm.partials import as_blocks, summed
from mydex.llm.recurrent import ClassNetwork
from mydex.llm.textbytes import LOWER, text_slices, word_hashes, word_spans
from mydex.session import scratch_path

SLOTS = 1 << 20              # places of the table of frequent words
FREQUENT = 1 << 17           # words it may hold
OWN = 1536                   # words the network knows by themselves
ENDINGS = 512                # groups of all other words, by their last two bytes
CLASSES = 32
CONTEXT = 64                 # frequent words whose company decides a word's class
ROUNDS = 4                   # times the networks of all partitions are averaged
END = np.uint64(0xE0D)       # stands for the end of a document


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, endings, bounds) of the words of each text and its end."""
    hashes, endings, length = [], [], []
    for _, _, data, offsets in text_slices(column):
        data = LOWER[data]
        start, end, first = word_spans(data, offsets)
        last, before = data[end - 1].astype(np.uint32), data[np.maximum(end - 2, start)].astype(np.uint32)
        ending = ((last << 8 | before) * np.uint32(2654435761) >> np.uint32(23)).astype(np.int16)
        hashes.append(np.insert(word_hashes(data, start, end), first[1:], END))
        endings.append(np.insert(ending, first[1:], 0))
        length.append(np.diff(first) + 1)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int16), np.zeros(1, np.int64)
    return np.concatenate(hashes), np.concatenate(endings), np.concatenate([[0], np.cumsum(np.concatenate(length))])


def count_words(documents: DataFrame) -> DataFrame:
    """(word, ending, count) of every distinct word; words are 64-bit hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, endings, _ = _tokens(batch.column(0))
            words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(endings[first].astype(np.int32)), pa.array(counts)],
                ["word", "ending", "count"])

    partial = documents.select("text").mapInArrow(count, "word long, ending int, count long")
    return partial.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("count").alias("count"))


@dataclass
class WordModel:
    """What scoring needs to know of the training documents."""

    slots: np.ndarray            # low bits of a hash -> place in the arrays below, 0 for none
    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray            # what the network knows the word as
    unit_tokens: np.ndarray      # training tokens and distinct words of each unit
    unit_words: np.ndarray
    classes: np.ndarray | None = None
    network: np.ndarray | None = None

    @property
    def tokens(self) -> int:
        return int(self.unit_tokens.sum())

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in the table or 0, unit) of each word."""
        place = self.slots[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)]
        place = np.where(self.words[place] == hashes, place, 0)
        return place, np.where(place > 0, self.units[place], OWN + endings).astype(np.int32)


def word_model(counts: DataFrame) -> WordModel:
    """The table of frequent words and the units of all words, from exact counts.

    Two frequent words may want the same slot; the rarer one is then left out
    and handled like any other word.
    """
    size = F.floor(F.log2("count") * 16)
    sizes = sorted(counts.groupBy(size.alias("size")).count().collect(), key=lambda r: -r["size"])
    held = np.cumsum([r["count"] for r in sizes]) <= FREQUENT
    least = min([r["size"] for r, h in zip(sizes, held) if h], default=1 << 20)
    top = counts.filter(size >= least).collect()
    top.sort(key=lambda r: (-r["count"], r["word"]))
    words = np.concatenate([[0], np.array([r["word"] for r in top], np.int64)]).astype(np.int64).view(np.uint64)
    slot = (words & np.uint64(SLOTS - 1)).astype(np.int64)
    slots = np.zeros(SLOTS, np.int32)
    slots[slot[:0:-1]] = np.arange(len(words) - 1, 0, -1)
    own = np.flatnonzero(slots[slot] == np.arange(len(words)))
    own = own[own > 0][:OWN]
    units = np.array([0] + [OWN + r["ending"] for r in top], np.int32)
    units[own] = np.arange(len(own))

    tokens, distinct = np.zeros(OWN + ENDINGS, np.int64), np.zeros(OWN + ENDINGS, np.int64)
    for r in counts.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("words")).collect():
        tokens[OWN + r["ending"]], distinct[OWN + r["ending"]] = r["tokens"], r["words"]
    number = np.array([0] + [r["count"] for r in top], np.int64)
    for i, place in enumerate(own.tolist()):
        ending = OWN + top[place - 1]["ending"]
        tokens[ending] -= number[place]
        distinct[ending] -= 1
        tokens[i], distinct[i] = number[place], 1
    return WordModel(slots, words, number, units, tokens, distinct)


def word_classes(documents: DataFrame, model: WordModel) -> np.ndarray:
    """The class of every unit: units that keep company with the same frequent words share one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    units = OWN + ENDINGS

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = shared.value, np.zeros((units, CONTEXT), np.float32)
        for batch in batches:
            hashes, endings, bounds = _tokens(batch.column(0))
            unit = model.look_up(hashes, endings)[1]
            for low in range(0, len(bounds) - 1, 512):
                cut = bounds[low:low + 513]
                texts = len(cut) - 1
                place = np.repeat(np.arange(texts) * units, np.diff(cut)) + unit[cut[0]:cut[-1]]
                held = np.bincount(place, minlength=texts * units).reshape(texts, units).astype(np.float32)
                total += held.T @ unit_rows(held[:, :CONTEXT])
        yield as_blocks(total.ravel())

    company = summed(documents.select("text").mapInArrow(add, PARTIAL_SCHEMA), units * CONTEXT, np.float32)
    company = company.reshape(units, CONTEXT)
    company = unit_rows(company / np.sqrt(company.sum(axis=0) + 1))
    usual = company[model.unit_tokens >= np.median(model.unit_tokens[:OWN])]     # rare units make poor centres
    centres = [company[0]]
    while len(centres) < CLASSES:
        centres.append(usual[(usual @ np.array(centres).T).max(axis=1).argmin()])
    centres = np.array(centres)
    for _ in range(15):
        nearest = (company @ centres.T).argmax(axis=1)
        weight = model.unit_tokens[:, None] + 1
        centres = unit_rows(np.array([(company * weight)[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c]
                                      for c in range(CLASSES)]))
    return nearest


def learn_network(documents: DataFrame, model: WordModel) -> np.ndarray:
    """Weights of the class network.

    Every document is learned from once: each round deals another part of them,
    every partition goes on from the common weights with its own, and the
    results are averaged.
    """
    spark, units = documents.sparkSession, OWN + ENDINGS
    flat = ClassNetwork(units, CLASSES).flat
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast((model, flat))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            model, flat = shared.value
            network = ClassNetwork(units, CLASSES, flat)
            for batch in batches:
                hashes, endings, bounds = _tokens(batch.column(0))
                network.learn(model.look_up(hashes, endings)[1], bounds, model.classes)
            if network.steps:
                yield as_blocks(np.append(network.flat, np.float32(1)))

        chosen = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        total = summed(chosen.mapInArrow(learn, PARTIAL_SCHEMA), len(flat) + 1, np.float32)
        if total[-1]:
            flat = total[:-1] / total[-1]
    return flat


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """Score all whole texts of a table (doc_id, text), learning from those where ``training`` holds.

    Returns per document: doc_id, n_tokens (words and one end), n_known (those
    that occur in training), train_tokens, base_score (log10 probability under
    the smoothed word counts alone) and score (that of the model).  A-Z is
    lower-cased and words end at ASCII blanks; a null text is an end alone.
    Without training documents every word is unknown.  Other columns are ignored.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "word-model")
    learned = documents.filter(training).select("doc_id", "text")
    count_words(learned).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    model = word_model(counts)
    model.classes = word_classes(learned, model)
    model.network = learn_network(learned, model)
    shared = spark.sparkContext.broadcast(model)
    tokens = model.tokens
    all_words = np.log10(tokens + 0.5 * (int(model.unit_words.sum()) + 1))
    in_class = np.zeros((2, CLASSES))
    np.add.at(in_class[0], model.classes, model.unit_tokens)
    np.add.at(in_class[1], model.classes, model.unit_words)
    of_class = np.log10(in_class[0] + 0.5 * (in_class[1] + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        network = ClassNetwork(OWN + ENDINGS, CLASSES, model.network)
        logs = np.log10(model.counts + 0.5)
        logs[0] = 0
        for batch in batches:
            hashes, endings, bounds = _tokens(batch.column(1))
            place, unit = model.look_up(hashes, endings)
            known = np.add.reduceat(place > 0, bounds[:-1], dtype=np.int64)
            shares = np.add.reduceat(logs[place], bounds[:-1])
            classes = network.score(unit, bounds, model.classes) / np.log(10)
            classes -= np.add.reduceat(of_class[model.classes[unit]], bounds[:-1])
            rest = place == 0
            at = np.concatenate([[0], np.cumsum(np.diff(bounds) - known)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds)), pa.array(known), pa.array(shares), pa.array(classes),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(hashes[rest].view(np.int64)))],
                ["doc_id", "n_tokens", "known", "shares", "classes", "rest"])

    documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, known long, shares double, classes double, rest array<long>"
    ).write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")
    rare = (scores.select("doc_id", F.explode("rest").alias("word")).join(counts, "word", "left").groupBy("doc_id")
            .agg(F.count("count").alias("rare_known"),
                 F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_shares")))
    shares = F.col("shares") + F.coalesce("rare_shares", F.lit(0.0))
    return scores.drop("rest").join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (shares - F.col("n_tokens") * float(all_words)).alias("base_score"), (shares + F.col("classes")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the ``documents`` table, a fifth of which is held out of learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_documents(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
