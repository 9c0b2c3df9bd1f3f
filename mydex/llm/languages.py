"""Language identification by the nearest of several centroids per language.

A text is the normalised TF-IDF vector of its letter trigrams, hashed into a
fixed number of features.  Each language has a few centroids, found by
clustering, because texts of one language differ by kind.  A text belongs to
the language of the centroid with the highest cosine, unless it is farther
from it than texts of that language with about as many trigrams are.  Pieces of
the learned texts show how near short texts come; the farthest few texts do not
count, as labels can be wrong and texts junk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mydex.llm.textbytes import LOWER, text_slices

FEATURES = 4096
CENTROIDS = 3                # per language
LEARN_ROWS = 3000            # labelled texts the centroids are learned from, over all languages
SIZES = 13                   # classes of texts by the binary logarithm of their different trigrams
PIECES = [3 << k for k in range(9)]     # bytes of the pieces cut from learned texts
ODD = 0.02                   # share of a language's texts and pieces that may be odd, one at least
ENOUGH = 20                  # texts and pieces that tell what is usual in a size class
SLACK = 0.5                  # of the lowest usual cosine; below it a text is rejected
UNKNOWN = "und"
RESULT = "struct<language: string, score: double, rejected: boolean>"

# Letters keep their bytes; everything else below 0x80 counts as a blank.
LETTERS = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint8)


@dataclass
class LanguageModel:
    """Inverse document frequencies, unit centroids and, for each, its language and lowest accepted cosines by size."""

    rarity: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    lowest: np.ndarray


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed trigrams, one row per text of a slice."""
    texts = len(offsets) - 1
    letters = LETTERS[data].astype(np.uint32)
    if len(letters) < 3:
        return np.zeros((texts, FEATURES), np.float32)
    code = (letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16) * np.uint32(2654435761)
    place = (code >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int64)
    place += np.repeat(np.arange(texts) * FEATURES, np.diff(offsets))[:-2]
    for back in (1, 2):                       # trigrams that reach into the next text
        cut = offsets[1:-1] - back
        place[cut[(cut >= 0) & (cut < len(place))]] = texts * FEATURES
    return np.bincount(place, minlength=texts * FEATURES + 1)[:-1].reshape(texts, FEATURES).astype(np.float32)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Unit centroids of at most ``k`` clusters, started from texts far apart."""
    chosen = [vectors.mean(axis=0)]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(vectors[(vectors @ unit_rows(np.array(chosen)).T).max(axis=1).argmin()])
    centroids = unit_rows(np.array(chosen))
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit_rows(np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c
                                        for i, c in enumerate(centroids)]))
    return centroids


def _size_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(np.count_nonzero(counts, axis=1), 1)).astype(np.int64)


def _lowest_accepted(cosine: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The lowest accepted cosine of each size class, from those of a language's texts and pieces.

    A class with too few of them takes the value of the next smaller one, or of
    the smallest that has enough; without any, all count together.
    """
    known = [k for k in range(SIZES) if np.count_nonzero(size == k) >= ENOUGH]
    if not known:
        return np.full(SIZES, SLACK * np.quantile(cosine, ODD, method="higher"))
    lowest = {k: SLACK * np.quantile(cosine[size == k], ODD, method="higher") for k in known}
    return np.array([lowest[max((x for x in known if x <= k), default=known[0])] for k in range(SIZES)])


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Learn from a table (doc_id, text, lang); None where no text has a language.

    At most about LEARN_ROWS texts are used, the same number of each language,
    chosen by a hash of doc_id among all of them.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    each = LEARN_ROWS // len(counts) + 1
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, each / n)])
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def vectors(batches):
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(0)):
                counts = np.log1p(trigram_counts(data, offsets)).astype(np.float16)    # raw ones can exceed its range
                pieces = [data[a + (b - a) // 3:b][:PIECES[-1]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes() for x in counts]), pa.array(pieces, pa.binary()),
                     batch.column(1).slice(low, high - low)], ["counts", "piece", "lang"])

    rows = chosen.select("text", "lang").mapInArrow(vectors, "counts binary, piece binary, lang string").collect()
    if not rows:
        return None
    counts = np.array([np.frombuffer(r["counts"], np.float16) for r in rows], np.float32)
    own = np.array([r["lang"] for r in rows])
    rarity = np.log((len(rows) + 1) / ((counts > 0).sum(axis=0) + 1)).astype(np.float32)
    weights = unit_rows(counts * rarity)
    centroids, languages, lowest = [], [], []
    for language in sorted(set(own)):
        found = _clusters(weights[own == language], CENTROIDS)
        cosine, size = [(weights[own == language] @ found.T).max(axis=1)], [_size_class(counts[own == language])]
        for length in PIECES:
            pieces = [r["piece"][:length] for r in rows if r["lang"] == language and len(r["piece"]) >= length]
            for _, _, data, offsets in text_slices(pa.array(pieces, pa.binary())):
                part = trigram_counts(data, offsets)
                cosine.append((unit_rows(np.log1p(part) * rarity) @ found.T).max(axis=1))
                size.append(_size_class(part))
        centroids.append(found)
        languages += [language] * len(found)
        lowest += [_lowest_accepted(np.concatenate(cosine), np.concatenate(size))] * len(found)
    return LanguageModel(rarity, np.concatenate(centroids).astype(np.float32), languages, np.array(lowest))


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """(language, score, rejected) of every whole text.

    The score is the cosine of the nearest centroid, from 0 to 1.  A text that
    is null or has no letter is ``und``, has score 0 and is rejected; so is
    every text if there is nothing to compare with.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if model is None:
        return unknown
    shared = SparkSession.active().sparkContext.broadcast(model)

    def nearest(texts: pa.Array) -> pa.Array:
        model, place, score, size = shared.value, [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0, np.int64)]
        for _, _, data, offsets in text_slices(texts):
            counts = trigram_counts(data, offsets)
            cosine = unit_rows(np.log1p(counts) * model.rarity) @ model.centroids.T
            place.append(cosine.argmax(axis=1))
            score.append(cosine.max(axis=1))
            size.append(_size_class(counts))
        place, score = np.concatenate(place), np.clip(np.concatenate(score).astype(np.float64), 0, 1)
        lowest = model.lowest[place, np.concatenate(size)]
        return pa.StructArray.from_arrays(
            [pa.array(model.languages).take(pa.array(place)), pa.array(score), pa.array(score < lowest)],
            ["language", "score", "rejected"])

    identify = F.arrow_udf(nearest, RESULT)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), identify(text)).otherwise(unknown)


def identified(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The table with a column ``identified`` (language, score, rejected)."""
    return documents.withColumn("identified", language_of(documents["text"], model))


def drop_unknown_languages(documents: DataFrame) -> DataFrame:
    """The documents whose language is one of those labelled in the table; all other columns stay as they are."""
    model = learn_languages(documents.select("doc_id", "text", "lang"))
    return documents.filter(~language_of(documents["text"], model)["rejected"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from four fifths of it and given for all of it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identified(documents.select("doc_id", "text"), learn_languages(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("identified.language").alias("lang_pred"),
                        F.col("identified.score").alias("score"), F.col("identified.rejected").alias("rejected"))
