"""Packing of token sequences into training sequences of one length.

Documents are cut into pieces of at most one sequence.  Pieces are dealt at
random into groups of some thousands, and each group is packed on its own by
first-fit decreasing: the longest piece goes first, into the first sequence
that still has room.  A tournament tree over the sequences' free room finds
that sequence in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mydex.llm.tokenize import default_tokenizer, text_slices, word_ids
from mydex.session import scratch_path

SEQUENCE = 2048
GROUP_PIECES = 8192          # pieces packed together, on average
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit_decreasing(lengths: np.ndarray, capacity: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; equal lengths keep their order."""
    width = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * width)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[piece]), 1
        while node < width:
            node *= 2
            if room[node] < need:
                node += 1
        sequence[piece], offset[piece] = node - width, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            left, right = room[2 * node], room[2 * node + 1]
            room[node] = left if left > right else right
    return sequence, offset


def token_pieces(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Every document's ids, end id last, in pieces of at most ``sequence``; the last may be shorter."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for batch in batches:
            docs = batch.column(0).to_pylist()
            for low, high, texts in text_slices(batch.column(1)):
                ids, bounds = words.encode(texts)
                ids = ids.astype("<u4")
                rows = [(doc, at - a, min(sequence, b - at), zlib.crc32(ids[at:min(at + sequence, b)]), b - a)
                        for doc, a, b in zip(docs[low:high], bounds[:-1].tolist(), bounds[1:].tolist())
                        for at in range(a, b, sequence)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Place every id of every document into training sequences of at most ``sequence`` ids.

    Takes ``doc_id`` and ``text``; other columns are ignored and a null text
    is a lone end id.  Returns per piece: doc_id, start (its document's ids
    before it), length, ids_crc32, doc_tokens, sequence_id, offset (its place
    in the sequence, without gaps).  The number of groups follows the number
    of pieces, and a piece's group is a hash of its place, so no source or
    long document fills one.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "pieces")
    token_pieces(documents, tokenizer, sequence).write.parquet(path)
    pieces = spark.read.parquet(path)
    groups = max(1, pieces.count() // GROUP_PIECES)

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable")
        number, offset = first_fit_decreasing(group["length"].to_numpy(), sequence)
        return group.assign(sequence_id=group["group"] * (1 << 32) + number, offset=offset).drop(columns="group")

    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
            .groupBy("group").applyInPandas(fill, f"{PIECE_SCHEMA}, sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of the ``documents`` table."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
