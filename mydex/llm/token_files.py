"""A corpus as fixed-width packed token ids that can be read from any position.

Every id takes as many bits as the largest id of the vocabulary needs.  Ids
are stored in blocks of whole documents in ascending doc_id order; a block
carries its documents' ids and bounds, so one document or one range of ids is
unpacked without reading what lies before it.  Blocks are rows of a Parquet
table, which Spark commits only when a task has succeeded.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mydex.llm.tokenize import default_tokenizer, text_slices, word_ids
from mydex.session import scratch_path

BLOCK_IDS = 1 << 16
WHOLE_BYTES = {8: ">u1", 16: ">u2", 32: ">u4"}     # widths that numpy reads directly
BLOCK_SCHEMA = ("part int, part_start long, bits int, doc_ids array<long>, bounds array<long>, packed binary")


def id_bits(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as one run of ``bits``-wide numbers, most significant bit first."""
    if bits in WHOLE_BYTES:
        return ids.astype(WHOLE_BYTES[bits]).tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits:]).tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start``, touching only the bytes that hold them."""
    if bits in WHOLE_BYTES:
        return np.frombuffer(packed, WHOLE_BYTES[bits], count, start * bits // 8).astype(np.uint32)
    first = start * bits
    held = np.frombuffer(packed, np.uint8, (first + count * bits + 7) // 8 - first // 8, first // 8)
    narrow = np.unpackbits(held)[first % 8:first % 8 + count * bits].reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits:] = narrow
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


def write_token_blocks(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every whole text, end id last, and write the blocks in ascending doc_id order.

    Texts rather than ids are sorted, as they are the smaller of the two.
    Null texts hold the end id alone; a null doc_id sorts first.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        bits = id_bits(words.tokenizer.get_vocab_size())
        part, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            docs = batch.column(0).to_pylist()
            for low, high, texts in text_slices(batch.column(1)):
                ids, bounds = words.encode(texts)
                row = 0
                while row < high - low:
                    end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_IDS, side="right")) - 1)
                    own = ids[bounds[row]:bounds[end]]
                    yield pa.RecordBatch.from_pylist(
                        [{"part": part, "part_start": position, "bits": bits, "doc_ids": docs[low + row:low + end],
                          "bounds": (bounds[row:end + 1] - bounds[row]).tolist(), "packed": pack(own, bits)}],
                        schema=pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("bits", pa.int32()),
                                          ("doc_ids", pa.list_(pa.int64())), ("bounds", pa.list_(pa.int64())),
                                          ("packed", pa.binary())]))
                    position += len(own)
                    row = end

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path))


def map_token_blocks(spark: SparkSession, path: str, function: Callable, schema: str) -> DataFrame:
    """Unpack every block and apply ``function(doc_ids, start, bounds, ids)``, which returns Arrow columns.

    ``start`` counts the ids of all documents before the block; document ``i``
    of it has ``ids[bounds[i]:bounds[i + 1]]``.
    """
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.max(F.col("part_start") + F.element_at("bounds", -1)).alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                docs, bounds, bits, packed, start = (column[i] for column in batch.columns)
                bounds = bounds.values.to_numpy()
                ids = unpack(packed.as_buffer(), bits.as_py(), 0, int(bounds[-1]))
                yield pa.RecordBatch.from_arrays(function(docs.values, start.as_py(), bounds, ids), names)

    names = [field.split()[0] for field in schema.split(", ")]
    # One row for each task that wrote blocks: small enough to send whatever the corpus.
    return (blocks.join(F.broadcast(before), "part")
            .select("doc_ids", "bounds", "bits", "packed", (F.col("before") + F.col("part_start")).alias("start"))
            .mapInArrow(decode, schema))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document."""
    def lists(docs, start, bounds, ids):
        return [docs, pa.array(bounds[:-1] + start),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))]

    return map_token_blocks(spark, path, lists, "doc_id long, start long, ids array<int>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, number of ids and the CRC-32 of the ids as little-endian 32-bit integers."""
    def digest(docs, start, bounds, ids):
        ids = ids.astype("<u4")
        return [docs, pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)),
                pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())]

    return map_token_blocks(spark, path, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``documents`` as packed token ids, read them back and return each document's digest."""
    path = scratch_path(spark, "token-blocks")
    write_token_blocks(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, default_tokenizer())
    return token_digests(spark, path)
