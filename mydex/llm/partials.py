"""Sums of large numpy arrays that every partition contributes to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 16
LANES = 256                  # partial sums per block that are left for the last step
SCHEMA = "block int, values binary"


def as_blocks(total: np.ndarray) -> pa.RecordBatch:
    """A flat array as rows of 65,536 values, which :func:`summed` adds up across partitions."""
    parts = [total[i:i + BLOCK].tobytes() for i in range(0, len(total), BLOCK)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                      ["block", "values"])


def summed(partials: DataFrame, size: int, dtype) -> np.ndarray:
    """The sum over all partitions of arrays sent as blocks.

    Each block is added up in up to ``LANES`` tasks, each with its part of the
    partitions, and then their sums in one.  Rows stream by, so memory does not
    depend on the number of partitions; the driver receives one array of the
    given fixed size.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(values.as_buffer(), dtype)
                if block in sums:
                    sums[block] += values
                else:
                    sums[block] = values.copy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
            ["block", "values"])

    out = np.zeros(size, dtype)
    lanes = (partials.withColumn("lane", F.spark_partition_id() % LANES).repartition("block", "lane")
             .select("block", "values").mapInArrow(add, SCHEMA))
    for row in lanes.repartition("block").mapInArrow(add, SCHEMA).collect():
        values = np.frombuffer(bytes(row["values"]), dtype)
        out[row["block"] * BLOCK:row["block"] * BLOCK + len(values)] += values
    return out
