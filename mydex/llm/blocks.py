"""Groups of any size compared all against all in blocks, each pair of blocks in a task of its own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dealt(members: DataFrame, group: str, member: str, weight: Column, limit: int) -> DataFrame:
    """Deal the rows of each ``group`` over blocks that weigh about ``limit`` and meet in pairs.

    Adds ``own`` (the block of the row) and ``low`` and ``high``: every two rows
    of a group meet in exactly one (group, low, high), where pairs of one block
    meet when low equals high.  A group within the limit is one block.
    """
    size = members.groupBy(group).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (members.join(size, group).withColumn("own", own)
            .withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
            .withColumns({"low": F.least("own", "_other"), "high": F.greatest("own", "_other")})
            .drop("_blocks", "_other"))


def grouped(rows: DataFrame, group: str, order: list[str] | None = None) -> DataFrame:
    """Rows with those of one (group, low, high) one after the other in one partition."""
    keys = [group, "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys, *(order or []))


def whole_groups(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """The tables of consecutive (group, low, high), also where one spans several batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(batch.schema.get_field_index(c)).to_numpy().astype(np.int64)
                         for c in (group, "low", "high")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(keys)]):
            if held and tuple(keys[begin]) != last:
                yield pa.Table.from_batches(held)
                held = []
            last = tuple(keys[begin])
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)
