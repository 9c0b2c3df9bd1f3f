"""A fixed-size bitmap of keys, which keeps most rows without a partner out of a join's shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25               # 4 MB are sent to the tasks, whatever the number of keys


def likely_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """All rows whose ``key`` is among those of ``wanted``, and a few others.

    Join the result with ``wanted`` to be rid of the others.  Their share is at
    most the number of wanted keys over ``BITS``, so with very many keys the
    join has as many rows to move as without the bitmap, never more.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(BITS))
    words = (wanted.select(cell.alias("cell")).groupBy(F.expr("cell div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits")).toArrow())
    bitmap = np.zeros(BITS // 64, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def held(cells: pa.Array) -> pa.Array:
        cells = cells.to_numpy()
        return pa.array(shared.value[cells >> 6] >> (cells & 63) & 1 == 1)

    return rows.filter(F.arrow_udf(held, "boolean")(cell))
