"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mydex.session import scratch_path


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.filter("b > a").join(low, "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.withColumnRenamed("low", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node of an undirected edge table ``(a, b)``.

    ``root`` is the smallest node reachable, so it is absent only for nodes
    without edges; self-loops and edges with a null end are ignored.  Each
    round contracts neighbourhoods into stars, which shortens chains by a
    factor, so a path of any length ends in logarithmically many rounds.  The
    edge table of a round is written to the checkpoint folder, which cuts the
    lineage and survives lost executors.
    """
    spark = edges.sparkSession
    path = scratch_path(spark, "components")
    current = (edges.filter("a <> b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, step = None, 0
    while True:
        current.write.parquet(f"{path}/{step}")
        current = spark.read.parquet(f"{path}/{step}")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before, step = state, step + 1
        current = _small_star(_large_star(current))
