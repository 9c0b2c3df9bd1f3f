"""Exact search for the largest inner products with ball trees, shard by shard.

Vectors are dealt over shards of bounded size.  Each shard builds a ball tree;
a node's centre and radius bound the inner product of a query with everything
below it, nodes are visited best bound first, and a node whose bound lies
below the query's k-th best score so far is left out with all it holds.  A
first round searches one shard for each query; the k-th score found there
goes with the query to all other shards, so those start with a bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mydex.session import scratch_path

SHARD_VECTORS = 8192
LEAF_VECTORS = 128
QUERY_BLOCK = 512
SCALE = 256
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """A ball tree over integer vectors, searched for a block of queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.nodes: list[tuple] = []            # (centre, radius, left, right, members of a leaf)
        self.root = self._build(np.arange(len(ids)))

    def _build(self, members: np.ndarray) -> int:
        own = self.vectors[members]
        centre = own.mean(axis=0)
        distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
        if len(members) <= LEAF_VECTORS or not distance.max():
            self.nodes.append((centre, distance.max(), -1, -1, members))
            return len(self.nodes) - 1
        one = own[distance.argmax()]
        two = own[((own - one) ** 2).sum(axis=1).argmax()]
        half = np.argsort(own @ (one - two), kind="stable")
        left, right = self._build(members[half[:len(half) // 2]]), self._build(members[half[len(half) // 2:]])
        self.nodes.append((centre, distance.max(), left, right, None))
        return len(self.nodes) - 1

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        """(scores, ids) of the best k for each query that reach its ``least`` score; -inf fills up."""
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        length = np.sqrt((queries ** 2).sum(axis=1))

        def bound(node: int, of: np.ndarray) -> np.ndarray:
            centre, radius = self.nodes[node][:2]
            return (queries[of] @ centre + length[of] * radius) * (1 + 1e-12) + 1e-3   # never below the true bound

        def visit(node: int, of: np.ndarray, upper: np.ndarray) -> None:
            of = of[upper >= np.maximum(least[of], scores[of, -1])]
            if not len(of):
                return
            _, _, left, right, members = self.nodes[node]
            if members is None:
                nearer = sorted(((bound(child, of), child) for child in (left, right)), key=lambda x: -x[0].mean())
                for upper, child in nearer:
                    visit(child, of, upper)
                return
            new = queries[of] @ self.vectors[members].T
            new[query_ids[of][:, None] == self.ids[members][None, :]] = -np.inf
            new[new < least[of][:, None]] = -np.inf
            both = np.concatenate([scores[of], new], axis=1)
            named = np.concatenate([ids[of], np.broadcast_to(self.ids[members], new.shape)], axis=1)
            best = np.lexsort((named, -both), axis=1)[:, :k]
            scores[of], ids[of] = np.take_along_axis(both, best, 1), np.take_along_axis(named, best, 1)

        everyone = np.arange(len(queries))
        visit(self.root, everyone, bound(self.root, everyone))
        return scores, ids


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _search(rows: DataFrame, k: int) -> DataFrame:
    """Best k of each (shard, query) from rows (shard, query, vec_id, least, vector).

    The rows of a shard reach its task with the vectors first.  The tree is
    built when its first query arrives and queries stream past it in blocks,
    so memory holds one shard however many queries there are.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, ids, vectors = None, None, [], []
        for batch in batches:
            shards, asked = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asked.astype(np.int8)) != 0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(shards)]):
                part = batch.slice(low, high - low)
                own, values = part.column(2).to_numpy(), part.column(4).flatten().to_numpy(zero_copy_only=False)
                values = np.floor(SCALE * values.astype(np.float64)).reshape(len(own), -1)
                if shards[low] != shard:
                    shard, tree, ids, vectors = shards[low], None, [], []
                if not asked[low]:
                    ids.append(own)
                    vectors.append(values)
                    continue
                if tree is None and ids:
                    tree = BallTree(np.concatenate(ids), np.concatenate(vectors))
                if tree is None:
                    continue
                least = part.column(3).to_numpy(zero_copy_only=False).astype(np.float64)
                for at in range(0, len(own), QUERY_BLOCK):
                    block = slice(at, at + QUERY_BLOCK)
                    scores, found = tree.search(own[block], values[block], least[block], k)
                    held = scores > -np.inf
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(own[block], held.sum(axis=1))), pa.array(found[held]),
                         pa.array(scores[held].astype(np.int64))], ["query_id", "vec_id", "score"])

    return (rows.repartition("shard").sortWithinPartitions("shard", "query")
            .select("shard", "query", "vec_id", "least", "vector").mapInArrow(search, FOUND))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k largest inner products of each query with all vectors but the one of its own id.

    Both tables have vec_id and vector (array of float or double); other
    columns are ignored.  Components count as floor(256 * x), which makes
    scores exact integers.  Null vectors and those with a null or non-finite
    component take no part; vectors of another length are not compared.  Ties
    go to the smaller vec_id.  Returns query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "top-k")
    vectors = vectors.select("vec_id", "vector").filter(usable(F.col("vector")))
    queries = queries.select("vec_id", "vector").filter(usable(F.col("vector")))
    shards = vectors.count() // SHARD_VECTORS + 1
    length = F.size("vector").cast("long") * (1 << 32)
    home = length + F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    stored = vectors.select(home.alias("shard"), F.lit(False).alias("query"), "vec_id",
                            F.lit(None).cast("long").alias("least"), "vector")
    lowest = F.lit(-(1 << 62)).alias("least")
    first = queries.select(home.alias("shard"), F.lit(True).alias("query"), "vec_id", lowest, "vector")
    _search(stored.unionByName(first), k).write.parquet(f"{path}/home")
    found = spark.read.parquet(f"{path}/home")

    known = _best(found, k).filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("kth"))
    others = (queries.join(known, "vec_id", "left")
              .select("vec_id", "vector", F.coalesce("kth", lowest).alias("least"), home.alias("home"),
                      F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("other"))
              .select((length + F.col("other")).alias("shard"), F.lit(True).alias("query"), "vec_id", "least", "vector", "home")
              .filter("shard <> home").drop("home"))
    found = found.unionByName(_search(stored.unionByName(others), k))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector of ``embeddings``."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"))
