"""Hard negatives for training embeddings: other-label rows that score close below a positive.

Both the positives and the negatives of an anchor are threshold joins.  Rows
are dealt over shards of bounded size.  A shard keeps an inverted index of its
rows in groups of dimensions, the heaviest first, and leaves a row out of all
groups that the norm of its remaining dimensions covers.  Anchors add up
partial scores group by group, and a row goes as soon as its partial score plus
the remaining norms cannot reach the threshold.  The threshold starts high and
is lowered until the anchor's windows are full or end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mydex.llm.top_k import SCALE, usable
from mydex.session import scratch_path

SHARD_VECTORS = 8192
ANCHOR_BLOCK = 256
GROUP = 16                   # dimensions of one inverted list
CHECKED_PAIRS = 1 << 16      # pairs whose full product is taken at once
LEVELS = (0.5, 0.25, 0.0)    # where thresholds lie between the end of the windows and their beginning
FOUND = "anchor_id long, vec_id long, score long"


class SuffixNormIndex:
    """Rows as inverted lists of dimension groups that end where the remaining norm settles a row."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.rest = self._rest(self.vectors)
        self.longest = self.rest[0].max(initial=0.0)

    @staticmethod
    def _rest(vectors: np.ndarray) -> np.ndarray:
        """Norms of what is left of each vector from every group on; 0 after the last."""
        squares = [(vectors[:, at:at + GROUP] ** 2).sum(axis=1) for at in range(0, vectors.shape[1], GROUP)]
        return np.sqrt(np.cumsum([np.zeros(len(vectors)), *squares[::-1]], axis=0)[::-1])

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of every pair that scores at least the query's threshold."""
        queries = queries[:, self.order]
        left = self._rest(queries)
        rows, partial, out = np.arange(len(self.vectors)), np.zeros((len(queries), len(self.vectors))), []
        for group in range(len(self.rest)):
            rest, last = self.rest[group][rows], group == len(self.rest) - 1
            # Rounding must never put a bound below the true score; scores are whole numbers.
            alive = partial + np.outer(left[group], rest) * (1 + 1e-9) + 1e-3 >= least[:, None]
            hopeful = alive.any(axis=0)
            positive = least > 0
            covered = last or (positive.all() and (left[group] / least).max(initial=0.0) * rest < 1)
            settled = np.flatnonzero(hopeful & covered)
            query, row = np.nonzero(alive[:, settled])
            row = rows[settled[row]]
            for at in range(0, len(query), CHECKED_PAIRS):
                q, r = query[at:at + CHECKED_PAIRS], row[at:at + CHECKED_PAIRS]
                score = np.einsum("ij,ij->i", queries[q], self.vectors[r])
                enough = score >= least[q]
                out.append((q[enough], r[enough], score[enough]))
            if last:
                break
            stay = hopeful & ~covered
            rows, partial = rows[stay], partial[:, stay]
            part = slice(group * GROUP, (group + 1) * GROUP)
            partial += queries[:, part] @ self.vectors[rows, part].T
        if not out:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        return tuple(np.concatenate(column) for column in zip(*out))


def _fill(index: SuffixNormIndex, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray,
          anchor_labels: np.ndarray, highs: np.ndarray | None, k: int, percent: int) -> Iterator[tuple]:
    """(anchor, row, score) of the k best rows in every window of each anchor.

    Without ``highs`` the one window takes rows of the anchor's label and has
    no ends.  Otherwise row ``i`` of ``highs`` holds the upper ends of an
    anchor's windows (NaN for none), and rows of other labels count.
    """
    reach = np.sqrt((anchors ** 2).sum(axis=1)) * index.longest + 1
    ends = np.full((len(anchors), 1), np.inf) if highs is None else highs
    begins = np.full((len(anchors), 1), -np.inf) if highs is None else highs * percent / 100
    top = np.minimum(reach, np.nanmax(ends, axis=1))
    floor = np.maximum(-reach, np.nanmin(begins, axis=1))
    soft = np.maximum(floor, 0)
    waiting = np.arange(len(anchors))
    for least in [soft + (top - soft) * f for f in LEVELS] + [floor]:
        if not len(waiting):
            return
        query, row, score = index.reaching(anchors[waiting], least[waiting])
        query = waiting[query]
        same = anchor_labels[query] == labels[row]
        fits = (same if highs is None else ~same) & (anchor_ids[query] != ids[row])
        query, row, score = query[fits], row[fits], score[fits]
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        full, chosen = np.ones(len(anchors), bool), np.zeros(len(query), bool)
        for begin, end in zip(begins.T, ends.T):
            inside = np.flatnonzero((score >= begin[query]) & (score <= end[query]))
            owner = query[inside]
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            chosen[inside[place < k]] = True
            full &= np.isnan(end) | (np.bincount(owner, minlength=len(anchors)) >= k)
        ready = np.zeros(len(anchors), bool)
        ready[waiting] = full[waiting] | (least[waiting] <= floor[waiting])
        chosen &= ready[query]
        yield anchor_ids[query[chosen]], ids[row[chosen]], score[chosen]
        waiting = waiting[~ready[waiting]]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).reshape(len(column), -1)


def _search(rows: DataFrame, anchors: DataFrame, shards: int, k: int, percent: int) -> DataFrame:
    """The k best rows in each shard for every window of each anchor.

    ``anchors`` has ``highs``, null where any row of the same label counts.
    The rows of a shard reach its task before the anchors, which stream past.
    """
    size = F.size("vector").cast("long") * (1 << 32)
    stored = rows.select((size + F.pmod(F.xxhash64("vec_id"), F.lit(shards))).alias("shard"), F.lit(False).alias("asks"),
                         "vec_id", "label", "vector", F.lit(None).cast("array<long>").alias("highs"))
    asking = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("number")).select(
        (size + F.col("number")).alias("shard"), F.lit(True).alias("asks"), "vec_id", "label", "vector", "highs")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, index, held = None, None, []
        for batch in batches:
            shards, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(shards)]):
                part = batch.slice(low, high - low)
                if shards[low] != shard:
                    shard, index, held = shards[low], None, []
                own = (part.column(2).to_numpy(), part.column(3).to_numpy(), _matrix(part.column(4)))
                if not asks[low]:
                    held.append(own)
                    continue
                if not held:
                    continue
                if index is None:
                    ids, labels, vectors = (np.concatenate(c) for c in zip(*held))
                    index = SuffixNormIndex(vectors)
                for at in range(0, len(part), ANCHOR_BLOCK):
                    some = slice(at, at + ANCHOR_BLOCK)
                    highs = part.column(5)[some].to_pylist()
                    if highs[0] is not None:
                        widest = max(map(len, highs))
                        highs = np.array([h + [np.nan] * (widest - len(h)) for h in highs], np.float64)
                    else:
                        highs = None
                    for found in _fill(index, ids, labels, own[2][some], own[0][some], own[1][some], highs, k, percent):
                        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in found],
                                                         ["anchor_id", "vec_id", "score"])

    return (stored.unionByName(asking).repartition("shard").sortWithinPartitions("shard", "asks")
            .mapInArrow(search, FOUND))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score little below the positive.

    Both tables have vec_id, label and vector (array of float or double); other
    columns are ignored.  Components count as floor(256 * x), so scores are
    exact integers; ties go to the smaller vec_id.  An anchor's positives are
    its ``positives`` highest-scoring other rows of the same label.  A negative
    has another label and scores from ``percent`` % of the positive's score up
    to that score, so a positive below 0 has none.

    Rows with a null vec_id, label or vector, or a null or non-finite
    component, take no part.  Of rows that repeat a vec_id, the smallest by
    label, then vector, counts.  Vectors of another length are not compared.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score; empty tables give an empty result.
    """
    path = scratch_path(vectors.sparkSession, "hard-negatives")

    def single(table: DataFrame) -> DataFrame:
        return (table.select("vec_id", F.col("label").cast("long"), "vector")
                .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
                .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                .select("vec_id", "row.label", "row.vector"))

    single(vectors).write.parquet(f"{path}/rows")
    single(anchors).write.parquet(f"{path}/anchors")
    rows = vectors.sparkSession.read.parquet(f"{path}/rows")
    asking = vectors.sparkSession.read.parquet(f"{path}/anchors")
    shards = rows.count() // SHARD_VECTORS + 1

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    (_search(rows, asking.withColumn("highs", F.lit(None).cast("array<long>")), shards, positives, percent)
     .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
     .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
     .write.parquet(f"{path}/positives"))
    chosen = vectors.sparkSession.read.parquet(f"{path}/positives")

    windows = (chosen.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_set("positive_score").alias("highs")))
    near = _search(rows, asking.join(windows, "vec_id"), shards, negatives, percent)
    score = F.col("score")
    fits = (F.col("positive_score") * percent <= score * 100) & (score <= F.col("positive_score"))
    rank = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (chosen.join(near, "anchor_id").filter(fits).withColumn("rank", F.row_number().over(rank))
            .filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
