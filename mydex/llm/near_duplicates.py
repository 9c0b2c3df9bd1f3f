"""Exact Jaccard join of documents on their word shingles, without listing pairs.

The join treats small and large shingle sets differently.  Small sets meet
under their subsets: two of them that are similar enough share a subset of the
size that the threshold asks for, and a small set has few such subsets.  Large
sets meet in inverted lists: ordered rarest first, two similar sets share one
of their first few shingles, and only those are indexed.  Where the lists of
small sets would be the cheaper way for them too, the boundary moves down.

Documents that meet often enough form candidate groups, found as connected components.
Only documents of such groups have their texts read again, and each group
counts the exact overlaps of all its members by scanning inverted lists of
their whole sets, in blocks of bounded size.  Only the links that hold a
component together leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mydex.llm.bitmaps import likely_in
from mydex.llm.partials import SCHEMA as PARTIAL_SCHEMA
from mydex.llm.partials import as_blocks, summed
from mydex.llm.textbytes import LOWER, mix, shingle_hashes, shingle_sets, text_slices, word_hashes, word_spans
from mydex.operators.components import connected_components
from mydex.session import scratch_path

WORDS = 5
PERCENT = 80
SKETCH_CELLS = 1 << 20       # counters of shingle frequency; 1 MB is sent to the tasks
SMALL_SET = 12               # larger sets have too many subsets to be worth counting
INDEX_SHARE = 10             # similar sets share at least a tenth of the smaller one in the index
RARE_KEY = 16                # documents under one key that are paired
BLOCK_SHINGLES = 1_000_000   # shingles of one side of a block comparison,
BLOCK_DOCUMENTS = 3000       # and documents, on average
STRIP = 512                  # documents compared with a block at a time
LIST_COLUMNS = 1024          # long inverted lists multiplied at a time
LISTED = 1 << 22             # entries of short inverted lists read at a time


def frequency_levels(documents: DataFrame, words: int = WORDS) -> np.ndarray:
    """How much more often than usual the shingles of each hash cell occur, in powers of two.

    Level 0 is what distinct texts fill a cell with by chance, so only
    shingles of passages that very many documents share stand out.  The levels
    decide the order in which shingles are indexed, never whether two
    documents are compared.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH_CELLS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                data = LOWER[data]
                start, end, first = word_spans(data, offsets)
                hashes, _ = shingle_hashes(word_hashes(data, start, end), first, words)
                total += np.bincount((hashes & np.uint64(SKETCH_CELLS - 1)).astype(np.int64),
                                     minlength=SKETCH_CELLS)
        yield as_blocks(total.astype(np.float32))

    counts = summed(documents.select("text").mapInArrow(count, PARTIAL_SCHEMA), SKETCH_CELLS, np.float32)
    load = float(np.median(counts))
    excess = (counts - load) / (8 * np.sqrt(load + 1))
    return np.ceil(np.log2(np.maximum(excess, 1))).astype(np.uint8)


def shingle_features(documents: DataFrame, levels: np.ndarray, words: int = WORDS,
                     percent: int = PERCENT) -> DataFrame:
    """Per document: set size, a 128-bit signature, the shingles to index, and small sets whole."""
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in batches:
            n, one, two, index, small = [], [], [], [], []
            for s in shingle_sets(batch.column(1), words):
                size = len(s)
                n.append(size)
                one.append(s.sum(dtype=np.uint64))
                two.append(mix(s).sum(dtype=np.uint64))
                kept = size - (percent * size + 99) // 100 + max(1, size // INDEX_SHARE) if size else 0
                level = levels[s & np.uint64(SKETCH_CELLS - 1)]
                index.append((s[np.argsort(level, kind="stable")] if level.any() else s)[:kept].view(np.int64))
                small.append(s.view(np.int64) if size <= SMALL_SET else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
                 pa.array(np.array(two, np.uint64).view(np.int64)), pa.array(index, pa.list_(pa.int64())),
                 pa.array(small, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "sig_a", "sig_b", "indexed", "small"])

    return documents.select("doc_id", "text").mapInArrow(
        features, "doc_id long, n_shingles long, sig_a long, sig_b long, indexed array<long>, small array<long>")


def subset_sizes(n: int, percent: int = PERCENT) -> list[int]:
    """Sizes of the overlaps that a set of ``n`` may need with a set at least as large."""
    return sorted({-(-percent * m // 100) for m in range(n, 100 * n // percent + 1)} & set(range(1, n + 1)))


def small_set_boundary(sets: DataFrame, percent: int = PERCENT) -> int:
    """The largest set size whose subsets cost less to list than its inverted lists to scan."""
    lists = (sets.filter(F.col("n_shingles") <= SMALL_SET)
             .select("n_shingles", F.explode("indexed").alias("key")))
    length = lists.groupBy("key").agg(F.count(F.lit(1)).alias("length"))
    scan = {r["n_shingles"]: r["cost"] for r in lists.join(length, "key").groupBy("n_shingles")
            .agg(F.sum("length").alias("cost")).collect()}
    count = {r["n_shingles"]: r["count"] for r in
             sets.filter(F.col("n_shingles") <= SMALL_SET).groupBy("n_shingles").count().collect()}
    best, gain, boundary = 0, 0, 0
    for n in range(1, SMALL_SET + 1):
        gain += scan.get(n, 0) - count.get(n, 0) * sum(comb(n, c) for c in subset_sizes(n, percent))
        if gain >= best:
            best, boundary = gain, n
    return boundary


def _subset_keys(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, key) for the subsets of each small set."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = [], []
            for doc, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                s = mix(np.array(values, np.int64).view(np.uint64))
                for size in subset_sizes(len(s), percent):
                    chosen = np.array(list(combinations(range(len(s)), size)))
                    found = mix(s[chosen].sum(axis=1, dtype=np.uint64) + np.uint64(size))
                    ids += [doc] * len(found)
                    out.append(found.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.concatenate(out) if out else [], pa.int64())],
                ["doc_id", "key"])

    return sets.select("doc_id", "small").mapInArrow(keys, "doc_id long, key long")


def shared_keys(sets: DataFrame, boundary: int, percent: int = PERCENT) -> DataFrame:
    """(doc_id, key) for every subset and indexed shingle that two or more documents have.

    Keys are most of what the join moves, so they are moved once; what meets under a key is two numbers a document.
    """
    large = sets.filter(F.col("n_shingles") * 100 >= percent * (boundary + 1))
    keys = (large.select("doc_id", F.explode("indexed").alias("key"))
            .unionByName(_subset_keys(sets.filter(F.col("n_shingles") <= boundary), percent)))
    holders = Window.partitionBy("key")
    return (keys.withColumns({"low": F.min("doc_id").over(holders), "high": F.max("doc_id").over(holders)})
            .filter("low < high").select("doc_id", "key"))


def plausible_documents(sets: DataFrame, keys: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, least) of the documents that share enough of their index, ``least`` keys, to be similar to any other.

    All sets are indexed in one order and from the front.  An index that is
    longer by ``k`` shingles than one in common asks for has ``k`` more in
    common with that of a similar set, so a document with fewer has no link;
    most of those only quote a passage that others quote too.
    """
    smallest = F.ceil(F.col("n_shingles") * percent / 100)
    least = F.greatest(F.lit(1), F.floor(smallest / INDEX_SHARE))
    shared = keys.groupBy("doc_id").agg(F.count(F.lit(1)).alias("shared"))
    return (sets.select("doc_id", least.alias("least")).join(shared, "doc_id")
            .filter("shared >= least").select("doc_id", "least"))


def candidate_links(keys: DataFrame) -> DataFrame:
    """Edges that connect all documents which share as many keys as similar ones do.

    Takes (doc_id, key, least), where ``least`` is what the document has in
    common with any similar one.  Documents under a key that few have are
    paired and their common keys counted; frequent keys count as common where
    both documents have enough of them.  Two documents without a rare key in
    common need ``least`` frequent ones each, and only such documents are
    connected by a frequent key.  A few words that two texts share by chance
    so join no groups, which would else grow faster than the corpus.
    """
    length = keys.groupBy("key").agg(F.count(F.lit(1)).alias("length"))
    held = keys.join(length.filter("length > 1"), "key").withColumn("frequent", F.col("length") > RARE_KEY)
    documents = held.groupBy("doc_id", "least").agg(F.count_if("frequent").alias("frequent"))
    pairs = (held.filter("not frequent").groupBy("key").agg(F.array_sort(F.collect_list("doc_id")).alias("ids"))
             .select("ids", F.posexplode("ids").alias("at", "b"))
             .select("b", F.explode(F.expr(f"slice(ids, at + 2, {RARE_KEY})")).alias("a"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("rare")))
    for end in ("a", "b"):
        pairs = pairs.join(documents.select(F.col("doc_id").alias(end), F.col("least").alias(f"least_{end}"),
                                            F.col("frequent").alias(f"frequent_{end}")), end)
    paired = pairs.filter("rare + least(frequent_a, frequent_b) >= greatest(least_a, least_b)").select("a", "b")
    crowd = held.filter("frequent").join(documents.filter("frequent >= least").select("doc_id"), "doc_id", "left_semi")
    first = crowd.groupBy("key").agg(F.min("doc_id").alias("b"))
    stars = crowd.join(first, "key").select(F.col("doc_id").alias("a"), "b").filter("a <> b")
    return paired.unionByName(stars).distinct()


def _links(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets ``rows`` are similar to which of ``columns``.

    Overlaps are counted for a strip of rows at a time.  Long inverted lists
    are added up as matrix products, short ones entry by entry.
    """
    m, size = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), size)
    _, entry, length = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member, start = owner[np.argsort(entry, kind="stable")], np.cumsum(length) - length
    long = length > max(8, m // 16)
    rank = np.cumsum(long) - 1
    listed = long[entry]
    own, column = owner[listed], rank[entry[listed]]
    begin = np.cumsum(size) - size
    out = np.zeros((len(rows), len(columns)), bool)
    for at in range(0, len(rows), STRIP):
        strip = rows[at:at + STRIP]
        shared = np.zeros((len(strip), len(columns)), np.int64)
        for low in range(0, int(long.sum()), LIST_COLUMNS):
            part = (column >= low) & (column < low + LIST_COLUMNS)
            held = np.zeros((m, LIST_COLUMNS), np.float32)
            held[own[part], column[part] - low] = 1
            shared += (held[strip] @ held[columns].T).astype(np.int64)
        mine = np.concatenate([entry[begin[i]:begin[i] + size[i]] for i in strip])
        row = np.repeat(np.arange(len(strip)), size[strip])
        short = ~long[mine] & (length[mine] > 1)
        mine, row = mine[short], row[short]
        counts = np.zeros(len(strip) * m, np.int64)
        for part in np.split(np.arange(len(mine)), np.flatnonzero(np.diff(np.cumsum(length[mine]) // LISTED)) + 1):
            lists = length[mine[part]]
            place = np.repeat(start[mine[part]] - np.cumsum(lists) + lists, lists) + np.arange(lists.sum())
            counts += np.bincount(np.repeat(row[part], lists) * m + member[place], minlength=len(counts))
        shared += counts.reshape(len(strip), m)[:, columns]
        out[at:at + STRIP] = 100 * shared >= percent * (size[strip][:, None] + size[columns][None, :] - shared)
        out[at:at + STRIP] &= strip[:, None] != columns[None, :]
    return out


def _link_block(sides: np.ndarray, ids: np.ndarray, copies: np.ndarray, sets: list[np.ndarray],
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each document of a block: the smallest one it is connected with, and how many it links to.

    Of two sides only links from one to the other count.
    """
    m, other = len(ids), sides != sides[0]
    rows, columns = (np.flatnonzero(~other), np.flatnonzero(other)) if other.any() else (np.arange(m), np.arange(m))
    linked = _links(sets, rows, columns, percent)
    links, root = np.zeros(m, np.int64), np.arange(m)
    for at in range(0, len(rows), STRIP):
        part, strip = linked[at:at + STRIP], rows[at:at + STRIP]
        links[strip] = part @ copies[columns]
        if other.any():
            links[columns] += copies[strip] @ part
    while True:
        low = root.copy()
        for at in range(0, len(rows), STRIP):
            part, strip = linked[at:at + STRIP], rows[at:at + STRIP]
            low[strip] = np.minimum(low[strip], np.where(part, root[columns][None, :], m).min(axis=1))
            low[columns] = np.minimum(low[columns], np.where(part, root[strip][:, None], m).min(axis=0))
        low = low[low]
        if (low == root).all():
            return ids[root], links
        root = low


def verified_links(documents: DataFrame, members: DataFrame, words: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """(doc_id, root, n_links) of every block comparison of the candidate groups.

    A group too large for one task is dealt over several blocks by
    a hash of doc_id, and every two blocks are compared in a task of their own.
    """
    size = members.groupBy("root").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_DOCUMENTS))
        .cast("int").alias("blocks"))
    dealt = members.join(size, "root").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    pairs = dealt.select("doc_id", "root", "copies", "own", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    texts = likely_in(documents.select("doc_id", "text"), "doc_id", members).join(pairs, "doc_id").select(
        "doc_id", "text", "copies", "own", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        ids, order = np.unique(ids, return_index=True)
        take = table.take(order)
        text = take.column("text").combine_chunks()
        root, links = _link_block(take.column("own").to_numpy(), ids, take.column("copies").to_numpy(),
                                  list(shingle_sets(text, words)), percent)
        return pa.table({"doc_id": ids, "root": root, "n_links": links.astype(np.int64)})

    return texts.groupBy("root", "low", "high").applyInArrow(compare, "doc_id long, root long, n_links long")


def near_duplicate_components(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Takes any table with ``doc_id`` (long, one row per id) and ``text``; other
    columns are ignored.  A-Z is lower-cased and words end at ASCII blanks.
    Returns per document: doc_id, n_shingles (set size), component_id (the
    smallest doc_id reachable by links), n_links (documents it links to).
    A document without words (null, empty or blank text) has an empty set, is
    its own component and links to nothing, also not to other empty ones.
    Documents with equal sets are handled once and counted as often as they
    occur.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "near-duplicates")
    shingle_features(documents, frequency_levels(documents, words), words, percent).write.parquet(f"{path}/features")
    features = spark.read.parquet(f"{path}/features")
    signature = ["n_shingles", "sig_a", "sig_b"]
    (features.filter("n_shingles > 0").groupBy(*signature)
     .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).write.parquet(f"{path}/classes"))
    classes = spark.read.parquet(f"{path}/classes")

    sets = features.select("doc_id", "n_shingles", "indexed", "small").join(
        classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    boundary = small_set_boundary(sets, percent)
    shared_keys(sets, boundary, percent).write.parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")
    keys.join(plausible_documents(sets.drop("small"), keys, percent), "doc_id").write.parquet(f"{path}/plausible")
    groups = connected_components(candidate_links(spark.read.parquet(f"{path}/plausible")))
    members = groups.withColumnRenamed("node", "doc_id").join(
        classes.select(F.col("first").alias("doc_id"), "n_shingles", "copies"), "doc_id")
    verified_links(documents, members, words, percent).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    roots = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("others"))
    linked = (classes.join(roots.withColumnRenamed("node", "first"), "first", "left")
              .join(degrees.withColumnRenamed("doc_id", "first"), "first", "left")
              .select(*signature, F.coalesce("root", "first").alias("component"),
                      (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return features.select("doc_id", *signature).join(linked, signature, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that stay when one of each component, that of the smallest doc_id, is kept."""
    first = near_duplicate_components(documents).filter("doc_id = component_id").select("doc_id")
    return documents.join(first, "doc_id", "left_semi")
