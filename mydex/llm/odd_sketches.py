"""Near duplicates by MinHash bands, checked with odd sketches and confirmed on full shingle sets.

A document's MinHash samples are used twice.  Bands of them name the buckets in
which similar documents meet, and all of them are folded into an odd sketch: a
bitmap that holds the parity of the samples that fall on each bit.  The bits in
which two sketches differ tell how many samples do, most precisely where few
do, so buckets are sifted without touching texts.

Groups of any size stay cheap because their documents meet a centre first:
in each bucket the one that meets the most others.  Only documents that are
still apart after that are compared with each other, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mydex.llm.bitmaps import likely_in
from mydex.llm.blocks import dealt, grouped, whole_groups
from mydex.llm.textbytes import LOWER, mix, shingle_hashes, shingle_sets, text_slices, word_hashes, word_spans
from mydex.operators.components import connected_components
from mydex.session import scratch_path

WORDS = 5
PERCENT = 85
SAMPLES = 256
BANDS, ROWS = 36, 5          # a pair at 85 % misses every bucket with a chance of 7e-10
SKETCH_BITS = 1024
MISSED = 1e-9                # the chance that samples alone make a similar pair look too different
BLOCK_DOCUMENTS = 4096
BLOCK_SHINGLES = 1_000_000
STRIP = 256
SIGNATURE = ["n_shingles", "sig_a", "sig_b"]


def most_flips(percent: int = PERCENT) -> int:
    """How many sketch bits may differ between sets of a similarity of ``percent`` or more.

    A sample that differs flips two bits at most.  More than the number found
    here differ with a chance below ``MISSED``.
    """
    differ, tail = 1 - percent / 100, 0.0
    for n in range(SAMPLES, -1, -1):
        tail += comb(SAMPLES, n) * differ ** n * (1 - differ) ** (SAMPLES - n)
        if tail >= MISSED:
            return 2 * n
    return 0


def min_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The MinHash samples of each text, whose shingle hashes lie between its bounds (none is empty)."""
    rng = np.random.default_rng(1)
    factors = rng.integers(1 << 32, size=SAMPLES, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(1 << 32, size=SAMPLES, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, SAMPLES), np.uint32)
    for i, (factor, shift) in enumerate(zip(factors, shifts)):
        out[:, i] = np.minimum.reduceat(short * factor + shift, bounds[:-1])
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of samples."""
    bands = samples[:, :BANDS * ROWS].reshape(len(samples), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        keys = mix(keys + bands[:, :, row])
    return keys


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bitmaps, as 64-bit integers, of the parity of the samples that fall on each bit."""
    bit = mix(samples + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    flat = np.arange(len(samples))[:, None] * SKETCH_BITS + bit.astype(np.int64)
    odd = np.bincount(flat.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(samples), -1)


def sketches(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document: the size and a 128-bit signature of its set, band keys and odd sketch (null for an empty set)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64))
                    for s in shingle_sets(batch.column(1), words)]
            keys, maps = [None] * len(sets), [None] * len(sets)
            for at, _, data, offsets in text_slices(batch.column(1)):
                data = LOWER[data]
                start, end, first = word_spans(data, offsets)
                hashes, bounds = shingle_hashes(word_hashes(data, start, end), first, words)
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    samples = min_hashes(hashes, np.append(bounds[filled], len(hashes)))
                    for i, key, bits in zip(filled, band_keys(samples).view(np.int64), odd_sketch(samples)):
                        keys[at + i], maps[at + i] = key, bits
            size, one, two = zip(*sets) if sets else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
                 pa.array(np.array(two, np.uint64).view(np.int64)), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(maps, pa.list_(pa.int64()))], ["doc_id", *SIGNATURE, "keys", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, sig_a long, sig_b long, keys array<long>, sketch array<long>")


def one_of_each(members: DataFrame) -> DataFrame:
    """The rows (key, doc_id, ...) of buckets, where of those with equal members one stays."""
    met = members.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
    kept = met.groupBy("size", "members").agg(F.min("key").alias("key")).select("key")
    return members.join(kept, "key", "left_semi")


def buckets(features: DataFrame, firsts: DataFrame, path: str) -> DataFrame:
    """(key, doc_id, meets) of every bucket of two or more sets; of buckets with equal members one stays.

    ``firsts`` names one document of each distinct set.  ``meets`` counts the
    documents that the row's document meets over all its buckets.
    """
    spark = features.sparkSession
    keys = features.select("doc_id", F.xxhash64(*SIGNATURE).alias("set"), F.explode("keys").alias("key"))
    (keys.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high")).filter("low < high")
     .select("key").write.parquet(f"{path}/shared"))
    shared = spark.read.parquet(f"{path}/shared")
    (likely_in(keys.select("key", "doc_id"), "key", shared).join(firsts, "doc_id", "left_semi")
     .join(shared, "key", "left_semi").write.parquet(f"{path}/met"))
    met = spark.read.parquet(f"{path}/met")
    size = met.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    meets = met.join(size, "key").groupBy("doc_id").agg(F.sum("size").alias("meets"))
    one_of_each(met).join(meets, "doc_id").write.parquet(f"{path}/buckets")
    return spark.read.parquet(f"{path}/buckets")


def differing_bits(one: str, two: str) -> Column:
    return F.aggregate(F.zip_with(one, two, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)


def centre_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) of each document and the centre of a bucket of its own, where sizes and sketches allow a link."""
    centre = members.groupBy("key").agg(F.max_by("doc_id", F.struct("meets", -F.col("doc_id"))).alias("b"))
    pairs = members.join(centre, "key").select(F.col("doc_id").alias("a"), "b").filter("a <> b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                       F.col("sketch").alias(f"sketch_{side}")), side)
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return pairs.filter(sizes & (differing_bits("sketch_a", "sketch_b") <= most_flips(percent))).select("a", "b")


def confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have a Jaccard similarity of ``percent`` or more."""
    for side in ("a", "b"):
        pairs = pairs.join(shingles.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("sum"))
            .filter(F.col("common") * 100 >= (F.col("sum") - F.col("common")) * percent).select("a", "b"))


def full_sets(documents: DataFrame, wanted: DataFrame, path: str, words: int) -> DataFrame:
    """(doc_id, shingles) of the documents named in ``wanted``, stored under ``path``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             ["doc_id", "shingles"])

    (likely_in(documents.select("doc_id", "text"), "doc_id", wanted).join(wanted, "doc_id", "left_semi")
     .mapInArrow(hashed, "doc_id long, shingles array<long>").write.parquet(path))
    return documents.sparkSession.read.parquet(path)


def sift(table: pa.Table, flips: int) -> np.ndarray:
    """Rows of a block with a partner of another component whose sketch differs in at most ``flips`` bits."""
    maps = table.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(table), -1)
    part, own = table.column("part").to_numpy(), table.column("own").to_numpy()
    two_blocks = (own != own[0]).any()
    found = np.zeros(len(part), bool)
    for at in range(0, len(part), STRIP):
        strip = slice(at, at + STRIP)
        differ = np.zeros((len(part[strip]), len(part)), np.uint16)
        for word in maps.T:
            differ += np.bitwise_count(word[strip, None] ^ word[None, :])
        near = (differ <= flips) & (part[strip, None] != part[None, :])
        if two_blocks:
            near &= own[strip, None] != own[None, :]
        found[strip] |= near.any(axis=1)
    return found


def joining_links(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a block, found on full sets, that join its components; documents already joined aren't compared."""
    ids, own = table.column("doc_id").to_numpy(), table.column("own").to_numpy()
    _, part = np.unique(table.column("part").to_numpy(), return_inverse=True)
    sets = table.column("shingles").combine_chunks()
    size = np.diff(sets.offsets.to_numpy()).astype(np.int64)
    begin = np.cumsum(size) - size
    _, entry = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    two_blocks = (own != own[0]).any()
    held, a, b = np.zeros(len(entry) + 1, bool), [], []
    for i in range(len(ids)):
        mine = entry[begin[i]:begin[i] + size[i]]
        held[mine] = True
        common = np.add.reduceat(held[entry], begin, dtype=np.int64)
        held[mine] = False
        linked = (100 * common >= percent * (size + size[i] - common)) & (part != part[i])
        if two_blocks:
            linked &= own != own[i]
        joined, first = np.unique(part[linked], return_index=True)
        b += ids[np.flatnonzero(linked)[first]].tolist()
        a += [ids[i]] * len(joined)
        part[np.isin(part, joined)] = part[i]
    return np.array(a, np.int64), np.array(b, np.int64)


def _in_blocks(members: DataFrame, weight: str | int, limit: int, contents: DataFrame,
               work: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """``work`` on every two blocks of each bucket; the contents join once the narrow rows are dealt."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            yield work(table)

    blocks = dealt(members, "key", "doc_id", F.lit(weight) if isinstance(weight, int) else F.col(weight), limit)
    return grouped(blocks.join(contents, "doc_id"), "key").mapInArrow(run, schema)


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """(key, doc_id, part) of buckets whose documents belong to more than one component."""
    named = members.select("key", "doc_id").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("root", "doc_id").alias("part"))
    mixed = named.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    return named.join(mixed.select("key"), "key", "left_semi")


def sketched_components(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Takes any table with ``doc_id`` (long, one row per id) and ``text``; other
    columns are ignored.  A-Z is lower-cased and words end at ASCII blanks; a
    text of fewer words is one shingle.  Returns per document: doc_id,
    n_shingles (set size), component_id (the smallest doc_id reachable by
    links), kept (whether that is the document itself).  A document without
    words (null, empty or blank text) has an empty set, is its own component
    and links to nothing, also not to other empty ones.  An empty table gives
    an empty result.

    All links are confirmed on full sets.  A link at exactly ``percent`` is
    missed with a chance below 2e-9 when that is 85, and more similar ones are
    missed more rarely still; equal sets always meet.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "odd-sketches")
    sketches(documents, words).write.parquet(f"{path}/features")
    features = spark.read.parquet(f"{path}/features")
    (features.filter("n_shingles > 0").groupBy(*SIGNATURE).agg(F.min("doc_id").alias("first"))
     .write.parquet(f"{path}/classes"))
    classes = spark.read.parquet(f"{path}/classes")
    members = buckets(features, classes.select(F.col("first").alias("doc_id")), path)
    members.select("doc_id").distinct().write.parquet(f"{path}/wanted")
    wanted = spark.read.parquet(f"{path}/wanted")
    (likely_in(features.select("doc_id", "n_shingles", "sketch"), "doc_id", wanted).join(wanted, "doc_id", "left_semi")
     .write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets")                  # read several times below
    shingles = full_sets(documents, wanted, f"{path}/shingles", words)
    confirmed(centre_pairs(members, sets, percent), shingles, percent).write.parquet(f"{path}/links/0")
    components = connected_components(spark.read.parquet(f"{path}/links/0"))

    flips = most_flips(percent)
    apart = _apart(members, components)
    names = ["key", "doc_id", "part"]

    def near(table: pa.Table) -> pa.RecordBatch:
        found = sift(table, flips)
        return pa.RecordBatch.from_arrays([pa.array(table.column(c).to_numpy()[found]) for c in names], names)

    (_in_blocks(apart, 1, BLOCK_DOCUMENTS, sets.select("doc_id", "sketch"), near, "key long, doc_id long, part long")
     .distinct().write.parquet(f"{path}/sifted"))
    sifted = spark.read.parquet(f"{path}/sifted")

    def link(table: pa.Table) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(side) for side in joining_links(table, percent)], ["a", "b"])

    weighed = one_of_each(sifted).join(sets.select("doc_id", "n_shingles"), "doc_id")
    (_in_blocks(weighed, "n_shingles", BLOCK_SHINGLES, shingles, link, "a long, b long")
     .write.parquet(f"{path}/links/1"))

    linked = connected_components(spark.read.parquet(f"{path}/links/0", f"{path}/links/1"))
    named = classes.join(linked.withColumnRenamed("node", "first"), "first", "left").select(
        *SIGNATURE, F.coalesce("root", "first").alias("component"))
    return features.select("doc_id", *SIGNATURE).join(named, SIGNATURE, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table, with the document of each that stays."""
    return sketched_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
