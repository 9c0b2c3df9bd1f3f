"""Benchmark items that leaked into documents, reworded ones included.

A leak holds most of an item's words in order, or a fair part of them together
with the item's answer, the words it ends with.  Each kind leaves a clue that
only a few rare words of an item tell: a leak of the first kind lacks so few
words that several of the rarest must be there, one of the second has the two
rarest words of the answer.  Only these words are looked up in the documents;
where a clue's words stand close together, the longest common subsequence of
the item and the place decides.  The lookup passes over no leak, however many
items there are, and common words hardly ever start a comparison.

Scripts written without blanks, such as Chinese, Japanese and Thai, have a word
for every character.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mydex.llm.textbytes import LOWER, text_slices, word_hashes, word_spans

COVERED = 0.8                # share of an item's words found in order: a leak on its own
PARTLY = 0.6                 # the same, if the answer is there too
ANSWER_WORDS = 4
LEAST_WORDS = 5              # shorter items count only word for word, and don't make a document contaminated
CLUE_WORDS = 3               # rarest words that a place must hold to be compared
SPARE_WORDS = 32             # a place has twice an item's words and these
STRETCH = 1 << 15            # words of a text that are looked up at a time
CANDIDATES = 1 << 12         # places that are tested at a time
BLOCK_ITEMS = 20_000         # items sent to the tasks at a time
LEAKS = "array<struct<item_id: bigint, covered: double, answered: boolean>>"

# Letters, digits and bytes beyond ASCII form words; all else parts them.
PARTS = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])

# Characters of three UTF-8 bytes that are words of their own, and those that part words, by first and last.
SOLID = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF)]
MARKS = [(0x2000, 0x206F), (0x3000, 0x303F), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20)]
SOLID_SHARE = 0.5            # of a word that such a character counts where an item's length matters


@dataclass
class Retriever:
    """Items (ids, hashed words) and the clues to look for.

    ``vocabulary`` has the sorted words looked up; word ``i`` belongs to the
    clues ``holders[first[i]:first[i + 1]]``, once for every time a clue has
    it.  Clue ``c`` tells of item ``of_item[c]`` where ``needed[c]`` of its
    words stand close together.  A leak of item ``i`` has at least ``least[i]``
    of its different words, ``words[bounds[i]:bounds[i + 1]]``.
    """

    item_ids: np.ndarray
    items: list[np.ndarray]
    short: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    least: np.ndarray
    vocabulary: np.ndarray
    first: np.ndarray
    holders: np.ndarray
    of_item: np.ndarray
    needed: np.ndarray
    step: np.ndarray             # words between an item's places; a place has four steps


def _within(code: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return np.any([(code >= low) & (code <= high) for low, high in ranges], axis=0)


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, float]]:
    """The hashed words of each text, and how many words they count as."""
    for _, _, data, offsets in text_slices(column):
        data = LOWER[data]
        start, end, _ = word_spans(data, offsets, PARTS)
        at = np.flatnonzero(data[:-2] >> 4 == 14)          # first bytes of characters of three
        code = (data[at] & 15).astype(np.int64) << 12 | (data[at + 1] & 63).astype(np.int64) << 6 | data[at + 2] & 63
        solid, marks = at[_within(code, SOLID)], at[_within(code, MARKS)]
        if len(solid) or len(marks):
            edges = np.unique(np.concatenate([start, end, solid, solid + 3, marks, marks + 3]))
            start, end = edges[:-1], edges[1:]
            word = ~PARTS[data[start]] & ~np.isin(start, marks)
            start, end = start[word], end[word]
        first = np.searchsorted(start, offsets)
        hashes = word_hashes(data, start, end)
        weight = np.append(0, np.cumsum(np.where(np.isin(start, solid), SOLID_SHARE, 1)))
        yield from ((hashes[a:b], weight[b] - weight[a]) for a, b in zip(first[:-1], first[1:]))


def _retriever(item_ids: list[int], items: list[np.ndarray], short: list[bool]) -> Retriever:
    found, count = np.unique(np.concatenate([np.unique(item) for item in items]), return_counts=True)
    of_item, needed, clues = [], [], []

    def add(i: int, words: np.ndarray, lacking: int, enough: int) -> None:
        """A clue to item ``i``: a leak lacks at most ``lacking`` of ``words``, so has ``enough`` of the rarest."""
        enough = min(enough, len(words) - lacking)
        order = np.argsort(count[np.searchsorted(found, words)], kind="stable")
        of_item.append(i)
        needed.append(enough)
        clues.append(words[order[:lacking + enough]])

    for i, item in enumerate(items):
        if short[i]:
            add(i, item, 0, len(item))
        else:
            add(i, item, len(item) - math.ceil(COVERED * len(item) - 1e-9), CLUE_WORDS)
            add(i, item[-ANSWER_WORDS:], 0, 2)
    words = np.concatenate(clues)
    order = np.argsort(words, kind="stable")
    vocabulary, first = np.unique(words[order], return_index=True)
    different = [np.unique(item) for item in items]
    # Words that an item lacks are at most as many different ones.
    least = [len(d) - (0 if s else len(item) - math.ceil(PARTLY * len(item) - 1e-9))
             for d, item, s in zip(different, items, short)]
    return Retriever(np.array(item_ids), items, np.array(short), np.concatenate(different),
                     np.cumsum([0, *map(len, different)]), np.array(least), vocabulary, np.append(first, len(words)),
                     np.repeat(np.arange(len(clues)), [len(c) for c in clues])[order], np.array(of_item),
                     np.array(needed), np.array([(2 * len(item) + SPARE_WORDS + 3) // 4 for item in items]))


def retrievers(benchmark: DataFrame, short_items: bool = False) -> list[Retriever]:
    """The items of a table (item_id, text) in blocks of bounded size, those of fewer than five words if asked for."""
    benchmark = benchmark.select("item_id", "text").filter("item_id is not null and text is not null")
    blocks = benchmark.count() // BLOCK_ITEMS + 1
    out = []
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        words = list(_words(pa.array([r["text"] for r in rows], pa.string())))
        held = [i for i, (_, length) in enumerate(words) if length >= (1e-9 if short_items else LEAST_WORDS)]
        if held:
            out.append(_retriever([rows[i]["item_id"] for i in held], [words[i][0] for i in held],
                                  [words[i][1] < LEAST_WORDS for i in held]))
    return out


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, one word of the text at a time, all of the item's at once."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    row = every
    for word in words.tolist():
        if word in places:
            met = row & places[word]
            row = (row + met | row - met) & every
    return len(item) - row.bit_count()


def _holds_enough(part: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray,
                  model: Retriever) -> np.ndarray:
    """Whether a stretch of a text has as many different words of an item as any leak of it, for each of many."""
    found, rank = np.unique(part, return_inverse=True)
    places = np.sort(rank << 32 | np.arange(len(part)))
    out = np.zeros(len(item), bool)
    size = np.diff(model.bounds)[item]
    for begin in range(0, len(item), CANDIDATES):
        some = slice(begin, begin + CANDIDATES)
        first = np.cumsum(size[some]) - size[some]
        word = model.words[np.repeat(model.bounds[item[some]] - first, size[some]) + np.arange(size[some].sum())]
        own = np.minimum(np.searchsorted(found, word), len(found) - 1)
        next_place = np.searchsorted(places, own << 32 | np.repeat(low[some], size[some]))
        next_place = places[np.minimum(next_place, len(places) - 1)]
        there = (found[own] == word) & (next_place >= own << 32 | np.repeat(low[some], size[some]))
        there &= next_place < (own << 32 | np.repeat(high[some], size[some]))
        out[some] = np.add.reduceat(there, first, dtype=np.int64) >= model.least[item[some]]
    return out


def _places(words: np.ndarray, model: Retriever) -> set[tuple[int, int]]:
    """(item, number of the place) wherever a text has enough words of a clue.

    Places overlap by three of their four steps, so whatever spans up to three
    steps lies whole in one of them.
    """
    out = set()
    for low in range(0, len(words), STRETCH):
        part = words[low:low + STRETCH + 4 * int(model.step.max())]
        word = np.minimum(np.searchsorted(model.vocabulary, part), len(model.vocabulary) - 1)
        at = np.flatnonzero(model.vocabulary[word] == part)
        start, count = model.first[word[at]], model.first[word[at] + 1] - model.first[word[at]]
        shift = np.repeat(start - np.cumsum(count) + count, count)
        # Sorted by clue, then by position.
        hits = np.sort(model.holders[shift + np.arange(len(shift))] << 40 | np.repeat(at + low, count))
        clue, at = hits >> 40, hits & (1 << 40) - 1
        last = np.arange(len(hits)) + model.needed[clue] - 1
        inside = np.flatnonzero(last < len(hits))
        last, item = last[inside], model.of_item[clue[inside]]
        close = (clue[last] == clue[inside]) & (at[last] - at[inside] < 4 * model.step[item])
        item, begin, end = item[close], at[inside[close]], at[last[close]]
        step = model.step[item]
        begin, end = begin // step, end // step
        if len(item):
            top = np.minimum((begin + 4) * step - low, len(part))
            enough = _holds_enough(part, item, np.maximum((end - 3) * step - low, 0), top, model)
            item, begin, end = item[enough], begin[enough], end[enough]
        for i, begin, end in zip(item.tolist(), begin.tolist(), end.tolist()):
            out.update((i, place) for place in range(max(0, end - 3), begin + 1))
    return out


def _stands_in(item: np.ndarray, words: np.ndarray) -> bool:
    """Whether the item's words follow each other somewhere."""
    runs = max(0, len(words) - len(item) + 1)
    return bool(np.logical_and.reduce([words[k:k + runs] == word for k, word in enumerate(item)]).any())


def _leaks_in(words: np.ndarray, model: Retriever) -> list[dict]:
    """The items that the word-by-word check confirms at some place of a text, with the best of all places."""
    out: dict[int, dict] = {}
    for i, place in sorted(_places(words, model)):
        item, step = model.items[i], int(model.step[i])
        part = words[place * step:(place + 4) * step]
        if model.short[i]:
            covered = answered = _stands_in(item, part)
        else:
            covered = common_subsequence(item, part) / len(item)
            answer = item[-ANSWER_WORDS:]
            answered = covered >= PARTLY and common_subsequence(answer, part) == len(answer)
        if covered >= COVERED or answered:
            best = out.setdefault(i, {"item_id": int(model.item_ids[i]), "covered": 0.0, "answered": False})
            best.update(covered=max(best["covered"], float(covered)), answered=best["answered"] or answered)
    return list(out.values())


def _search(text: Column, model: Retriever) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(model)

    def search(texts: pa.Array) -> pa.Array:
        return pa.array([_leaks_in(words, shared.value) for words, _ in _words(texts)], pa.list_(pa.struct(
            [("item_id", pa.int64()), ("covered", pa.float64()), ("answered", pa.bool_())])))

    return F.arrow_udf(search, LEAKS)(text)


def leaked_items(text: Column, models: list[Retriever]) -> Column:
    """The benchmark items in each whole text: item_id, share of its words covered, whether its answer is there."""
    return F.concat(F.array().cast(LEAKS), *[_search(text, model) for model in models])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, covered, answered) of every benchmark item found in a document.

    Takes documents (doc_id, text) and a benchmark (item_id, text); other
    columns are ignored.  Null and empty texts hold and leak nothing.  Items of
    fewer than five words, which turn up by chance, must stand there word for
    word.
    """
    found = leaked_items(F.col("text"), retrievers(benchmark, short_items=True))
    return (documents.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item of at least five words; their columns stay as they are."""
    return documents.filter(F.size(leaked_items(documents["text"], retrievers(benchmark))) == 0)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` that occur in ``documents``."""
    return benchmark_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
