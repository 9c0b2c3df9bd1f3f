"""Words and their 64-bit hashes for whole Arrow columns of text, in numpy.

Texts are handled as their UTF-8 bytes.  A batch is cut into slices of about a
megabyte of whole texts (a longer text is a slice of its own), so the working
arrays stay small while every text is read to its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Separators of words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Bytes with A-Z lower-cased and everything else as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    global _powers, _inverse
    if len(_powers) < size:
        size = max(size, SLICE_BYTES + 1)
        for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverse


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all of the input's."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive slices of a text column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, first) of the words of a slice; text ``i`` has the words ``first[i]:first[i + 1]``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cut = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[cut] |= inside[cut + 1]
    ends[cut - 1] |= inside[cut]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    powers, inverse = _tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and where each text's runs begin.

    A text of fewer words has its whole sequence as its one run; a text without words has none.
    """
    n_words = np.diff(first)
    out = np.zeros(len(words), np.uint64)
    factor = np.uint64(_BASE)
    if len(words) >= size:
        runs = words[:len(words) - size + 1].copy()
        for k in range(1, size):
            runs = runs * factor + words[k:len(words) - size + 1 + k]
        out[:len(runs)] = mix(runs)
    keep = np.arange(len(words)) + size <= np.repeat(first[1:], n_words)
    for i in np.flatnonzero((n_words > 0) & (n_words < size)):
        h = np.full(1, n_words[i], np.uint64)
        for w in words[first[i]:first[i + 1]]:
            h = h * factor + w
        out[first[i]], keep[first[i]] = mix(h)[0], True
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    return out[keep], np.concatenate([[0], np.cumsum(counts)])


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of the runs of ``words`` words of each text, A-Z lower-cased."""
    for _, _, data, offsets in text_slices(column):
        data = LOWER[data]
        start, end, first = word_spans(data, offsets)
        hashes, bounds = shingle_hashes(word_hashes(data, start, end), first, words)
        for a, b in zip(bounds[:-1], bounds[1:]):
            run = np.sort(hashes[a:b])
            yield run[np.concatenate([[True], run[1:] != run[:-1]])] if len(run) else run
