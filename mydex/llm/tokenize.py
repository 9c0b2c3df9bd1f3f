"""Token ids of whole texts with a public tokenizer file, fast enough for a corpus.

Words recur, so each worker encodes a word once and looks it up afterwards.
This is exact for tokenizers that never join text across a blank, which holds
for the word-based file that the jobs use by default.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
MAX_WORDS = 400_000          # words a worker remembers before it starts anew
WORD_END = "</w>"
SLICE_BYTES = 1_000_000


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class WordIds(dict):
    """Word -> number of the word; unknown words get the next number and wait for encoding."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_file(path)
        self.closing_marks = closing_marks(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.letters, self.others = ([], []), ([], [])      # words to encode and their numbers
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.starts, self.lengths = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        words, numbers = self.letters if word.isalpha() else self.others
        words.append(word)
        numbers.append(number)
        return number

    def _encode_new(self, words: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each word, all ids).

        A word of letters only ends where an id carries the word-end mark, so
        many of them are encoded as one text, which is several times faster.
        """
        if letters:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
            length = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
            if len(length) == len(words):
                return length, ids
        new = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([len(ids) for ids in new], np.int64), np.array([i for ids in new for i in ids], np.uint32)

    def _learn(self) -> None:
        """Encode the waiting words and store their ids where their numbers point."""
        for kind in (self.letters, self.others):
            letters = kind is self.letters and bool(self.ends_word.any())
            for i in range(0, len(kind[0]), 1000):
                length, ids = self._encode_new(kind[0][i:i + 1000], letters)
                number = np.array(kind[1][i:i + 1000])
                if number.max() >= len(self.starts):
                    grown = max(2 * len(self.starts), len(self))
                    self.starts, self.lengths = (np.resize(x, grown) for x in (self.starts, self.lengths))
                self.starts[number] = self.used + np.cumsum(length) - length
                self.lengths[number] = length
                if self.used + len(ids) > len(self.ids):
                    self.ids = np.resize(self.ids, 2 * (self.used + len(ids)))
                self.ids[self.used:self.used + len(ids)] = ids
                self.used += len(ids)
        self.letters, self.others = ([], []), ([], [])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``, the end id last; null is empty."""
        if len(self) > MAX_WORDS:
            self.forget()
        words = [self.closing_marks.sub(r" \g<0>", text or "").replace("\n", " ").split(" ") for text in texts]
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64)
        self._learn()
        length = self.lengths[numbers]
        after = np.concatenate([[0], np.cumsum(length)])
        found = self.ids[np.repeat(self.starts[numbers] - after[:-1], length) + np.arange(after[-1])]
        bounds = after[np.concatenate([[0], np.cumsum([len(w) for w in words])])]
        ids = np.insert(found, bounds[1:], np.uint32(END_ID)) if len(texts) else found
        return ids, bounds + np.arange(len(bounds))


def closing_marks(tokenizer: Tokenizer) -> re.Pattern:
    """Full stops and commas between a letter or digit and a blank, which are tokens of their own.

    Letters that the tokenizer's normaliser turns into a letter and a mark
    aren't meant: such a mark joins the full stop.  All letters are normalised
    in one text; should they not come back one by one, nothing matches.
    """
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum()]
    text = " ".join(letters)
    normal = (tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text).split(" ")
    if len(normal) != len(letters):
        return re.compile(r"(?!)")
    marked = "".join(c for c, n in zip(letters, normal) if not n[-1:].isalnum())
    return re.compile(rf"[.,](?<=[^\W_{marked}][.,])(?=[ \n]|\Z)")


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's encoder of a tokenizer file."""
    return WordIds(path)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, list[str | None]]]:
    """(first row, end row, texts) of about a megabyte of whole texts each; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    row, before = 0, 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield row, end, column.slice(row, end - row).to_pylist()
        row, before = end, ends[end - 1]
