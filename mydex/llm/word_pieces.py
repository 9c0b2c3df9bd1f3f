"""Word-piece counts of whole texts without building the pieces.

Greedy longest-match tokenisation of a word normally starts over after every
piece.  Here the vocabulary trie has failure links as in string matching: when
no longer match exists, the link leads to the state of what is left of the
word, and a count stored with the link says how many pieces were completed on
the way.  A word takes one pass over its characters.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from mydex.llm.tokenize import MAX_WORDS, text_slices

PIECE_VOCABULARY = "piece_bpe_32k.model"


class PieceCounter(dict):
    """Word -> number of its word pieces; a word that cannot be covered is one unknown piece.

    ``first`` are pieces that begin a word, ``later`` those that continue one.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        super().__init__()
        self.next: list[dict[str, int]] = [{}, {}]      # states 0 and 1: nothing read yet, or only whole pieces
        piece = [False, False]
        for root, pieces in ((0, first), (1, later)):
            for text in pieces:
                state = root
                for char in text:
                    if char not in self.next[state]:
                        self.next[state][char] = len(self.next)
                        self.next.append({})
                        piece.append(False)
                    state = self.next[state][char]
                if text:
                    piece[state] = True
        self.link, self.popped = [-1] * len(piece), [0] * len(piece)
        level = [(0, child, char) for char, child in self.next[0].items()]
        level += [(1, child, char) for char, child in self.next[1].items()]
        while level:
            following = []
            for parent, state, char in level:
                if piece[state]:
                    self.link[state], self.popped[state] = 1, 1
                else:
                    at, popped = self.link[parent], self.popped[parent]
                    while at >= 0 and char not in self.next[at]:
                        popped += self.popped[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[state], self.popped[state] = self.next[at][char], popped
                following += [(state, child, c) for c, child in self.next[state].items()]
            level = following

    def count(self, word: str) -> int:
        """Pieces of a word: links popped while reading it, then those of what is left at its end."""
        state, pieces = 0, 0
        for char in word:
            while char not in self.next[state]:
                pieces += self.popped[state]
                state = self.link[state]
                if state < 0:
                    return 1
            state = self.next[state][char]
        while state > 1:
            pieces += self.popped[state]
            state = self.link[state]
        return pieces if state == 1 else int(bool(word))

    def __missing__(self, word: str) -> int:
        self[word] = pieces = self.count(word)
        return pieces


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """Counter for the vocabulary of a SentencePiece file, whose word-initial pieces carry a mark."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return PieceCounter([p[1:] for p in pieces if p[0] == "▁"], [p for p in pieces if p[0] != "▁"])


def piece_counts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_words and n_pieces of every whole text; null and empty texts have none.

    Words end at blanks of any kind.  Words met before are looked up, up to a
    number of words a worker remembers.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in batches:
            words, pieces = [], []
            for _, _, texts in text_slices(batch.column(1)):
                if len(counter) > MAX_WORDS:
                    counter.clear()
                for text in texts:
                    own = (text or "").split()
                    words.append(len(own))
                    pieces.append(sum(map(counter.__getitem__, own)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(pieces, pa.int64())],
                ["doc_id", "n_words", "n_pieces"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-piece counts of the ``documents`` table."""
    return piece_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY))
