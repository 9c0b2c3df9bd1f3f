"""Token files, packing and word-piece counts against direct encoding."""

from __future__ import annotations

import os
import sys
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mydex.llm import packing, token_files, word_pieces
from mydex.llm.tokenize import default_tokenizer, word_ids


@pytest.fixture(scope="module")
def encoded(odd_documents):
    """doc_id -> ids, end id last, by encoding each whole text at once."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
            for r in odd_documents.collect()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip_from_any_position(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == (1000 * bits + 7) // 8
    assert (token_files.unpack(packed, bits, 0, 1000) == ids).all()
    assert (token_files.unpack(packed, bits, 331, 77) == ids[331:408]).all()


def test_token_files_hold_every_id_in_order(spark, odd_documents, encoded, tmp_path):
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_blocks(odd_documents, path, default_tokenizer())
    got = sorted(tuple(r) for r in token_files.token_digests(spark, path).collect())
    start, want = 0, []
    for doc, ids in sorted(encoded.items()):
        want.append((doc, start, len(ids), crc(ids)))
        start += len(ids)
    assert got == want
    assert {r.doc_id: r.ids for r in token_files.read_token_blocks(spark, path).collect()} == encoded


def test_every_id_is_packed_once(odd_documents, encoded):
    rows = packing.pack_documents(odd_documents, default_tokenizer()).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert r.ids_crc32 == crc(encoded[r.doc_id][r.start:r.start + r.length])
        assert r.doc_tokens == len(encoded[r.doc_id])
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {d: len(i) for d, i in encoded.items()} == {d: gapless(p) for d, p in pieces.items()}
    assert max(map(gapless, sequences.values())) <= packing.SEQUENCE
    assert len(sequences) == -(-sum(map(len, encoded.values())) // packing.SEQUENCE)


def gapless(runs):
    """The end of runs (start, length) that follow each other from 0."""
    end = 0
    for start, length in sorted(runs):
        assert start == end and length > 0
        end += length
    return end


def test_first_fit_decreasing_equals_linear_search():
    lengths = np.random.default_rng(2).integers(1, 101, 300)
    sequence, offset = packing.first_fit_decreasing(lengths, 100)
    used = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((k for k, u in enumerate(used) if u + lengths[i] <= 100), len(used))
        used += [0] * (at == len(used))
        assert (sequence[i], offset[i]) == (at, used[at])
        used[at] += lengths[i]


def greedy(word, first, later):
    """Longest matches from the left; None where nothing matches."""
    pieces, at = 0, 0
    while at < len(word):
        known = later if at else first
        end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
        if end is None:
            return 1
        pieces, at = pieces + 1, end
    return pieces


def test_piece_counts_equal_greedy_matching():
    rng = np.random.default_rng(3)
    text = lambda k: "".join(rng.choice(list("abc"), k))
    first = {text(rng.integers(1, 6)) for _ in range(25)}
    later = {text(rng.integers(1, 6)) for _ in range(25)} | {"a"}
    counter = word_pieces.PieceCounter(first, later)
    for word in {text(rng.integers(0, 14)) for _ in range(3000)}:
        assert counter[word] == greedy(word, first, later), word


def test_document_piece_counts(odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.PIECE_VOCABULARY)
    counter = word_pieces.piece_counter(path)
    want = {(r.doc_id, len((r.text or "").split()), sum(counter[w] for w in (r.text or "").split()))
            for r in odd_documents.collect()}
    assert {tuple(r) for r in word_pieces.piece_counts(odd_documents, path).collect()} == want


def test_ids_after_every_letter_equal_the_library():
    """Each letter and digit of Unicode before a full stop and a comma, within made-up words."""
    encoder = word_ids(default_tokenizer())
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum()]
    texts = [f"{c}. a{c}, {c}{c}." for c in letters]
    want = Tokenizer.from_file(default_tokenizer()).encode_batch(texts, add_special_tokens=False)
    for i in range(0, len(texts), 10_000):
        ids, bounds = encoder.encode(texts[i:i + 10_000])
        for k in range(len(bounds) - 1):
            assert ids[bounds[k]:bounds[k + 1]].tolist() == [*want[i + k].ids, 1], texts[i + k]
