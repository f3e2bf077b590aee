"""Byte-level BPE against the tiktoken library, on random texts made up for the test."""

import hashlib
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken

from stayflow.llm.byte_bpe import BLOCK_BYTES, PATTERN, decode_ids, encode_texts, piece_starts, read_vocabulary, token_digests

PARTS = ["a", "b", "s", "t", "'", "'s", "'ll", "'re", " ", "  ", "\n", "\t", "é", "ß", "漢", "1", "²", "!", "-", "€", "😀", "\x1c", "\x85", "the", " of", "==="]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(3000)]
    texts += [None, "", "a" * 3000, "=" * 700 + "x", "<|endoftext|>", "Ein langer Satz, der sich wiederholt. " * 5000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def reference(vocabulary_path):
    ranks = {token: rank for rank, token in enumerate(read_vocabulary(vocabulary_path))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(texts, rows, reference, vocabulary_path):
    coded = encode_texts(texts(rows), vocabulary_path)
    assert "lang" in coded.columns and "text" not in coded.columns
    ids = {r.doc_id: r.token_ids for r in coded.collect()}
    assert ids == {i: reference.encode_ordinary(t or "") for i, t in rows}
    decoded = {r.doc_id: bytes(r.bytes) for r in decode_ids(coded, vocabulary_path).collect()}
    assert decoded == {i: (t or "").encode() for i, t in rows}


def test_digests(texts, rows, reference):
    got = {r.doc_id: tuple(r)[1:] for r in token_digests(texts(rows)).collect()}
    for i, text in rows:
        ids = reference.encode_ordinary(text or "")
        assert got[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_an_empty_table_gives_no_rows(texts):
    assert token_digests(texts([(1, "a")]).where("doc_id > 1")).count() == 0


def test_a_block_is_split_in_little_memory():
    data = np.frombuffer((b"some words of a text, " * (BLOCK_BYTES // 22)), np.uint8)
    piece_starts(data[:100], np.array([0, 100]))
    tracemalloc.start()
    piece_starts(data, np.array([0, len(data)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 << 20
