"""BPE with word ends against the tokenizers library, on random texts made up for the test."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from stayflow.llm.word_bpe import TOKENIZER_FILE, Coder, decode_ids, encode_texts, token_digests

PARTS = ["a", "b", "s", "t", "'", "'s", "'ll", " ", "  ", "\n", "\xa0", "\x85", "\x1c", "é", "é", "́", "ß", "漢", "字", "1", "²", "!", "-", "😀", "İ", "Σ", "the", "ING", "===",
         "<|endoftext|>", "<|end", "text|>", "|"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(2000)]
    texts += [None, "", " \n", "a" * 3000, "漢字" * 700, "=" * 700 + "x", "Ein langer Satz, der sich wiederholt. " * 5000, "twice", "twice"]
    return list(enumerate(texts))


def test_ids_and_decoded_texts_equal_the_library(texts, rows, library, tokenizer_path):
    coded = encode_texts(texts(rows), tokenizer_path)
    assert "lang" in coded.columns and "text" not in coded.columns
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    assert {r.doc_id: r.token_ids for r in coded.collect()} == want
    assert {r.doc_id: r.text for r in decode_ids(coded, tokenizer_path).collect()} == {i: library.decode(ids, skip_special_tokens=False) for i, ids in want.items()}


def test_digests(texts, rows, library):
    got = {r.doc_id: tuple(r)[1:] for r in token_digests(texts(rows)).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), *(hashlib.sha256(s.encode()).hexdigest() for s in (" ".join(map(str, ids)), decoded)))


@pytest.mark.parametrize("leaf", [1, 2, 5, 30])
def test_joined_halves_equal_the_whole(library, tokenizer_path, leaf):
    rng, coder = random.Random(leaf), Coder(open(tokenizer_path, encoding="utf-8").read(), leaf)
    unsplit = ["".join(rng.choices([p for p in PARTS if not p.isspace()], k=rng.randrange(1, 50))) for _ in range(400)]
    unsplit += ["".join(rng.choices("thering", k=rng.randrange(1, 400))) for _ in range(200)]
    assert coder.encode_unsplit(unsplit) == [e.ids for e in library.encode_batch(unsplit, add_special_tokens=False)]


def test_an_empty_table_gives_no_rows(texts):
    assert token_digests(texts([(1, "a")]).where("doc_id > 1")).count() == 0
