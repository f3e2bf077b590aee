"""BPE with word ends: texts to token ids and back, equal to the tokenizers library for the same tokenizer file.

Text is cut where the tokenizer always splits: at white space, and between
ASCII letters and other ASCII characters.  Short pieces repeat often, so each
worker remembers their ids.  Text that nothing splits for more than
`LEAF` characters is encoded by tree concatenation: it is halved until the
parts are short, all parts are encoded as one parallel batch, and neighbours
are joined from the leaves up.  A join encodes a window around the seam
again, and doubles it until the window has a token in common with the left
part and one with the right part.  Neighbouring tokens alone decide whether a
sequence of BPE tokens is the encoding of its text, so the parts can then be
put together at these tokens, and the result is exact.  Only windows are
encoded twice, so the time grows in proportion to the text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayflow.llm.arrow_text import WHITE_SPACE, byte_table, text_blocks

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
#: Characters of a part that is encoded at once.
LEAF = 32
#: Tokens on either side of a seam that are encoded again at first; more than a part of a special token has.
REACH = 8
#: Pieces whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED = 400_000

_BREAK, _LETTER, _SIGN, _JOINED, _OTHER = range(5)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[:128] = _SIGN
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER
_KINDS[list(b"'|")] = _JOINED  # may belong to the letters after it, in contractions and special tokens
_KINDS[list(WHITE_SPACE)] = _BREAK
_coders: dict[int, Coder] = {}


@dataclass
class Part:
    """A stretch of text with its ids and each token's first character and the one after its last."""
    text: str
    ids: list[int]
    spans: list[tuple[int, int]]

    def whole(self, i: int) -> bool:
        """Whether no character has bytes in token `i` and in the one before."""
        return self.spans[i][0] >= self.spans[i - 1][1]


def _cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The pieces of all texts, and where each text's pieces begin."""
    kind = _KINDS[data]
    inside, first = kind != _BREAK, np.zeros(len(data) + 1, bool)
    before, after = kind[:-1], kind[1:]
    first[1:-1] = (before == _BREAK) | (before == _LETTER) & (after == _SIGN) | (before == _SIGN) & (after == _LETTER)
    first[offsets] = True
    first = first[:-1] & inside
    # A text that begins with white space has its first piece after it, which follows a break.
    starts, place = np.flatnonzero(first[inside]), np.flatnonzero(first)
    letters = data[inside]
    bounds = [None, pa.py_buffer(np.append(starts, len(letters)).astype(np.int64)), pa.py_buffer(letters)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), bounds), np.searchsorted(place, offsets)


class Coder:
    """One worker's tokenizer, with the ids of pieces that it met before."""

    def __init__(self, definition: str, leaf: int = LEAF):
        self.tokenizer, self.leaf = Tokenizer.from_str(definition), leaf
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        names = {i: token for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self.tokens = pa.array(tokens, pa.large_string())
        self.numbers = pa.array(map(str, range(len(tokens))), pa.large_string())
        self.size = [len(token.removesuffix(WORD_END)) for token in tokens]  # one character stands for one byte
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = [np.zeros(0, np.int32)], [0]

    def _halves(self, text: str) -> list[str]:
        if len(text) <= self.leaf:
            return [text]
        middle = len(text) // 2
        return self._halves(text[:middle]) + self._halves(text[middle:])

    def _first_common(self, ours: list[int], window: list[int]) -> tuple[int, int] | None:
        """The first token that stands at the same byte in both lists, as its place in each."""
        places, at = {}, 0
        for i, token in enumerate(ours):
            places[at, token] = i
            at += self.size[token]
        at = 0
        for i, token in enumerate(window):
            if (at, token) in places:
                return places[at, token], i
            at += self.size[token]
        return None

    def _last_common(self, ours: list[int], window: list[int]) -> tuple[int, int] | None:
        """The last token that both lists have at the same distance from their ends."""
        places, at = {}, 0
        for i in range(len(ours) - 1, -1, -1):
            places[at, ours[i]] = i
            at += self.size[ours[i]]
        at = 0
        for i in range(len(window) - 1, -1, -1):
            if (at, window[i]) in places:
                return places[at, window[i]], i
            at += self.size[window[i]]
        return None

    def join(self, left: Part, right: Part) -> Part:
        """The encoding of both texts together."""
        reach = REACH
        while True:
            i, j = max(0, len(left.ids) - reach), min(len(right.ids), reach)
            while i and not left.whole(i):
                i -= 1
            while 0 < j < len(right.ids) and not right.whole(j):
                j += 1
            start = left.spans[i][0] if i else 0
            stop = right.spans[j][0] if j < len(right.ids) else len(right.text)
            window = self.tokenizer.encode(left.text[start:] + right.text[:stop], add_special_tokens=False)
            head = self._first_common(left.ids[i:], window.ids) if i else (0, 0)
            tail = self._last_common(right.ids[:j], window.ids) if j < len(right.ids) else (j - 1, len(window.ids) - 1)
            if head and tail and (head[1] <= tail[1] or not i and j == len(right.ids)):
                kept, new, rest, shift = i + head[0], slice(head[1], tail[1] + 1), tail[0] + 1, len(left.text)
                return Part(left.text + right.text, left.ids[:kept] + window.ids[new] + right.ids[rest:],
                            left.spans[:kept] + [(start + a, start + b) for a, b in window.offsets[new]] + [(shift + a, shift + b) for a, b in right.spans[rest:]])
            reach *= 2

    def encode_unsplit(self, texts: list[str]) -> list[list[int]]:
        """Ids of long texts by tree concatenation; the leaves of all of them are one batch."""
        leaves = [self._halves(text) for text in texts]
        coded = iter(self.tokenizer.encode_batch([leaf for parts in leaves for leaf in parts], add_special_tokens=False))
        found = []
        for parts in leaves:
            level = [Part(leaf, e.ids, e.offsets) for leaf, e in zip(parts, coded)]
            while len(level) > 1:
                level = [self.join(*level[i:i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
            found.append(level[0].ids)
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after the other, and where each text's ids begin."""
        pieces, bounds = _cut_pieces(data, offsets)
        if not len(pieces):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        if len(self.known) > REMEMBERED:
            self.forget()
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [piece for piece in distinct if piece not in self.known]
        short, long = ([p for p in new if (len(p) > self.leaf) == is_long] for is_long in (False, True))
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(short, add_special_tokens=False)] + self.encode_unsplit(long)
        for piece, ids in zip(short + long, lists):
            self.known[piece] = len(self.ends) - 1
            self.ends.append(self.ends[-1] + len(ids))
        self.ids = [np.concatenate([*self.ids, np.fromiter((i for ids in lists for i in ids), np.int32)])]
        ends = np.array(self.ends)
        place = np.fromiter((self.known[piece] for piece in distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        count = ends[place + 1] - ends[place]
        total = np.concatenate([[0], np.cumsum(count)])
        return self.ids[0][np.repeat(ends[place] - total[:-1], count) + np.arange(total[-1])], total[bounds]

    def joined(self, names: pa.LargeStringArray, ids: np.ndarray, bounds: np.ndarray) -> pa.LargeStringArray:
        """What `names` has for the ids of each text, with a blank between."""
        return pc.binary_join(pa.LargeListArray.from_arrays(bounds.astype(np.int64), names.take(pa.array(ids))), pa.scalar(" ", pa.large_string()))


def _coder(definition) -> Coder:
    """The worker's coder for a broadcast tokenizer file, kept from one task to the next."""
    key = hash(definition.value)
    if key not in _coders:
        _coders.clear()
        _coders[key] = Coder(definition.value)
    return _coders[key]


def _broadcast(spark: SparkSession, path: str | None):
    """A tokenizer file has a fixed size of a few megabytes."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(json.dumps(json.load(file)))


def encode_texts(documents: DataFrame, tokenizer_path: str | None = None, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """`documents` with the token ids of each whole text instead of the text.

    NULL counts as an empty text, which has no ids; rows that repeat are
    encoded alike.  `tokenizer_path` defaults to `TOKENIZER_FILE` in the
    folder TOKENIZER_DIR.
    """
    definition = _broadcast(documents.sparkSession, tokenizer_path)
    others = [c for c in documents.columns if c not in (text_col, out_col)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, text_col):
            ids, bounds = _coder(definition).encode(data, offsets)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)], [*others, out_col])

    schema = documents.select(*others, F.array(F.lit(0)).alias(out_col)).schema
    return documents.select(*others, text_col).mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, tokenizer_path: str | None = None, ids_col: str = "token_ids", out_col: str = "text") -> DataFrame:
    """`tokens` with the tokens' names, separated by blanks, instead of their ids; NULL counts as an empty list."""
    definition = _broadcast(tokens.sparkSession, tokenizer_path)
    others = [c for c in tokens.columns if c not in (ids_col, out_col)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            count = pc.fill_null(pc.list_value_length(rows.column(ids_col)), 0).to_numpy(zero_copy_only=False)
            ids = rows.column(ids_col).flatten().to_numpy(zero_copy_only=False)
            coder = _coder(definition)
            texts = coder.joined(coder.tokens, ids, np.concatenate([[0], np.cumsum(count)]))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), texts.cast(pa.string())], [*others, out_col])

    schema = tokens.select(*others, F.lit("").alias(out_col)).schema
    return tokens.select(*others, F.col(ids_col).cast("array<int>").alias(ids_col)).mapInArrow(run, schema)


def token_digests(documents: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document its number of tokens and SHA-256 digests of its ids (in decimal, separated by blanks) and of their decoded text.

    Encodes and decodes each block in the same task, so that ids need not be
    shipped to compare corpora that were tokenised elsewhere.  NULL counts as
    an empty text.
    """
    definition = _broadcast(documents.sparkSession, tokenizer_path)

    def digests(texts: pa.LargeStringArray) -> pa.Array:
        return pa.array([hashlib.sha256(text).hexdigest() for text in texts.cast(pa.large_binary()).to_pylist()], pa.string())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "_text"):
            coder = _coder(definition)
            ids, bounds = coder.encode(data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column("_id"), pa.array(np.diff(bounds)), digests(coder.joined(coder.numbers, ids, bounds)), digests(coder.joined(coder.tokens, ids, bounds))],
                                             [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['_id'].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the `documents` table."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
