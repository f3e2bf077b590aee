"""Byte-level BPE: texts to token ids and back, with the merging and joining done by DuckDB inside each task.

Spark deals out the documents; every task owns an in-memory DuckDB database.
A text is split into pieces by the rule of `PATTERN`.  Each distinct piece is
laid out as rows of (piece, position, token), one for each byte.  A recursive
query joins neighbouring rows with the merge table and contracts each piece's
leftmost pair of lowest rank, for all pieces at once, until no pair of a piece
can merge.  Decoding joins the ids with the vocabulary and strings their bytes
together in order.

Ids and results equal those of the tiktoken library for the same rank file
and pattern, without special tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.arrow_text import character_sizes, fill_characters, text_blocks

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED = 400_000
#: The recursive query keeps the rows of all its steps, the square of a piece's length; longer pieces use a heap.
LONG_PIECE = 256
ROWS_A_QUERY = 50_000
#: Larger blocks look known pieces up less often, but the arrays for a block take many times its size.
BLOCK_BYTES = 1 << 20

_MERGE = """
WITH RECURSIVE steps(step, piece, pos, stop, token) AS (
    SELECT 0, piece, pos, pos + 1, token FROM pieces
    UNION ALL
    (WITH best AS (
        SELECT a.piece, min(merged::BIGINT * 1024 + a.pos) AS rank, arg_min(b.stop, merged::BIGINT * 1024 + a.pos) AS stop
        FROM steps a JOIN steps b ON a.piece = b.piece AND a.stop = b.pos
        JOIN merges ON pair = a.token::BIGINT * 4294967296 + b.token
        GROUP BY a.piece)
     SELECT step + 1, piece, pos,
            CASE WHEN pos = rank % 1024 THEN best.stop ELSE steps.stop END,
            CASE WHEN pos = rank % 1024 THEN (rank // 1024)::INTEGER ELSE token END
     FROM steps JOIN best USING (piece)
     WHERE pos <= rank % 1024 OR pos >= best.stop)),
every AS MATERIALIZED (SELECT step, piece, pos, token FROM steps)
SELECT piece, list(token ORDER BY pos) AS ids
FROM every SEMI JOIN (SELECT piece, max(step) AS step FROM every GROUP BY piece) USING (piece, step)
GROUP BY piece ORDER BY piece"""

# The database has one thread, so rows reach the aggregation in the order of the subquery;
# sorting them once is much cheaper than sorting within the aggregation.
_DECODE = """
SELECT text, string_agg(bytes, '') AS bytes
FROM (SELECT text, bytes FROM ids JOIN vocabulary USING (token) ORDER BY pos) GROUP BY text"""

_LETTER, _NUMBER, _OTHER, _SPACE, _BLANK = 1, 2, 3, 4, 5  # _SPACE: white space other than U+0020
_classes: list[np.ndarray] = []
_coders: dict[int, Coder] = {}


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, rank), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[rank] for rank in range(len(ranks))]


def _character_classes() -> np.ndarray:
    """The class of every code point, as the pattern tells them apart."""
    if not _classes:
        kinds = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}
        table = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
        table[[*range(9, 14), 0x85]] = _SPACE
        table[0x20] = _BLANK
        _classes.append(table)
    return _classes[0]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of `PATTERN` begin in texts of UTF-8 bytes."""
    table, n = _character_classes(), len(data)
    if not n:
        return np.zeros(0, np.int64)
    kind, inner = fill_characters(data, table), (data & 0xC0) == 0x80
    white = kind >= _SPACE
    head = np.zeros(n + 1, bool)
    head[offsets] = True
    before = np.zeros_like(kind)
    before[1:] = kind[:-1]
    before[head[:n]] = 0  # nothing stands before a text
    # A run of one class begins a piece, unless a blank before it belongs to it.
    start = ~white & (before != kind) & (before != _BLANK)
    # White space begins one where its run begins, and at its last character if anything follows.
    space = np.flatnonzero(white & ~inner)
    wide = data[space] >= 0xC0
    after = space + 1
    after[wide] += character_sizes(data, space[wide]) - 1
    follows = ~head[np.minimum(after, n)] & ~white[np.minimum(after, n - 1)]
    start[space] |= (before[space] < _SPACE) | follows
    start[head[:n]] = True
    # Contractions: an apostrophe that begins a piece takes the letters after it.
    quote = np.flatnonzero((data == 0x27) & start)
    ends = offsets[np.searchsorted(offsets, quote, "right")] if len(quote) else quote
    one, two = (np.where(quote + k < ends, data[np.minimum(quote + k, n - 1)], 0) for k in (1, 2))
    short = np.isin(one, list(b"stmd"))
    long = ((one == 0x72) | (one == 0x76)) & (two == 0x65) | (one == 0x6C) & (two == 0x6C)
    start[quote[short | long] + 1] = False
    for rest in (quote[short] + 2, quote[long] + 3):
        start[rest[rest < n]] = True
    return np.flatnonzero(start & ~inner)


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same contraction for one very long piece, with its pairs in a heap."""
    parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(ranks[a + b], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if parts[i] != a or j == len(parts) or parts[j] != b:
            continue
        parts[i], parts[j], after[i] = a + b, None, after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for x in (before[i], i):
            if x >= 0 and after[x] < len(parts) and (pair := parts[x] + parts[after[x]]) in ranks:
                heapq.heappush(heap, (ranks[pair], x, parts[x], parts[after[x]]))
    return [ranks[part] for part in parts if part is not None]


class Coder:
    """One worker's database, with the merge table of a vocabulary and the ids of pieces met before."""

    def __init__(self, vocabulary: list[bytes]):
        self.ranks = {token: rank for rank, token in enumerate(vocabulary)}
        self.vocabulary = pa.array(vocabulary, pa.large_binary())
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ranks[token[:k]] << 32 | self.ranks[token[k:]], rank) for rank, token in enumerate(vocabulary)
                 for k in range(1, len(token)) if token[:k] in self.ranks and token[k:] in self.ranks]
        self.base = duckdb.connect(config={"threads": 1, "memory_limit": "256MB"})
        tables = {"merges": pa.table({"pair": pa.array([p for p, _ in pairs], pa.int64()), "merged": pa.array([m for _, m in pairs], pa.int32())}),
                  "vocabulary": pa.table({"token": pa.array(range(len(vocabulary)), pa.int32()), "bytes": [token.decode("latin-1") for token in vocabulary]})}
        for name, table in tables.items():
            self.base.register("given", table)
            self.base.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.forget()

    def forget(self) -> None:
        """Remember only that each token of the vocabulary is a piece with one id."""
        n = len(self.vocabulary)
        self.pieces, self.ids, self.ends = self.vocabulary, np.arange(n, dtype=np.int32), np.arange(n + 1)

    def _merged(self, pieces: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, one after the other, and how many each has."""
        _, offsets, data = pieces.buffers()
        offsets = np.frombuffer(offsets, np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
        size = np.diff(offsets)
        found: list = [None] * len(pieces)
        for i in np.flatnonzero(size > LONG_PIECE).tolist():
            found[i] = _merge_long(pieces[i].as_py(), self.ranks)
        start, out = 0, []
        while start < len(pieces):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + ROWS_A_QUERY)) - 1)
            of = np.repeat(np.arange(start, stop), size[start:stop])
            pos = np.arange(offsets[start], offsets[stop]) - offsets[of]
            short = size[of] <= LONG_PIECE
            self.base.register("pieces", pa.table({"piece": of[short].astype(np.int32), "pos": pos[short].astype(np.int32),
                                                   "token": self.bytes[data[offsets[start] - offsets[0]:offsets[stop] - offsets[0]][short]]}))
            rows = self.base.sql(_MERGE).to_arrow_table()
            lists = rows.column("ids").combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            count = np.zeros(stop - start, np.int64)
            count[rows.column("piece").to_numpy() - start] = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            ids = lists.flatten().to_numpy()
            if (count == 0).any():  # long pieces have their place among the others
                parts = np.split(ids, np.cumsum(count)[:-1])
                parts = [found[start + i] if found[start + i] is not None else part for i, part in enumerate(parts)]
                ids, count = np.concatenate(parts), np.array([len(part) for part in parts])
            out.append((ids, count))
            start = stop
        return np.concatenate([ids for ids, _ in out]).astype(np.int32), np.concatenate([count for _, count in out])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after the other, and where each text's ids begin."""
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        distinct, which = coded.dictionary, coded.indices.to_numpy()
        if len(self.pieces) > REMEMBERED:
            self.forget()
        known = pc.index_in(distinct, value_set=self.pieces)
        new = distinct.filter(pc.is_null(known))
        if len(new):
            ids, count = self._merged(new)
            self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + np.cumsum(count)])
            place = np.full(len(distinct), -1)
            old = pc.is_valid(known).to_numpy(zero_copy_only=False)
            place[old] = pc.drop_null(known).to_numpy()
            place[~old] = len(self.pieces) + np.arange(len(new))
            self.pieces = pa.concat_arrays([self.pieces, new])
        else:
            place = known.to_numpy()
        place = place[which]
        count = self.ends[place + 1] - self.ends[place]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.ends[place] - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each text; ids outside the vocabulary stand for none."""
        count = np.diff(bounds)
        text = np.repeat(np.arange(len(count), dtype=np.int32), count)
        self.base.register("ids", pa.table({"text": text, "pos": np.arange(len(ids), dtype=np.int32), "token": ids}))
        rows = self.base.sql(_DECODE).to_arrow_table()
        texts = [b""] * len(count)
        for i, characters in zip(rows.column("text").to_pylist(), rows.column("bytes").to_pylist()):
            texts[i] = characters.encode("latin-1")
        return texts


def _coder(vocabulary) -> Coder:
    """The worker's coder for a broadcast vocabulary, kept from one task to the next."""
    key = hash(tuple(vocabulary.value))
    if key not in _coders:
        _coders.clear()
        _coders[key] = Coder(vocabulary.value)
    return _coders[key]


def _broadcast(spark: SparkSession, path: str | None):
    """A vocabulary file has a fixed size of about a megabyte."""
    return spark.sparkContext.broadcast(read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


def encode_texts(documents: DataFrame, vocabulary_path: str | None = None, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """`documents` with the token ids of each whole text instead of the text; NULL counts as an empty text.

    `vocabulary_path` defaults to `VOCABULARY_FILE` in the folder TOKENIZER_DIR.
    """
    vocabulary = _broadcast(documents.sparkSession, vocabulary_path)
    others = [c for c in documents.columns if c not in (text_col, out_col)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, text_col, BLOCK_BYTES):
            ids, bounds = _coder(vocabulary).encode(data, offsets)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)], [*others, out_col])

    schema = documents.select(*others, F.array(F.lit(0)).alias(out_col)).schema
    return documents.select(*others, text_col).mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, vocabulary_path: str | None = None, ids_col: str = "token_ids", out_col: str = "bytes") -> DataFrame:
    """`tokens` with the bytes that each list of ids stands for instead of the ids; NULL counts as an empty list."""
    vocabulary = _broadcast(tokens.sparkSession, vocabulary_path)
    others = [c for c in tokens.columns if c not in (ids_col, out_col)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            count = pc.fill_null(pc.list_value_length(rows.column(ids_col)), 0).to_numpy(zero_copy_only=False)
            ids = rows.column(ids_col).flatten().to_numpy(zero_copy_only=False)
            texts = _coder(vocabulary).decode(ids, np.concatenate([[0], np.cumsum(count)]))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.array(texts, pa.binary())], [*others, out_col])

    schema = tokens.select(*others, F.lit(b"").alias(out_col)).schema
    return tokens.select(*others, F.col(ids_col).cast("array<int>").alias(ids_col)).mapInArrow(run, schema)


def token_digests(documents: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document its number of tokens and SHA-256 digests of its ids (little-endian, 32 bits each) and of their decoded bytes.

    Encodes and decodes each block in the same task, so that ids need not be
    shipped to compare corpora that were tokenised elsewhere.
    """
    vocabulary = _broadcast(documents.sparkSession, vocabulary_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "_text", BLOCK_BYTES):
            coder = _coder(vocabulary)
            ids, bounds = coder.encode(data, offsets)
            texts, raw = coder.decode(ids, bounds), memoryview(ids.astype("<u4")).cast("B")
            digests = [hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([rows.column("_id"), pa.array(np.diff(bounds)), pa.array(digests), pa.array([hashlib.sha256(t).hexdigest() for t in texts])],
                                             [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['_id'].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the `documents` table."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
