"""Texts of an Arrow column as flat byte arrays, so that numpy handles a block of documents at once.

Spark hands `mapInArrow` functions record batches whose text column is one
buffer of UTF-8 bytes plus offsets.  The helpers here cut such batches into
blocks of bounded size (one very long document makes a block of its own),
find runs of bytes (words) and hash them, all without creating a Python
object for each word.  A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_SYMBOLS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}
_GROWTH = 1 << 19  # the powers are kept, so there are not many more than the longest block needs


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, bytes and document offsets of blocks with about `size` bytes of text."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield (batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
                   offsets[start:stop + 1] - offsets[start])
            pa.default_memory_pool().release_unused()  # a worker would keep what its largest block took
            start = stop


def byte_table(members: bytes | Iterable[int]) -> np.ndarray:
    """A table of 256 flags, true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of `inside` bytes, and where each document's runs begin in them.

    A run never crosses from one document into the next.
    """
    member = inside[data]
    first, last = member.copy(), member.copy()
    first[1:] &= ~member[:-1]
    last[:-1] &= ~member[1:]
    heads, tails = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    first[heads], last[tails] = member[heads], member[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < n:
        steps = np.full(1 + -(-(n - 1) // _GROWTH) * _GROWTH, base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run, wherever it stands."""
    n = len(data) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum(_SYMBOLS[data] * _power("base", _BASE, n)[:n - 1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("inverse", pow(_BASE, -1, 1 << 64), n)[starts])


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Each document's sorted distinct hashes of `width` words in a row.

    A document of fewer words has its whole sequence as the only one, a
    document without words has none.
    """
    sums = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for place in range(width if len(sums) else 0):
        sums += words[place:place + len(sums)] * _PLACES[place]
    sums = mix(sums)
    sets = []
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if stop - start >= width:
            ordered = np.sort(sums[start:stop - width + 1])
            sets.append(ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))])
        elif stop > start:
            n = stop - start
            sets.append(mix((words[start:stop] * _PLACES[:n]).sum(keepdims=True) + _PLACES[width + n]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def fill_characters(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each byte, what `table` holds for its character's code point."""
    values = table[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        end = len(data) - 1
        a, b, c = (data[np.minimum(lead + k, end)].astype(np.int64) & 0x3F for k in (1, 2, 3))
        first = data[lead].astype(np.int64)
        size = character_sizes(data, lead)
        point = np.select([size == 2, size == 3], [(first & 0x1F) << 6 | a, (first & 0x0F) << 12 | a << 6 | b],
                          (first & 0x07) << 18 | a << 12 | b << 6 | c)
        values[lead] = table[np.minimum(point, len(table) - 1)]
        for k in (1, 2, 3):
            values[np.minimum(lead[size > k] + k, end)] = values[lead[size > k]]
    return values


def character_sizes(data: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Bytes of the characters that begin at `lead`, none of which is ASCII."""
    return np.where(data[lead] >= 0xF0, 4, np.where(data[lead] >= 0xE0, 3, 2))


def sample_rows(rows: DataFrame, size: int, seed: int = 17) -> DataFrame:
    """About `size` rows of a table, all of them if it has fewer: what a model is fitted on."""
    return rows.sample(min(1.0, size / max(1, rows.count())), seed)
