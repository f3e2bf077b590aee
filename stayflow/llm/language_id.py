"""Language identification with spans: scripts narrow the languages, a Viterbi pass over the words decides.

Every word gets a score for each language from the n-grams of its bytes.
Languages that don't use the word's script are out.  The best path through a
document's words pays a penalty for each change of language, so single odd
words don't break a span, while a quoted passage in another language gets a
span of its own.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.arrow_text import fill_characters, runs, sample_rows, text_blocks

UNKNOWN = "und"
#: Labelled documents that the n-gram scores are fitted on.
SAMPLE_DOCS = 4_000
#: What a change of language costs, in the unit of the scores (natural logarithms).
SWITCH_PENALTY = 15.0
#: A language uses a script if at least this share of its letters is in it.
LEAST_SCRIPT_SHARE = 0.01
BUCKETS = 1 << 16
#: Text that is taken apart at once; takes about 60 times that much memory.
BLOCK_BYTES = 1 << 19
#: Words whose languages are decided at once: they need little memory, and more of them take fewer steps.
PATH_WORDS = 400_000
#: Added to the script of combining marks: they belong to words, but are no letters.
MARK = 128

# First code points of the blocks of the scripts in wide use, with their names; letters elsewhere count as "other".
SCRIPT_STARTS = [
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "oriya"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"),
    (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"),
    (0x13A0, "other"), (0x1780, "khmer"), (0x1800, "mongolian"), (0x1900, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB07, "other"), (0xFB50, "arabic"), (0xFE00, "other"),
    (0xFF21, "latin"), (0xFF5B, "other"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"), (0x32000, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})
_tables: list[np.ndarray] = []


@dataclass
class LanguageModel:
    """Languages, n-gram scores (BUCKETS x languages) and the scripts each uses (scripts + 1 x languages)."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def _scripts() -> np.ndarray:
    """Each code point's script (its place in SCRIPTS, from 1), with MARK added for combining marks; 0 if it is neither letter nor mark."""
    if not _tables:
        starts = [start for start, _ in SCRIPT_STARTS]
        places = np.array([0] + [SCRIPTS.index(name) + 1 for _, name in SCRIPT_STARTS], np.uint8)
        table = places[np.searchsorted(starts, np.arange(sys.maxunicode + 1), "right")]
        kinds = np.array([unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)])
        table[kinds == "M"] += MARK
        table[(kinds != "M") & (kinds != "L")] = 0
        _tables.append(table)
    return _tables[0]


def _words(rows: Iterable[pa.RecordBatch], column: str):
    """Rows, word starts, ends and bounds, each word's script and number of letters, and each byte's n-gram bucket. Words have a letter at least."""
    lowered = (batch.set_column(batch.schema.get_field_index(column), column, pc.utf8_lower(batch.column(column))) for batch in rows)
    for batch, data, offsets in text_blocks(lowered, column, BLOCK_BYTES):
        script = fill_characters(data, _scripts())
        starts, ends, bounds = runs(script, offsets, np.arange(256) > 0)
        count = np.concatenate([[0], np.cumsum((script > 0) & (script < MARK) & (data & 0xC0 != 0x80))])  # a character's first byte
        letters = count[ends] - count[starts]
        words = letters > 0
        starts, ends, letters, bounds = starts[words], ends[words], letters[words], np.concatenate([[0], np.cumsum(words)])[bounds]
        plain = np.zeros(len(data) + 4, np.uint32)
        plain[1:-3] = np.where(script > 0, data, 0x20)
        # Four bytes, the first of them before the word or in it.
        grams = plain[:-3] | plain[1:-2] << np.uint32(8) | plain[2:-1] << np.uint32(16) | plain[3:] << np.uint32(24)
        buckets = (grams[:len(data)] * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int32)
        yield batch, starts, ends, bounds, script[starts] % MARK if len(starts) else np.zeros(0, np.uint8), letters, buckets


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Scores from about `sample_docs` labelled documents; rows without text or label teach nothing."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    sample = sample_rows(rows, sample_docs).toArrow()
    languages = sorted(pc.unique(sample.column("lang")).to_pylist())
    counts = np.zeros((BUCKETS, len(languages)))
    used = np.zeros((len(SCRIPTS) + 1, len(languages)))
    for batch, starts, ends, bounds, script, letters, buckets in _words(sample.to_batches(), "text"):
        label = np.repeat([languages.index(x) for x in batch.column("lang").to_pylist()], np.diff(bounds)).astype(np.int64)
        size = ends - starts
        at = np.repeat(starts, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        counts += np.bincount(buckets[at].astype(np.int64) * len(languages) + np.repeat(label, size), minlength=counts.size).reshape(counts.shape)
        used += np.bincount(script.astype(np.int64) * len(languages) + label, letters, minlength=used.size).reshape(used.shape)
    if languages:
        scores = np.log((counts + 0.5) / (counts.sum(0) + 0.5 * BUCKETS))
        scores -= scores.mean(1, keepdims=True)
    else:
        scores = counts
    return LanguageModel(languages, scores.astype(np.float32), used >= LEAST_SCRIPT_SHARE * np.maximum(1, used.sum(0)))


def _best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Each word's language on the best path of its document; all documents of a block take their steps together."""
    count = np.diff(bounds)
    order = np.argsort(-count, kind="stable")
    first, longest = bounds[:-1][order], int(count.max(initial=0))
    active = np.searchsorted(-count[order], -np.arange(longest), "left")
    best = np.zeros((len(count), scores.shape[1]), np.float32)
    stay = np.ones(scores.shape, bool)  # whether the path to a word in a language comes from the same language
    other = np.zeros(len(scores), np.int64)  # the language before it otherwise
    for step in range(longest):
        n = active[step]
        at, now = first[:n] + step, best[:n]
        if step:
            other[at] = now.argmax(1)
            change = now.max(1, keepdims=True) - penalty
            stay[at] = now >= change
            now = np.maximum(now, change)
        now = now + scores[at]
        best[:n] = now - now.max(1, keepdims=True)
    path = np.zeros(len(scores), np.int64)
    language = best.argmax(1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        path[at] = language[:n]
        language[:n] = np.where(stay[at, language[:n]], language[:n], other[at])
    return path


def detect_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                     penalty: float = SWITCH_PENALTY) -> DataFrame:
    """For each document its id, main language, that language's share of the letters, and its language spans.

    `lang_spans` lists start, end (bytes of the lower-case UTF-8 text) and
    language of each span, in order.  A text that is NULL or has no letter is
    `und` with score 0 and no spans; so is every text if the model has no
    languages.  Equal shares go to the language that comes first by name.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names, many = pa.array([*model.languages, UNKNOWN]), len(model.languages)
        known = np.where(model.uses.any(1, keepdims=True), model.uses, True)  # a script that no language uses leaves all in
        held: list[tuple] = []

        def decided() -> Iterator[pa.RecordBatch]:
            count = np.concatenate([np.diff(bounds) for _, _, _, _, bounds, _, _ in held])
            paths = _best_path(np.concatenate([block[-1] for block in held]), np.concatenate([[0], np.cumsum(count)]), penalty) if many else np.zeros(0, np.int64)
            paths = np.split(paths, np.cumsum([len(block[-1]) for block in held])[:-1])
            for (ids, size, starts, ends, bounds, letters, _), path in zip(held, paths):
                docs = len(bounds) - 1
                doc = np.repeat(np.arange(docs), np.diff(bounds))
                letters = np.bincount(doc * max(1, many) + path, letters, minlength=docs * max(1, many)).reshape(docs, -1)
                total = letters.sum(1)
                main = np.where(total > 0, letters.argmax(1), many)
                new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (path[1:] != path[:-1])])[:len(doc)]
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(doc))[:len(head)] - 1
                base = np.concatenate([[0], np.cumsum(size)])[doc[head]]
                spans = pa.StructArray.from_arrays([pa.array(starts[head] - base), pa.array(ends[tail] - base), names.take(pa.array(path[head]))], ["start", "end", "lang"])
                yield pa.RecordBatch.from_arrays(
                    [ids, names.take(pa.array(main)), pa.array(letters.max(1) / np.maximum(1, total)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(head, bounds), pa.int32()), spans)], [id_col, "lang_pred", "score", "lang_spans"])
            held.clear()

        for rows, starts, ends, bounds, script, letters, buckets in _words(batches, "_text"):
            if not many:
                starts, ends, script, letters, bounds = starts[:0], ends[:0], script[:0], letters[:0], np.zeros(len(bounds), np.int64)
            scores = np.zeros((len(starts), many), np.float32)
            for k in range(many):
                sums = np.concatenate([[0], np.cumsum(model.scores[buckets, k], dtype=np.float64)])
                scores[:, k] = sums[ends] - sums[starts]
            scores[~known[script]] = -1e4
            size = pc.fill_null(pc.binary_length(rows.column("_text")), 0).to_numpy(zero_copy_only=False)
            held.append((rows.column("_id"), size, starts, ends, bounds, letters, scores))
            if sum(len(block[-1]) + len(block[1]) for block in held) > PATH_WORDS:
                yield from decided()
        if held:
            yield from decided()

    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return texts.mapInArrow(run, f"`{id_col}` {texts.schema['_id'].dataType.simpleString()}, lang_pred string, score double, "
                                 "lang_spans array<struct<start:bigint,end:bigint,lang:string>>")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the `documents` table.

    A quarter of the documents, chosen by a checksum of the id, is held out:
    the model learns from the others only.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(documents.where(~held_out))
    return detect_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans")
