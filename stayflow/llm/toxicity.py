"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if at least one of its sentences is.  Each sentence gets a
probability from its words and their beginnings; noisy-or combines them, 1 -
(1 - p1)(1 - p2)...  The weights are trained so that the combined probability
fits the documents' labels.  The same sentence scores then show where the
offending sentences are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.arrow_text import byte_table, mix, run_hashes, runs, sample_rows, text_blocks

#: Labelled documents that the weights are fitted on.
SAMPLE_DOCS = 12_000
#: A feature is used if at least this many toxic documents of the sample have it, and at least LIFT times as often as the others.
LEAST_TOXIC_DOCS = 3
LIFT = 3.0
BEGINNINGS = (4, 5, 6)
STEPS = 200
RATE = 0.1
SHRINKAGE = 1e-5
#: Sentences with at least this score are reported as offending.
OFFENDING = 0.5

_SENTENCE = ~byte_table(b".!?\n\r")
_WORD = byte_table([*range(0x61, 0x7B), *range(0x30, 0x3A), 0x27, *range(0x80, 0x100)])


@dataclass
class ToxicityModel:
    """Sorted hashes of features, their weights, and the log-odds of a sentence without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(batches: Iterable[pa.RecordBatch], column: str):
    """Rows, sentence starts, ends and bounds, and for each word its sentence and its features' hashes (one row per kind)."""
    lowered = (batch.set_column(batch.schema.get_field_index(column), column, pc.utf8_lower(batch.column(column))) for batch in batches)
    for rows, data, offsets in text_blocks(lowered, column):
        starts, ends, bounds = runs(data, offsets, _SENTENCE)
        first, last, _ = runs(data, offsets, _WORD)
        hashes = [run_hashes(data, first, last)]
        for size in BEGINNINGS:
            part = mix(run_hashes(data, first, np.minimum(first + size, last)) + np.uint64(size))
            hashes.append(np.where(last - first >= size, part, hashes[0]))
        yield rows, starts, ends, bounds, np.searchsorted(starts, first, "right") - 1, np.array(hashes)


def _marked(model_features: np.ndarray) -> np.ndarray:
    """Flags by a hash's first 16 bits, so that most words need no search."""
    flags = np.zeros(1 << 16, bool)
    flags[model_features >> np.uint64(48)] = True
    return flags


def _found(features: np.ndarray, flags: np.ndarray, sentence: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (sentence, feature) places of known features."""
    kind, word = np.nonzero(flags[hashes >> np.uint64(48)])
    values = hashes[kind, word]
    at = np.minimum(np.searchsorted(features, values), max(0, len(features) - 1))
    hit = features[at] == values if len(features) else np.zeros(0, bool)
    pairs = np.unique(sentence[word[hit]] * max(1, len(features)) + at[hit])
    return pairs // max(1, len(features)), pairs % max(1, len(features))


def _noisy_or(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """1 minus the product of 1 - score over each document's sentences; 0 without sentences."""
    sums = np.concatenate([[0], np.cumsum(np.log1p(-np.minimum(scores, 1 - 1e-12)))])
    return np.clip(-np.expm1(sums[bounds[1:]] - sums[bounds[:-1]]), 0, 1)


def fit_toxicity_model(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Weights from about `sample_docs` labelled documents; rows without text or label teach nothing."""
    rows = labelled.select(F.col(text_col).alias("text"), (F.col(label_col) > 0).alias("toxic")).where("text is not null and toxic is not null")
    sample = sample_rows(rows, sample_docs).toArrow()
    toxic, clean = sample.filter(pc.field("toxic")), sample.filter(~pc.field("toxic"))
    had = [np.zeros(0, np.uint64)]  # each toxic document's distinct features
    for _, _, _, bounds, sentence, hashes in _sentences(toxic.to_batches(), "text"):
        cuts = np.searchsorted(sentence, bounds)
        had += [np.unique(hashes[:, a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    features, count = np.unique(np.concatenate(had), return_counts=True)
    features, count = features[count >= LEAST_TOXIC_DOCS], count[count >= LEAST_TOXIC_DOCS]
    flags, others = _marked(features), np.zeros(len(features))
    for _, _, _, bounds, sentence, hashes in _sentences(clean.to_batches(), "text"):
        _, which = _found(features, flags, np.searchsorted(bounds, sentence, "right") - 1, hashes)
        others += np.bincount(which, minlength=len(features))
    features = features[count * max(1, len(clean)) >= LIFT * (others + 1) * len(toxic)]

    flags, places, which, bounds_all, sentences = _marked(features), [], [], [np.zeros(1, np.int64)], 0
    label = sample.column("toxic").to_numpy().astype(float)
    for _, starts, _, bounds, sentence, hashes in _sentences(sample.to_batches(), "text"):
        at, feature = _found(features, flags, sentence, hashes)
        places.append(at + sentences)
        which.append(feature)
        bounds_all.append(bounds[1:] + sentences)
        sentences += len(starts)
    return _trained(features, np.concatenate([np.zeros(0, np.int64), *places]), np.concatenate([np.zeros(0, np.int64), *which]), np.concatenate(bounds_all), label)


def _trained(features: np.ndarray, place: np.ndarray, which: np.ndarray, bounds: np.ndarray, label: np.ndarray) -> ToxicityModel:
    """Maximum likelihood of the documents' labels under noisy-or, by Adam over all rows."""
    weights = np.zeros(len(features) + 1)
    weights[-1] = -6.0
    doc = np.repeat(np.arange(len(label)), np.diff(bounds))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1 if len(doc) else 1):
        odds = np.bincount(place, weights[which], len(doc)) + weights[-1]
        score = 1 / (1 + np.exp(-odds))
        total = np.clip(_noisy_or(score, bounds), 1e-9, 1)
        slope = score * np.where(label > 0, 1 - 1 / total, 1.0)[doc]
        slope = np.append(np.bincount(which, slope[place], len(features)), slope.sum()) / len(label) + SHRINKAGE * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document its id, score (0 to 1) and `offending` sentences: start, end (bytes of the lower-case UTF-8 text) and score.

    NULL and empty texts have no sentences and score 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        flags = _marked(model.features)
        for rows, starts, ends, bounds, sentence, hashes in _sentences(batches, "_text"):
            place, which = _found(model.features, flags, sentence, hashes)
            scores = 1 / (1 + np.exp(-(np.bincount(place, model.weights[which], len(starts)) + model.bias)))
            bad = np.flatnonzero(scores >= OFFENDING)
            size = pc.fill_null(pc.binary_length(rows.column("_text")), 0).to_numpy(zero_copy_only=False)
            base = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(bounds, bad, "right") - 1]
            spans = pa.StructArray.from_arrays([pa.array(starts[bad] - base), pa.array(ends[bad] - base), pa.array(scores[bad])], ["start", "end", "score"])
            yield pa.RecordBatch.from_arrays([rows.column("_id"), pa.array(_noisy_or(scores, bounds)),
                                              pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, bounds), pa.int32()), spans)], [id_col, "score", "offending"])

    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return texts.mapInArrow(run, f"`{id_col}` {texts.schema['_id'].dataType.simpleString()}, score double, "
                                 "offending array<struct<start:bigint,end:bigint,score:double>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the `documents` table, learnt from `labels`.

    A fifth of the documents, chosen by a checksum of the id, is held out: the
    model learns from the labels of the others only.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out).where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity_model(documents.select("doc_id", "text").join(sample_rows(labels, SAMPLE_DOCS), "doc_id"))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
