"""Language spans and toxicity, on invented words that the tests label themselves."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from stayflow.llm.language_id import _words, detect_languages, fit_language_model
from stayflow.llm.toxicity import fit_toxicity_model, score_toxicity

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ber", "ein"], "cc": ["ши", "но", "ва", "ре"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [(prose(rng, lang, 40), lang) for lang in SYLLABLES for _ in range(60)] + [(None, "aa"), ("kato", None)]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_languages_and_spans(texts, language_model):
    rng = random.Random(2)
    mixed = [prose(rng, "aa", 50), prose(rng, "bb", 30), prose(rng, "aa", 20)]
    rows = [(1, prose(rng, "aa", 5)), (2, prose(rng, "bb", 20_000)), (3, " ".join(mixed)), (4, None), (5, ""), (6, "12 !?"), (7, prose(rng, "cc", 3)), (8, "漢字"), (8, "漢字")]
    got = {r.doc_id: r for r in detect_languages(texts(rows), language_model).collect()}
    assert [got[i].lang_pred for i in range(1, 8)] == ["aa", "bb", "aa", "und", "und", "und", "cc"]
    assert got[8].lang_pred in SYLLABLES  # no language uses the script, so all stay in
    ends = [len(mixed[0]), len(mixed[0]) + 1, len(mixed[0]) + 1 + len(mixed[1]), len(" ".join(mixed))]
    assert [(s.start, s.end, s.lang) for s in got[3].lang_spans] == [(0, ends[0], "aa"), (ends[1], ends[2], "bb"), (ends[2] + 1, ends[3], "aa")]
    assert 0.5 < got[3].score < 1 and got[1].score == 1 and got[4].score == 0 and got[4].lang_spans == []


def test_letters_count_not_bytes_or_marks(texts, language_model):
    rng = random.Random(4)
    rows = [(1, prose(rng, "aa", 12) + " " + prose(rng, "cc", 8)), (2, "\u0301\u0301"), (3, "\u0301 " + prose(rng, "cc", 2))]
    got = {r.doc_id: r for r in detect_languages(texts(rows), language_model).collect()}
    assert got[1].lang_pred == "aa" and 0.5 < got[1].score < 0.7  # Cyrillic letters take two bytes each
    assert (got[2].lang_pred, got[2].score, got[2].lang_spans) == ("und", 0, [])
    assert got[3].lang_pred == "cc" and len(got[3].lang_spans) == 1


def test_a_model_without_labels_knows_no_language(texts):
    model = fit_language_model(texts([(1, "kato")]).where("doc_id > 1"))
    assert [r.lang_pred for r in detect_languages(texts([(1, "kato")]), model).collect()] == ["und"]


def test_toxic_sentences_are_learnt_from_documents(spark, texts):
    rng = random.Random(3)
    # The insults are made up: one word, and one beginning that takes any ending.
    insult = lambda: rng.choice(["zorbo", "krax" + rng.choice(SYLLABLES["aa"])])

    def document(toxic):
        sentences = [prose(rng, "aa", 8) for _ in range(rng.randrange(2, 12))]
        if toxic:
            sentences[rng.randrange(len(sentences))] += f" {insult()} mika"
        return ". ".join(sentences) + "."

    rows = [(document(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)] + [(None, 1), ("kato", None)]
    model = fit_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    held_out = [(i, document(i % 2)) for i in range(200)] + [(500, None), (501, ""), (502, "..."), (503, "Kato mi. You ZORBO mika! Kato.")]
    got = {r.doc_id: r for r in score_toxicity(texts(held_out), model).collect()}
    assert sum((got[i].score >= 0.5) == bool(i % 2) for i in range(200)) >= 196
    assert [got[i].score for i in (500, 501, 502)] == [0, 0, 0]
    assert [(s.start, s.end) for s in got[503].offending] == [(8, 23)]


def test_texts_are_taken_apart_in_little_memory():
    rows = pa.RecordBatch.from_pydict({"text": [prose(random.Random(4), "bb", 200)] * 2000})  # about 4 MB
    for _ in _words([rows.slice(0, 1)], "text"):  # makes the table of scripts
        pass
    tracemalloc.start()
    try:
        for _ in _words([rows], "text"):
            pass
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()
