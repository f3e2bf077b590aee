"""A corpus from raw documents to token ids: language, near duplicates, benchmark leaks, personal data, tokens.

Each stage takes the documents that the stage before it kept.  `run` writes
every stage's result to shared storage and reads it back, so that a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.byte_bpe import encode_texts
from stayflow.llm.decontamination import drop_contaminated
from stayflow.llm.jaccard_join import drop_near_duplicates
from stayflow.llm.language_id import UNKNOWN, detect_languages, fit_language_model
from stayflow.llm.pseudonyms import pseudonymise
from stayflow.llm.rows import broadcast_if_short, row_key
from stayflow.session import persist_shared, shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labelled ones teach; texts without letters go."""
    keyed = docs.withColumn("_key", row_key("doc_id", "text"))
    unknown = detect_languages(keyed, fit_language_model(docs), "_key").where(F.col("lang_pred") == UNKNOWN).select("_key").distinct()
    return keyed.join(broadcast_if_short(persist_shared(unknown)), "_key", "left_anti").drop("_key")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pseudonymise(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids instead of texts."""
    return encode_texts(docs).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table; the token ids of what remains."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
