"""Collocations against the reference SQL, on corpora made up for the test."""

import random
from contextlib import nullcontext
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

import stayflow.llm
from stayflow.llm import collocations
from stayflow.llm.collocations import _maybe_frequent, count_phrases, find_collocations, table_shards

SQL = (Path(stayflow.llm.__file__).parent / "collocations.sql").read_text()
WORDS = ["new", "York", "city", "of", "the", "a", "é", "x-y", "I", "Zürich"]


def corpus(seed):
    rng = random.Random(seed)
    marks = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", " ; "]
    texts = ["".join(rng.choice(WORDS) + rng.choice(marks) for _ in range(rng.randrange(60))) for _ in range(120)]
    texts += ["new york city"] * 15 + [None, "", " \t ", "...", "the end " * 500, "once only"]
    return [(i, text, rng.choice(["en", "de", None])) for i, text in enumerate(texts)]


def expected(rows):
    con = duckdb.connect()
    con.register("documents", pd.DataFrame(rows, columns=["doc_id", "text", "lang"]))
    return sorted(con.sql(SQL).fetchall())


@pytest.mark.parametrize("count", [1, 3])
def test_phrases_equal_the_sql(spark, count):
    rows = corpus(count)
    shards = [spark.createDataFrame(rows[i::count], "doc_id bigint, text string, lang string").repartition(2) for i in range(count)]
    got = find_collocations(shards)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows) != []


def test_phrases_that_become_frequent_late_are_counted_in_full(spark):
    # "late pair" reaches the threshold only when its last shard has been read.
    texts = [["late pair"] * 4, ["late pair", "other words"] * 4, ["late pair"] * 3]
    shards = [spark.createDataFrame([(t,) for t in part], "text string").selectExpr("text", "xxhash64('en') AS language").repartition(3) for part in texts]
    counts = sorted((r.length, r["count"]) for r in count_phrases(shards, threshold=10, longest=2).collect())
    assert counts == [(0, 30), (1, 11), (1, 11), (2, 11)]


@pytest.mark.parametrize("threshold", [10, 1000])
def test_few_rare_phrases_are_moved_in_full(spark, threshold):
    # 20,000 rare phrases, and 50 that reach the threshold only over all tasks.
    counts = spark.range(20_500).selectExpr("xxhash64(if(id < 20000, id, -(id % 50) - 1)) AS key", "0L AS first", f"if(id < 20000, 1L, {threshold // 10}L) AS count").repartition(5)
    moved = _maybe_frequent(counts, threshold).groupBy("key").sum("count").collect()
    assert sum(r[1] == threshold for r in moved) == 50 and len(moved) < 100


def test_a_phrase_is_moved_once_for_each_of_few_tasks(spark):
    counts = spark.range(0, 4000, 1, 100).selectExpr("id % 40 AS key", "0L AS first", "1L AS count")
    moved = _maybe_frequent(counts, 10).withColumn("task", F.spark_partition_id())
    tasks = moved.groupBy("key").agg(F.countDistinct("task").alias("tasks"), F.sum("count").alias("count")).collect()
    assert [r["count"] for r in tasks] == [100] * 40
    assert max(r.tasks for r in tasks) <= 2 * spark.sparkContext.defaultParallelism


def test_counts_are_deleted_once_their_length_is_complete(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(collocations, "scratch_dir", lambda *_: nullcontext(str(tmp_path)))
    texts = spark.createDataFrame([("some words",)] * 12, "text string").selectExpr("text", "xxhash64('en') AS language")
    assert count_phrases([texts, texts], longest=2).count() == 4
    assert list(tmp_path.glob("step=*")) and not list(tmp_path.rglob("length=*/*.parquet"))


def test_an_empty_corpus_has_no_phrases(spark):
    assert find_collocations([spark.createDataFrame([], "text string, lang string")]).count() == 0


def test_shards_hold_each_row_once(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(100).repartition(5).write.parquet(path)
    shards = table_shards(spark, path, 3)
    assert len(shards) == 3 and sorted(r.id for s in shards for r in s.collect()) == list(range(100))
