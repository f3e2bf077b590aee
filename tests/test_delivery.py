"""Versioned tables, CSV files and scores of a CSV delivery. Rows and texts here are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stayflow.operators.scoring import ExprScorer, ModelSet, score_routed, standin_models
from stayflow.plans import data_jobs, scoring_jobs
from stayflow.sources.table_store import TableStore

TEXTS = ["a", "", None, " lead", "trail ", "a,b", 'say "hi"', '"', '""', "\\", "a\\", '\\"x', "l1\nl2", "l1\r\nl2", "cr\ronly", "\n", "#c", "é😀 x", "007", "NULL", "\t", " ", "a\\nb"]


def test_an_interrupted_load_leaves_the_old_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.current() == {}
    store.publish({"a": spark.range(3), "b": spark.range(5)})
    before, reader = store.current(), store.tables()
    with pytest.raises(PySparkException):
        store.publish({"a": spark.range(9), "b": spark.range(9).select(F.raise_error(F.lit("lost")).alias("id"))})
    assert store.current() == before and store.read("a").count() == 3
    store.publish({"a": spark.range(7)})
    assert store.read("a").count() == 7 and store.read("b").count() == 5
    assert reader.a.count() == store.read("a", before["a"]).count() == 3 and len(store.history()) == 2


def test_failed_predictions_are_counted_and_set_to_zero(spark, sf0001, tmp_path):
    def broken(value, below):
        return ExprScorer(lambda: F.when(F.col("anchor_age") < below, F.lit(value).cast("double")).otherwise(F.lit(2.0)))
    models = ModelSet({"p50": broken(None, 40), "p90": broken("NaN", 60)})
    rows = scoring_jobs.advanced(spark, sf0001, "title")
    young, middle = (rows.where(F.col("anchor_age") < age).count() for age in (40, 60))
    scored = scoring_jobs.write_scores(score_routed(rows, models), str(tmp_path / "out")).collect()
    report = spark.read.parquet(str(tmp_path / "out" / "report")).first()
    assert 0 < young < middle and (report.failed_p50, report.failed_p90) == (young, middle)
    assert sum(r.prediction_failed for r in scored) == middle
    assert {r.predicted_p90_los for r in scored if r.prediction_failed} == {0.0} and {r.predicted_median_los for r in scored if r.anchor_age >= 40} == {2.0}


def test_the_repair_job_reports_its_counts(spark, sf0001):
    rows = scoring_jobs.repair_failed_predictions(spark, sf0001).collect()
    assert {(r.prediction_failed, r.failed_p50, r.failed_p90) for r in rows} == {(False, 0, 0)} and standin_models()


def test_refresh_writes_what_it_reports(spark, sf0001, tmp_path):
    for _ in range(2):
        report = data_jobs.refresh_raw_tables(spark, sf0001, str(tmp_path / "store")).collect()
    store = TableStore(spark, str(tmp_path / "store"))
    assert all(r.passed and store.read(r.table_name).count() == r.rows_written for r in report) and len(store.history()) == 2
