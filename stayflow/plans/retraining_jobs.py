"""Length-of-stay models in time: with what is known after one day, and refitted as months go by."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.diagnosis import categorize
from stayflow.ml import train as tr
from stayflow.ml.store import ModelStore
from stayflow.operators.sampling import train_test_split
from stayflow.operators.stays import distinct_stays
from stayflow.plans import features
from stayflow.session import persist_shared, shared_dir
from stayflow.sources.tables import Tables

LABEL = "length_of_stay_days"
GENERALIST = {"generalist": tr.LOS_MODELS["generalist"]}
#: Codes are assigned after discharge, so models for the first day go without a diagnosis.
EARLY_TEXT_INPUTS = ("gender", "admission_type", "insurance")
CUTOFFS = (dt.date(2022, 7, 1), dt.date(2023, 1, 1), dt.date(2023, 7, 1))
MONTHS_TESTED = 6


def first_day_model(spark: SparkSession, data_dir: str, out_path: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Error of the generalist with inputs of the whole stay and with those known one day after admission.

    Only stays of more than a day are predicted.  The first-day feature table
    is written to `out_path` (a new folder under the shared work folder by
    default), one row per stay; with `model_dir`, that model is saved as
    `first_day`.
    """
    tables, path = Tables(spark, data_dir), out_path or shared_dir(spark, "first-day-features")
    features.first_day_features(tables).write.parquet(path)
    report = []
    for name, rows in (("whole_stay", features.undiagnosed_features(tables)), ("first_day", spark.read.parquet(path))):
        longer = persist_shared(train_test_split(rows.where(F.col(LABEL) > 1)))
        fitted, [(_, n_train, n_test, mae, _, constant_mae)] = tr.train_los_models(tr.prepare(longer, LABEL, text=EARLY_TEXT_INPUTS), GENERALIST)
        report.append((name, n_train, n_test, mae, constant_mae))
    if model_dir:
        ModelStore(spark, model_dir).save("first_day", fitted["generalist"])
    return spark.createDataFrame(report, "inputs string, n_train bigint, n_test bigint, mae double, constant_mae double")


def as_of_split(rows: DataFrame, cutoff: dt.date, months: int = MONTHS_TESTED) -> DataFrame:
    """Stays that had ended by the cut-off to train on, those admitted in the months after it to test; no others."""
    start = F.to_timestamp_ntz(F.lit(cutoff))
    split = (F.when((F.col("admit_dt") < start) & (F.col("disch_dt") < start), "train")
             .when((F.col("admit_dt") >= start) & (F.col("admit_dt") < F.to_timestamp_ntz(F.add_months(F.lit(cutoff), months))), "test"))
    return rows.withColumn("split", split).where(F.col("split").isNotNull())


def refit(store: ModelStore, rows: DataFrame, slot: str = "generalist") -> tuple | None:
    """Fit the generalist to the `train` rows and save it as the slot's newest version, as the last step.

    Whatever fails before leaves the version in use as it is, and so does a
    lack of rows to train on.  Returns (n_train, n_test, mae, constant_mae).
    """
    if rows.where(F.col("split") == "train").isEmpty():
        return None
    fitted, [(_, n_train, n_test, mae, _, constant_mae)] = tr.train_los_models(tr.prepare(rows, LABEL), GENERALIST)
    store.save(slot, fitted["generalist"])
    return n_train, n_test, mae, constant_mae


def retrain_los_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, cutoffs: tuple[dt.date, ...] = CUTOFFS) -> DataFrame:
    """Refit the generalist at each cut-off and test it, and the model before it, on the following half year.

    All versions stay in the store; readers get the newest.  At a cut-off
    without rows to train on, the model before stays in use.
    """
    tables = Tables(spark, data_dir)
    times = distinct_stays(tables.admissions).select("hadm_id", "admit_dt", "disch_dt")
    stays = features.build_advanced_features(tables, "title").join(times, "hadm_id")
    stays = persist_shared(stays.withColumn("diagnosis_category", categorize("primary_diagnosis", "advanced")))
    store, previous, report = ModelStore(spark, model_dir or shared_dir(spark, "models")), None, []
    for cutoff in cutoffs:
        rows = as_of_split(stays, cutoff)
        error = None
        if previous is not None:
            tested = previous.score(rows.where(F.col("split") == "test"), "predicted")
            error = tested.agg(F.avg(F.abs(F.col(LABEL) - F.col("predicted")))).first()[0]
        result = refit(store, rows)
        if result is not None:
            previous = store.load("generalist")
        report.append((cutoff, *(result or (0, rows.count(), None, None)), error))
    return spark.createDataFrame(report, "cutoff date, n_train bigint, n_test bigint, mae double, constant_mae double, previous_mae double")
