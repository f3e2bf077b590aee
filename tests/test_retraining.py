"""Models of the first day and models refitted over time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from stayflow.plans import features, retraining_jobs
from stayflow.session import shared_dir
from stayflow.sources.tables import Tables


class Changed(Tables):
    """Tables of which some are replaced."""

    def __init__(self, tables, **changed):
        super().__init__(tables.spark, tables.data_dir)
        self._cache.update(changed)


def test_nothing_stored_after_the_first_day_reaches_the_features(spark, sf0001):
    tables = Tables(spark, sf0001)
    admitted = tables.admissions.select("hadm_id", "admit_dt").dropDuplicates(["hadm_id"])

    def late_ones_changed(name):
        rows = tables.get(name).join(admitted, "hadm_id", "left")
        late = F.col("storetime").isNull() | (F.col("storetime") > F.col("admit_dt") + F.expr("INTERVAL 24 HOURS"))
        return rows.withColumn("valuenum", F.when(late, F.lit(1e6)).otherwise(F.col("valuenum"))).drop("admit_dt")

    procedures = tables.procedures_icd.join(admitted, "hadm_id").where(F.col("chartdate") <= F.to_date("admit_dt")).drop("admit_dt")
    changed = Changed(tables, labevents=late_ones_changed("labevents"), chartevents=late_ones_changed("chartevents"), procedures_icd=procedures)
    early, same = (sorted(map(str, features.first_day_features(t).collect())) for t in (tables, changed))
    assert early == same and len(early) == len({r.split("hadm_id=")[1].split(",")[0] for r in early})
    whole, other = (sorted(map(str, features.undiagnosed_features(t).collect())) for t in (tables, changed))
    assert len(whole) == len(early) and whole != other


def test_first_day_model_is_compared_with_the_whole_stay(spark, sf001):
    path = shared_dir(spark, "test-first-day")
    report = {r.inputs: r for r in retraining_jobs.first_day_model(spark, sf001, path).collect()}
    assert set(report) == {"whole_stay", "first_day"}
    assert report["whole_stay"][1:3] == report["first_day"][1:3] and all(r.mae > 0 and r.n_test > 100 for r in report.values())
    assert spark.read.parquet(path).groupBy("hadm_id").count().where("count > 1").count() == 0


def test_stays_are_split_by_time(spark):
    days = [("a", "2022-06-01", "2022-06-30"), ("b", "2022-06-30", "2022-07-01"), ("c", "2022-07-01", "2022-07-02"), ("d", "2022-12-31", "2023-02-01"), ("e", "2023-01-01", "2023-01-02")]
    rows = spark.createDataFrame(days, "id string, a string, d string").selectExpr("id", "cast(a AS timestamp_ntz) AS admit_dt", "cast(d AS timestamp_ntz) AS disch_dt")
    assert {r.id: r.split for r in retraining_jobs.as_of_split(rows, dt.date(2022, 7, 1)).collect()} == {"a": "train", "c": "test", "d": "test"}
