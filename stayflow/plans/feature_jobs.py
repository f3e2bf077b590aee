"""Feature jobs over a data directory (one Parquet dataset per table).

Each job takes `(spark, data_dir)` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators import diagnoses, events, readmission, stays
from stayflow.plans import features
from stayflow.sources.sinks import export_features
from stayflow.sources.tables import Tables


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.length_of_stay(Tables(spark, data_dir).admissions)


def lab_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.lab_extremes(Tables(spark, data_dir).labevents)


def first_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return events.first_day_events(t.admissions, t.chartevents)


def first_day_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return events.first_day_heart_rate(t.admissions, t.chartevents)


def procedure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return diagnoses.procedure_count(t.admissions, t.procedures_icd)


def first_day_vital_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return events.first_day_vital_extremes(t.admissions, t.chartevents)


def first_day_lab_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return events.first_day_lab_extremes(t.admissions, t.labevents)


def age_hr_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return events.age_hr_interaction_by_stay(t.admissions, t.patients, t.chartevents)


def stay_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stays.stay_demographics(t.admissions, t.patients)


def join_primary_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return diagnoses.join_primary_diagnosis(t.admissions, t.diagnoses_icd, t.d_icd_diagnoses)


def _exported(df: DataFrame, out_path: str | None) -> DataFrame:
    """With `out_path`, also write the table as CSV with a header (nothing if empty)."""
    if out_path is not None:
        export_features(df, out_path)
    return df


def build_los_features(spark: SparkSession, data_dir: str, diagnosis: str = "code",
                       out_path: str | None = None) -> DataFrame:
    return _exported(features.build_los_features(Tables(spark, data_dir), diagnosis), out_path)


def build_advanced_features(spark: SparkSession, data_dir: str, diagnosis: str = "code",
                            out_path: str | None = None) -> DataFrame:
    return _exported(features.build_advanced_features(Tables(spark, data_dir), diagnosis), out_path)


def build_readmission_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    return _exported(features.build_readmission_features(Tables(spark, data_dir)), out_path)


def next_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    return readmission.next_admission(Tables(spark, data_dir).admissions)


def readmission_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return (readmission.readmission_label(Tables(spark, data_dir).admissions)
            .select("hadm_id", "was_readmitted_in_30_days"))


def readmission_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return readmission.readmission_episodes(Tables(spark, data_dir).admissions)


def prior_stay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return readmission.prior_stay_counts(Tables(spark, data_dir).admissions)
