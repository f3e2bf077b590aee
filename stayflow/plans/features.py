"""Per-stay feature tables for the length-of-stay and readmission models.

One lazy plan per table: stays de-duplicated on `hadm_id`, every per-stay
aggregate computed before it is joined (so nothing fans out under a wide
grouping), and all joins keyed on `hadm_id` so the shuffles line up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.expressions import add_hours, age_hr_interaction, days_between, severity_proxy
from stayflow.operators.diagnoses import primary_diagnoses, procedure_counts
from stayflow.operators.events import (CREATININE, HEART_RATE_ITEMS, HEMOGLOBIN, first_day_heart_rate, known_events,
                                       lab_extremes)
from stayflow.operators.readmission import readmission_label
from stayflow.operators.stays import distinct_stays
from stayflow.sources.tables import Tables

INPUT_COLUMNS = ["gender", "anchor_age", "admission_type", "insurance", "primary_diagnosis",
                 "procedure_count", "max_creatinine", "min_hemoglobin", "age_hr_interaction"]


def emitted_primary_diagnosis(diagnoses: DataFrame, dictionary: DataFrame,
                              diagnosis: str = "code") -> DataFrame:
    """Distinct (hadm_id, primary_diagnosis) with the code or the title emitted."""
    if diagnosis not in ("code", "title"):
        raise ValueError("diagnosis must be 'code' or 'title'")
    prim = primary_diagnoses(diagnoses)
    if diagnosis == "code":
        return prim.select("hadm_id", F.col("icd_code").alias("primary_diagnosis")).distinct()
    titles = (dictionary.select("icd_code", "icd_version", "long_title")
              .dropDuplicates(["icd_code", "icd_version"]))
    return (prim.join(titles, ["icd_code", "icd_version"], "left")
            .select("hadm_id", F.col("long_title").alias("primary_diagnosis")).distinct())


def _patient_stays(t: Tables) -> DataFrame:
    return (distinct_stays(t.admissions)
            .select("subject_id", "hadm_id", "admit_dt", "disch_dt", "admission_type", "insurance")
            .join(t.patients.select("subject_id", "gender", "anchor_age"), "subject_id"))


def _with_measurements(stays: DataFrame, procs: DataFrame, labs: DataFrame, hr: DataFrame) -> DataFrame:
    return (stays.join(procs, "hadm_id", "left")
            .join(labs, "hadm_id", "left")
            .join(hr, "hadm_id", "left")
            .withColumn("procedure_count", F.coalesce("procedure_count", F.lit(0).cast("long")))
            .withColumn("age_hr_interaction", age_hr_interaction("anchor_age", "avg_heart_rate")))


def stay_inputs(t: Tables, diagnosis: str = "code", **skew) -> DataFrame:
    """Stays with a patient row plus every model input (no label)."""
    diag = emitted_primary_diagnosis(t.diagnoses_icd, t.d_icd_diagnoses, diagnosis)
    return _with_measurements(_patient_stays(t).join(diag, "hadm_id", "left"), procedure_counts(t.procedures_icd),
                              lab_extremes(t.labevents), first_day_heart_rate(t.admissions, t.chartevents, **skew))


def build_los_features(t: Tables, diagnosis: str = "code", **skew) -> DataFrame:
    """The length-of-stay table: one row per stay and distinct primary diagnosis."""
    rows = stay_inputs(t, diagnosis, **skew)
    return rows.select("subject_id", "hadm_id",
                       days_between("admit_dt", "disch_dt").alias("length_of_stay_days"),
                       *INPUT_COLUMNS)


def with_severity_proxy(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "saps_ii_score",
        severity_proxy("anchor_age", "procedure_count", "max_creatinine", "min_hemoglobin"))


def build_advanced_features(t: Tables, diagnosis: str = "code", **skew) -> DataFrame:
    """Length-of-stay features plus the severity proxy used for routing."""
    return with_severity_proxy(build_los_features(t, diagnosis, **skew))


def _one_row_per_stay(rows: DataFrame) -> DataFrame:
    return with_severity_proxy(rows.select("subject_id", "hadm_id", days_between("admit_dt", "disch_dt").alias("length_of_stay_days"),
                                           *[c for c in INPUT_COLUMNS if c != "primary_diagnosis"]))


def undiagnosed_features(t: Tables, **skew) -> DataFrame:
    """The advanced feature table without diagnoses, which makes it one row per stay."""
    return _one_row_per_stay(_with_measurements(_patient_stays(t), procedure_counts(t.procedures_icd), lab_extremes(t.labevents),
                                                first_day_heart_rate(t.admissions, t.chartevents, **skew)))


def first_day_features(t: Tables, hours: int = 24, **skew) -> DataFrame:
    """The same table from what was known `hours` hours after admission.

    Results count from the time they were stored, so late entries about the
    first day stay out, as do those without a storage time.  Procedures have
    only a date and count up to the day of admission.
    """
    stays = distinct_stays(t.admissions)
    labs = t.labevents.where(F.col("itemid").isin(CREATININE, HEMOGLOBIN)).select("hadm_id", "itemid", "valuenum", "storetime")
    rates = t.chartevents.where(F.col("itemid").isin(*HEART_RATE_ITEMS)).select("hadm_id", "charttime", "valuenum", "storetime")
    known = known_events(stays, rates, hours, **skew)
    in_window = known.where((F.col("charttime") >= F.col("admit_dt")) & (F.col("charttime") <= add_hours("admit_dt", hours)))
    early = t.procedures_icd.join(stays.select("hadm_id", "admit_dt"), "hadm_id").where(F.col("chartdate") <= F.to_date("admit_dt"))
    return _one_row_per_stay(_with_measurements(_patient_stays(t), procedure_counts(early), lab_extremes(known_events(stays, labs, hours, **skew)),
                                                in_window.groupBy("hadm_id").agg(F.avg("valuenum").alias("avg_heart_rate"))))


def build_readmission_features(t: Tables, days: int = 30, **skew) -> DataFrame:
    """Readmission table: the 30-day label plus the LOS inputs, with titles.

    The label is computed over all stays of a patient before the patient
    match, so a stay whose neighbour lacks a patient row is still labelled
    against it.
    """
    rows = stay_inputs(t, "title", **skew)
    label = readmission_label(t.admissions, days).select("hadm_id", "was_readmitted_in_30_days")
    return (rows.join(label, "hadm_id", "inner")
            .select("subject_id", "hadm_id", "was_readmitted_in_30_days", *INPUT_COLUMNS))
