"""Coded diagnoses and procedures per stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.operators.stays import distinct_stays


def primary_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Distinct (hadm_id, icd_code, icd_version) of seq_num = 1 rows."""
    return (diagnoses.where(F.col("seq_num") == 1)
            .select("hadm_id", "icd_code", "icd_version").distinct())


def join_primary_diagnosis(admissions: DataFrame, diagnoses: DataFrame,
                           dictionary: DataFrame) -> DataFrame:
    """Each stay with its primary code(s) and title; stays without one keep NULLs."""
    stays = distinct_stays(admissions).select("hadm_id")
    titles = dictionary.select("icd_code", "icd_version", "long_title").dropDuplicates(["icd_code", "icd_version"])
    return (stays.join(primary_diagnoses(diagnoses), "hadm_id", "left")
            .join(titles, ["icd_code", "icd_version"], "left")
            .select("hadm_id", "icd_code", "icd_version", "long_title"))


def procedure_counts(procedures: DataFrame) -> DataFrame:
    """Distinct procedure codes per stay that has procedures (version ignored)."""
    return (procedures.select("hadm_id", "icd_code").distinct()
            .groupBy("hadm_id").agg(F.count("icd_code").alias("procedure_count")))


def procedure_count(admissions: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per stay, distinct procedure codes (version ignored); 0 when none."""
    counts = procedure_counts(procedures)
    return (distinct_stays(admissions).select("hadm_id")
            .join(counts, "hadm_id", "left")
            .select("hadm_id", F.coalesce("procedure_count", F.lit(0).cast("long")).alias("procedure_count")))
