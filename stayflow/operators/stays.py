"""Stay-level building blocks: de-duplicated stays, demographics, length of stay."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayflow.functions.expressions import days_between


def distinct_stays(admissions: DataFrame) -> DataFrame:
    """Admissions with exact repeats counted once.

    Rows that share a `hadm_id` are copies, so de-duplicating on the key alone
    is exact, and it leaves the stays hash-partitioned by `hadm_id` for the
    joins that follow.
    """
    return admissions.dropDuplicates(["hadm_id"])


def length_of_stay(admissions: DataFrame) -> DataFrame:
    """Fractional days from admission to discharge; negative values are kept."""
    return (distinct_stays(admissions)
            .select("subject_id", "hadm_id",
                    days_between("admit_dt", "disch_dt").alias("length_of_stay_days")))


def stay_demographics(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Stays joined to their patient; a stay without a patient row is dropped."""
    stays = distinct_stays(admissions).select(
        "subject_id", "hadm_id", "admit_dt", "disch_dt", "admission_type", "insurance", "careunit")
    pats = patients.select("subject_id", "gender", "anchor_age", "dod")
    return stays.join(pats, "subject_id", "inner").select(
        "subject_id", "hadm_id", "admit_dt", "disch_dt", "admission_type", "insurance",
        "careunit", "gender", "anchor_age", "dod")
