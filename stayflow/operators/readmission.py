"""Per-patient stay sequences: next admission, 30-day label, episodes.

A patient's stays are ordered by admission time, ties by stay id.  The
sequence steps use `stayflow.operators.ordered`, which cuts a patient with
very many stays across tasks instead of sorting them in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.operators.ordered import range_ordered, with_next, with_previous, with_running_sum
from stayflow.operators.stays import distinct_stays


ORDER = ["admit_dt", "hadm_id"]


def next_admission(admissions: DataFrame) -> DataFrame:
    """Each stay with the admit time of the patient's following stay (ties by hadm_id)."""
    stays = range_ordered(distinct_stays(admissions).select("subject_id", "hadm_id", "admit_dt", "disch_dt"),
                          "subject_id", ORDER)
    return (with_next(stays, "subject_id", ORDER, "admit_dt", "next_admit_dt")
            .select("subject_id", "hadm_id", "admit_dt", "disch_dt", "next_admit_dt"))


def readmission_flag(next_admit, disch, days: int) -> F.Column:
    limit = F.timestamp_add("HOUR", F.lit(days * 24), disch)
    return F.when(next_admit.isNotNull() & (next_admit <= limit), 1).otherwise(0).cast("int")


def readmission_label(admissions: DataFrame, days: int = 30) -> DataFrame:
    """1 when the patient's next stay starts within `days`·24 h of discharge, else 0."""
    nxt = next_admission(admissions)
    return nxt.select("subject_id", "hadm_id", "admit_dt", "disch_dt", "next_admit_dt",
                      readmission_flag(F.col("next_admit_dt"), F.col("disch_dt"), days)
                      .alias("was_readmitted_in_30_days"))


def readmission_episodes(admissions: DataFrame, days: int = 30) -> DataFrame:
    """Chain each patient's stays into episodes linked by readmissions.

    A stay opens a new episode unless the stay before it was followed by a
    readmission.  Episode numbers and positions are running sums over the
    patient's ordered stays; episode sizes are a partial aggregation.
    """
    labelled = range_ordered(readmission_label(admissions, days), "subject_id", ORDER)
    prev = with_previous(labelled, "subject_id", ORDER, "was_readmitted_in_30_days", "_prev")
    flagged = (prev.withColumn("_new", F.when(F.col("_prev") == 1, 0).otherwise(1))
               .withColumn("_one", F.lit(1)))
    numbered = with_running_sum(flagged, "subject_id", ORDER, "_new", "episode_no")
    numbered = with_running_sum(numbered, "subject_id", ORDER, "_one", "_pos")
    sizes = numbered.groupBy("subject_id", "episode_no").agg(
        F.count(F.lit(1)).alias("episode_stays"), F.min("_pos").alias("_first"))
    return (numbered.join(sizes, ["subject_id", "episode_no"])
            .select("subject_id", "hadm_id", F.col("episode_no").cast("int"),
                    (F.col("_pos") - F.col("_first") + 1).cast("int").alias("stay_in_episode"),
                    F.col("episode_stays").cast("int")))


def prior_stay_counts(admissions: DataFrame, lookback_days: int = 365, days: int = 30) -> DataFrame:
    """Per stay: the patient's earlier stays admitted within `lookback_days`
    before it, and how many of those were followed by a readmission.

    No pairs of stays are formed.  For each stay a probe row is placed at
    admit_dt − lookback (before any stay at that instant); over the patient's
    ordered stays and probes, a running count of stays (and of readmission
    labels) read at the probe gives what lies before the window, and read at
    the stay gives what lies before the stay.
    """
    labelled = readmission_label(admissions, days).select(
        "subject_id", "hadm_id", "admit_dt", F.col("was_readmitted_in_30_days").alias("_y"))
    stays = labelled.select("subject_id", F.col("admit_dt").alias("_t"), F.lit(1).alias("_kind"),
                            "hadm_id", F.lit(1).alias("_one"), "_y")
    probes = labelled.select("subject_id",
                             F.timestamp_add("DAY", F.lit(-lookback_days), F.col("admit_dt")).alias("_t"),
                             F.lit(0).alias("_kind"), "hadm_id", F.lit(0).alias("_one"), F.lit(0).alias("_y"))
    order = ["_t", "_kind", "hadm_id"]
    both = range_ordered(stays.unionByName(probes), "subject_id", order)
    both = with_running_sum(both, "subject_id", order, "_one", "_n")
    both = with_running_sum(both, "subject_id", order, "_y", "_ys")
    at_stay = both.where(F.col("_kind") == 1).select(
        "subject_id", "hadm_id", (F.col("_n") - 1).alias("_before"), (F.col("_ys") - F.col("_y")).alias("_ybefore"))
    at_probe = both.where(F.col("_kind") == 0).select(
        "hadm_id", F.col("_n").alias("_outside"), F.col("_ys").alias("_youtside"))
    return at_stay.join(at_probe, "hadm_id").select(
        "subject_id", "hadm_id",
        (F.col("_before") - F.col("_outside")).cast("long").alias("prior_stays_365d"),
        (F.col("_ybefore") - F.col("_youtside")).cast("long").alias("prior_readmissions_365d"))
