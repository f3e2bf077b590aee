"""Per-stay aggregates over lab results and bedside chart events.

Item filters are applied before any join or aggregation so that Parquet
pushdown skips unwanted rows (the items sit inside conditional aggregates,
from which Catalyst does not push filters).  Window joins use
`salted_join`, since one stay can hold a large share of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.expressions import add_hours
from stayflow.operators.skew import DEFAULT_HOT_ROWS, salted_join
from stayflow.operators.stays import distinct_stays

# Item ids of the measurements the features use.
CREATININE = 50912
HEMOGLOBIN = 51222
HEART_RATE_ITEMS = (220045, 211)
HEART_RATE = 220045
SYSTOLIC_BP = 220210
TEMPERATURE_C = 220277
BICARBONATE = 50882
POTASSIUM = 50821


def lab_extremes(labevents: DataFrame, creatinine: int = CREATININE,
                 hemoglobin: int = HEMOGLOBIN) -> DataFrame:
    """Per stay, over all its lab rows: highest creatinine and lowest hemoglobin."""
    labs = (labevents.where(F.col("hadm_id").isNotNull()
                            & F.col("itemid").isin(creatinine, hemoglobin))
            .select("hadm_id", "itemid", "valuenum"))
    return labs.groupBy("hadm_id").agg(
        F.max(F.when(F.col("itemid") == creatinine, F.col("valuenum"))).alias("max_creatinine"),
        F.min(F.when(F.col("itemid") == hemoglobin, F.col("valuenum"))).alias("min_hemoglobin"))


def window_events(stays: DataFrame, events: DataFrame, hours: int = 24,
                  hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Events of each stay with admit_dt <= charttime <= admit_dt + `hours`.

    `stays` needs hadm_id and admit_dt (one row per stay).  Both window ends
    are included, even past discharge.  Events with NULL hadm_id or charttime
    never match.
    """
    ev = events.where(F.col("hadm_id").isNotNull() & F.col("charttime").isNotNull())
    joined = salted_join(ev, stays.select("hadm_id", "admit_dt"), "hadm_id",
                         hot_rows=hot_rows)
    return joined.where((F.col("charttime") >= F.col("admit_dt"))
                        & (F.col("charttime") <= add_hours("admit_dt", hours)))


def known_events(stays: DataFrame, events: DataFrame, hours: int = 24, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Events of each stay that had been stored by `hours` hours after its admission."""
    ev = events.where(F.col("hadm_id").isNotNull() & F.col("storetime").isNotNull())
    joined = salted_join(ev, stays.select("hadm_id", "admit_dt"), "hadm_id", hot_rows=hot_rows)
    return joined.where(F.col("storetime") <= add_hours("admit_dt", hours))


def first_day_events(admissions: DataFrame, chartevents: DataFrame, hours: int = 24,
                     **skew) -> DataFrame:
    """Each stay's chart events in its first `hours` hours, repeats kept."""
    stays = distinct_stays(admissions)
    ev = chartevents.select("hadm_id", "charttime", "itemid", "valuenum")
    return (window_events(stays, ev, hours, **skew)
            .select("hadm_id", "admit_dt", "charttime", "itemid", "valuenum"))


def first_day_heart_rate(admissions: DataFrame, chartevents: DataFrame,
                         items=HEART_RATE_ITEMS, hours: int = 24, **skew) -> DataFrame:
    """Per stay, the mean first-day heart rate over the pooled heart-rate items."""
    ev = (chartevents.where(F.col("itemid").isin(*items))
          .select("hadm_id", "charttime", "valuenum"))
    return (window_events(distinct_stays(admissions), ev, hours, **skew)
            .groupBy("hadm_id").agg(F.avg("valuenum").alias("avg_heart_rate")))


def first_day_vital_extremes(admissions: DataFrame, chartevents: DataFrame,
                             heart_rate: int = HEART_RATE, systolic: int = SYSTOLIC_BP,
                             temperature: int = TEMPERATURE_C, hours: int = 24,
                             **skew) -> DataFrame:
    """Per stay, first-day min/max heart rate and systolic pressure, max temperature."""
    ev = (chartevents.where(F.col("itemid").isin(heart_rate, systolic, temperature))
          .select("hadm_id", "charttime", "itemid", "valuenum"))
    return vital_extremes_agg(window_events(distinct_stays(admissions), ev, hours, **skew),
                              heart_rate, systolic, temperature)


def vital_extremes_agg(events: DataFrame, heart_rate: int = HEART_RATE,
                       systolic: int = SYSTOLIC_BP, temperature: int = TEMPERATURE_C) -> DataFrame:
    def v(item):
        return F.when(F.col("itemid") == item, F.col("valuenum"))
    return events.groupBy("hadm_id").agg(
        F.min(v(heart_rate)).alias("min_hr"), F.max(v(heart_rate)).alias("max_hr"),
        F.min(v(systolic)).alias("min_sbp"), F.max(v(systolic)).alias("max_sbp"),
        F.max(v(temperature)).alias("max_temp_c"))


def first_day_lab_extremes(admissions: DataFrame, labevents: DataFrame,
                           bicarbonate: int = BICARBONATE, potassium: int = POTASSIUM,
                           hours: int = 24, **skew) -> DataFrame:
    """Per stay, first-day maxima of bicarbonate and potassium."""
    ev = (labevents.where(F.col("itemid").isin(bicarbonate, potassium))
          .select("hadm_id", "charttime", "itemid", "valuenum"))
    joined = window_events(distinct_stays(admissions), ev, hours, **skew)
    return joined.groupBy("hadm_id").agg(
        F.max(F.when(F.col("itemid") == bicarbonate, F.col("valuenum"))).alias("max_bicarbonate"),
        F.max(F.when(F.col("itemid") == potassium, F.col("valuenum"))).alias("max_potassium"))


def age_hr_interaction_by_stay(admissions: DataFrame, patients: DataFrame,
                               chartevents: DataFrame, **skew) -> DataFrame:
    """Per stay with a patient: age, first-day heart rate and their interaction."""
    from stayflow.functions.expressions import age_hr_interaction
    stays = (distinct_stays(admissions).select("subject_id", "hadm_id")
             .join(patients.select("subject_id", "anchor_age"), "subject_id"))
    hr = first_day_heart_rate(admissions, chartevents, **skew)
    return (stays.join(hr, "hadm_id", "left")
            .select("hadm_id", "anchor_age", "avg_heart_rate",
                    age_hr_interaction("anchor_age", "avg_heart_rate").alias("age_hr_interaction")))
