"""Reports over scored stays: per-category and per-band statistics, unit
profiles, admission rates and cohort costs.  Each is one aggregation; only
the aggregated rows ever leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.currency import format_currency
from stayflow.functions.expressions import risk_band, round_half_up
from stayflow.operators.quantiles import exact_quantiles
from stayflow.operators.stays import distinct_stays



def with_risk_band(scored: DataFrame, score_col: str = "saps_ii_score") -> DataFrame:
    return scored.withColumn("risk_category", risk_band(score_col))


def group_stats(scored: DataFrame, by: str, value: str = "predicted_median_los",
                score_col: str = "saps_ii_score") -> DataFrame:
    """Mean, sample deviation and count of `value`, and mean score, per group (2 decimals)."""
    return scored.groupBy(by).agg(
        round_half_up(F.avg(value), 2).alias("mean_los"),
        round_half_up(F.stddev_samp(value), 2).alias("std_los"),
        F.count(F.lit(1)).alias("n_rows"),
        round_half_up(F.avg(score_col), 2).alias("mean_saps"))


def stats_by_diagnosis(scored: DataFrame) -> DataFrame:
    return group_stats(scored, "diagnosis_category")


def stats_by_risk_band(scored: DataFrame) -> DataFrame:
    banded = with_risk_band(scored) if "risk_category" not in scored.columns else scored
    return group_stats(banded.where(F.col("risk_category").isNotNull()), "risk_category")


def error_by_diagnosis(scored: DataFrame, actual: str = "actual_los",
                       pred: str = "predicted_median_los", min_rows: int = 10) -> DataFrame:
    """MAE per category with more than `min_rows` rows (counted before NULLs
    are dropped) and at least one valid pair."""
    valid = F.col(actual).isNotNull() & F.col(pred).isNotNull()
    agg = scored.groupBy("diagnosis_category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(valid).alias("n_valid"),
        F.avg(F.when(valid, F.abs(F.col(actual) - F.col(pred)))).alias("mae"))
    return (agg.where((F.col("_n") > min_rows) & (F.col("n_valid") >= 1))
            .select("diagnosis_category", "mae", "n_valid"))


def los_box_stats(scored: DataFrame, by: str = "diagnosis_category",
                  value: str = "predicted_median_los") -> DataFrame:
    """Quartiles (interpolated), 1.5·IQR whiskers and outlier count per group."""
    counts = scored.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"))
    q = exact_quantiles(scored, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, [by]).join(counts, by, "right")
    q = (q.withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("_lo", F.col("q1") - F.lit(1.5) * F.col("iqr"))
         .withColumn("_hi", F.col("q3") + F.lit(1.5) * F.col("iqr")))
    # One row per group of a bounded category set: broadcast back.
    v = F.col(value)
    tails = (scored.select(by, value).join(F.broadcast(q.select(by, "_lo", "_hi")), by)
             .groupBy(by).agg(
                 F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
                 F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
                 F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers")))
    return q.join(tails, by).select(by, "q1", "median", "q3", "whisker_low", "whisker_high",
                                    "outliers", "n_rows")


def risk_distribution(scored: DataFrame) -> DataFrame:
    """Count, percentage and mean predicted stay per non-NULL risk band."""
    banded = with_risk_band(scored) if "risk_category" not in scored.columns else scored
    agg = (banded.where(F.col("risk_category").isNotNull()).groupBy("risk_category")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("predicted_median_los").alias("mean_los")))
    # At most one row per band: a window over the whole (tiny) result is fine.
    return agg.select("risk_category", "n_rows",
                      (F.lit(100.0) * F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("pct"),
                      "mean_los")


def unit_stays(scored: DataFrame, admissions: DataFrame, care_units: DataFrame) -> DataFrame:
    """One row per scored stay with its unit, admit/discharge times and unit settings.

    Rows of one stay agree on predictions, so the first is kept.  Stays whose
    unit is NULL or unknown are left out.
    """
    per_stay = scored.select("hadm_id", "predicted_median_los", "predicted_p90_los").dropDuplicates(["hadm_id"])
    adm = distinct_stays(admissions).select("hadm_id", "careunit", "admit_dt", "disch_dt")
    units = care_units.select("careunit", "total_beds", "daily_cost", "currency")
    return per_stay.join(adm, "hadm_id").join(units, "careunit")


def mean_stays(unit_rows: DataFrame) -> DataFrame:
    """Per unit, the mean of P50: all that the occupancy forecast needs of `stay_profile`."""
    return unit_rows.groupBy("careunit").agg(F.avg("predicted_median_los").alias("mean_los"))


def stay_profile(unit_rows: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per unit: mean, median and deviation of P50, the 0.9 quantile of P90, stays.

    `approximate` uses Greenwald-Khanna sketches (rank error 1/accuracy), which
    merge in bounded memory for very large units.
    """
    moments = unit_rows.groupBy("careunit").agg(
        F.avg("predicted_median_los").alias("mean_los"),
        F.stddev_samp("predicted_median_los").alias("std_los"),
        F.count(F.lit(1)).alias("total_patients"),
        *([F.percentile_approx("predicted_median_los", 0.5, accuracy).alias("median_los"),
           F.percentile_approx("predicted_p90_los", 0.9, accuracy).alias("p90_los")] if approximate else []))
    if not approximate:
        med = exact_quantiles(unit_rows, "predicted_median_los", {"median_los": 0.5}, ["careunit"])
        p90 = exact_quantiles(unit_rows, "predicted_p90_los", {"p90_los": 0.9}, ["careunit"])
        moments = moments.join(med, "careunit").join(p90, "careunit")
    return moments.select("careunit", "mean_los", "median_los", "std_los", "p90_los", "total_patients")


def admission_rate(unit_rows: DataFrame) -> DataFrame:
    """Admissions per day per unit by three methods.

    typical: 0.1 per bed; data: stays over whole days spanned (at least 1);
    heuristic: n / max(n·mean_los / (0.8·365·beds), 365), as historically
    defined (it mixes years and days; prefer the data rate).
    """
    agg = unit_rows.groupBy("careunit").agg(
        F.count(F.lit(1)).alias("n"), F.first("total_beds").alias("beds"),
        F.avg("predicted_median_los").alias("mean_los"),
        F.min("admit_dt").alias("first_admit"), F.max("admit_dt").alias("last_admit"))
    span_days = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_admit"), F.col("last_admit"))
                        / F.lit(86_400_000_000))
    n = F.col("n").cast("double")
    return agg.select(
        "careunit",
        (F.lit(0.1) * F.col("beds")).alias("typical_rate"),
        (n / F.greatest(span_days, F.lit(1)).cast("double")).alias("data_rate"),
        (n / F.greatest(n * F.col("mean_los") / (F.lit(0.8 * 365) * F.col("beds")), F.lit(365.0))).alias("heuristic_rate"))


def cohort_impact(unit_rows: DataFrame) -> DataFrame:
    """Patients, predicted patient-days and total cost at P50 and P90 per unit."""
    med = exact_quantiles(unit_rows, "predicted_median_los", {"median_los": 0.5}, ["careunit"])
    sums = unit_rows.groupBy("careunit").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("predicted_median_los").alias("patient_days_p50"),
        F.sum("predicted_p90_los").alias("patient_days_p90"),
        (F.sum("predicted_median_los") * F.first("daily_cost")).alias("total_cost_p50"),
        (F.sum("predicted_p90_los") * F.first("daily_cost")).alias("total_cost_p90"),
        F.avg("predicted_median_los").alias("mean_los"),
        F.first("currency").alias("currency"))
    return sums.join(med, "careunit").select(
        "careunit", "patients", "patient_days_p50", "patient_days_p90", "total_cost_p50", "total_cost_p90",
        "mean_los", "median_los", "currency")


def cost_report(impact: DataFrame) -> DataFrame:
    """Display strings of the unit cost totals in each unit's currency."""
    return impact.select(
        "careunit", "currency",
        format_currency(F.col("total_cost_p50"), F.col("currency")).alias("total_cost_p50_text"),
        format_currency(F.col("total_cost_p90"), F.col("currency")).alias("total_cost_p90_text"))


def preview_predictions(scored: DataFrame, n: int = 10) -> DataFrame:
    """The first n scored rows by stay id (a distributed top-n)."""
    return (scored.orderBy("hadm_id", F.col("primary_diagnosis").asc_nulls_first()).limit(n)
            .select("hadm_id", "primary_diagnosis", "saps_ii_score", "predicted_median_los", "predicted_p90_los"))
