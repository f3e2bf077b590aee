"""Scoring, evaluation, sampling and report jobs over a data directory.

Scoring jobs take the folder of a model store.  Without one, they use the
stand-in model set (fixed formulas with the shape of trained models), which
makes routing, pricing and every report exactly checkable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.diagnosis import categorize
from stayflow.functions.expressions import severity_proxy
from stayflow.ml.store import ModelStore, models_of
from stayflow.operators import evaluation, reports, sampling, scoring
from stayflow.operators.quantiles import nearest_ranks
from stayflow.plans import features
from stayflow.plans.report_jobs import PREDICTION_BASE, PREDICTION_OPTIONAL
from stayflow.session import persist_shared, shared_dir
from stayflow.sources.sinks import write_present_columns
from stayflow.sources.tables import Tables


def advanced(spark: SparkSession, data_dir: str, diagnosis: str = "code") -> DataFrame:
    return features.build_advanced_features(Tables(spark, data_dir), diagnosis)


def scored_stays(spark: SparkSession, data_dir: str, models: scoring.ModelSet | None = None) -> DataFrame:
    """Advanced features with titles, scored by route."""
    return scoring.score_routed(advanced(spark, data_dir, "title"), models or scoring.standin_models())


def report_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored stays, stored once for reports that read them several times.

    No report needs the interaction with the heart rate; without it, chart
    events aren't read.
    """
    return persist_shared(scored_stays(spark, data_dir).drop("age_hr_interaction"))


def score_routed(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_path: str | None = None) -> DataFrame:
    """Predictions for every stay; with `out_path`, also written there as CSV with a header."""
    scored = scored_stays(spark, data_dir, models_of(spark, model_dir))
    if out_path is not None:
        scored = persist_shared(scored)
        write_present_columns(scored, out_path, PREDICTION_BASE, PREDICTION_OPTIONAL)
    return scored


def score_by_interaction(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """One prediction per stay, routed by its heart rate.  Fitted models need titles for their categories."""
    return scoring.score_by_interaction(advanced(spark, data_dir, "title" if model_dir else "code"),
                                        models_of(spark, model_dir, "interaction"))


def score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scoring.score_intervals(advanced(spark, data_dir), scoring.standin_models())
    return scored.select("hadm_id", "primary_diagnosis", "model_used", "p10", "p50", "p90",
                         F.col("length_of_stay_days").alias("actual_los"))


def write_scores(scored: DataFrame, out_dir: str) -> DataFrame:
    """Repair failed predictions, write the rows to `scores` in `out_dir`, and return them as stored.

    One row in `report` has the numbers of failed P50 and P90 predictions and
    the P90's coverage with a verdict, all counted during the write.
    """
    out, seen = out_dir.rstrip("/"), Observation()
    scoring.repair_failed_predictions(scored.observe(seen, *scoring.failure_counts())).write.parquet(f"{out}/scores")
    spark, found = scored.sparkSession, seen.get
    row = (found.get("failed_p50", 0), found.get("failed_p90", 0), found.get("p90_coverage"))
    report = spark.createDataFrame([row], "failed_p50 bigint, failed_p90 bigint, p90_coverage double")
    report.withColumn("p90_verdict", evaluation.p90_coverage_verdict(F.col("p90_coverage"))).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/scores")


def repair_failed_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Scores of every stay, 0 where a prediction failed; each row also has the batch's numbers of failures.

    Scores and report are kept in `out_dir`, a new folder under the shared
    work folder by default.
    """
    out = (out_dir or shared_dir(spark, "scores")).rstrip("/")
    rows = write_scores(scored_stays(spark, data_dir, models_of(spark, model_dir)), out)
    report = spark.read.parquet(f"{out}/report").first()
    return rows.withColumns({"failed_p50": F.lit(report.failed_p50), "failed_p90": F.lit(report.failed_p90)})


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.interval_coverage(score_intervals(spark, data_dir))


def quantile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    models = scoring.standin_models()
    rows = advanced(spark, data_dir)
    cols = {}
    for alpha, slot in ((0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
        rows = models.generalist[slot].score(rows, f"q_{slot}")
        cols[alpha] = f"q_{slot}"
    return evaluation.quantile_calibration(rows.withColumnRenamed("length_of_stay_days", "actual_los"), cols)


def stats_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stats_by_diagnosis(report_stays(spark, data_dir))


def stats_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stats_by_risk_band(report_stays(spark, data_dir))


def error_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.error_by_diagnosis(report_stays(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.regression_metrics(report_stays(spark, data_dir))


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview_predictions(report_stays(spark, data_dir))


def los_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.los_box_stats(report_stays(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_distribution(report_stays(spark, data_dir))


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return (reports.with_risk_band(advanced(spark, data_dir))
            .select("hadm_id", "primary_diagnosis", "saps_ii_score", "risk_category"))


def high_risk_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    from stayflow.ml.cohorts import cohort_sizes
    return cohort_sizes(advanced(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return (sampling.sample_rows(advanced(spark, data_dir), n)
            .select("hadm_id", "primary_diagnosis", "saps_ii_score", "length_of_stay_days", "anchor_age"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.train_test_split(advanced(spark, data_dir)).select("hadm_id", "primary_diagnosis", "split")


def readmission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_readmission_features(Tables(spark, data_dir))


def split_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_split(readmission_rows(spark, data_dir), "was_readmitted_in_30_days")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_readmission(spark, data_dir).select("hadm_id", "primary_diagnosis",
                                                    "was_readmitted_in_30_days", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    from stayflow.ml.preprocess import class_weights as weights
    train = split_readmission(spark, data_dir).where(F.col("split") == "train")
    return weights(train, "was_readmitted_in_30_days")


def standin_readmission_probability(rows: DataFrame) -> DataFrame:
    """Stand-in readmission model: min(score, 63) / 64 from the row's own columns."""
    s = severity_proxy("anchor_age", "procedure_count", "max_creatinine", "min_hemoglobin")
    return rows.withColumn("readmission_probability", F.least(s, F.lit(63)).cast("double") / F.lit(64.0))


def predict_readmission(spark: SparkSession, data_dir: str, threshold: float = 0.35, model_dir: str | None = None) -> DataFrame:
    """Readmission risk of every stay, by the classifier saved in `model_dir` or else by the stand-in formula."""
    from stayflow.operators.scoring_readmission import label_readmission
    rows = readmission_rows(spark, data_dir)
    if model_dir:
        scored = ModelStore(spark, model_dir).load("readmission").score(rows, "readmission_probability")
    else:
        scored = standin_readmission_probability(rows)
    return label_readmission(scored, threshold).select(
        "hadm_id", "primary_diagnosis", "readmission_probability", "probability_pct", "predicted_outcome")


def _test_rows_with_probability(spark, data_dir):
    return standin_readmission_probability(split_readmission(spark, data_dir).where(F.col("split") == "test"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(_test_rows_with_probability(spark, data_dir),
                                             "was_readmitted_in_30_days", "readmission_probability")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_test_rows_with_probability(spark, data_dir),
                              "was_readmitted_in_30_days", "readmission_probability")


def readmission_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = readmission_rows(spark, data_dir).withColumn("category", categorize("primary_diagnosis", "readmission"))
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("was_readmitted_in_30_days").cast("long").alias("readmitted"),
        (F.sum("was_readmitted_in_30_days") / F.count(F.lit(1))).alias("rate"))


def categorize_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Tables(spark, data_dir).d_icd_diagnoses
    return d.select("icd_code", "icd_version",
                    categorize("long_title", "serving").alias("serving_category"),
                    categorize("long_title", "readmission").alias("readmission_category"))


def unit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return persist_shared(reports.unit_stays(scored_stays(spark, data_dir), t.admissions, t.care_units))


def stay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stay_profile(unit_rows(spark, data_dir))


def exact_los_quantiles(spark: SparkSession, data_dir: str, percentiles: tuple[int, ...] = (1, 5, 10, 25, 50, 75, 90, 95, 99)) -> DataFrame:
    """Quantiles of each unit's predicted stays that are values which occur, for units of any size."""
    ranks = nearest_ranks(unit_rows(spark, data_dir), "predicted_median_los", percentiles, ["careunit"])
    return ranks.select("careunit", "percentile", F.col("quantile").alias("predicted_los"), F.col("n").alias("n_stays"), "n_below", "n_at_or_below")


def approx_stay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stay_profile(unit_rows(spark, data_dir), approximate=True)


def admission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.admission_rate(unit_rows(spark, data_dir))


def cohort_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_impact(unit_rows(spark, data_dir))


def cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_report(cohort_impact(spark, data_dir))


def interval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return (scoring.interval_quality(score_intervals(spark, data_dir))
            .select("hadm_id", "primary_diagnosis", "model_used", "p10", "p50", "p90", "collapsed", "crossed"))
