"""The end-to-end batch impact report.

Scores every stay once and persists the predictions (to the shared work
folder) so that each report below is one aggregation over them: accuracy,
per-category and per-band statistics, error by category, and per unit and
as-of time the occupancy forecast with costs, alerts, summaries and
scenarios.  No stay rows return to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.operators import capacity, evaluation, reports, scoring
from stayflow.plans import features
from stayflow.session import shared_dir
from stayflow.sources.csv_files import read_csv
from stayflow.sources.sinks import write_if_rows, write_present_columns
from stayflow.sources.tables import Tables

REQUIRED_FEATURES = ("primary_diagnosis", "saps_ii_score")
FEATURE_TYPES = {"subject_id": "bigint", "hadm_id": "bigint", "length_of_stay_days": "double", "anchor_age": "int", "procedure_count": "bigint",
                 "max_creatinine": "double", "min_hemoglobin": "double", "age_hr_interaction": "double", "saps_ii_score": "int",
                 "was_readmitted_in_30_days": "int"}
PREDICTION_BASE = ["subject_id", "hadm_id", "anchor_age", "gender", "admission_type", "insurance",
                   "primary_diagnosis", "diagnosis_category", "saps_ii_score", "predicted_median_los",
                   "predicted_p90_los"]
PREDICTION_OPTIONAL = ["actual_los", "procedure_count", "max_creatinine", "min_hemoglobin",
                       "age_hr_interaction", "risk_category"]


def check_features(df: DataFrame, required=REQUIRED_FEATURES) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"feature table lacks required columns: {', '.join(missing)}")
    return df


def read_features(spark: SparkSession, path: str, required=REQUIRED_FEATURES) -> DataFrame:
    """A feature CSV with a header, checked for the required columns.

    Known columns get their types by name, so codes keep their leading zeros;
    all others stay texts.
    """
    rows = check_features(read_csv(spark, path), required)
    return rows.select(*[F.col(c).cast(FEATURE_TYPES.get(c, "string")).alias(c) for c in rows.columns])


def predictions(feature_rows: DataFrame, models: scoring.ModelSet | None = None) -> DataFrame:
    scored = scoring.score_routed(check_features(feature_rows), models or scoring.standin_models())
    return reports.with_risk_band(scored).select(*PREDICTION_BASE, *PREDICTION_OPTIONAL)


def batch_impact_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        models: scoring.ModelSet | None = None, as_of=None) -> DataFrame:
    """Predictions for every stay; with `out_dir`, every report is written there too."""
    t = Tables(spark, data_dir)
    preds = predictions(features.build_advanced_features(t, "title"), models)
    if out_dir is None:
        return preds
    stored = shared_dir(spark, "predictions")
    preds.write.parquet(stored)
    preds = spark.read.parquet(stored)
    out = out_dir.rstrip("/")
    write_present_columns(preds, f"{out}/predictions", PREDICTION_BASE, PREDICTION_OPTIONAL)
    write_if_rows(evaluation.regression_metrics(preds), f"{out}/metrics")
    reports.stats_by_diagnosis(preds).write.option("header", True).csv(f"{out}/stats_by_diagnosis")
    reports.stats_by_risk_band(preds).write.option("header", True).csv(f"{out}/stats_by_risk_band")
    write_if_rows(reports.error_by_diagnosis(preds), f"{out}/error_by_diagnosis")
    as_of = list(as_of) if as_of is not None else capacity.monthly_as_of()
    rows = reports.unit_stays(preds, t.admissions, t.care_units)
    census = capacity.current_census(rows, as_of)
    forecast = capacity.occupancy_forecast(census, t.care_units, reports.stay_profile(rows), as_of)
    forecast_path = shared_dir(spark, "forecast")
    forecast.write.parquet(forecast_path)
    forecast = spark.read.parquet(forecast_path)
    costs = capacity.cost_projection(forecast, t.care_units)
    keys = ["careunit", "as_of", "day_from_now"]
    forecast.join(costs.drop("date"), keys).write.option("header", True).csv(f"{out}/forecast")
    alerts = capacity.capacity_alerts(forecast)
    write_if_rows(alerts, f"{out}/alerts")
    capacity.forecast_summary(costs, alerts).write.option("header", True).csv(f"{out}/forecast_summary")
    scen = capacity.occupancy_forecast(census, t.care_units, reports.stay_profile(rows), as_of,
                                       scenarios=capacity.SCENARIOS)
    capacity.scenario_comparison(scen).write.option("header", True).csv(f"{out}/scenarios")
    return preds
