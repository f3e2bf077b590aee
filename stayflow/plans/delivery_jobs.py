"""From a CSV delivery of the raw tables to scored stays, by way of files.

The delivery is loaded into a versioned store, all or nothing for each
table.  Features are built from there, stored as CSV, read back and scored.
Failed predictions and the coverage of the P90 are counted while the scores
are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.ml.store import models_of
from stayflow.operators import scoring
from stayflow.plans import features
from stayflow.plans.report_jobs import read_features
from stayflow.plans.scoring_jobs import write_scores
from stayflow.session import shared_dir
from stayflow.sources.csv_tables import TableLoadError, delivered_table
from stayflow.sources.refresh import refresh_raw_tables
from stayflow.sources.sinks import export_features
from stayflow.sources.table_store import TableStore
from stayflow.sources.tables import RAW_TABLES

SCORE_COLUMNS = ["hadm_id", "primary_diagnosis", "admission_type", "insurance", "diagnosis_category", "saps_ii_score", "model_used",
                 "predicted_median_los", "predicted_p90_los", "actual_los", "prediction_failed"]


def load_csv_delivery(spark: SparkSession, csv_dir: str, store_dir: str) -> DataFrame:
    """Load a folder with one sub-folder of CSV files for each raw table; one row per table says whether it passed."""
    delivered = {name: delivered_table(spark, f"{csv_dir.rstrip('/')}/{name}", name) for name in RAW_TABLES}
    return refresh_raw_tables(delivered, TableStore(spark, store_dir))


def score_csv_delivery(spark: SparkSession, csv_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Scores of all delivered stays.

    `out_dir` (a new folder under the shared work folder by default) gets the
    `tables`, the `features`, the `scores` and a `report` with the numbers of
    failed predictions and the P90's coverage.  A table that doesn't pass
    stops the job.
    """
    out = (out_dir or shared_dir(spark, "scored-delivery")).rstrip("/")
    failed = [row.table_name for row in load_csv_delivery(spark, csv_dir, f"{out}/tables").collect() if not row.passed]
    if failed:
        raise TableLoadError(f"not loaded: {', '.join(failed)}")
    export_features(features.build_advanced_features(TableStore(spark, f"{out}/tables").tables(), "title"), f"{out}/features")
    scored = scoring.score_routed(read_features(spark, f"{out}/features"), models_of(spark, model_dir))
    return write_scores(scored, out).select(*SCORE_COLUMNS)
