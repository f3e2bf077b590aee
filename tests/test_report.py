import os

import pytest

from stayflow.plans import report_jobs
from stayflow.plans.sql import load


def test_report_writes_every_table(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    preds = report_jobs.batch_impact_report(spark, sf0001, out)
    for name in ("predictions", "metrics", "stats_by_diagnosis", "stats_by_risk_band", "forecast",
                 "forecast_summary", "scenarios"):
        assert os.path.isdir(os.path.join(out, name)), name
    written = spark.read.csv(os.path.join(out, "predictions"), header=True)
    assert written.columns == report_jobs.PREDICTION_BASE + report_jobs.PREDICTION_OPTIONAL
    assert written.count() == preds.count()


def test_missing_required_feature_stops(spark, sf0001):
    from stayflow.plans import features
    from stayflow.sources.tables import Tables
    rows = features.build_los_features(Tables(spark, sf0001), "title")
    with pytest.raises(ValueError, match="saps_ii_score"):
        report_jobs.predictions(rows)
