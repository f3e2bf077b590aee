"""The registered model jobs on the larger tables, checked against their laws."""

import os

import pytest

from stayflow.ml.store import ModelStore
from stayflow.plans import model_jobs
from stayflow.session import shared_dir
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.1")


def test_quantile_models_are_calibrated_and_beat_constants(spark, sf01):
    store = shared_dir(spark, "test-models")
    rows = model_jobs.train_quantile_models(spark, sf01, model_dir=store).collect()
    assert [r.alpha for r in rows] == [0.1, 0.5, 0.9]
    for r in rows:
        assert abs(r.share_below - r.alpha) <= 0.05
        assert r.pinball < r.constant_pinball
    manifest = ModelStore(spark, store).load_manifest()
    assert {"generalist_p10", "generalist_p50", "generalist_p90"} <= set(manifest)


def test_uncertainty_on_held_out_rows(spark, sf01):
    rows = model_jobs.evaluate_uncertainty(spark, sf01).collect()
    assert [r.alpha for r in rows] == [0.1, 0.25, 0.5, 0.75, 0.9]
    assert 70 <= rows[0].coverage_pct <= 90
    for r in rows:
        assert abs(r.share_below - r.alpha) <= 0.05
