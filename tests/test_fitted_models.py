"""From training to answers: models are saved, loaded again and used by every scoring job."""

import pytest
from pyspark.sql import functions as F

from stayflow.ml.store import ModelStore
from stayflow.plans import model_jobs, scoring_jobs
from stayflow.session import shared_dir


@pytest.fixture(scope="module")
def trained(spark, sf001):
    model_dir = shared_dir(spark, "test-models")
    report = model_jobs.train_los_models(spark, sf001, model_dir=model_dir).collect()
    return model_dir, report


def test_models_beat_the_median(trained):
    for row in trained[1]:
        assert row.mae < row.constant_mae, row


def test_predictions_are_written(spark, sf0001, trained):
    out = shared_dir(spark, "test-predictions")
    scored = scoring_jobs.score_routed(spark, sf0001, model_dir=trained[0], out_path=out)
    written = spark.read.csv(out, header=True)
    assert written.count() == scored.count() > 0
    assert {"predicted_median_los", "actual_los"} <= set(written.columns)


def test_a_slot_can_be_refitted(spark, trained):
    store = ModelStore(spark, shared_dir(spark, "test-models"))
    first, second = (ModelStore(spark, trained[0]).load(slot) for slot in ("generalist", "tuned"))
    store.save("generalist_p50", first)
    store.save("generalist_p50", second)
    assert ModelStore(spark, store.path).load("generalist_p50").model.getNumTrees == second.model.getNumTrees
    assert spark.read.text(f"{store.path}/manifest/*").where(F.col("value").contains("generalist_p50")).count() == 2
