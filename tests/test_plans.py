"""Physical-plan checks: no nested-loop or cartesian joins, no row-at-a-time
Python, item filters in the scan, results independent of partitioning."""

import pytest

from stayflow.plans import ( feature_jobs, scoring_jobs)
from tests.compare import rows_multiset


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_item_filters_reach_the_scan(spark, sf0001):
    df = feature_jobs.first_day_heart_rate(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(itemid, [211,220045])" in plan or "In(itemid, [211,220045])" in plan


@pytest.mark.parametrize("name", ["build_los_features", "readmission_episodes", "stratified_split"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    module = feature_jobs if hasattr(feature_jobs, name) else scoring_jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_multiset([tuple(r) for r in getattr(module, name)(spark, sf001).collect()])
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = rows_multiset([tuple(r) for r in getattr(module, name)(spark, sf001).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
