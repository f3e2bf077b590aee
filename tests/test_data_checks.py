import pytest
from pyspark.sql import functions as F

from stayflow.plans import data_jobs
from stayflow.plans.sql import load
from tests.compare import assert_same

JOBS = ["item_coverage", "top_items", "vitals_diagnostics", "late_events_report", "raw_quality_report"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, duck001, name):
    df = getattr(data_jobs, name)(spark, sf001)
    assert assert_same(df, duck001, load(name)) > 0


def test_approx_percentiles_within_rank_tolerance(spark, sf001, duck001):
    got = {(r.table_name, r.itemid): r for r in data_jobs.approx_vital_percentiles(spark, sf001).collect()}
    for table in ("chartevents", "labevents"):
        rows = duck001.sql(f"SELECT itemid, list(valuenum ORDER BY valuenum) FROM {table} "
                           "WHERE valuenum IS NOT NULL GROUP BY itemid").fetchall()
        assert {k for k in got if k[0] == table} == {(table, i) for i, _ in rows}
        for itemid, values in rows:
            r = got[(table, itemid)]
            n = len(values)
            assert r.n_values == n
            for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert ranks, (table, itemid, q, v)
                assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_vitals_diagnostics_lists_top_items_when_absent(spark):
    # Made-up chart events without any heart-rate item.
    rows = [(1, 1, 1, None, None, None, item, None, 1.0, None, None) for item in (5, 5, 6, 7, 7, 7)]
    df = spark.createDataFrame(rows, "subject_id long, hadm_id long, stay_id long, caregiver_id string, "
                                     "charttime timestamp_ntz, storetime timestamp_ntz, itemid int, value string, "
                                     "valuenum double, valueuom string, warning short")
    from stayflow.operators.quality import vitals_diagnostics
    out = vitals_diagnostics(df).orderBy(F.col("item_rank").asc_nulls_first()).collect()
    assert out[0].row_type == "coverage" and out[0].verdict == "absent" and out[0].total_rows == 6
    assert [(r.item_rank, r.itemid, r.row_count) for r in out[1:]] == [(1, 7, 3), (2, 5, 2), (3, 6, 1)]
