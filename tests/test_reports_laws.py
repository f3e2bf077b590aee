import math

from pyspark.sql import functions as F

from stayflow.operators.scoring import repair_failed_predictions
from stayflow.plans import scoring_jobs


def test_approx_stay_profile_within_rank_tolerance(spark, sf001):
    approx = {r.careunit: r for r in scoring_jobs.approx_stay_profile(spark, sf001).collect()}
    exact = {r.careunit: r for r in scoring_jobs.stay_profile(spark, sf001).collect()}
    rows = scoring_jobs.unit_rows(spark, sf001).select("careunit", "predicted_median_los", "predicted_p90_los").collect()
    assert set(approx) == set(exact)
    for unit, r in approx.items():
        e = exact[unit]
        assert r.total_patients == e.total_patients
        assert math.isclose(r.mean_los, e.mean_los, rel_tol=1e-12)
        for col, q, got in (("predicted_median_los", 0.5, r.median_los), ("predicted_p90_los", 0.9, r.p90_los)):
            values = sorted(x[col] for x in rows if x.careunit == unit)
            n = len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def _format(amount, currency):
    # Independent formatter: round half to even, group digits, place the sign after the symbol.
    whole = round(amount)
    digits = str(abs(whole))
    sign = "-" if whole < 0 else ""
    if currency == "INR":
        head, tail = digits[:-3], digits[-3:]
        groups = []
        while len(head) > 2:
            groups.insert(0, head[-2:])
            head = head[:-2]
        if head:
            groups.insert(0, head)
        body = ",".join(groups + [tail]) if groups else tail
        return "₹" + sign + body
    body = f"{int(digits):,}"
    if currency == "EUR":
        return "€" + sign + body.replace(",", ".")
    symbol = {"USD": "$", "GBP": "£"}.get(currency)
    return (symbol if symbol else currency + " ") + sign + body


def test_cost_report_matches_plain_formatting(spark, sf001):
    impact = {r.careunit: r for r in scoring_jobs.cohort_impact(spark, sf001).collect()}
    report = scoring_jobs.cost_report(spark, sf001).collect()
    assert {r.careunit for r in report} == set(impact)
    for r in report:
        i = impact[r.careunit]
        assert r.total_cost_p50_text == _format(i.total_cost_p50, i.currency)
        assert r.total_cost_p90_text == _format(i.total_cost_p90, i.currency)


def test_repair_flags_and_zeroes_failed_rows(spark, sf001):
    scored = scoring_jobs.score_routed(spark, sf001)
    # Made-up failures: every tenth stay gets an unusable prediction.
    broken = scored.withColumn(
        "predicted_median_los",
        F.when(F.col("hadm_id") % 10 == 0, F.lit(float("nan"))).otherwise(F.col("predicted_median_los")))
    fixed = repair_failed_predictions(broken)
    agg = fixed.agg(F.count_if("prediction_failed").alias("failed"),
                    F.count_if(F.col("hadm_id") % 10 == 0).alias("want"),
                    F.count_if(F.isnan("predicted_median_los")).alias("nan"),
                    F.count_if(F.col("prediction_failed") & (F.col("predicted_median_los") != 0)).alias("nonzero")).first()
    assert agg.failed == agg.want > 0 and agg.nan == 0 and agg.nonzero == 0
    assert fixed.count() == scored.count()
    ok = repair_failed_predictions(scored).agg(F.count_if("prediction_failed")).first()[0]
    assert ok == 0
