"""Boundary cases on small rows built here (all values are made up for the tests)."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from stayflow.functions.currency import format_currency
from stayflow.functions.diagnosis import categorize
from stayflow.functions.expressions import risk_band, severity_proxy
from stayflow.operators import events, readmission, reports, scoring
from stayflow.operators.diagnoses import join_primary_diagnosis, procedure_count
from stayflow.operators.skew import salted_join
from stayflow.operators.stays import length_of_stay, stay_demographics
from stayflow.sources.tables import RAW_SCHEMAS

T0 = dt.datetime(2022, 3, 1, 8, 0, 0)


def adm_rows(spark, rows):
    """rows: (subject_id, hadm_id, admit_dt, disch_dt)."""
    full = [(s, h, a, d, None, "EMERGENCY", None, None, None, "Medicare", None, None, "X", None, None, 0, "ICU")
            for s, h, a, d in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["admissions"])


def chart_rows(spark, rows):
    """rows: (hadm_id, charttime, itemid, valuenum)."""
    full = [(1, h, 1, None, t, None, i, None, v, None, None) for h, t, i, v in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["chartevents"])


def test_first_day_window_includes_both_ends(spark):
    adm = adm_rows(spark, [(1, 10, T0, T0 + dt.timedelta(hours=2))])
    s = dt.timedelta(seconds=1)
    ev = chart_rows(spark, [(10, T0 - s, 220045, 1.0), (10, T0, 220045, 2.0),
                            (10, T0 + dt.timedelta(hours=24), 220045, 3.0),
                            (10, T0 + dt.timedelta(hours=24) + s, 220045, 4.0)])
    got = sorted(r.valuenum for r in events.first_day_events(adm, ev).collect())
    assert got == [2.0, 3.0]
    # The same with every stay treated as hot (salted into 4 buckets).
    got = sorted(r.valuenum for r in events.first_day_events(adm, ev, hot_rows=1).collect())
    assert got == [2.0, 3.0]
    hr = events.first_day_heart_rate(adm, ev).collect()
    assert hr[0].avg_heart_rate == 2.5


def test_salted_join_equals_plain_join(spark):
    big = spark.range(0, 5000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(0, "a"), (1, "b"), (5, "c")], "k long, s string")
    plain = sorted(map(tuple, big.join(small, "k").collect()))
    salted = sorted(map(tuple, salted_join(big, small, "k", hot_rows=100).select("k", "v", "s").collect()))
    assert plain == salted
    left = sorted(map(tuple, salted_join(big, small, "k", "left", hot_rows=100).select("k", "v", "s").collect()))
    assert left == sorted(map(tuple, big.join(small, "k", "left").select("k", "v", "s").collect()))


def test_length_of_stay_and_demographics(spark):
    adm = adm_rows(spark, [(1, 10, T0, T0 + dt.timedelta(hours=36)), (1, 10, T0, T0 + dt.timedelta(hours=36)),
                           (2, 11, T0, T0 - dt.timedelta(hours=12))])
    got = {r.hadm_id: r.length_of_stay_days for r in length_of_stay(adm).collect()}
    assert got == {10: 1.5, 11: -0.5}
    pats = spark.createDataFrame([(1, "F", 70, 2020, "2017 - 2019", None)], RAW_SCHEMAS["patients"])
    assert [r.hadm_id for r in stay_demographics(adm, pats).collect()] == [10]


def test_primary_diagnosis_and_procedures(spark):
    adm = adm_rows(spark, [(1, 10, T0, T0), (1, 11, T0, T0)])
    dx = spark.createDataFrame([(1, 10, 1, "0123", 9), (1, 10, 1, "0123", 10), (1, 10, None, "9", 9),
                                (1, 11, 2, "7", 9)], RAW_SCHEMAS["diagnoses_icd"])
    titles = spark.createDataFrame([("0123", 9, "nine"), ("0123", 10, "ten")], RAW_SCHEMAS["d_icd_diagnoses"])
    got = sorted((r.hadm_id, r.icd_version, r.long_title) for r in join_primary_diagnosis(adm, dx, titles).collect()
                 if r.hadm_id == 10)
    assert got == [(10, 9, "nine"), (10, 10, "ten")]
    none = [r for r in join_primary_diagnosis(adm, dx, titles).collect() if r.hadm_id == 11]
    assert len(none) == 1 and none[0].icd_code is None
    pr = spark.createDataFrame([(1, 10, 1, dt.date(2022, 1, 1), "A", 9), (1, 10, 2, dt.date(2022, 1, 1), "A", 10),
                                (1, 10, 3, dt.date(2022, 1, 1), "B", 9)], RAW_SCHEMAS["procedures_icd"])
    assert {r.hadm_id: r.procedure_count for r in procedure_count(adm, pr).collect()} == {10: 2, 11: 0}


def test_readmission_label_gaps(spark):
    d = dt.timedelta
    rows = [(1, 1, T0, T0 + d(days=1)), (1, 2, T0 + d(days=31), T0 + d(days=32)),          # gap exactly 30 days
            (2, 3, T0, T0 + d(days=1)), (2, 4, T0 + d(days=31, seconds=1), T0 + d(days=33)),  # 30 days 1 s
            (3, 5, T0, T0 + d(days=5)), (3, 6, T0 + d(days=2), T0 + d(days=3))]              # overlap
    got = {r.hadm_id: r.was_readmitted_in_30_days for r in readmission.readmission_label(adm_rows(spark, rows)).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1, 6: 0}
    ep = {r.hadm_id: (r.episode_no, r.stay_in_episode, r.episode_stays)
          for r in readmission.readmission_episodes(adm_rows(spark, rows)).collect()}
    assert ep[1] == (1, 1, 2) and ep[2] == (1, 2, 2) and ep[3] == (1, 1, 1) and ep[4] == (2, 1, 1)


def test_scores_bands_and_categories(spark):
    df = spark.createDataFrame([(70, 2, 1.8, 9.5), (20, 0, 0.5, 15.0), (50, 1, None, 10.0)],
                               "a int, p long, c double, h double")
    assert [r.s for r in df.select(severity_proxy("a", "p", "c", "h").alias("s")).collect()] == [19, 0, 25]
    s = spark.createDataFrame([(v,) for v in (-1, 0, 15, 16, 30, 31, 100, 101)], "s int")
    assert [r.b for r in s.select(risk_band("s").alias("b")).collect()] == [
        None, "Low (0-15)", "Low (0-15)", "Medium (16-30)", "Medium (16-30)", "High (>30)", "High (>30)", None]
    texts = ["Sepsis", "Pneumonia", "Ischemic stroke", "Acute renal failure", "Kidney injury", "Knee replacement",
             "Septic shock", None]
    t = spark.createDataFrame([(x,) for x in texts], "t string")
    got = t.select(*[categorize("t", rs).alias(rs) for rs in
                     ("serving", "general", "advanced", "specialist", "readmission")]).collect()
    assert [tuple(r) for r in got] == [
        ("infection", "Infection", "Infection", "Infection", "Infection"),
        ("infection", "Respiratory", "Infection", "Infection", "Infection"),
        ("cardiovascular", "Neurological", "Other", "Other", "Neurological"),
        ("renal", "Renal", "Other", "Cardiovascular", "Renal"),
        ("renal", "Renal", "Injury", "Injury", "Injury"),
        ("other", "Orthopedic", "Other", "Other", "Other"),
        ("other", "Other", "Other", "Other", "Other"),
        ("other", "Unknown", "Other", "Other", "Other")]


def test_routing_threshold_and_nan(spark):
    df = spark.createDataFrame([(1, 40.0), (2, 41.0), (3, None), (4, float("nan"))], "id int, s double")
    got = {r.id: r.r for r in df.select("id", scoring.route_condition("s", 40).alias("r")).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False}


def test_currency_formats(spark):
    df = spark.createDataFrame([(250000.0, "INR"), (1234567.0, "EUR"), (2.5, "USD"), (1000.0, "JPY"),
                                (-12345.0, "INR"), (1234567.0, "GBP")], "a double, c string")
    got = [r.t for r in df.select(format_currency(F.col("a"), F.col("c")).alias("t")).collect()]
    assert got == ["₹2,50,000", "€1.234.567", "$2", "JPY 1,000", "₹-12,345", "£1,234,567"]


def test_error_by_diagnosis_group_sizes(spark):
    rows = [("a", 1.0, 2.0)] * 10 + [("b", 1.0, 2.0)] * 11 + [("c", 3.0, 1.0)]
    df = spark.createDataFrame(rows, "diagnosis_category string, actual_los double, predicted_median_los double")
    assert [r.diagnosis_category for r in reports.error_by_diagnosis(df).collect()] == ["b"]
    st = {r.diagnosis_category: r.std_los for r in reports.group_stats(df.withColumn("saps_ii_score", F.lit(1)),
                                                                       "diagnosis_category").collect()}
    assert st["c"] is None


def _request_frame(spark, bodies):
    return spark.createDataFrame([(i, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)],
                                 "request_id long, received_at timestamp_ntz, body string")


BASE = {"anchor_age": 60, "gender": "F", "admission_type": "URGENT", "insurance": "Private",
        "primary_diagnosis": "Sepsis", "procedure_count": 1, "max_creatinine": 1.0, "min_hemoglobin": 11.0,
        "saps_ii_score": 20}


# Invented patients on both sides of the routing threshold (a score above 40 goes to the specialist):
# (age, gender, type, insurance, diagnosis, procedures, creatinine, hemoglobin, score, heart rate, cost, route)
PATIENTS = [
    (18, "F", "URGENT", "Medicaid", "Appendicitis", 1, 0.6, 13.4, 0, 99, 1111, "Generalist"),
    (91, "M", "ELECTIVE", "Other", "Cataract", 0, 1.5, 12.1, 39.9, 61, 640, "Generalist"),
    (64, "M", "EMERGENCY", "Private", "Burns of both hands", 6, 1.4, 10.7, 40, 101, 5150, "Generalist"),
    (64, "M", "EMERGENCY", "Private", "Burns of both hands", 6, 1.4, 10.7, 40.1, 101, 5150, "Specialist"),
    (52, "F", "EMERGENCY", "Medicare", "Septic shock", 9, 6.2, 6.9, 131, 152, 7300, "Specialist"),
    (37, "F", "URGENT", "Other", "Migraine", 0, None, None, 12, None, 830, None),
]
KEYS = ["anchor_age", "gender", "admission_type", "insurance", "primary_diagnosis", "procedure_count",
        "max_creatinine", "min_hemoglobin", "saps_ii_score", "avg_heart_rate", "average_daily_patient_cost"]


def test_patient_sequences_across_partitions(spark):
    import random as _r
    rng = _r.Random(12)
    rows, t = [], T0
    # A made-up patient with 400 stays (some at the same admit time) and a few small ones.
    for h in range(1, 401):
        t = t + dt.timedelta(days=rng.choice([0, 5, 20, 31, 45]))
        rows.append((1, h, t, t + dt.timedelta(days=rng.choice([1, 3]))))
    for s in range(2, 30):
        rows.append((s, 1000 + s, T0, T0 + dt.timedelta(days=2)))
    adm = adm_rows(spark, rows)
    got = {r.hadm_id: r.next_admit_dt for r in readmission.next_admission(adm).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[2], r[1]))
    want = {}
    for a, b in zip(ordered, ordered[1:] + [None]):
        want[a[1]] = b[2] if b is not None and b[0] == a[0] else None
    assert got == want
    eps = {r.hadm_id: (r.episode_no, r.stay_in_episode, r.episode_stays)
           for r in readmission.readmission_episodes(adm).collect()}
    expect, prev_label, counts = {}, None, {}
    for a in ordered:
        if prev_label is None or prev_label[0] != a[0]:
            ep, pos = 1, 1
        elif prev_label[1] == 1:
            pos += 1
        else:
            ep, pos = ep + 1, 1
        nxt = want[a[1]]
        label = int(nxt is not None and nxt <= a[3] + dt.timedelta(days=30))
        expect[a[1]] = (ep, pos)
        counts[(a[0], ep)] = counts.get((a[0], ep), 0) + 1
        prev_label = (a[0], label)
    for r in ordered:
        assert eps[r[1]] == expect[r[1]] + (counts[(r[0], expect[r[1]][0])],)


def test_prior_stay_counts_for_a_patient_across_partitions(spark):
    import random as _r
    rng = _r.Random(5)
    rows, t = [], T0
    # A made-up patient with 300 stays, some at the same instant, and two small patients.
    for h in range(1, 301):
        t = t + dt.timedelta(days=rng.choice([0, 3, 10, 40, 200]))
        rows.append((1, h, t, t + dt.timedelta(days=2)))
    rows += [(2, 900, T0, T0 + dt.timedelta(days=1)), (3, 901, T0, T0 + dt.timedelta(days=1))]
    adm = adm_rows(spark, rows)
    labels = {r.hadm_id: r.was_readmitted_in_30_days for r in readmission.readmission_label(adm).collect()}
    got = {r.hadm_id: (r.prior_stays_365d, r.prior_readmissions_365d)
           for r in readmission.prior_stay_counts(adm).collect()}
    for s, h, a, _ in rows:
        prior = [r for r in rows if r[0] == s and (r[2], r[1]) < (a, h) and r[2] >= a - dt.timedelta(days=365)]
        assert got[h] == (len(prior), sum(labels[r[1]] for r in prior)), h


def test_null_keys_are_spread_in_a_salted_join(spark):
    big = spark.range(4000).selectExpr("if(id % 2 = 0, null, 7) k", "id v")
    small = spark.createDataFrame([(7, "s"), (None, "t")], "k int, s string")
    rows = salted_join(big, small, "k", "left", hot_rows=100)
    assert sorted((r.k, r.s) for r in rows.where("k is not null").collect()) == [(7, "s")] * 2000
    assert rows.where("k is null and s is null").count() == 2000
