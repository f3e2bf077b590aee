"""Model properties on small synthetic data built in the tests."""

import itertools
import math
import random

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from stayflow.ml.explain import explain_rows, saved_trees
from stayflow.ml.preprocess import Preprocessor
from stayflow.ml.quantile import fit_quantile_boost
from stayflow.ml.store import GBTScorer, ModelStore, QuantileScorer
from stayflow.ml.trees import Tree, ensemble_predict, tree_shap
from stayflow.operators.sampling import stratified_split
from stayflow.session import shared_dir


def _path_value(tree: Tree, x, subset, node=0):
    """f_S(x): follow x on features in S, else average children by training share."""
    if tree.is_leaf(node):
        return tree.value[node]
    f = tree.feature[node]
    l, r = tree.left[node], tree.right[node]
    if f in subset:
        return _path_value(tree, x, subset, l if x[f] <= tree.threshold[node] else r)
    c = tree.count[node]
    return (tree.count[l] * _path_value(tree, x, subset, l) + tree.count[r] * _path_value(tree, x, subset, r)) / c


def _brute_shap(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += w * (_path_value(tree, x, set(s) | {i}) - _path_value(tree, x, set(s)))
    return phi


def test_tree_shap_equals_brute_force():
    # A made-up tree that splits twice on feature 0 and once on features 1 and 2.
    t = Tree(feature=[0, 1, 0, -1, -1, 2, -1, -1, -1], threshold=[0.5, 1.0, 0.2, 0, 0, 3.0, 0, 0, 0],
             left=[1, 3, 7, -1, -1, 2, -1, -1, -1], right=[5, 4, 8, -1, -1, 6, -1, -1, -1],
             value=[0, 0, 0, 1.0, 2.0, 0, 5.0, -1.0, 4.0], count=[100, 60, 25, 20, 40, 40, 15, 10, 15])
    X = np.array([[0.1, 0.5, 9.0], [0.9, 2.0, 1.0], [0.3, 0.0, 4.0], [0.0, 5.0, 0.0]])
    phi, base = tree_shap(t, X)
    pred = ensemble_predict([t], [1.0], X)
    for row, p in zip(range(len(X)), pred):
        assert np.allclose(phi[row], _brute_shap(t, X[row], 3), atol=1e-12)
        assert math.isclose(base + phi[row].sum(), p, rel_tol=1e-12, abs_tol=1e-12)


def _synthetic(spark, n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rng.random(), rng.random()
        y = 3 * a + (2.0 if b > 0.5 else 0.0) + rng.gauss(0, 0.3)
        rows.append((i, "x" if i % 2 else None, [a, b, rng.random()], y))
    return spark.createDataFrame(rows, "hadm_id long, primary_diagnosis string, x array<double>, label double")


def test_shap_adds_up_to_spark_predictions(spark):
    df = _synthetic(spark)
    model = GBTRegressor(maxIter=8, maxDepth=3, stepSize=0.3, seed=1).fit(df.withColumn("v", array_to_vector("x"))
                                                                          .withColumnRenamed("v", "features"))
    trees, weights = saved_trees(spark, model)
    spark_pred = {r.hadm_id: r.prediction for r in
                  model.transform(df.withColumn("features", array_to_vector("x"))).collect()}
    out = explain_rows(df, trees, weights, ["a", "b", "c"]).collect()
    by_row = {}
    for r in out:
        by_row.setdefault(r.hadm_id, []).append(r)
    assert len(by_row) == 600
    for hadm, rows in by_row.items():
        total = rows[0].base_value + sum(r.contribution for r in rows)
        assert math.isclose(total, rows[0].prediction, rel_tol=1e-6)
        assert math.isclose(rows[0].prediction, spark_pred[hadm], rel_tol=1e-9)
    used = {t.feature[n] for t in trees for n in range(len(t.left)) if not t.is_leaf(n)}
    for r in out:
        if {"a": 0, "b": 1, "c": 2}[r.feature_name] not in used:
            assert r.contribution == 0.0


def test_quantile_booster_is_calibrated_and_round_trips(spark):
    df = _synthetic(spark, 2000, 5)
    train, test = df.where("hadm_id % 4 <> 0"), df.where("hadm_id % 4 = 0")
    pre = Preprocessor([], [], "advanced")
    for alpha in (0.1, 0.9):
        m = fit_quantile_boost(train, alpha, features="x", rounds=10, depth=2, rate=0.3, min_rows=20)
        share = test.agg(F.avg((F.col("label") <= m.expression(F.col("x"))).cast("double"))).first()[0]
        assert abs(share - alpha) < 0.06
        store = ModelStore(spark, shared_dir(spark, "test-store"))
        store.save(f"generalist_p{int(alpha * 100)}", QuantileScorer(m, pre))
        back = store.load(f"generalist_p{int(alpha * 100)}").model
        a = [r[0] for r in test.select(m.expression(F.col("x"))).collect()]
        b = [r[0] for r in test.select(back.expression(F.col("x"))).collect()]
        assert a == b


def test_gbt_scorer_round_trips(spark):
    rows = spark.createDataFrame([(float(i % 50), i % 7, float(i % 5) * 0.5, 10.0, 5.0, 20.0, "F" if i % 3 else "M",
                                   "URGENT", "Private", "Sepsis", float(i % 50) / 5 + (i % 7)) for i in range(300)],
                                 "anchor_age double, procedure_count int, max_creatinine double, min_hemoglobin double, "
                                 "age_hr_interaction double, saps_ii_score double, gender string, admission_type string, "
                                 "insurance string, primary_diagnosis string, label double")
    from stayflow.ml.preprocess import fit_preprocessor
    pre = fit_preprocessor(rows)
    data = rows.withColumn("v", array_to_vector(pre.features_expr()))
    model = GBTRegressor(featuresCol="v", maxIter=5, maxDepth=3).fit(data)
    scorer = GBTScorer(model, pre, log_label=False)
    store = ModelStore(spark, shared_dir(spark, "test-store"))
    store.save("generalist_p50", scorer)
    again = store.model_set().slot("generalist", "p50")
    a = [r.p for r in scorer.score(rows, "p").select("p").collect()]
    b = [r.p for r in again.score(rows, "p").select("p").collect()]
    assert a == b


def test_stratified_split_takes_exact_share(spark):
    rows = [(i, None if i % 5 == 0 else "t", int(i % 7 == 0)) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "hadm_id long, primary_diagnosis string, y int")
    out = stratified_split(df, "y", bins=16).groupBy("y", "split").count().collect()
    counts = {(r.y, r.split): r["count"] for r in out}
    for label in (0, 1):
        n = sum(v for (y, _), v in counts.items() if y == label)
        assert counts[(label, "test")] == math.floor(0.2 * n + 0.5)


def test_routing_with_a_fitted_model_scores_each_row_once(spark):
    from stayflow.ml.preprocess import fit_preprocessor
    from stayflow.operators.scoring import ExprScorer, ModelSet, score_intervals
    rows = spark.createDataFrame([(i, float(i % 50), i % 7, 1.0, 10.0, 5.0, float(i % 60), "F", "URGENT", "Private",
                                   "Sepsis", float(i % 50) / 5) for i in range(200)],
                                 "hadm_id long, anchor_age double, procedure_count int, max_creatinine double, "
                                 "min_hemoglobin double, age_hr_interaction double, saps_ii_score double, gender string, "
                                 "admission_type string, insurance string, primary_diagnosis string, label double")
    pre = fit_preprocessor(rows)
    model = GBTRegressor(featuresCol="v", maxIter=3, maxDepth=2).fit(rows.withColumn("v", array_to_vector(pre.features_expr())))
    gbt = GBTScorer(model, pre)
    models = ModelSet({"p50": gbt}, {"p50": ExprScorer(lambda: F.lit(99.0))})
    got = {r.hadm_id: r for r in score_intervals(rows, models, actual_col=None).collect()}
    direct = {r.hadm_id: r.p for r in gbt.score(rows, "p").collect()}
    assert len(got) == 200
    for h, r in got.items():
        if r.model_used == "Specialist":
            assert r.p10 == r.p50 == r.p90 == 99.0
        else:
            assert r.p10 == r.p50 == r.p90 == max(0.0, direct[h])
    assert {r.model_used for r in got.values()} == {"Specialist", "Generalist"}
