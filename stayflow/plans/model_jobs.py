"""Model preparation, training, evaluation and explanation jobs.

Training rows are the advanced feature table with diagnosis titles, the
diagnosis mapped to a category by the model's rule set, and the seeded
train/test split.  They are written once to the shared checkpoint folder
(cutting the lineage of the whole feature pipeline), and every statistic and
fit reads them from there.  Each job fits on the tables as they are; nothing
is remembered between jobs but what they save to `model_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.diagnosis import categorize
from stayflow.ml import train as tr
from stayflow.ml.store import ModelStore
from stayflow.ml.preprocess import fit_preprocessor
from stayflow.operators.sampling import train_test_split
from stayflow.plans import features
from stayflow.session import persist_shared, shared_dir
from stayflow.sources.tables import Tables


def los_training_rows(spark: SparkSession, data_dir: str, ruleset: str = "advanced") -> DataFrame:
    rows = features.build_advanced_features(Tables(spark, data_dir), "title")
    rows = rows.withColumn("diagnosis_category", categorize("primary_diagnosis", ruleset))
    return persist_shared(train_test_split(rows))


def _prepared(spark: SparkSession, data_dir: str):
    rows = los_training_rows(spark, data_dir)
    pre = fit_preprocessor(rows.where(F.col("split") == "train"))
    return rows, pre


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, pre = _prepared(spark, data_dir)
    return pre.impute(rows).select("hadm_id", "primary_diagnosis", "split", "max_creatinine",
                                   "max_creatinine_missing", "min_hemoglobin", "min_hemoglobin_missing",
                                   "insurance")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, pre = _prepared(spark, data_dir)
    return pre.standardize(pre.impute(rows)).select(
        "hadm_id", "primary_diagnosis", "split", *[f"{c}_z" for c in pre.numeric])


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, pre = _prepared(spark, data_dir)
    return pre.transform(rows).select("hadm_id", "primary_diagnosis", "split", "features", "feature_names")


def prepared_los(spark: SparkSession, data_dir: str) -> tr.Prepared:
    return tr.prepare(los_training_rows(spark, data_dir), "length_of_stay_days")


def _store(spark, model_dir):
    return ModelStore(spark, model_dir or shared_dir(spark, "models"))


def train_los_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    prep = prepared_los(spark, data_dir)
    scorers, rows = tr.train_los_models(prep)
    store = _store(spark, model_dir)
    store.save("generalist", scorers["generalist"])
    store.save("tuned", scorers["tuned"])
    return spark.createDataFrame(rows, "model string, n_train long, n_test long, mae double, rmse double, "
                                       "constant_mae double")


SPECIALIST_SLOTS = {"score": "specialist_p50", "interaction": "interaction_p50"}


def train_specialist_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, cohort: str = "score") -> DataFrame:
    """Train and save the specialist for severe stays, or for those of the `interaction` cohort."""
    scorer, row = tr.train_specialist(prepared_los(spark, data_dir), cohort)
    if scorer is not None:
        _store(spark, model_dir).save(SPECIALIST_SLOTS[cohort], scorer)
    return spark.createDataFrame([row], "cohort_rows long, trained boolean, n_train long, n_test long, "
                                        "mae double, constant_mae double")


QUANTILE_SLOTS = {0.1: "generalist_p10", 0.5: "generalist_p50", 0.9: "generalist_p90"}


def _quantiles(spark, data_dir, alphas):
    prep = prepared_los(spark, data_dir)
    return prep, tr.train_quantiles(prep, alphas)


def train_quantile_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    prep, models = _quantiles(spark, data_dir, (0.1, 0.5, 0.9))
    store = _store(spark, model_dir)
    for alpha, slot in QUANTILE_SLOTS.items():
        store.save(slot, models[alpha])
    return spark.createDataFrame(tr.quantile_report(prep, models),
                                 "alpha double, n_test long, share_below double, pinball double, "
                                 "constant_pinball double")


def evaluate_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out calibration of five quantile models and P10-P90 coverage."""
    prep, models = _quantiles(spark, data_dir, (0.1, 0.25, 0.5, 0.75, 0.9))
    x = F.col("x")
    q = {a: m.model.expression(x) for a, m in models.items()}
    y = F.col("label")
    r = prep.test.agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.avg(((q[0.1] <= y) & (y <= q[0.9])).cast("double"))).alias("cov"),
        F.avg(F.abs(y - q[0.5])).alias("mae"),
        *[F.avg((y <= q[a]).cast("double")).alias(f"s{i}") for i, a in enumerate(models)]).first()
    rows = [(float(a), r.n, r[f"s{i}"], r.cov, r.mae) for i, a in enumerate(models)]
    return spark.createDataFrame(rows, "alpha double, n_test long, share_below double, coverage_pct double, "
                                       "mae_p50 double")


def _generalist(prep: tr.Prepared):
    return tr.train_los_models(prep, {"generalist": tr.LOS_MODELS["generalist"]})[0]["generalist"]


def feature_importance(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    prep = prepared_los(spark, data_dir)
    model = _generalist(prep).model
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    names = prep.pre.feature_names()
    ranked = sorted(((names[i], float(v) / total) for i, v in enumerate(imp)), key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)],
                                 "feature_rank int, feature_name string, importance double")


def explain_predictions(spark: SparkSession, data_dir: str, threshold: float = 40.0) -> DataFrame:
    """Tree Shapley contributions for every stay scoring above `threshold`,
    explaining the specialist when one could be trained, else the generalist."""
    from stayflow.ml.explain import explain_rows, saved_trees
    prep = prepared_los(spark, data_dir)
    specialist = tr.train_specialist(prep)[0] or _generalist(prep)
    trees, weights = saved_trees(spark, specialist.model)
    rows = prep.rows.where(F.col("saps_ii_score") > F.lit(threshold))
    return explain_rows(rows, trees, weights, prep.pre.feature_names())


def readmission_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from stayflow.operators.sampling import stratified_split
    """Labelled stays with a diagnosis, in the split that all stays have."""
    rows = persist_shared(features.build_readmission_features(Tables(spark, data_dir)))
    rows = stratified_split(rows, "was_readmitted_in_30_days")
    rows = rows.where(F.col("was_readmitted_in_30_days").isNotNull() & F.col("primary_diagnosis").isNotNull())
    return rows.withColumn("diagnosis_category", categorize("primary_diagnosis", "readmission"))


def train_readmission_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Class-weighted boosted classifier on the stratified split, scored on test rows."""
    from pyspark.ml.functions import vector_to_array

    from stayflow.operators.evaluation import classification_metrics, roc_auc
    prep = tr.prepare(readmission_training_rows(spark, data_dir), "was_readmitted_in_30_days",
                      numeric=tr.READMISSION_NUMERIC, ruleset="readmission", with_flags=True)
    scorer = tr.train_readmission(prep)
    _store(spark, model_dir).save("readmission", scorer)
    scored = (scorer.model.transform(tr.with_vector(prep.test))
              .withColumn("p", vector_to_array("probability")[1]))
    m = classification_metrics(scored, "label", "p").first()
    auc = roc_auc(scored, "label", "p").first()
    n = {r.split: r["count"] for r in prep.rows.groupBy("split").count().collect()}
    row = (n.get("train", 0), n.get("test", 0), m.accuracy, m.precision, m.recall, auc.auc, 0.5)
    return spark.createDataFrame([row], "n_train long, n_test long, accuracy double, precision double, "
                                        "recall double, auc double, base_auc double")
