"""Per-feature explanations of boosted-tree predictions (path-dependent TreeSHAP).

The fitted trees (a few thousand numbers) are broadcast; each executor
explains its rows batch by batch with vectorised numpy.  Output is long:
one row per explained row and feature, with the model's base value and its
own output, so that base + Σ contributions = prediction for every row.
Values are on the scale the trees were fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from stayflow.ml.trees import Tree, ensemble_predict, ensemble_shap, load_ensemble
from stayflow.session import shared_dir

OUTPUT_SCHEMA = ("hadm_id long, primary_diagnosis string, feature_name string, feature_value double, "
                 "contribution double, base_value double, prediction double")


def saved_trees(spark: SparkSession, gbt_model) -> tuple[list[Tree], list[float]]:
    path = shared_dir(spark, "explained-model")
    gbt_model.write().save(path)
    return load_ensemble(spark, path)


def explain_rows(rows: DataFrame, trees: list[Tree], weights: list[float], names: list[str],
                 x: str = "x") -> DataFrame:
    """rows: hadm_id, primary_diagnosis and the encoded feature array `x`."""
    spark = rows.sparkSession
    model = spark.sparkContext.broadcast(([t.to_dict() for t in trees], list(weights), list(names)))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree_dicts, w, feature_names = model.value
        ts = [Tree.from_dict(d) for d in tree_dicts]
        for b in batches:
            if b.empty:
                continue
            X = np.vstack(b[x].to_numpy()).astype(float)
            phi, base = ensemble_shap(ts, w, X)
            pred = ensemble_predict(ts, w, X)
            n, m = X.shape
            yield pd.DataFrame({
                "hadm_id": np.repeat(b["hadm_id"].to_numpy(), m),
                "primary_diagnosis": np.repeat(b["primary_diagnosis"].to_numpy(), m),
                "feature_name": np.tile(np.array(feature_names, dtype=object), n),
                "feature_value": X.reshape(-1),
                "contribution": phi.reshape(-1),
                "base_value": np.full(n * m, base),
                "prediction": np.repeat(pred, m),
            })
    return rows.select("hadm_id", "primary_diagnosis", x).mapInPandas(explain, OUTPUT_SCHEMA)
