"""Gradient boosting for a quantile of the label (pinball loss).

Spark ML's boosted trees offer squared and absolute error only, so the
quantile models follow Friedman's gradient boosting with Spark ML decision
trees as base learners: start at the label's alpha-quantile; each round,
fit a regression tree to the negative gradient alpha − [y < F], then set
every leaf to the alpha-quantile of the residuals that fall in it (the
pinball-optimal step) and add it with the learning rate.  Tree fits and the
per-leaf quantiles are distributed; only tree structures and leaf values
reach the driver.  The model is a native expression over the feature array,
so scoring is a projection.  The working rows are checkpointed every few
rounds to keep the lineage short and recoverable after executor loss.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.ml.trees import Tree, leaf_id_expression, load_tree, tree_expression
from stayflow.session import shared_dir


ROWS_PER_PARTITION = 500_000


@dataclass
class QuantileBoostModel:
    alpha: float
    init: float
    rate: float
    trees: list[Tree] = field(default_factory=list)
    leaf_values: list[dict[int, float]] = field(default_factory=list)

    def expression(self, x: Column) -> Column:
        out = F.lit(self.init)
        for t, lv in zip(self.trees, self.leaf_values):
            out = out + F.lit(self.rate) * tree_expression(t, x, lv)
        return out

    def to_json(self) -> str:
        return json.dumps({"alpha": self.alpha, "init": self.init, "rate": self.rate,
                           "trees": [t.to_dict() for t in self.trees],
                           "leaf_values": [{str(k): v for k, v in lv.items()} for lv in self.leaf_values]})

    @classmethod
    def from_json(cls, text: str) -> "QuantileBoostModel":
        d = json.loads(text)
        return cls(d["alpha"], d["init"], d["rate"], [Tree.from_dict(t) for t in d["trees"]],
                   [{int(k): v for k, v in lv.items()} for lv in d["leaf_values"]])


def pinball(y: Column, q: Column, alpha: float) -> Column:
    r = y - q
    return F.greatest(F.lit(alpha) * r, F.lit(alpha - 1.0) * r)


def fit_quantile_boost(train: DataFrame, alpha: float, label: str = "label", features: str = "features",
                       rounds: int = 15, depth: int = 2, rate: float = 0.3, min_rows: int = 50,
                       accuracy: int = 10_000, checkpoint_every: int = 5, seed: int = 42) -> QuantileBoostModel:
    """Fit the alpha-quantile booster on `train` (`features` is array<double>)."""
    spark = train.sparkSession
    tree_dir = shared_dir(spark, f"quantile-trees-{alpha}")
    work = train.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y")) \
        .where(F.col("y").isNotNull())
    stats = work.agg(F.percentile_approx("y", alpha, accuracy).alias("q"), F.count(F.lit(1)).alias("n")).first()
    init = stats.q
    # Many small jobs per round: one partition per ROWS_PER_PARTITION rows keeps
    # them from being scheduling-bound while large inputs stay spread out.
    parts = max(1, -(-stats.n // ROWS_PER_PARTITION))
    work = work.withColumn("F", F.lit(float(init))).repartition(parts).checkpoint()
    model = QuantileBoostModel(alpha, float(init), rate)
    for m in range(rounds):
        grad = F.lit(alpha) - (F.col("y") < F.col("F")).cast("double")
        fit_rows = work.select(array_to_vector("x").alias("v"), grad.alias("g"))
        dt = DecisionTreeRegressor(featuresCol="v", labelCol="g", maxDepth=depth,
                                   minInstancesPerNode=min_rows, seed=seed + m).fit(fit_rows)
        path = f"{tree_dir}/round-{m}"
        dt.write().save(path)
        tree = load_tree(spark, path)
        leaf = leaf_id_expression(tree, F.col("x"))
        steps = (work.groupBy(leaf.alias("leaf"))
                 .agg(F.percentile_approx(F.col("y") - F.col("F"), alpha, accuracy).alias("step"))
                 .collect())  # one row per leaf
        values = {int(r.leaf): float(r.step) for r in steps}
        model.trees.append(tree)
        model.leaf_values.append(values)
        work = work.withColumn("F", F.col("F") + F.lit(rate) * tree_expression(tree, F.col("x"), values))
        if (m + 1) % checkpoint_every == 0:
            work = work.checkpoint()
    return model
