"""Seeded, repeatable samples and splits keyed on a hash of the stay id.

The uniform draw of a row depends only on its key, so results do not change
with partitioning, retries or engine.  Exact selections (top n, per-class
cuts) never gather a class into one task: they locate the cut on a histogram
of the draws and rank rows only within its bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.expressions import hash_uniform

HIST_BINS = 1 << 16


def _order_cols(key: str, ties: tuple[str, ...]):
    return [F.col("_u"), F.col(key)] + [F.col(c).asc_nulls_first() for c in ties]


def sample_rows(df: DataFrame, n: int = 100, key: str = "hadm_id", seed: int = 42,
                ties: tuple[str, ...] = ("primary_diagnosis",)) -> DataFrame:
    """The min(n, rows) rows with the smallest draw (a distributed top-n)."""
    return (df.withColumn("_u", hash_uniform(key, seed))
            .orderBy(*_order_cols(key, ties)).limit(n).drop("_u"))


def train_test_split(df: DataFrame, test: float = 0.2, key: str = "hadm_id", seed: int = 42) -> DataFrame:
    """Adds `split`: 'test' when the key's draw is below `test`, else 'train'."""
    return df.withColumn("split", F.when(hash_uniform(key, seed) < F.lit(test), "test").otherwise("train"))


def stratified_split(df: DataFrame, label: str, test: float = 0.2, key: str = "hadm_id",
                     seed: int = 42, ties: tuple[str, ...] = ("primary_diagnosis",),
                     bins: int = HIST_BINS) -> DataFrame:
    """Per class of `label`, the round(test·n) rows (halves up) with the smallest
    draws are 'test', the rest 'train'.

    The cut is found on a per-class histogram of the draws.  A second pass
    labels all rows; it ranks them within their bins, so no class is sorted in
    one task.
    """
    d = df.withColumn("_u", hash_uniform(key, seed)).withColumn(
        "_bin", F.least(F.floor(F.col("_u") * F.lit(bins)).cast("int"), F.lit(bins - 1)))
    hist = d.groupBy(label, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_bin")
    cum = (hist.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_total", F.sum("_n").over(Window.partitionBy(label))))
    cum = cum.withColumn("_k", F.floor(F.col("_total") * F.lit(test) + F.lit(0.5)).cast("long"))
    cut = (cum.where((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_cum") >= F.col("_k")))
           .select(label, F.col("_bin").alias("_cut_bin"),
                   (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_need")))
    # One row per class: a proven, tiny size.
    marked = d.join(F.broadcast(cut), label, "left")
    rank = F.row_number().over(Window.partitionBy(label, "_bin").orderBy(*_order_cols(key, ties)))
    below = (F.col("_bin") < F.col("_cut_bin")) | ((F.col("_bin") == F.col("_cut_bin")) & (rank <= F.col("_need")))
    return marked.withColumn("split", F.when(below, "test").otherwise("train")).drop("_u", "_bin", "_cut_bin", "_need")
