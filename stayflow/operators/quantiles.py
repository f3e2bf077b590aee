"""Exact quantiles (linear interpolation, as `percentile`) without gathering a group.

Spark's exact `percentile` merges every distinct value of a group in one
task, which fails for very large groups.  Here the rows are counted per
distinct value, the counts are range-partitioned in order of group and value,
and a running sum gives each value the ranks it covers.  The result equals
`percentile(value, p)`: v[k] + (h − k)·(v[k+1] − v[k]) with h = p·(n − 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.operators.ordered import range_ordered, with_running_sum


def _reached_ranks(df: DataFrame, value: str | Column, by=()) -> DataFrame:
    """Each distinct value of a group (_g, _v) with its rows (_c), the rows up to it (_reach) and all of the group's (_n)."""
    v = F.col(value) if isinstance(value, str) else value
    counts = (df.select(F.struct(*by, F.lit(0).alias("_all")).alias("_g"), v.cast("double").alias("_v"))
              .where(F.col("_v").isNotNull()).groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c")))
    ordered = range_ordered(counts, "_g", ["_v"])
    sizes = ordered.groupBy("_g").agg(F.sum("_c").alias("_n"))
    return with_running_sum(ordered, "_g", ["_v"], "_c", "_reach").join(sizes, "_g")


def nearest_ranks(df: DataFrame, value: str | Column, percentiles: tuple[int, ...], by=()) -> DataFrame:
    """Per group and percentile p, the k-th smallest value (`quantile`) with k = p·n / 100 rounded up: always one that occurs.

    `n` is the number of values; `n_below` and `n_at_or_below` count those
    below and up to the quantile, so n_below < k <= n_at_or_below.
    """
    ranked = _reached_ranks(df, value, by).withColumn("percentile", F.explode(F.array(*[F.lit(p) for p in percentiles])))
    k, below = F.expr("(percentile * _n + 99) div 100"), F.col("_reach") - F.col("_c")
    return ranked.where((below < k) & (k <= F.col("_reach"))).select(
        *[F.col(f"_g.{c}") for c in by], "percentile", F.col("_v").alias("quantile"), F.col("_n").alias("n"),
        below.alias("n_below"), F.col("_reach").alias("n_at_or_below"))


def exact_quantiles(df: DataFrame, value: str | Column, probs: dict[str, float], by=()) -> DataFrame:
    """One row per group of `by` (one row overall when empty, none without values) with a
    column per entry of `probs` ({output name: probability}); NULL values are ignored."""
    ranked = _reached_ranks(df, value, by)

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_reach") > rank, F.col("_v")))

    picked = []
    for name, p in probs.items():
        h = F.lit(float(p)) * (F.col("_n") - 1)
        low, high = at(F.floor(h)), at(F.ceil(h))
        picked.append((low + F.first(h - F.floor(h)) * (high - low)).alias(name))
    return ranked.groupBy("_g").agg(*picked).select(*[F.col(f"_g.{c}") for c in by], *probs)
