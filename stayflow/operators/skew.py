"""Joins that stay balanced when one key holds a large share of the rows.

Chart events are heavily skewed: one stay can carry a tenth of the table.  A
plain sort-merge join sends every row of that key to one task, and adaptive
skew splitting is skipped when the join feeds an aggregation on the same key.
`salted_join` finds the hot keys with one aggregation over the key column,
spreads each hot key's rows over as many buckets as it needs to bring every
bucket near `hot_rows` rows (by a content hash, deterministic, so a
recomputed partition after executor loss lands in the same buckets), and
replicates only the hot keys' rows of the small side that many times.  Cold
keys join as usual.  Rows with a NULL key match nothing and are spread too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 2_000_000
NULL_SALTS = 1_000_000  # NULL keys have no partner to replicate, so any number does


def hot_keys(big: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys of `big` with at least `hot_rows` rows, with the number of buckets each needs (`_salts`).

    There are at most rows / `hot_rows` such keys, so the result may be
    broadcast.  Counting uses partial aggregation, so the scan shuffles one
    row per key and map task.
    """
    return (big.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") >= hot_rows)
            .select(key, (F.ceil(F.col("count") / F.lit(hot_rows)) + 1).cast("long").alias("_salts")))


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Join `big` (many rows per key) to `small` (few rows per key) on `key`.

    Rows of hot keys in `big` get a salt from a hash of their own content;
    `small` rows of hot keys are replicated once per salt.  The result equals
    `big.join(small, key, how)` for `how` in inner / left.
    """
    hot = F.broadcast(hot_keys(big, key, hot_rows))
    content_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salts = F.when(F.col(key).isNull(), F.lit(NULL_SALTS)).otherwise(F.coalesce("_salts", F.lit(1)))
    big_salted = big.join(hot, key, "left").withColumn("_salt", F.pmod(content_hash, salts)).drop("_salts")
    small_salted = (small.join(hot, key, "left")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_salts", F.lit(1)) - 1)))
                    .drop("_salts"))
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")
