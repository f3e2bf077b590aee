"""Sharding by jump consistent hashing: a key and the number of shards decide, without a table of the ring.

The hash walks through the shard counts at which its key would move, using a
stream of pseudo-random numbers that depends on the key alone.  The last such
jump below the number of shards is the shard.  With one more shard, only the
keys that jump there move, and they move nowhere else.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stayflow.llm.rows import broadcast_if_short, text_of
from stayflow.session import persist_shared

SHARDS = 16
#: A key jumps about ln(shards) times; more than this many jumps has a chance below 1e-20 for a million shards.
MOST_JUMPS = 80


def jump_hash(key: Column, shards: int) -> Column:
    """The shard (from 0) of each key; NULL keys share one."""

    def jump(s: Column, i: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1) / F.lit(2.0 ** 31)  # above 0, at most 1
        return F.when(s["next"] < shards, F.struct(s["next"].alias("shard"), F.floor((s["next"] + 1) / draw).alias("next"))).otherwise(s)

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump, lambda s: s["shard"].cast("int"))


def number_in_shards(rows: DataFrame, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """`rows` with a number in their shard, from 0 without gaps, in the order in which they are stored.

    Rows are numbered within each (storing task, shard) and moved up by the
    counts of earlier tasks, so no shard is gathered in one place.
    """
    stored = persist_shared(rows.withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_at", 33)))
    counts = stored.groupBy(shard_col, "_task").count()
    before = Window.partitionBy(shard_col).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = persist_shared(counts.select(shard_col, "_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_task", shard_col).orderBy("_at"))
    return (stored.withColumn("_place", place).join(broadcast_if_short(offsets), [shard_col, "_task"])
            .withColumn(slot_col, F.col("_before") + F.col("_place") - 1).drop("_before", "_place", "_at", "_task"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id") -> None:
    """Write `documents` to a new folder, in one sub-folder for each shard (`shard=0`, ...)."""
    documents.withColumn("shard", jump_hash(F.col(id_col), shards)).write.partitionBy("shard").parquet(path)


def assign_shards(documents: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, size (bytes of its text plus 1), checksum, shard, number in the shard, and shard if there were one more.

    NULL texts count as empty ones; rows with the same id share a shard.
    """
    text, key = text_of(text_col), F.col(id_col)
    rows = documents.select(key.alias(id_col), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
                            jump_hash(key, shards).alias("shard"), jump_hash(key, shards + 1).alias("grown_shard"))
    return number_in_shards(rows).select(id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of the `documents` table."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
