"""Sequence operations per group (next value, running sums) that stay balanced
when one group holds a large share of all rows.

A window partitioned by the group key sends a whole group to one task.
Here rows are range-partitioned on the full ordering key (group, order...),
so a large group is cut across several partitions.  Each partition computes
its part with windows keyed by (partition, group), and boundary rows are
completed from a table with one row per partition (bounded by the partition
count, so safe to broadcast) or per (partition, group).  The partitioned
rows are checkpointed to shared storage, so every branch of the plan (and any
recomputation after executor loss) sees the same partition of every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_ordered(df: DataFrame, group: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on (group, *order), tagged with `_pid`, checkpointed."""
    from stayflow.session import work_base
    spark = df.sparkSession
    work_base(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, group, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()


def _key(group: str, order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in [group] + order])


def with_next(ordered: DataFrame, group: str, order: list[str], value: str, out: str) -> DataFrame:
    """Adds `out`: `value` of the next row of the same group (NULL for the last)."""
    local = Window.partitionBy("_pid", group).orderBy(*order)
    nxt = ordered.withColumn("_nx", F.lead(F.struct(F.col(value).alias("v"))).over(local))
    firsts = (ordered.groupBy("_pid")
              .agg(F.min_by(F.struct(F.col(group).alias("g"), F.col(value).alias("v")), _key(group, order)).alias("_f"))
              .select((F.col("_pid") - 1).alias("_pid"), "_f"))
    joined = nxt.join(F.broadcast(firsts), "_pid", "left")
    boundary = F.when(F.col("_f.g") == F.col(group), F.col("_f.v"))
    return (joined.withColumn(out, F.when(F.col("_nx").isNotNull(), F.col("_nx.v")).otherwise(boundary))
            .drop("_nx", "_f"))


def with_previous(ordered: DataFrame, group: str, order: list[str], value: str, out: str) -> DataFrame:
    """Adds `out`: `value` of the previous row of the same group (NULL for the first)."""
    local = Window.partitionBy("_pid", group).orderBy(*order)
    prv = ordered.withColumn("_pv", F.lag(F.struct(F.col(value).alias("v"))).over(local))
    lasts = (ordered.groupBy("_pid")
             .agg(F.max_by(F.struct(F.col(group).alias("g"), F.col(value).alias("v")), _key(group, order)).alias("_l"))
             .select((F.col("_pid") + 1).alias("_pid"), "_l"))
    joined = prv.join(F.broadcast(lasts), "_pid", "left")
    boundary = F.when(F.col("_l.g") == F.col(group), F.col("_l.v"))
    return (joined.withColumn(out, F.when(F.col("_pv").isNotNull(), F.col("_pv.v")).otherwise(boundary))
            .drop("_pv", "_l"))


def with_running_sum(ordered: DataFrame, group: str, order: list[str], value: str, out: str) -> DataFrame:
    """Adds `out`: sum of `value` over the group's rows up to and including this one."""
    local = (Window.partitionBy("_pid", group).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, 0))
    part_sums = ordered.groupBy("_pid", group).agg(F.sum(value).alias("_s"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_sums.select("_pid", group, F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_off"))
    return (ordered.withColumn("_loc", F.sum(value).over(local))
            .join(offsets, ["_pid", group])
            .withColumn(out, F.col("_loc") + F.col("_off"))
            .drop("_loc", "_off"))
