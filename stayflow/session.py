"""Spark session defaults and shared-storage helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every stayflow job relies on: adaptive execution re-plans joins and
# partition counts from runtime statistics and splits skewed join partitions;
# UTC keeps timestamp arithmetic free of daylight-saving gaps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stayflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with stayflow's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if one is configured."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return base or spark.sparkContext.getCheckpointDir()


def work_base(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and intermediate tables.

    The cluster's `spark.checkpoint.dir` when set; otherwise a folder under
    the SQL warehouse, which is shared storage wherever tables are kept.
    DataFrame checkpoints are pointed at the same place.
    """
    base = checkpoint_base(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stayflow_work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work folder (see `work_base`).

    Each call returns a new sub-folder so that concurrent jobs never share
    files.
    """
    return f"{work_base(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh folder like that of `shared_dir`, removed with its contents at the end of the block."""
    path = shared_dir(spark, purpose)
    try:
        yield path
    finally:
        delete_own_folder(spark, path)


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Keep the session's checkpoint directory; use `default` only when unset."""
    current = checkpoint_base(spark)
    if not current:
        current = default
        spark.sparkContext.setCheckpointDir(current)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def persist_shared(df):
    """Materialise `df` once on shared storage and cut its lineage.

    Used where one expensive result (scored stays) feeds several
    aggregations: each reads the stored rows instead of re-running the plan,
    and a lost executor never forces recomputation from the raw tables.
    """
    work_base(df.sparkSession)
    return df.checkpoint()


def cluster_conf(input_bytes: int, target_partition_bytes: int = 200 * 1024 ** 2) -> dict[str, str]:
    """Settings sized for a large input (apply with `build_session(conf=...)`).

    Shuffle partitions start at about one per `target_partition_bytes` of
    input so that no task spills heavily; adaptive execution then merges the
    small ones and splits skewed join partitions.  File splits of 256 MB keep
    scan tasks few, and broadcasts stay below 64 MB of estimated size.
    """
    partitions = max(200, min(100_000, -(-int(input_bytes) // target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 ** 2),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 ** 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 ** 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 ** 2),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
