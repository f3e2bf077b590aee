"""Settings shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the
    session chose a provider.  State here grows with distinct keys, which the
    default in-memory provider would hold on the heap.  A query restarted from
    a checkpoint keeps the provider recorded there."""
    current = spark.conf.get(STATE_PROVIDER_KEY, DEFAULT_PROVIDER)
    if current == DEFAULT_PROVIDER:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def apply_trigger(writer, trigger: dict | None):
    """`trigger` as keyword arguments of DataStreamWriter.trigger; default availableNow."""
    return writer.trigger(**(trigger or {"availableNow": True}))
