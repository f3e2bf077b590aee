"""First-day vital-sign extremes per stay, maintained as chart events stream in.

Chart events arrive in any order, some stored days after they were charted,
so no watermark may drop them.  Instead of keeping running extremes in
streaming state, every micro-batch is processed as a batch job: its events
are joined to the static stays with the skew-safe salted join, reduced to
per-stay partial extremes and appended to the sink with the batch id.
Readers combine all partials with min and max.  Because min and max are
idempotent, a batch replayed after a failure or restart only appends the
same partials again; nothing is lost or counted twice, and the checkpoint
resumes the source where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayflow.operators.events import HEART_RATE, SYSTOLIC_BP, TEMPERATURE_C, vital_extremes_agg, window_events
from stayflow.operators.stays import distinct_stays
from stayflow.sources.tables import RAW_SCHEMAS
from stayflow.streaming.common import apply_trigger

VITAL_COLUMNS = ["min_hr", "max_hr", "min_sbp", "max_sbp", "max_temp_c"]
PARTIAL_SCHEMA = ("hadm_id bigint, min_hr double, max_hr double, min_sbp double, max_sbp double, "
                  "max_temp_c double, batch_id bigint")


def read_chart_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS["chartevents"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def batch_extremes(events: DataFrame, stays: DataFrame, hours: int = 24, **skew) -> DataFrame:
    """Per-stay first-day extremes of one batch of events."""
    ev = (events.where(F.col("itemid").isin(HEART_RATE, SYSTOLIC_BP, TEMPERATURE_C))
          .select("hadm_id", "charttime", "itemid", "valuenum"))
    return vital_extremes_agg(window_events(stays, ev, hours, **skew))


def start_vitals_stream(events: DataFrame, admissions: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None, **skew) -> StreamingQuery:
    stays = distinct_stays(admissions).select("hadm_id", "admit_dt")

    def append_partials(batch: DataFrame, batch_id: int) -> None:
        (batch_extremes(batch, stays, **skew).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(sink))

    writer = events.writeStream.foreachBatch(append_partials).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def _combine(parts: DataFrame) -> DataFrame:
    return parts.groupBy("hadm_id").agg(
        F.min("min_hr").alias("min_hr"), F.max("max_hr").alias("max_hr"),
        F.min("min_sbp").alias("min_sbp"), F.max("max_sbp").alias("max_sbp"),
        F.max("max_temp_c").alias("max_temp_c"), F.max("batch_id").alias("batch_id"))


def compact_vitals(spark: SparkSession, sink: str, snapshot: str) -> int:
    """Write the combined extremes of every partial so far to a new `snapshot`
    folder and return the last batch id it covers.  Nothing is deleted;
    readers given the snapshot skip the covered partials by batch id, which
    Parquet statistics prune at the scan."""
    combined = _combine(spark.read.schema(PARTIAL_SCHEMA).parquet(sink))
    combined.write.mode("errorifexists").parquet(snapshot)
    last = spark.read.parquet(snapshot).agg(F.max("batch_id")).first()[0]
    return -1 if last is None else int(last)


def read_vitals(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame:
    """Current extremes: all appended partials (after the snapshot, if any) combined per stay."""
    parts = spark.read.schema(PARTIAL_SCHEMA).parquet(sink)
    if snapshot is not None:
        snap = spark.read.schema(PARTIAL_SCHEMA).parquet(snapshot)
        covered = snap.agg(F.max("batch_id")).scalar()
        parts = snap.unionByName(parts.where(F.col("batch_id") > F.coalesce(covered, F.lit(-1))))
    return _combine(parts).drop("batch_id")
