"""Answer prediction requests as they arrive, with the batch job's results.

Requests may arrive in any order and be delivered again, in a later batch or
after a restart: `dropDuplicates` on `request_id` keeps one answer per id
(its state lives in the checkpoint), and the file sink's commit log makes the
output exactly-once.  No watermark is used, because a request received long
after newer ones must still be answered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayflow.operators import serving
from stayflow.operators.scoring import ModelSet
from stayflow.streaming.common import apply_trigger, use_rocksdb_state

REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"


def read_request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_request_stream(requests: DataFrame, sink: str, checkpoint: str, models: ModelSet | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start answering `requests` (a streaming DataFrame) into Parquet files at `sink`."""
    use_rocksdb_state(requests.sparkSession)
    answers = serving.score_requests(requests, models)
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(serving_schema()).parquet(sink)


def serving_schema() -> str:
    return ("request_id bigint, status int, error string, model_used string, saps_ii_score double, "
            "predicted_los_p10_days double, predicted_los_median_days double, predicted_los_p90_days double, "
            "estimated_cost_p10 double, estimated_cost_median double, estimated_cost_p90 double, "
            "currency string, patient_details_received string")
