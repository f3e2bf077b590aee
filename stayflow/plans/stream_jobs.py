"""Streaming jobs run to completion over a data directory.

Each job streams its table with an available-now trigger into a sink under
the shared work folder, waits for the stream to finish and returns the sink
content.  The same functions run continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.ml.store import models_of
from stayflow.session import shared_dir
from stayflow.sources.tables import Tables, table_path
from stayflow.streaming import requests as req_stream
from stayflow.streaming import vitals


def stream_path(path: str) -> str:
    """A glob naming exactly `path`: file streams need a glob or a folder, and
    a table may be stored as either."""
    return f"{path[:-1]}[{path[-1]}]"


def score_request_stream(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    base = shared_dir(spark, "request-stream")
    stream = req_stream.read_request_stream(spark, stream_path(table_path(data_dir, "requests")))
    q = req_stream.start_request_stream(stream, f"{base}/answers", f"{base}/checkpoint", models_of(spark, model_dir))
    q.awaitTermination()
    return req_stream.read_answers(spark, f"{base}/answers")


def first_day_vitals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = shared_dir(spark, "vitals-stream")
    stream = vitals.read_chart_stream(spark, stream_path(table_path(data_dir, "chartevents")))
    q = vitals.start_vitals_stream(stream, Tables(spark, data_dir).admissions, f"{base}/sink", f"{base}/checkpoint")
    q.awaitTermination()
    return vitals.read_vitals(spark, f"{base}/sink")
