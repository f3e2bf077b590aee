"""Data-check jobs over the raw tables of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators import quality
from stayflow.session import shared_dir
from stayflow.sources import csv_lines, refresh
from stayflow.sources.table_store import TableStore
from stayflow.sources.tables import RAW_TABLES, Tables


def item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.item_coverage({"chartevents": t.chartevents, "labevents": t.labevents})


def top_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, data_dir)
    return (quality.top_items(t.chartevents, "chartevents", k)
            .unionByName(quality.top_items(t.labevents, "labevents", k)))


def vitals_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.vitals_diagnostics(Tables(spark, data_dir).chartevents)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.raw_quality_report({name: t.get(name) for name in RAW_TABLES})


def late_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.late_events_report(t.admissions, t.chartevents, t.labevents)


def approx_vital_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return (quality.approx_value_percentiles(t.chartevents, "chartevents")
            .unionByName(quality.approx_value_percentiles(t.labevents, "labevents")))


def load_chartevents_csv(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Chart events of all files without a bad line.

    With `store_dir`, they also become the current chart events of that
    store, next to a list of the rejected files.
    """
    lines = Tables(spark, data_dir).chart_lines
    if store_dir is not None:
        csv_lines.publish_chartevents(lines, TableStore(spark, store_dir))
    return csv_lines.load_chartevents_csv(lines)


def refresh_raw_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Check all raw tables and store those that pass as new versions; one row per table.

    `store_dir` holds the stored tables, a new folder under the shared work
    folder by default.
    """
    t = Tables(spark, data_dir)
    store = TableStore(spark, store_dir or shared_dir(spark, "raw-tables"))
    return refresh.refresh_raw_tables({name: t.get(name) for name in RAW_TABLES}, store)
