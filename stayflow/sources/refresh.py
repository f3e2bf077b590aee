"""Validated full refresh of the raw clinical tables.

Each table is checked alone: every declared column present with its declared
type, no NULL in a NOT NULL column, and no record that could not be read.
Tables are checked while they are written to a new version, in one pass.
Those that pass become current together; of the others the stored copy stays
in use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stayflow.session import delete_own_folder
from stayflow.sources.csv_files import BAD_RECORD
from stayflow.sources.table_store import TableStore, new_version
from stayflow.sources.tables import NOT_NULL, RAW_SCHEMAS

REPORT_SCHEMA = "table_name string, rows_read bigint, null_violations bigint, passed boolean, rows_written bigint"


def schema_problems(df: DataFrame, table: str) -> list[str]:
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in RAW_SCHEMAS[table].fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif present[field.name] != field.dataType:
            problems.append(f"{field.name} is {present[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    return problems


def _checks(df: DataFrame, table: str) -> list[Column]:
    """Number of rows, and of those with a NULL where none may be or that could not be read."""
    broken = [F.col(c).isNull() for c in NOT_NULL[table] if c in df.columns]
    if BAD_RECORD in df.columns:
        broken.append(F.col(BAD_RECORD).isNotNull())
    return [F.count(F.lit(1)).alias("rows"), F.count_if(reduce(lambda a, b: a | b, broken, F.lit(False))).alias("violations")]


def refresh_raw_tables(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Store each table that passes as its new current version; one row per table says what happened."""
    version, report, passed = new_version(), [], {}
    for name, rows in tables.items():
        if schema_problems(rows, name):
            found = rows.agg(*_checks(rows, name)).first().asDict()
            fits = False
        else:
            seen, folder = Observation(), store.folder(name, version)
            rows.observe(seen, *_checks(rows, name)).drop(BAD_RECORD).write.parquet(folder)
            found = seen.get
            fits = not found.get("violations")
            if fits:
                passed[name] = version
            else:
                delete_own_folder(store.spark, folder)
        count = found.get("rows", 0)  # nothing is observed in a table without partitions
        report.append((name, count, found.get("violations", 0), fits, count if fits else 0))
    if passed:
        store.point_to(passed)
    return store.spark.createDataFrame(report, REPORT_SCHEMA)
