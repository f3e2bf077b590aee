"""Typed CSV deliveries of the raw tables.

Columns bind by position to the declared schema; the header row is skipped.
A value that does not parse fails the read (FAILFAST), and because file
scans do not enforce NOT NULL, a separate count checks those columns before
the table is accepted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayflow.sources.csv_files import BAD_RECORD, read_csv
from stayflow.sources.tables import NOT_NULL, RAW_SCHEMAS


class TableLoadError(ValueError):
    pass


def load_typed_csv(spark: SparkSession, path: str, table: str, check: bool = True) -> DataFrame:
    """The table's CSV files read with its declared schema; NOT NULL breaches raise."""
    df = read_csv(spark, path, RAW_SCHEMAS[table])
    if check:
        cols = NOT_NULL[table]
        bad = df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])).limit(1).count()
        if bad:
            raise TableLoadError(f"{table}: NULL in a NOT NULL column ({', '.join(cols)})")
    return df


def delivered_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The same files without an error for values that don't parse: their records are kept as text in `BAD_RECORD`.

    A load that checks the rows while it writes them can so reject the table
    without reading it twice.
    """
    return read_csv(spark, path, T.StructType([*RAW_SCHEMAS[table], T.StructField(BAD_RECORD, T.StringType())]), "PERMISSIVE")
