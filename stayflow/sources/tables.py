"""Raw clinical table schemas and readers.

A data directory holds one Parquet dataset per table, named `<table>.parquet`.
Readers select only the declared columns so that Parquet column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared columns of the seven raw clinical tables, in delivery order, with
# the NOT NULL columns of each.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "patients": T.StructType([
        T.StructField("subject_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("anchor_age", T.IntegerType()),
        T.StructField("anchor_year", T.IntegerType()),
        T.StructField("anchor_year_group", T.StringType()),
        T.StructField("dod", T.DateType()),
    ]),
    "admissions": T.StructType([
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("admit_dt", T.TimestampNTZType()),
        T.StructField("disch_dt", T.TimestampNTZType()),
        T.StructField("deathtime", T.TimestampNTZType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("admit_provider_id", T.StringType()),
        T.StructField("admission_location", T.StringType()),
        T.StructField("discharge_location", T.StringType()),
        T.StructField("insurance", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("edregtime", T.TimestampNTZType()),
        T.StructField("edouttime", T.TimestampNTZType()),
        T.StructField("hospital_expire_flag", T.ShortType()),
        T.StructField("careunit", T.StringType()),
    ]),
    "diagnoses_icd": T.StructType([
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("seq_num", T.IntegerType()),
        T.StructField("icd_code", T.StringType()),
        T.StructField("icd_version", T.IntegerType()),
    ]),
    "procedures_icd": T.StructType([
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("seq_num", T.IntegerType()),
        T.StructField("chartdate", T.DateType()),
        T.StructField("icd_code", T.StringType()),
        T.StructField("icd_version", T.IntegerType()),
    ]),
    "labevents": T.StructType([
        T.StructField("labevent_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("specimen_id", T.LongType()),
        T.StructField("itemid", T.IntegerType()),
        T.StructField("order_provider_id", T.StringType()),
        T.StructField("charttime", T.TimestampNTZType()),
        T.StructField("storetime", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
        T.StructField("valuenum", T.DoubleType()),
        T.StructField("valueuom", T.StringType()),
        T.StructField("ref_range_lower", T.DoubleType()),
        T.StructField("ref_range_upper", T.DoubleType()),
        T.StructField("flag", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("comments", T.StringType()),
    ]),
    "chartevents": T.StructType([
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("stay_id", T.LongType()),
        T.StructField("caregiver_id", T.StringType()),
        T.StructField("charttime", T.TimestampNTZType()),
        T.StructField("storetime", T.TimestampNTZType()),
        T.StructField("itemid", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("valuenum", T.DoubleType()),
        T.StructField("valueuom", T.StringType()),
        T.StructField("warning", T.ShortType()),
    ]),
    "d_icd_diagnoses": T.StructType([
        T.StructField("icd_code", T.StringType()),
        T.StructField("icd_version", T.IntegerType()),
        T.StructField("long_title", T.StringType()),
    ]),
}

NOT_NULL: dict[str, list[str]] = {
    "patients": ["subject_id", "gender", "anchor_age", "anchor_year", "anchor_year_group"],
    "admissions": ["subject_id", "hadm_id", "admit_dt", "disch_dt", "admission_type",
                   "insurance", "race", "hospital_expire_flag"],
    "diagnoses_icd": ["subject_id", "hadm_id", "icd_code", "icd_version"],
    "procedures_icd": ["subject_id", "hadm_id", "seq_num", "chartdate", "icd_code", "icd_version"],
    "labevents": ["labevent_id", "subject_id", "specimen_id", "itemid"],
    "chartevents": ["subject_id", "hadm_id", "stay_id", "charttime", "itemid"],
    "d_icd_diagnoses": ["icd_code", "icd_version", "long_title"],
}

RAW_TABLES = list(RAW_SCHEMAS)

CARE_UNITS_SCHEMA = T.StructType([
    T.StructField("careunit", T.StringType()),
    T.StructField("total_beds", T.IntegerType()),
    T.StructField("daily_cost", T.DoubleType()),
    T.StructField("currency", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data directory as stored."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data directory.

    `tables.admissions` reads `admissions.parquet` once per accessor; every
    job plans from these DataFrames, so Catalyst prunes unused columns.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
