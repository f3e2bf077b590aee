"""Typed chart events from raw CSV deliveries, loaded all-or-nothing per file.

Input rows are physical lines: `file_name`, `line_no`, `line` (bytes).  Each
line is decoded as UTF-8 with invalid bytes replaced by U+FFFD, then NUL
characters are removed.  Empty lines and header lines are skipped anywhere.
Every other line must hold the 11 chart-event fields; a file with any bad
line loads nothing and is reported with the number of its first bad line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.sources.table_store import TableStore

CHART_COLUMNS = ("subject_id", "hadm_id", "stay_id", "caregiver_id", "charttime", "storetime",
                 "itemid", "value", "valuenum", "valueuom", "warning")
CHART_TYPES = {"subject_id": "bigint", "hadm_id": "bigint", "stay_id": "bigint", "caregiver_id": "string",
               "charttime": "timestamp", "storetime": "timestamp", "itemid": "int", "value": "string",
               "valuenum": "double", "valueuom": "string", "warning": "smallint"}
REQUIRED = ("subject_id", "hadm_id", "stay_id", "charttime", "itemid")
HEADER = ",".join(CHART_COLUMNS)
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def clean_line(line: Column) -> Column:
    """Bytes to text: invalid UTF-8 becomes U+FFFD, then NUL characters are removed."""
    return F.translate(F.make_valid_utf8(line.cast("string")), "\u0000", "")


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counted."""
    unquoted = F.regexp_replace(text, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def _typed(raw: Column, kind: str) -> Column:
    if kind == "string":
        return raw
    if kind == "timestamp":
        return F.try_to_timestamp(raw, F.lit(TIMESTAMP_FORMAT)).cast("timestamp_ntz")
    if kind == "double":
        num = F.trim(raw).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
        return F.when(num, raw.try_cast("double"))
    return F.when(F.trim(raw).rlike(r"^[+-]?[0-9]+$"), raw.try_cast(kind))


def parse_chart_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed fields and a `bad` flag."""
    text = clean_line(F.col("line"))
    schema = ", ".join(f"{c} STRING" for c in CHART_COLUMNS)
    data = (lines.select("file_name", "line_no", text.alias("text"))
            .where((F.col("text") != "") & (F.col("text") != HEADER)))
    parsed = data.select("file_name", "line_no", field_count(F.col("text")).alias("n_fields"),
                         F.from_csv(F.col("text"), schema, {"mode": "PERMISSIVE", "escape": '"'}).alias("f"))
    cols, bad = [], F.col("n_fields") != len(CHART_COLUMNS)
    for c in CHART_COLUMNS:
        raw = F.nullif(F.col(f"f.{c}"), F.lit(""))
        typed = _typed(raw, CHART_TYPES[c])
        bad = bad | (raw.isNotNull() & typed.isNull())
        if c in REQUIRED:
            bad = bad | raw.isNull()
        cols.append(typed.alias(c))
    return parsed.select("file_name", "line_no", *cols, bad.alias("bad"))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files with at least one bad line and the number of the first one."""
    return (parsed.where("bad").groupBy("file_name")
            .agg(F.min("line_no").alias("first_bad_line")))


def load_chartevents_csv(lines: DataFrame) -> DataFrame:
    """Records of every file without a bad line, repeats kept, plus file_name.

    The rejected-file list is only known after the parse, so its size is
    checked at run time by adaptive execution, which broadcasts it when small
    (the usual case: one row per bad file) and otherwise splits a skewed file
    across tasks.
    """
    parsed = parse_chart_lines(lines)
    rejected = rejected_files(parsed).select("file_name")
    return (parsed.join(rejected, "file_name", "left_anti")
            .select(*CHART_COLUMNS, "file_name"))


def publish_chartevents(lines: DataFrame, store: TableStore) -> DataFrame:
    """Validate every file, then make the loaded rows the store's current chart events.

    Returns the rejected files; the list is also stored, as `rejected_chart_files`.
    """
    rejected = rejected_files(parse_chart_lines(lines))
    store.publish({"rejected_chart_files": rejected, "chartevents": load_chartevents_csv(lines).drop("file_name")})
    return store.read("rejected_chart_files")
