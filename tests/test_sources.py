import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stayflow.sources.csv_lines import load_chartevents_csv, parse_chart_lines, rejected_files
from stayflow.sources.refresh import refresh_raw_tables
from stayflow.sources.table_store import TableStore
from stayflow.sources.tables import RAW_TABLES, Tables
from tests.conftest import data_root
from tests.csv_reference import HEADER, load


def _norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


def test_csv_loader_matches_plain_python(spark):
    path = os.path.join(data_root(), "sf0.1", "chart_lines.parquet")
    lines = spark.read.parquet(path)
    want, want_rejected = load([(r["file_name"], r["line_no"], r["line"])
                                for r in pq.read_table(path).to_pylist()])
    got = [tuple(r) for r in load_chartevents_csv(lines).collect()]
    assert len(got) == len(want)
    assert _norm(got) == _norm(want)
    rej = {r.file_name: r.first_bad_line for r in rejected_files(parse_chart_lines(lines)).collect()}
    assert rej == want_rejected


def test_csv_loader_cleans_bytes_and_rejects_whole_files(spark):
    # Made-up CSV lines for the test: a NUL byte inside a number, an invalid
    # UTF-8 byte in text, a repeated header, and a file with one bad line.
    good = [
        HEADER.encode(),
        b"1,2,3,cg,2022-01-01 10:00:00,,220045,8\x000,80.5,bpm,0",
        b"1,2,3,\xffcg,2022-01-01 11:00:00,,220045,\"7,5\",75,bpm,",
        HEADER.encode(),
        b"",
    ]
    bad = [HEADER.encode(), b"1,2,3,cg,2022-01-01 10:00:00,,220045,80,80,bpm,0",
           b"1,2,3,cg,2022-02-30 10:00:00,,220045,80,80,bpm,0"]
    rows = [("a.csv", i + 1, b) for i, b in enumerate(good)] + [("b.csv", i + 1, b) for i, b in enumerate(bad)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line binary")
    out = load_chartevents_csv(lines).orderBy("charttime").collect()
    assert [r.file_name for r in out] == ["a.csv", "a.csv"]
    assert out[0].value == "80" and out[0].valuenum == 80.5
    assert out[1].caregiver_id == "�cg" and out[1].value == "7,5" and out[1].warning is None
    rej = rejected_files(parse_chart_lines(lines)).collect()
    assert [(r.file_name, r.first_bad_line) for r in rej] == [("b.csv", 3)]
    want, want_rej = load(rows)
    assert len(want) == 2 and want_rej == {"b.csv": 3}


def test_refresh_replaces_only_passing_tables(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    tables = {name: t.get(name) for name in RAW_TABLES}
    store = TableStore(spark, str(tmp_path / "store"))
    # A previous copy of patients that must survive a failing refresh.
    store.publish({"patients": tables["patients"].limit(3)})
    tables["patients"] = tables["patients"].withColumn(
        "gender", F.when(F.col("subject_id") == F.lit(tables["patients"].first().subject_id), None)
        .otherwise(F.col("gender")))
    report = {r.table_name: r for r in refresh_raw_tables(tables, store).collect()}
    assert not report["patients"].passed and report["patients"].null_violations == 1
    assert report["patients"].rows_written == 0
    assert store.read("patients").count() == 3
    assert report["admissions"].passed
    stored = store.read("admissions")
    assert stored.count() == report["admissions"].rows_read == t.admissions.count()


def test_typed_csv_round_trip_and_not_null(spark, sf0001, tmp_path):
    import pytest

    from stayflow.sources.csv_tables import TableLoadError, load_typed_csv
    src = Tables(spark, sf0001).patients
    path = str(tmp_path / "patients_csv")
    src.write.option("header", True).csv(path)
    back = load_typed_csv(spark, path, "patients")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
    broken = str(tmp_path / "patients_broken")
    src.withColumn("gender", F.lit(None).cast("string")).write.option("header", True).csv(broken)
    with pytest.raises(TableLoadError):
        load_typed_csv(spark, broken, "patients")


def test_replace_chartevents_after_validation(spark, tmp_path):
    from stayflow.sources.csv_lines import publish_chartevents
    # Made-up delivery: one clean file and one with a line of too few fields.
    rows = [("a.csv", 1, HEADER.encode()), ("a.csv", 2, b"1,2,3,cg,2022-01-01 10:00:00,,220045,80,80,bpm,0"),
            ("b.csv", 1, HEADER.encode()), ("b.csv", 2, b"1,2,3,cg,2022-01-01 10:00:00,,220045,80,80,bpm,0"),
            ("b.csv", 3, b"1,2,3")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line binary")
    store = TableStore(spark, str(tmp_path / "store"))
    rejected = publish_chartevents(lines, store).collect()
    assert [(r.file_name, r.first_bad_line) for r in rejected] == [("b.csv", 3)]
    stored = store.read("chartevents")
    assert stored.count() == 1 and "file_name" not in stored.columns


def test_quoted_fields_keep_quotes_backslashes_and_length(spark):
    from stayflow.sources.csv_lines import load_chartevents_csv
    # Lines made up for the test.
    values = {'"a ""b"", c"': 'a "b", c', '"a\\"': "a\\", '"' + "x," * 10_000 + '"': "x," * 10_000}
    rows = [(f"f{i}", 1, bytearray(f"1,2,3,c,2021-01-01 00:00:00,,211,{v},80,bpm,0".encode())) for i, v in enumerate(values)]
    got = load_chartevents_csv(spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")).collect()
    assert {r.value for r in got} == set(values.values()) and all(r.valuenum == 80 for r in got)
