"""Writers for feature tables, reports and responses.

Writers never replace an existing output: a path that already exists is an
error, so no earlier result is deleted by mistake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.sources.csv_files import write_csv


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A new folder with one small text file."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def export_features(df: DataFrame, path: str, fmt: str = "csv") -> bool:
    """Write a feature table with a header row; write nothing when it is empty.

    Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    if fmt == "csv":
        write_csv(df, path)
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return True


def write_present_columns(df: DataFrame, path: str, base: list[str], optional: list[str],
                          fmt: str = "csv") -> list[str]:
    """Write the base columns plus whichever optional columns exist."""
    cols = base + [c for c in optional if c in df.columns]
    writer = df.select(*cols).write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return cols


def write_if_rows(df: DataFrame, path: str, fmt: str = "csv") -> bool:
    """Write a report only when it has rows."""
    return export_features(df, path, fmt)


def write_responses(answers: DataFrame, requests: DataFrame, path: str) -> None:
    """One JSON record per request: the request as received, the response,
    the status and the error."""
    from pyspark.sql import functions as F
    response_cols = [c for c in answers.columns
                     if c not in ("request_id", "status", "error", "patient_details_received")]
    bodies = requests.dropDuplicates(["request_id"]).select("request_id", F.col("body").alias("request"))
    records = answers.join(bodies, "request_id", "left").select(
        "request_id", "request",
        F.when(F.col("status") == 200, F.struct(*response_cols)).alias("response"),
        "status", "error")
    records.write.mode("errorifexists").json(path)
