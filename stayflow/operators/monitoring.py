"""Does the service still see what its models were trained on, and did its forecasts come true?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.expressions import nan_to_null
from stayflow.operators.ordered import range_ordered, with_running_sum
from stayflow.session import persist_shared

NUMBER_INPUTS = ("anchor_age", "procedure_count", "max_creatinine", "min_hemoglobin", "saps_ii_score", "age_hr_interaction")
TEXT_INPUTS = ("gender", "admission_type", "insurance", "diagnosis_category")


def _counts(training: DataFrame, requests: DataFrame, numbers: tuple[str, ...], texts: tuple[str, ...]) -> DataFrame:
    """How often each side has each value of each input (NULL for a missing one)."""
    def values(rows, side):
        cells = [F.struct(F.lit(c).alias("input"), nan_to_null(F.col(c).cast("double")).alias("number"), F.lit(None).cast("string").alias("text")) for c in numbers]
        cells += [F.struct(F.lit(c).alias("input"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts]
        return rows.select(F.lit(side).alias("side"), F.inline(F.array(*cells)))
    both = values(training, "train").unionByName(values(requests, "request"))
    return both.groupBy("input", "number", "text").agg(F.count_if(F.col("side") == "train").alias("train"), F.count_if(F.col("side") == "request").alias("request"))


def input_drift(training: DataFrame, requests: DataFrame, numbers: tuple[str, ...] = NUMBER_INPUTS, texts: tuple[str, ...] = TEXT_INPUTS) -> DataFrame:
    """How far the inputs of requests are from those of the training rows: 0 for equal distributions, 1 for texts in common with none.

    Numbers have the largest gap between both sides' shares of values up to
    any x, texts half the sum of all differences in share.  Rows are counted
    by value first; shares up to each value are running sums over sorted
    counts, so no input is gathered in one task.  NULL, NaN and infinite
    values count as missing; without values on one side there is no distance.
    """
    counts = persist_shared(_counts(training, requests, numbers, texts))
    present = F.col("number").isNotNull() | F.col("text").isNotNull()

    def total(side, only_present):
        return F.coalesce(F.sum(F.when(present, F.col(side)) if only_present else F.col(side)), F.lit(0).cast("long"))
    totals = counts.groupBy("input").agg(total("train", True).alias("train_values"), total("request", True).alias("request_values"),
                                         total("train", False).alias("train_rows"), total("request", False).alias("request_rows"))
    gap = F.abs(F.try_divide("train_share", "train_values") - F.try_divide("request_share", "request_values"))
    ordered = range_ordered(counts.where(F.col("number").isNotNull()).drop("text"), "input", ["number"])
    running = with_running_sum(with_running_sum(ordered, "input", ["number"], "train", "train_share"), "input", ["number"], "request", "request_share")
    of_numbers = running.join(totals, "input").groupBy("input").agg(F.max(gap).alias("distance"))
    shares = counts.where(F.col("text").isNotNull()).withColumnsRenamed({"train": "train_share", "request": "request_share"})
    of_texts = shares.join(totals, "input").groupBy("input").agg((F.sum(gap) / 2).alias("distance"))

    def missing(side):
        return F.try_divide(100.0 * (F.col(f"{side}_rows") - F.col(f"{side}_values")), F.col(f"{side}_rows")).alias(f"{side}_missing_pct")
    return totals.join(of_numbers.unionByName(of_texts), "input", "left").select(
        "input", "train_values", "request_values", missing("train"), missing("request"), "distance")


def backtest_forecast(forecast: DataFrame, history: DataFrame, care_units: DataFrame) -> DataFrame:
    """Per unit and forecast day, how the predicted occupancy compares with the beds in use at that midnight.

    `brier_over` is the mean squared error of the chance of more stays than
    beds: 0 for certain and right forecasts, 0.25 for a coin.  Forecasts for
    days that `history` lacks are left out.
    """
    actual = history.select("careunit", F.col("day").alias("date"), F.col("in_house").alias("actual"))
    rows = (forecast.join(actual, ["careunit", "date"]).join(care_units.select("careunit", "total_beds"), "careunit")
            .withColumn("error", F.col("mean_occupancy") - F.col("actual")).withColumn("chance", F.col("prob_over_capacity") / 100)
            .withColumn("over", (F.col("actual") > F.col("total_beds")).cast("int")))
    inside = F.col("actual").between(F.col("p10_occupancy"), F.col("p90_occupancy"))
    return rows.groupBy("careunit", "day_from_now").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mae"),
        (100 * F.avg(inside.cast("double"))).alias("interval_pct"), F.sum("over").alias("days_over"), F.sum("chance").alias("expected_days_over"),
        F.avg((F.col("chance") - F.col("over")) * (F.col("chance") - F.col("over"))).alias("brier_over"))
