"""Drift of inputs and forecasts against what happened. Rows are made up for the tests."""

import datetime as dt

import pytest

from stayflow.operators.monitoring import backtest_forecast, input_drift
from stayflow.plans.sql import load

SIDE = "age double, unit string"


def drift(spark, train, request):
    rows = input_drift(spark.createDataFrame(train, SIDE), spark.createDataFrame(request, SIDE), ("age",), ("unit",)).collect()
    return {r.input: tuple(r)[1:] for r in rows}


def test_equal_inputs_have_no_distance(spark):
    rows = [(1.0, "a"), (2.0, "b"), (2.0, "b"), (None, None)]
    got = drift(spark, rows, rows * 3)
    assert got["age"] == got["unit"] == (3, 9, 25, 25, pytest.approx(0, abs=1e-12))


def test_shifted_inputs(spark):
    # Shares up to 1, 2, 3 and 4 are 1/4, 2/4, 3/4, 1 against 0, 0, 1/2, 1.
    got = drift(spark, [(1.0, "a"), (2.0, "a"), (3.0, "b"), (4.0, "c")], [(3.0, "a"), (4.0, "A")])
    assert got["age"][-1] == pytest.approx(0.5) and got["unit"][-1] == pytest.approx((0 + 0.25 + 0.25 + 0.5) / 2)


def test_disjoint_and_missing_inputs(spark):
    got = drift(spark, [(1.0, "a"), (float("nan"), "b")], [(5.0, "c"), (float("inf"), None), (6.0, None)])
    assert got["age"] == (1, 2, 50, pytest.approx(100 / 3), 1) and got["unit"] == (2, 1, 0, pytest.approx(200 / 3), 1)
    assert drift(spark, [(1.0, None)], [(None, "c")]) == {"age": (1, 0, 0, 100, None), "unit": (0, 1, 100, 0, None)}


def test_backtest_of_a_hand_worked_case(spark):
    day = dt.date(2022, 1, 1)
    forecast = spark.createDataFrame([("A", day, 0, 4.0, 3.0, 5.0, 50.0), ("A", day + dt.timedelta(1), 0, 7.0, 6.0, 8.0, 80.0), ("A", day + dt.timedelta(1), 1, 5.0, 4.0, 6.0, 0.0)],
                                     "careunit string, date date, day_from_now int, mean_occupancy double, p10_occupancy double, p90_occupancy double, prob_over_capacity double")
    history = spark.createDataFrame([("A", day, 5), ("A", day + dt.timedelta(1), 10)], "careunit string, day date, in_house bigint")
    units = spark.createDataFrame([("A", 9)], "careunit string, total_beds int")
    got = {r.day_from_now: tuple(r)[2:] for r in backtest_forecast(forecast, history, units).collect()}
    # Day 0: errors -1 and -3; one of two intervals holds; squared misses of the chances: 0.5² and 0.2².
    assert got[0] == (2, -2, 2, 50, 1, pytest.approx(1.3), pytest.approx((0.25 + 0.04) / 2))
    assert got[1] == (1, -5, 5, 0, 1, 0, 1)
