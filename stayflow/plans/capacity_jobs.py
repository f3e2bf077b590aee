"""Capacity-planning jobs: census, occupancy history and forecast, cost, alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators import capacity, monitoring, reports, transfers
from stayflow.operators.stays import distinct_stays
from stayflow.plans import scoring_jobs
from stayflow.sources.tables import Tables


def _as_of(as_of):
    return list(as_of) if as_of is not None else capacity.monthly_as_of()


def current_census(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return capacity.current_census(scoring_jobs.unit_rows(spark, data_dir), _as_of(as_of))


def unit_census_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return capacity.unit_census_counts(current_census(spark, data_dir, as_of), t.care_units, _as_of(as_of))


def daily_occupancy_history(spark: SparkSession, data_dir: str,
                            first_day: dt.date = dt.date(2021, 1, 1),
                            last_day: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    t = Tables(spark, data_dir)
    return capacity.daily_occupancy_history(distinct_stays(t.admissions), t.care_units, first_day, last_day)


def stay_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time spans in which each stay was assigned to a unit; they may overlap."""
    t = Tables(spark, data_dir)
    return transfers.unit_moves(t.admissions, t.transfers)


def unit_transfer_census(spark: SparkSession, data_dir: str, first_day: dt.date = transfers.FIRST_DAY,
                         last_day: dt.date = transfers.LAST_DAY) -> DataFrame:
    """Stays in each unit at every midnight, following patients as they move."""
    return transfers.unit_transfer_census(stay_moves(spark, data_dir), Tables(spark, data_dir).care_units, first_day, last_day)


def daily_peak_occupancy(spark: SparkSession, data_dir: str, first_day: dt.date = transfers.FIRST_DAY,
                         last_day: dt.date = transfers.LAST_DAY) -> DataFrame:
    """The most beds in use at once on each day, when that was, and the hours over capacity."""
    return transfers.daily_peak_occupancy(stay_moves(spark, data_dir), Tables(spark, data_dir).care_units, first_day, last_day)


def _forecast_inputs(spark, data_dir, as_of):
    t = Tables(spark, data_dir)
    rows = scoring_jobs.unit_rows(spark, data_dir)
    census = capacity.current_census(rows, _as_of(as_of))
    return t, census, reports.mean_stays(rows)


def occupancy_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t, census, profile = _forecast_inputs(spark, data_dir, as_of)
    return capacity.occupancy_forecast(census, t.care_units, profile, _as_of(as_of))


def backtest_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How the forecasts of past as-of times compare with what happened."""
    days = [time.date() for time in _as_of(as_of)]
    last = max(days) + dt.timedelta(capacity.ForecastSettings().horizon_days)
    return monitoring.backtest_forecast(occupancy_forecast(spark, data_dir, as_of), daily_occupancy_history(spark, data_dir, min(days), last),
                                        Tables(spark, data_dir).care_units)


def cost_projection(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return capacity.cost_projection(occupancy_forecast(spark, data_dir, as_of), t.care_units)


def capacity_alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return capacity.capacity_alerts(occupancy_forecast(spark, data_dir, as_of))


def forecast_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    forecast = occupancy_forecast(spark, data_dir, as_of)
    return capacity.forecast_summary(capacity.cost_projection(forecast, t.care_units),
                                     capacity.capacity_alerts(forecast))


def scenario_comparison(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t, census, profile = _forecast_inputs(spark, data_dir, as_of)
    forecast = capacity.occupancy_forecast(census, t.care_units, profile, _as_of(as_of),
                                           scenarios=capacity.SCENARIOS)
    return capacity.scenario_comparison(forecast)


def capacity_risk_matrix(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return capacity.capacity_risk_matrix(occupancy_forecast(spark, data_dir, as_of))


def daily_capacity_status(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Status name of every unit's forecast day: CRITICAL, HIGH RISK, WATCH or OK."""
    forecast = occupancy_forecast(spark, data_dir, as_of)
    return forecast.select("careunit", "as_of", "day_from_now", "date",
                           capacity.daily_status(forecast).alias("status"))
