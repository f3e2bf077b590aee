"""Where stays are between moves, by midnight census and by daily peak. All moves here are made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stayflow.operators.transfers import daily_peak_occupancy, unit_hours, unit_moves, unit_transfer_census
from stayflow.plans import capacity_jobs
from stayflow.plans.sql import load
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

FIRST, LAST = dt.date(2022, 3, 1), dt.date(2022, 3, 6)
START = dt.datetime(2022, 3, 1)
STAY = "hadm_id bigint, careunit string, admit_dt timestamp_ntz, disch_dt timestamp_ntz"
MOVE = "transfer_id bigint, hadm_id bigint, careunit string, intime timestamp_ntz, outtime timestamp_ntz"


def hour(h):
    return START + dt.timedelta(hours=h)


def tables(spark, stays, moves, beds=None):
    units = spark.createDataFrame(list((beds or {"A": 1, "B": 1}).items()), "careunit string, total_beds int")
    return unit_moves(spark.createDataFrame(stays, STAY), spark.createDataFrame(moves, MOVE)), units


def peaks(spark, stays, moves, beds=None):
    rows = daily_peak_occupancy(*tables(spark, stays, moves, beds), FIRST, LAST).collect()
    return {(r.careunit, (r.day - FIRST).days): (r.peak_in_house, (r.peak_at - START) / dt.timedelta(hours=1), r.hours_over) for r in rows}


def test_the_latest_move_wins_and_an_earlier_one_shows_again(spark):
    stays = [(1, "A", hour(0), hour(60))]
    moves = [(10, 1, "A", hour(1), hour(40)), (11, 1, "B", hour(5), hour(8)), (12, 1, None, hour(10), hour(12)), (13, 1, "B", hour(39), None),
             (14, 1, "A", hour(20), hour(19)), (10, 1, "A", hour(1), hour(40)), (15, 99, "A", hour(0), hour(90))]
    spans = unit_hours(tables(spark, stays, moves)[0], FIRST, LAST).collect()
    got = sorted(((r.start - START) / dt.timedelta(hours=1), (r.end - START) / dt.timedelta(hours=1), r.careunit or "") for r in spans)
    assert got == [(1, 5, "A"), (5, 8, "B"), (8, 10, "A"), (10, 12, ""), (12, 24, "A"), (24, 39, "A"), (39, 48, "B"), (48, 60, "B")]


def test_one_leaves_as_another_arrives(spark):
    stays = [(n, "A", hour(0), hour(9)) for n in (1, 2, 3)]
    moves = [(1, 1, "A", hour(2), hour(6)), (2, 2, "A", hour(6), hour(8)), (3, 3, "A", hour(7), hour(30))]
    got = peaks(spark, stays, moves)
    assert got["A", 0] == (2, 7, 1) and got["A", 1] == (1, 24, 0) and got["A", 2] == (0, 48, 0) and got["B", 0] == (0, 0, 0)


def test_stays_without_moves_are_in_their_own_unit(spark):
    stays = [(1, "A", hour(3), hour(24)), (1, "A", hour(3), hour(24)), (2, "A", hour(24), hour(25)), (3, "attic", hour(0), hour(99)), (4, None, hour(0), hour(99))]
    moves, units = tables(spark, stays, [], {"A": 0, "B": 5})
    census = {(r.careunit, (r.day - FIRST).days): (r.in_house, r.occupancy_pct, r.over_capacity) for r in unit_transfer_census(moves, units, FIRST, LAST).collect()}
    assert len(census) == 12 and census["A", 0] == (0, None, False) and census["A", 1] == (1, None, True) and census["B", 1] == (0, 0, False)


def test_random_moves_agree_with_a_look_at_every_hour(spark):
    rng = random.Random(4)
    stays = [(n, rng.choice("AB"), hour(a := rng.randrange(-20, 100)), hour(a + rng.randrange(60))) for n in range(40)]
    moves = [(i, rng.randrange(35), rng.choice(["A", "B", "B", None, "attic"]), hour(a := rng.randrange(-20, 140)), rng.choice([None, hour(a + rng.randrange(-2, 50))])) for i in range(120)]
    beds = {"A": 6, "B": 9}
    counts = defaultdict(Counter)
    for n, unit, admitted, left in stays:
        own = [(m[3], m[0], m[4] or left, m[2]) for m in moves if m[1] == n] or [(admitted, 0, left, unit)]
        for h in range(6 * 24):
            covering = [m for m in own if m[0] <= hour(h) < m[2]]
            if covering:
                counts[h][max(covering)[3] if len(covering) == 1 else max(covering, key=lambda m: m[:2])[3]] += 1
    got = peaks(spark, stays, moves, beds)
    census = {(r.careunit, (r.day - FIRST).days): r.in_house for r in unit_transfer_census(*tables(spark, stays, moves, beds), FIRST, LAST).collect()}
    for unit, total in beds.items():
        for day in range(6):
            levels = [counts[h][unit] for h in range(24 * day, 24 * day + 24)]
            assert got[unit, day] == (max(levels), 24 * day + levels.index(max(levels)), pytest.approx(sum(n > total for n in levels)))
            assert census[unit, day] == levels[0]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", ["unit_transfer_census", "daily_peak_occupancy"])
def test_jobs_equal_their_sql(spark, folder, name):
    data = os.path.join(data_root(), folder)
    assert assert_same(getattr(capacity_jobs, name)(spark, data), duck_for(data), load(name)) > 10_000


def test_no_stay_is_in_two_units_and_peaks_reach_the_census(spark, sf001):
    census, peak = (getattr(capacity_jobs, name)(spark, sf001) for name in ("unit_transfer_census", "daily_peak_occupancy"))
    assert census.join(peak, ["careunit", "day"]).where(F.col("peak_in_house") < F.col("in_house")).count() == 0
    spans = unit_hours(capacity_jobs.stay_moves(spark, sf001))
    later = spans.toDF("hadm_id", "day", "unit", "from", "to")
    assert spans.join(later, ["hadm_id", "day"]).where("from > start AND from < end OR from = start AND to <> end").count() == 0
