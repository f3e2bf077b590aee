"""Which care unit holds each stay at every instant, and how full units get.

Moves between units overlap, leave gaps, or end before they start.  At any
instant a stay is in the unit of the latest move that covers it, so an
earlier, longer move shows again when a short one inside it has ended.

Moves are cut at midnight first.  A stay of years with a large share of all
moves then becomes many small groups (stay, day), which resolve their
overlaps independently, and each unit's day is a running sum of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.expressions import days_between
from stayflow.operators.skew import salted_join
from stayflow.operators.stays import distinct_stays

FIRST_DAY, LAST_DAY = dt.date(2021, 1, 1), dt.date(2023, 12, 31)


def unit_moves(admissions: DataFrame, transfers: DataFrame, **skew) -> DataFrame:
    """Every time span that a stay was assigned to a unit: hadm_id, careunit, intime, outtime, transfer_id.

    Repeated rows count once.  A move without an end lasts until discharge,
    one without a known stay is left out, and a stay without any move is in
    its admission's unit throughout (with a NULL transfer_id).
    """
    stays = distinct_stays(admissions).select("hadm_id", F.col("careunit").alias("own_unit"), "admit_dt", "disch_dt")
    moves = transfers.dropDuplicates(["transfer_id"]).select("hadm_id", "transfer_id", "careunit", "intime", "outtime")
    moved = salted_join(moves, stays, "hadm_id", **skew).select(
        "hadm_id", "careunit", "intime", F.coalesce("outtime", "disch_dt").alias("outtime"), "transfer_id")
    unmoved = stays.join(transfers.select("hadm_id").distinct(), "hadm_id", "left_anti").select(
        "hadm_id", F.col("own_unit").alias("careunit"), F.col("admit_dt").alias("intime"), F.col("disch_dt").alias("outtime"),
        F.lit(None).cast(moves.schema["transfer_id"].dataType).alias("transfer_id"))
    return moved.unionByName(unmoved)


def _midnight(day: Column) -> Column:
    return F.to_timestamp_ntz(day)


def daily_pieces(moves: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """`moves` cut at each midnight: one row for each day that a move touches, with its `start` and `end` that day."""
    begin = F.greatest("intime", _midnight(F.lit(first_day)))
    end = F.least("outtime", _midnight(F.lit(last_day + dt.timedelta(1))))
    last = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("_end")))
    cut = (moves.withColumn("_begin", begin).withColumn("_end", end).where(F.col("_begin") < F.col("_end"))
           .withColumn("day", F.explode(F.sequence(F.to_date("_begin"), last))))
    return cut.select("hadm_id", "careunit", "intime", "transfer_id", "day", F.greatest("_begin", _midnight(F.col("day"))).alias("start"),
                      F.least("_end", _midnight(F.date_add("day", 1))).alias("end"))


def _latest_wins(pieces: Column, midnight: Column) -> Column:
    """One stay's pieces of a day, in the order of their moves, without overlaps.

    Walks through the pieces with those that can still show: the latest
    first, each ending later than the one before it.
    """
    open_type, shown_type = "array<struct<careunit:string,end:timestamp_ntz>>", "array<struct<careunit:string,start:timestamp_ntz,end:timestamp_ntz>>"

    def shown(walk: Column, until: Column) -> Column:
        waiting = walk["open"]
        parts = F.transform(waiting, lambda piece, i: F.struct(
            piece["careunit"].alias("careunit"),
            F.greatest(walk["now"], F.when(i > 0, F.get(waiting, i - 1)["end"])).alias("start"),
            F.least(piece["end"], until).alias("end")))
        return F.concat(walk["shown"], F.filter(parts, lambda part: part["start"] < part["end"]))

    def add(walk: Column, piece: Column) -> Column:
        longer = F.filter(walk["open"], lambda other: other["end"] > piece["end"])
        latest = F.array(F.struct(piece["careunit"].alias("careunit"), piece["end"].alias("end")))
        return F.struct(piece["start"].alias("now"), F.concat(latest, longer).alias("open"), shown(walk, piece["start"]).alias("shown"))

    nothing = F.struct(midnight.alias("now"), F.array().cast(open_type).alias("open"), F.array().cast(shown_type).alias("shown"))
    return F.aggregate(pieces, nothing, add, lambda walk: shown(walk, F.timestamp_add("DAY", F.lit(1), midnight)))


def unit_hours(moves: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """The time spans of each day that a stay really spent in a unit: hadm_id, day, careunit, start, end, never overlapping."""
    piece = F.struct("intime", "transfer_id", "start", "end", "careunit")
    days = daily_pieces(moves, first_day, last_day).groupBy("hadm_id", "day").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return days.select("hadm_id", "day", F.inline(_latest_wins(F.col("pieces"), _midnight(F.col("day")))))


def _unit_days(care_units: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    return care_units.select("careunit", "total_beds", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))


def unit_transfer_census(moves: DataFrame, care_units: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Stays in each unit at every midnight, against its beds; empty units included.

    Of the moves that cover a midnight the latest is found by a plain
    aggregation, so no stay's moves are brought together.
    """
    held = daily_pieces(moves, first_day, last_day).where(F.col("start") == _midnight(F.col("day")))
    where = held.groupBy("hadm_id", "day").agg(F.max_by(F.struct("careunit"), F.struct("intime", "transfer_id")).alias("held"))
    counts = where.groupBy("held.careunit", "day").agg(F.count(F.lit(1)).alias("stays"))
    in_house, beds = F.coalesce("stays", F.lit(0).cast("long")), F.col("total_beds")
    return _unit_days(care_units, first_day, last_day).join(counts, ["careunit", "day"], "left").select(
        "careunit", "day", in_house.alias("in_house"), "total_beds", F.try_divide(100.0 * in_house, beds).alias("occupancy_pct"),
        (in_house > beds).alias("over_capacity"))


def daily_peak_occupancy(moves: DataFrame, care_units: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Per unit and day, the most stays at once, when that was first, and the hours with more stays than beds.

    Arrivals and departures of one instant are added up before the running
    sum, so a patient who leaves when another arrives doesn't count with them.
    """
    hours = unit_hours(moves, first_day, last_day)
    changes = hours.select("careunit", "day", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("e"))
    midnights = _unit_days(care_units, first_day, last_day).select("careunit", "day", _midnight(F.col("day")).alias("at"), F.lit(0).alias("change"))
    changes = changes.select("careunit", "day", "e.at", "e.change").where(F.col("at") < _midnight(F.date_add("day", 1)))
    instants = changes.unionByName(midnights).groupBy("careunit", "day", "at").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("careunit", "day").orderBy("at")
    until = F.coalesce(F.lead("at").over(in_order), _midnight(F.date_add("day", 1)))
    levels = (instants.withColumn("stays", F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("hours", 24 * days_between("at", until)))
    levels = levels.join(care_units.select("careunit", "total_beds"), "careunit")
    early = F.timestamp_diff("MICROSECOND", F.col("at"), _midnight(F.col("day")))  # greatest for the earliest instant
    return levels.groupBy("careunit", "day").agg(
        F.max("stays").alias("peak_in_house"), F.max_by("at", F.struct(F.col("stays"), early)).alias("peak_at"),
        F.sum(F.when(F.col("stays") > F.col("total_beds"), F.col("hours")).otherwise(0.0)).alias("hours_over"))
