"""Scalar column expressions used across features, scoring and reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0
TWO_POW_52 = float(2 ** 52)


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days from `start` to `end`; negative when `end` is earlier."""
    return (F.timestamp_diff("MICROSECOND", col_or_name(start), col_or_name(end))
            .cast("double") / F.lit(MICROS_PER_DAY))


def add_days(ts: Column | str, days: Column | str) -> Column:
    """`ts` plus a fractional number of days, to the microsecond."""
    micros = (col_or_name(days) * F.lit(MICROS_PER_DAY)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, col_or_name(ts))


def add_hours(ts: Column | str, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), col_or_name(ts))


def age_hr_interaction(age: Column | str, avg_heart_rate: Column | str) -> Column:
    """age · |heart rate − 75|, 0 when the rate is unknown."""
    hr = col_or_name(avg_heart_rate)
    return (F.when(hr.isNull(), F.lit(0.0))
            .otherwise(col_or_name(age).cast("double") * F.abs(hr - F.lit(75.0))))


def severity_proxy(age: Column | str, procedures: Column | str,
                   creatinine: Column | str, hemoglobin: Column | str,
                   default: int = 25) -> Column:
    """The routing score: age/10 + 4·procedures + 8·creatinine − hemoglobin.

    Evaluated left to right in double precision; any NULL input gives
    `default`; truncated toward zero, raised to 0, with no upper cap.  It is a
    proxy for severity with no clinical validity.
    """
    x = (col_or_name(age).cast("double") / F.lit(10.0)
         + F.lit(4.0) * col_or_name(procedures).cast("double")
         + F.lit(8.0) * col_or_name(creatinine).cast("double")
         - col_or_name(hemoglobin).cast("double"))
    return F.greatest(F.lit(0), F.coalesce(x, F.lit(float(default))).cast("int"))


# Risk bands of the severity score: (label, lower bound exclusive, upper bound inclusive).
RISK_BANDS = (
    ("Low (0-15)", -1.0, 15.0),
    ("Medium (16-30)", 15.0, 30.0),
    ("High (>30)", 30.0, 100.0),
)


def risk_band(score: Column | str, bands=RISK_BANDS) -> Column:
    """Band label for a score; scores outside every band give NULL."""
    s = col_or_name(score)
    out = None
    for label, lo, hi in bands:
        cond = (s > F.lit(lo)) & (s <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def hash_uniform(key: Column | str, seed: int = 42) -> Column:
    """Deterministic uniform in [0, 1) from the MD5 of 'seed:key'.

    The first 13 hex digits (52 bits) of the digest over 2^52.  It depends only
    on the key, so splits and samples are stable under repartitioning and
    executor loss, and other engines can reproduce it.
    """
    text = F.concat(F.lit(f"{seed}:"), col_or_name(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long").cast("double") / F.lit(TWO_POW_52)


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round halves away from zero for non-negative values, as floor(x·10ⁿ + 0.5)/10ⁿ."""
    scale = float(10 ** digits)
    return F.floor(col_or_name(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def nan_to_null(c: Column | str) -> Column:
    """NaN and ±infinity become NULL (Spark orders NaN above every number)."""
    x = col_or_name(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(math.inf)), F.lit(None)).otherwise(x)


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF by Abramowitz and Stegun 26.2.17 (error < 7.5e-8)."""
    p = 0.2316419
    b1, b2, b3, b4, b5 = 0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429
    az = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(p) * az)
    poly = t * (F.lit(b1) + t * (F.lit(b2) + t * (F.lit(b3) + t * (F.lit(b4) + t * F.lit(b5)))))
    upper = F.exp(-az * az / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi)) * poly
    return F.when(z >= 0, F.lit(1.0) - upper).otherwise(upper)


def trimmed_number(text: Column) -> Column:
    """Parse trimmed text as a finite decimal number, else NULL."""
    t = F.trim(text)
    ok = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, t.try_cast("double"))
