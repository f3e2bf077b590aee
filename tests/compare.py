"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_multiset(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, duck_con, sql, digits=6, columns=None):
    cols = columns or spark_df.columns
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    rel = duck_con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in rel.fetchall()]
    g, w = rows_multiset(got, digits), rows_multiset(want, digits)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(want)}\nmissing {missing}\nextra {extra}")
    return len(got)
