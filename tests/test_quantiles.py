import random

import pytest
from pyspark.sql import functions as F

from stayflow.operators.quantiles import exact_quantiles, nearest_ranks
from stayflow.plans.sql import load


def test_exact_quantiles_equal_percentile(spark):
    rng = random.Random(4)
    # Made-up groups: one large with many ties, one small, some of 1 to 5 rows, one without a name.
    rows = [("a", float(rng.choice(range(40)))) for _ in range(5000)]
    rows += [("b", rng.gauss(0, 1)) for _ in range(37)] + [("c", 2.5), ("a", None), (None, 3.0), (None, 4.0)]
    rows += [(f"n{n}", float(i * i)) for n in range(2, 6) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "med": 0.5, "p90": 0.9, "lo": 0.0, "hi": 1.0}
    got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    want = {r.g: r for r in df.groupBy("g").agg(*[F.percentile("v", p).alias(n) for n, p in probs.items()]).collect()}
    assert set(got) == set(want)
    for g in want:
        for n in probs:
            assert got[g][n] == pytest.approx(want[g][n], rel=1e-12, abs=1e-12), (g, n)
    overall = exact_quantiles(df, "v", {"med": 0.5}).first().med
    assert overall == pytest.approx(df.agg(F.median("v")).first()[0], rel=1e-12)


def test_nearest_ranks_are_values_that_occur(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 4.0), ("b", 7.0), ("c", None)], "g string, x double")
    got = sorted(map(tuple, nearest_ranks(rows, "x", (1, 50, 90), ["g"]).collect()))
    assert got == [("a", 1, 1, 4, 0, 1), ("a", 50, 2, 4, 1, 3), ("a", 90, 4, 4, 3, 4), *[("b", p, 7, 1, 0, 1) for p in (1, 50, 90)]]
