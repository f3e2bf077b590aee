"""Data checks on the raw tables: item coverage, frequent items, column
profiles, late or orphaned events and value percentiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.operators.skew import DEFAULT_HOT_ROWS, salted_join
from stayflow.operators.stays import distinct_stays

# (table, item ids) checked by `item_coverage`, in report order.
COVERAGE_CHECKS = (
    ("chartevents", (220045, 211)),
    ("chartevents", (220045, 211, 220210, 220277)),
    ("labevents", (50912, 51222)),
    ("labevents", (50882, 50821)),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def coverage(events: DataFrame, table_name: str, checks: list[tuple[int, ...]]) -> DataFrame:
    """One aggregation per table: total rows and rows matching each item list."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(F.col("itemid").isin(*items)).alias(f"m{i}") for i, items in enumerate(checks)]
    row = events.agg(*aggs)
    frames = []
    for i, items in enumerate(checks):
        name = table_name + "_" + "_".join(str(x) for x in items)
        frames.append(row.select(F.lit(name).alias("check_name"), "total_rows",
                                 F.col(f"m{i}").alias("matching_rows")))
    out = _union(frames)
    return out.withColumn("verdict", F.when(F.col("total_rows") == 0, "empty")
                          .when(F.col("matching_rows") > 0, "present").otherwise("absent"))


def item_coverage(tables: dict[str, DataFrame], checks=COVERAGE_CHECKS) -> DataFrame:
    by_table: dict[str, list] = {}
    for table, items in checks:
        by_table.setdefault(table, []).append(items)
    return _union([coverage(tables[t], t, items) for t, items in by_table.items()])


def top_items(events: DataFrame, table_name: str, k: int = 10) -> DataFrame:
    """The k most frequent item ids (ties to the smaller id)."""
    counts = events.groupBy("itemid").agg(F.count(F.lit(1)).alias("row_count"))
    # One row per distinct item id: a small table, ranked in one window.
    rank = F.row_number().over(Window.orderBy(F.desc("row_count"), "itemid"))
    return (counts.withColumn("item_rank", rank).where(F.col("item_rank") <= k)
            .select(F.lit(table_name).alias("table_name"), F.col("item_rank").cast("int"), "itemid", "row_count"))


def vitals_diagnostics(chartevents: DataFrame, items=(220045, 211), k: int = 10) -> DataFrame:
    """Heart-rate coverage; the k most frequent items are listed only when absent."""
    cov = coverage(chartevents, "chartevents", [items])
    head = cov.select(F.lit("coverage").alias("row_type"), "total_rows", "matching_rows", "verdict",
                      F.lit(None).cast("int").alias("item_rank"), F.lit(None).cast("int").alias("itemid"),
                      F.lit(None).cast("long").alias("row_count"))
    verdict = cov.select("verdict").scalar()
    top = (top_items(chartevents, "chartevents", k).where(verdict == F.lit("absent"))
           .select(F.lit("top_item").alias("row_type"), F.lit(None).cast("long").alias("total_rows"),
                   F.lit(None).cast("long").alias("matching_rows"), F.lit(None).cast("string").alias("verdict"),
                   "item_rank", "itemid", "row_count"))
    return head.unionByName(top)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values; and repeated whole rows."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
    stats = df.agg(*aggs)
    distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
    both = stats.withColumn("_distinct", distinct_rows)
    stack = ", ".join(f"'{c}', n{i}, d{i}" for i, c in enumerate(cols))
    return both.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(cols)}, {stack}) AS (column_name, null_count, distinct_count)",
        "_rows AS rows", "_rows - _distinct AS repeated_rows").select(
        "table_name", "column_name", "rows", "null_count", "distinct_count", "repeated_rows")


def raw_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([column_profile(df, name) for name, df in tables.items()])


def late_events(events: DataFrame, stays: DataFrame, table_name: str, late_hours: int = 24,
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Storage delays, events without a stay and events outside their stay."""
    ev = events.select("hadm_id", "charttime", "storetime")
    s = stays.select("hadm_id", "admit_dt", "disch_dt").withColumn("_matched", F.lit(True))
    j = salted_join(ev, s, "hadm_id", "left", hot_rows=hot_rows)
    delay_h = (F.timestamp_diff("MICROSECOND", F.col("charttime"), F.col("storetime")).cast("double")
               / F.lit(3_600_000_000.0))
    matched = F.col("_matched").isNotNull()
    return j.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("storetime") > F.timestamp_add("HOUR", F.lit(late_hours), F.col("charttime"))).alias("late_rows"),
        F.max(delay_h).alias("max_delay_hours"),
        F.count_if(~matched).alias("unmatched_rows"),
        F.count_if(matched & ((F.col("charttime") < F.col("admit_dt")) | (F.col("charttime") > F.col("disch_dt"))))
        .alias("out_of_stay_rows")).select(F.lit(table_name).alias("table_name"), "*")


def late_events_report(admissions: DataFrame, chartevents: DataFrame, labevents: DataFrame, **skew) -> DataFrame:
    stays = distinct_stays(admissions)
    return (late_events(chartevents, stays, "chartevents", **skew)
            .unionByName(late_events(labevents, stays, "labevents", **skew)))


def approx_value_percentiles(events: DataFrame, table_name: str, accuracy: int = 10_000) -> DataFrame:
    """Per item: non-NULL value count and approximate 10th, 50th and 90th percentiles.

    The sketches merge map-side, so a dominant item is summarised in bounded
    memory; rank error is at most 1/accuracy of the item's values.
    """
    return (events.where(F.col("valuenum").isNotNull()).groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("valuenum", [0.1, 0.5, 0.9], accuracy).alias("_q"))
        .select(F.lit(table_name).alias("table_name"), "itemid", "n_values",
                F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))
