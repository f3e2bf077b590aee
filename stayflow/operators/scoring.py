"""Routed length-of-stay scoring over model slots.

A model set has a generalist and a specialist route, each with P10, P50 and
P90 slots.  Empty slots fall back: a missing P10 or P90 uses the same route's
P50; with no specialist at all, its P10 and P50 use the generalist P50 and its
P90 the generalist P90.  Severe stays (score above the threshold) go to the
specialist.

Slots are scorers: either a column expression or a fitted Spark ML model (see
`stayflow.ml.store`), which scores through `transform`.  Rows are scored in a
single pass without a shuffle, and each takes the result of its own route.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.diagnosis import categorize
from stayflow.functions.expressions import nan_to_null

QUANTILES = ("p10", "p50", "p90")


class Scorer(Protocol):
    def score(self, df: DataFrame, out: str) -> DataFrame: ...


@dataclass
class ExprScorer:
    """A model whose prediction is a native column expression."""
    fn: Callable[[], Column]

    def column(self) -> Column:
        return self.fn()

    def score(self, df: DataFrame, out: str) -> DataFrame:
        return df.withColumn(out, self.column())


@dataclass
class ModelSet:
    generalist: dict[str, Scorer] = field(default_factory=dict)
    specialist: dict[str, Scorer] = field(default_factory=dict)

    def slot(self, route: str, q: str) -> Scorer:
        if route == "generalist":
            own = self.generalist
            if q in own:
                return own[q]
            if "p50" in own:
                return own["p50"]
            raise KeyError(f"generalist slot {q} is empty")
        if not self.specialist:
            return self.slot("generalist", "p90" if q == "p90" else "p50")
        if q in self.specialist:
            return self.specialist[q]
        if "p50" in self.specialist:
            return self.specialist["p50"]
        raise KeyError(f"specialist slot {q} is empty")


def standin_models() -> ModelSet:
    """Fixed formulas with the shape of trained models, for checking routing,
    pricing and reports exactly: g = 1 + age/32 + procedures/4; generalist
    quantiles 0.5g, 0.75g, g, 1.5g, 2g; specialist P50 g + score/32.  A missing
    age or number of procedures counts as 0."""
    def g():
        age, procedures = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("anchor_age", "procedure_count"))
        return F.lit(1.0) + age / F.lit(32.0) + procedures / F.lit(4.0)
    gen = {"p10": ExprScorer(lambda: g() * F.lit(0.5)),
           "p25": ExprScorer(lambda: g() * F.lit(0.75)),
           "p50": ExprScorer(g),
           "p75": ExprScorer(lambda: g() * F.lit(1.5)),
           "p90": ExprScorer(lambda: g() * F.lit(2.0))}
    spec = {"p50": ExprScorer(lambda: g() + F.col("saps_ii_score").cast("double") / F.lit(32.0))}
    return ModelSet(gen, spec)


def route_condition(col: str, threshold: float) -> Column:
    """True for the specialist; NULL and NaN scores go to the generalist."""
    return F.coalesce(nan_to_null(F.col(col).cast("double")) > F.lit(float(threshold)), F.lit(False))


def _routed(df: DataFrame, models: ModelSet, to_specialist: Column,
            slots: dict[str, tuple[str, str]]) -> DataFrame:
    """Add one column per entry of `slots` ({out: (specialist_q, generalist_q)})
    plus model_used.  Both routes' models run in the same pass over the rows,
    each of them once."""
    out, columns = df.withColumn("_spec", to_specialist), {}
    for name, (sq, gq) in slots.items():
        pair = [models.slot("specialist", sq), models.slot("generalist", gq)]
        for scorer in pair:
            if id(scorer) not in columns:
                columns[id(scorer)] = f"_model_{len(columns)}"
                out = scorer.score(out, columns[id(scorer)])
        special, general = (F.col(columns[id(scorer)]) for scorer in pair)
        out = out.withColumn(name, F.when(F.col("_spec"), special).otherwise(general))
    return (out.withColumn("model_used", F.when(F.col("_spec"), "Specialist").otherwise("Generalist"))
            .drop("_spec", *columns.values()))


def not_negative(col: str) -> Column:
    """The value raised to 0; a missing one stays missing, so that failures can be counted."""
    return F.when(F.col(col) < 0, F.lit(0.0)).otherwise(F.col(col))


def score_routed(features: DataFrame, models: ModelSet, threshold: float = 40.0,
                 score_col: str = "saps_ii_score", actual_col: str = "length_of_stay_days") -> DataFrame:
    """P50 by route and the shared generalist P90, each raised to 0, plus the
    serving diagnosis category and the actual stay length."""
    scored = _routed(features, models, route_condition(score_col, threshold), {"_p50": ("p50", "p50")})
    scored = models.slot("generalist", "p90").score(scored, "_p90")
    return scored.select(
        "subject_id", "hadm_id", "anchor_age", "gender", "admission_type", "insurance",
        "primary_diagnosis", categorize("primary_diagnosis", "serving").alias("diagnosis_category"),
        "saps_ii_score", "model_used",
        not_negative("_p50").alias("predicted_median_los"),
        not_negative("_p90").alias("predicted_p90_los"),
        F.col(actual_col).alias("actual_los"),
        "procedure_count", "max_creatinine", "min_hemoglobin", "age_hr_interaction")


def score_by_interaction(features: DataFrame, models: ModelSet, threshold: float = 1000.0) -> DataFrame:
    """One unclamped P50 per row, routed on age_hr_interaction."""
    scored = _routed(features, models, route_condition("age_hr_interaction", threshold),
                     {"predicted_los": ("p50", "p50")})
    return scored.select("hadm_id", "primary_diagnosis", "age_hr_interaction", "model_used", "predicted_los")


def score_intervals(features: DataFrame, models: ModelSet, routed: bool = True,
                    threshold: float = 40.0, score_col: str = "saps_ii_score",
                    actual_col: str | None = "length_of_stay_days") -> DataFrame:
    """P10, P50, P90 per row with slot fallbacks.

    Routed (the serving path): severe rows use the specialist and every value
    is raised to 0.  Unrouted: the generalist for every row, unclamped.
    """
    slots = {q: (q, q) for q in QUANTILES}
    cond = route_condition(score_col, threshold) if routed else F.lit(False)
    scored = _routed(features, models, cond, slots)
    if routed:
        for q in QUANTILES:
            scored = scored.withColumn(q, F.greatest(F.lit(0.0), F.col(q)))
    return scored


def failure_counts(p50: str = "predicted_median_los", p90: str = "predicted_p90_los", actual: str = "actual_los") -> list[Column]:
    """Aggregates over scored rows: how many have no P50 or no P90, and the percentage with an actual stay up to the P90.

    Attach them with `DataFrame.observe` to the write of the scores; they cost no further pass.
    """
    within = F.col(actual) <= nan_to_null(F.col(p90))
    return [F.count_if(nan_to_null(F.col(p50)).isNull()).alias("failed_p50"), F.count_if(nan_to_null(F.col(p90)).isNull()).alias("failed_p90"),
            (F.lit(100.0) * F.avg(within.cast("double"))).alias("p90_coverage")]


def repair_failed_predictions(scored: DataFrame, cols=("predicted_median_los", "predicted_p90_los")) -> DataFrame:
    """Flag rows whose prediction is NULL, NaN or infinite and set it to 0.

    The batch keeps running; `prediction_failed` marks the repaired rows so
    totals can be reported with and without them.
    """
    failed = None
    for c in cols:
        bad = nan_to_null(F.col(c)).isNull()
        failed = bad if failed is None else (failed | bad)
    out = scored.withColumn("prediction_failed", failed)
    for c in cols:
        out = out.withColumn(c, F.coalesce(nan_to_null(F.col(c)), F.lit(0.0)))
    return out


def interval_quality(scored: DataFrame) -> DataFrame:
    """Flags intervals that carry no spread (P10 = P90, as when a route has only
    a P50 model) or whose quantiles cross (P10 > P50 or P50 > P90)."""
    return (scored.withColumn("collapsed", F.col("p10") == F.col("p90"))
            .withColumn("crossed", (F.col("p10") > F.col("p50")) | (F.col("p50") > F.col("p90"))))
