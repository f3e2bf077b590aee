"""Model input preparation fitted on training rows only.

Fitting runs aggregations on the executors and brings back only the fitted
statistics (one row of medians, modes, means, deviations and category
levels).  Applying them is a projection with literals, so scoring never
shuffles.  The fitted state serialises to JSON and is saved with the model.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.operators.quantiles import exact_quantiles

NUMERIC_INPUTS = ("anchor_age", "procedure_count", "max_creatinine", "min_hemoglobin",
                  "age_hr_interaction", "saps_ii_score")
TEXT_INPUTS = ("gender", "admission_type", "insurance", "diagnosis_category")


@dataclass
class Preprocessor:
    numeric: list[str]
    text: list[str]
    ruleset: str
    medians: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)

    # --- persistence -------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Preprocessor":
        return cls(**json.loads(text))

    # --- application -------------------------------------------------------
    def impute(self, df: DataFrame) -> DataFrame:
        """Fill NULL inputs with the training statistics; flag filled numerics."""
        out = df
        for c in self.numeric:
            out = (out.withColumn(f"{c}_missing", F.col(c).isNull())
                   .withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(self.medians.get(c)).cast("double"))))
        for c in self.text:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(self.modes.get(c)).cast("string")))
        return out

    def standardize(self, df: DataFrame) -> DataFrame:
        """Adds <input>_z = (x − mean) / population deviation; 0 for a constant input."""
        out = df
        for c in self.numeric:
            mean, std = self.means.get(c), self.stds.get(c)
            z = F.when(F.lit(std) == 0, F.when(F.col(c).isNotNull(), F.lit(0.0))) \
                .otherwise((F.col(c) - F.lit(mean)) / F.lit(std)) if std is not None else F.lit(None).cast("double")
            out = out.withColumn(f"{c}_z", z)
        return out

    def feature_names(self) -> list[str]:
        return list(self.numeric) + [f"{c}_{v}" for c in self.text for v in self.levels.get(c, [])]

    def encoded_columns(self) -> list[Column]:
        cols = [F.col(f"{c}_z").cast("double") for c in self.numeric]
        for c in self.text:
            for v in self.levels.get(c, []):
                cols.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
        return cols

    def encode(self, df: DataFrame) -> DataFrame:
        """Adds `features` (array<double>) and `feature_names` (array<string>)."""
        return (df.withColumn("features", F.array(*self.encoded_columns()))
                .withColumn("feature_names", F.array(*[F.lit(n) for n in self.feature_names()])))

    def transform(self, df: DataFrame) -> DataFrame:
        return self.encode(self.standardize(self.impute(df)))

    def features_expr(self, with_flags: bool = False) -> Column:
        """The encoded feature array computed straight from the raw columns.

        Scoring uses this so that the scored rows keep their original
        values; the diagnosis category is derived with the model's own rule
        set when the column is absent.
        """
        from stayflow.functions.diagnosis import categorize
        cols = []
        for c in self.numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.medians.get(c)).cast("double"))
            mean, std = self.means.get(c), self.stds.get(c)
            cols.append(F.lit(0.0) if not std else (x - F.lit(mean)) / F.lit(std))
        for c in self.text:
            raw = (categorize("primary_diagnosis", self.ruleset) if c == "diagnosis_category" else F.col(c))
            v = F.coalesce(raw, F.lit(self.modes.get(c)).cast("string"))
            cols += [F.when(v == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)) for level in self.levels.get(c, [])]
        if with_flags:
            cols += [F.col(c).isNull().cast("double") for c in self.numeric]
        return F.array(*cols)

    def names(self, with_flags: bool = False) -> list[str]:
        return self.feature_names() + ([f"{c}_missing" for c in self.numeric] if with_flags else [])


def _mode(col: str) -> Column:
    # Most frequent non-NULL value; ties go to the smallest (binary order = code point order).
    return F.mode(col, True)


def fit_preprocessor(train: DataFrame, numeric=NUMERIC_INPUTS, text=TEXT_INPUTS,
                     ruleset: str = "advanced") -> Preprocessor:
    """Fit imputation, scaling and encoding on training rows (three small actions)."""
    numeric, text = list(numeric), list(text)
    if "diagnosis_category" in text and "diagnosis_category" not in train.columns:
        from stayflow.functions.diagnosis import categorize
        train = train.withColumn("diagnosis_category", categorize("primary_diagnosis", ruleset))
    first = train.agg(*[_mode(c).alias(f"mode_{c}") for c in text]).first() if text else {}
    medians = {c: None for c in numeric}
    if numeric:
        long = train.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in numeric])).alias("s"))
        for r in exact_quantiles(long.select("s.name", "s.x"), "x", {"median": 0.5}, ["name"]).collect():
            medians[r.name] = r.median  # one row per numeric input
    pre = Preprocessor(numeric, text, ruleset, medians=medians,
                       modes={c: first[f"mode_{c}"] for c in text})
    imputed = pre.impute(train)
    second = imputed.agg(*[F.avg(c).alias(f"mean_{c}") for c in numeric],
                         *[F.stddev_pop(c).alias(f"std_{c}") for c in numeric],
                         *[F.collect_set(c).alias(f"lv_{c}") for c in text]).first()
    pre.means = {c: second[f"mean_{c}"] for c in numeric}
    pre.stds = {c: second[f"std_{c}"] for c in numeric}
    pre.levels = {c: sorted(second[f"lv_{c}"]) for c in text}
    return pre


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """Per label present: rows and weight (1 for 0; negatives / positives for 1)."""
    counts = train.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    # At most one row per label value: a window over the whole result is tiny.
    neg = F.sum(F.when(F.col("label") == 0, F.col("rows"))).over(Window.partitionBy())
    return counts.select(F.col("label").cast("int"), "rows",
                         F.when(F.col("label") == 1, neg.cast("double") / F.col("rows")).otherwise(F.lit(1.0))
                         .alias("weight"))
