"""Saving and loading fitted models by slot, with a manifest.

Slots are named `<route>_<quantile>` (generalist_p10, specialist_p50, ...)
plus free names such as `tuned` or `readmission`.  Each slot holds a Spark
ML model (saved with its own writer) or a quantile booster (JSON), together
with the preprocessing statistics and rule set it was trained with.  The
manifest has an entry for each time that a slot was filled, written after its
model.  Readers take a slot's newest entry, so a slot can be refitted while
others read it, and a save that fails halfway changes nothing.  All files go
through Spark's I/O, so the store can live on any shared file system.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.ml.preprocess import Preprocessor
from stayflow.ml.quantile import QuantileBoostModel
from stayflow.operators.scoring import ModelSet, standin_models
from stayflow.sources.sinks import read_text, write_text


def signed_log(c):
    """sign(y)·ln(1 + |y|): the scale on which stay lengths are modelled."""
    return F.signum(c) * F.log1p(F.abs(c))


def signed_exp(c):
    """Inverse of `signed_log`."""
    return F.signum(c) * F.expm1(F.abs(c))


@dataclass
class GBTScorer:
    """A boosted-tree regressor with its preprocessing.

    With `log_label` the trees were fitted to `signed_log(label)` and
    predictions are mapped back to days.
    """
    model: GBTRegressionModel
    pre: Preprocessor
    log_label: bool = False

    def score(self, df: DataFrame, out: str) -> DataFrame:
        withx = df.withColumn("_sf_v", array_to_vector(self.pre.features_expr()))
        m = self.model.copy().setFeaturesCol("_sf_v").setPredictionCol(out)
        scored = m.transform(withx).drop("_sf_v")
        return scored.withColumn(out, signed_exp(F.col(out))) if self.log_label else scored


@dataclass
class QuantileScorer:
    model: QuantileBoostModel
    pre: Preprocessor

    def column(self):
        return self.model.expression(self.pre.features_expr())

    def score(self, df: DataFrame, out: str) -> DataFrame:
        return df.withColumn(out, self.column())


@dataclass
class ClassifierScorer:
    model: GBTClassificationModel
    pre: Preprocessor
    with_flags: bool = True

    def score(self, df: DataFrame, out: str) -> DataFrame:
        withx = df.withColumn("_sf_v", array_to_vector(self.pre.features_expr(self.with_flags)))
        m = (self.model.copy().setFeaturesCol("_sf_v").setProbabilityCol("_sf_p")
             .setPredictionCol("_sf_c").setRawPredictionCol("_sf_r"))
        return (m.transform(withx).withColumn(out, vector_to_array("_sf_p")[1])
                .drop("_sf_v", "_sf_p", "_sf_c", "_sf_r"))


class ModelStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.manifest: dict[str, dict] = {}

    def save(self, slot: str, scorer) -> None:
        version = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{slot}/{version}"
        entry = {"preprocessor": scorer.pre.to_json(), "version": version}
        if isinstance(scorer, GBTScorer):
            entry["kind"] = "gbt_regressor"
            entry["log_label"] = scorer.log_label
            scorer.model.write().save(path)
        elif isinstance(scorer, ClassifierScorer):
            entry["kind"] = "gbt_classifier"
            entry["with_flags"] = scorer.with_flags
            scorer.model.write().save(path)
        elif isinstance(scorer, QuantileScorer):
            entry["kind"] = "quantile_boost"
            write_text(self.spark, path, scorer.model.to_json())
        else:
            raise TypeError(f"cannot save {type(scorer).__name__}")
        write_text(self.spark, f"{self.path}/manifest/{slot}-{version}", json.dumps({"slot": slot, **entry}, sort_keys=True))
        self.manifest[slot] = entry

    def _entries(self) -> list[dict]:
        rows = self.spark.read.text(f"{self.path}/manifest/*").collect()  # one line per save
        return sorted((json.loads(r.value) for r in rows), key=lambda e: e["version"])

    def load_manifest(self) -> dict[str, dict]:
        self.manifest = {e.pop("slot"): e for e in self._entries()}
        return self.manifest

    def versions(self, slot: str) -> list[str]:
        """All versions of a slot, oldest first."""
        return [e["version"] for e in self._entries() if e["slot"] == slot]

    def load(self, slot: str, version: str | None = None):
        """A slot's newest model, or that of an earlier version."""
        if version is None:
            entry = self.load_manifest()[slot]
        else:
            entry = next(e for e in self._entries() if (e["slot"], e["version"]) == (slot, version))
        pre = Preprocessor.from_json(entry["preprocessor"])
        path = f"{self.path}/{slot}/{entry['version']}"
        if entry["kind"] == "gbt_regressor":
            return GBTScorer(GBTRegressionModel.load(path), pre, entry.get("log_label", False))
        if entry["kind"] == "gbt_classifier":
            return ClassifierScorer(GBTClassificationModel.load(path), pre, entry.get("with_flags", True))
        return QuantileScorer(QuantileBoostModel.from_json(read_text(self.spark, path)), pre)

    def model_set(self, specialist: str = "specialist") -> ModelSet:
        """Generalist and specialist slots that are filled (fallbacks apply to the rest).

        `specialist` names the slots of the specialist route: `specialist` for
        stays routed by severity, `interaction` for those routed by heart rate.
        """
        manifest = self.load_manifest()
        gen, spec = {}, {}
        for slot in manifest:
            route, _, q = slot.partition("_")
            if route in ("generalist", specialist) and q:
                (gen if route == "generalist" else spec)[q] = self.load(slot)
        if "p50" not in gen and "generalist" in manifest:
            gen["p50"] = self.load("generalist")
        if "p50" not in gen:
            raise ValueError("the generalist P50 slot is empty")
        return ModelSet(gen, spec)


def models_of(spark: SparkSession, model_dir: str | None, specialist: str = "specialist") -> ModelSet:
    """The models saved in `model_dir`; the stand-in formulas without one."""
    return ModelStore(spark, model_dir).model_set(specialist) if model_dir else standin_models()
