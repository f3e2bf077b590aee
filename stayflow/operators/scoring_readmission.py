"""Readmission risk labels from predicted probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_readmission(scored: DataFrame, threshold: float = 0.35,
                      prob: str = "readmission_probability") -> DataFrame:
    """Whole percentage (halves to even) and 'Likely Readmit' at or above `threshold`."""
    p = F.col(prob)
    return (scored.withColumn("probability_pct", F.bround(p * F.lit(100.0), 0).cast("int"))
            .withColumn("predicted_outcome",
                        F.when(p >= F.lit(threshold), "Likely Readmit").otherwise("No Readmit")))
