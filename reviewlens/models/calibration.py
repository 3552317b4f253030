"""Correcting a scorer's confidence.

A scorer's log-odds ``z`` of the positive label may be too sure or lean to one
side.  Labeled texts show by how much: ``slope * z + shift`` with the smallest
mean cross-entropy is the corrected value.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import cross_entropy_logits


class Correction(NamedTuple):
    slope: float = 1.0
    shift: float = 0.0

    def apply(self, logit: Column) -> Column:
        return self.slope * logit + self.shift

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the correction into the folder ``path``, which must not exist yet."""
        spark.createDataFrame([self], "slope double, shift double").coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Correction:
        return cls(*spark.read.parquet(path).select("slope", "shift").first())


def fit_correction(scored: DataFrame, logit: str = "logit", label: str = "label", passes: int = 50) -> Correction:
    """The correction with the smallest mean cross-entropy over all rows of ``scored``.

    Newton's method: equal log-odds are counted once, then every pass is one
    aggregate over the counts.  A step that doesn't lower the loss is halved.
    Where sureness never ends to pay off (the labels can be told without a
    mistake), the last pass decides; an empty table needs no correction.
    """
    counts = scored.groupBy(F.col(logit).alias("z"), F.col(label).alias("y")).agg(F.count("*").alias("n")).persist()

    def measure(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = Correction(*at.tolist()).apply(F.col("z"))
        p = 1 / (1 + F.exp(-z))
        off, bend = F.col("n") * (p - F.col("y")), F.col("n") * p * (1 - p)
        sums = counts.agg(F.sum(F.col("n") * cross_entropy_logits(F.col("y"), z)), F.sum(off * F.col("z")), F.sum(off),
                          F.sum(bend * F.col("z") ** 2), F.sum(bend * F.col("z")), F.sum(bend)).first()
        loss, *rest = [s or 0.0 for s in sums]
        return loss, np.array(rest[:2]), np.array([[rest[2], rest[3]], [rest[3], rest[4]]])

    best = np.array(Correction())
    loss, slope, curve = measure(best)
    step = np.linalg.lstsq(curve, slope)[0]
    for _ in range(passes):
        if np.abs(step).max() < 1e-12:
            break
        found = measure(best - step)
        if found[0] <= loss:
            best, (loss, slope, curve) = best - step, found
            step = np.linalg.lstsq(curve, slope)[0]
        else:
            step = step / 2
    counts.unpersist()
    return Correction(*best.tolist())
