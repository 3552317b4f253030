"""Learned short codes for vectors and images, with reconstruction error.

A linear autoencoder with squared loss learns the span of the leading
principal components (Baldi and Hornik, 1989).  Their fit needs the mean and
the covariance only, which one pass over the vectors gives: every partition
sums up its own part, and each row of the covariance is merged by itself.  Only
the finished matrix (dimension x dimension) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import ship_package

PARTIAL = "place int, n bigint, mean array<double>, scatter array<double>"


def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, mean and scatter about that mean of one partition's vectors: one row per row of the scatter."""
    n, mean, scatter = 0, 0.0, 0.0
    for batch in batches:
        if not len(batch):
            continue
        x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).astype(float)
        centre = x.mean(axis=0)
        away, shift = x - centre, centre - mean
        scatter = scatter + away.T @ away + np.outer(shift, shift) * (n * len(x) / (n + len(x)))
        mean = mean + shift * (len(x) / (n + len(x)))
        n += len(x)
    for place in range(len(scatter) if n else 0):
        yield pa.RecordBatch.from_pydict({
            "place": pa.array([place], pa.int32()), "n": [n], "mean": [mean], "scatter": [scatter[place]]})


def merge_row(parts: pd.DataFrame) -> pd.DataFrame:
    """One row of the covariance of all vectors from that row in every partition."""
    place, n, means = parts["place"].iloc[0], parts["n"].to_numpy(), np.stack(parts["mean"])
    mean = n @ means / n.sum()
    away = means - mean
    scatter = np.stack(parts["scatter"]).sum(axis=0) + (n * away[:, place]) @ away
    return pd.DataFrame({"place": [place], "mean": [mean[place]], "covariance": [scatter / n.sum()]})


def mean_and_covariance(df: DataFrame, values: str) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of an array column without nulls whose arrays are equally long, read once."""
    ship_package(df.sparkSession)
    parts = df.select(values).mapInArrow(sum_up, PARTIAL)
    rows = parts.groupBy("place").applyInPandas(merge_row, "place int, mean double, covariance array<double>")
    found = sorted(rows.collect())
    if not found:
        raise ValueError("there are no vectors to learn from")
    return np.array([r["mean"] for r in found]), np.array([r["covariance"] for r in found])


@dataclass(frozen=True)
class VectorCompressor:
    """Centre by the fitted ``mean``, project on the leading ``components`` (one per column)."""

    mean: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, values: str, k: int = 32) -> VectorCompressor:
        mean, covariance = mean_and_covariance(df, values)
        leading = np.linalg.eigh(covariance)[1][:, ::-1][:, :k]
        largest = np.take_along_axis(leading, np.abs(leading).argmax(axis=0)[None], axis=0)
        return cls(mean, leading * np.sign(largest))  # a component's sign is free; fixed, codes can be compared

    def transform(self, df: DataFrame, values: str) -> DataFrame:
        """Adds ``code`` (k doubles) and ``squared_error``, the squared distance
        between the centred vector and its projection."""
        mean, components = self.mean, self.components

        @F.pandas_udf("code array<double>, squared_error double")
        def encode(vectors: pd.Series) -> pd.DataFrame:
            away = np.stack(vectors).astype(float) - mean if len(vectors) else np.empty((0, len(mean)))
            codes = away @ components
            return pd.DataFrame({"code": list(codes), "squared_error": np.square(away - codes @ components.T).sum(axis=1)})

        ship_package(df.sparkSession)
        coded = df.withColumn("_coded", encode(values))
        return coded.withColumns({"code": F.col("_coded.code"), "squared_error": F.col("_coded.squared_error")}).drop("_coded")

    def reconstruct(self, df: DataFrame, code: str = "code", out: str = "reconstruction") -> DataFrame:
        """Adds the vectors that the codes stand for."""
        mean, components = self.mean, self.components

        @F.pandas_udf("array<double>")
        def decode(codes: pd.Series) -> pd.Series:
            return pd.Series(list(np.stack(codes) @ components.T + mean) if len(codes) else [], dtype=object)

        ship_package(df.sparkSession)
        return df.withColumn(out, decode(code))
