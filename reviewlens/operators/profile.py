"""Length profiles of review text.

``median`` is Spark's exact percentile, whose buffer counts each distinct
value, so memory grows with the number of distinct lengths, not rows.  The
approximate quantiles use Spark's one-pass quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import blank_if_null, clean_letters


def review_length(title: str = "title", body: str = "review_text") -> Column:
    """Characters of cleaned title and body joined with one space."""
    text = F.concat(clean_letters(blank_if_null(title)), F.lit(" "), clean_letters(blank_if_null(body)))
    return F.length(text).cast("long")


def length_stats(df: DataFrame, length: str = "length") -> DataFrame:
    """One row: ``n, max_len, mean_len, median_len``."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.max(length).cast("long").alias("max_len"),
                  F.avg(length).alias("mean_len"),
                  F.median(length).cast("double").alias("median_len"))


def approx_quantiles(df: DataFrame, length: str = "length",
                     fractions: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """One row: ``n`` and a value for each fraction, with rank error at most
    ``1 / accuracy`` of n, from one pass of mergeable sketches."""
    q = F.percentile_approx(length, list(fractions), accuracy)
    names = [f"q{round(f * 100)}" for f in fractions]
    row = df.agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return row.select("n", *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(names)])
