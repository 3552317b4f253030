"""The robust outlier estimate against NumPy, and small sources beside large ones."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import quality_rules

WORDS = "the of and river stone light carry under seven maple winter open signal paper cloud".split()


def prose(rng, n: int, marks: float = 0.0) -> list[str]:
    """Invented texts; ``marks`` is the share of words followed by a symbol."""
    return [" ".join(rng.choice(WORDS) + (" |" if rng.random() < marks else "") for _ in range(rng.randrange(60, 200)))
            for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string")


def closest_half(x: np.ndarray) -> np.ndarray:
    """Squared distances by concentration steps from medians and quartiles (lower values at ties)."""
    low, centre, high = np.quantile(x, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf")
    floor = np.diag(np.square(quality_rules.LEAST_SPREAD))
    spread = np.diag(((high - low) / 1.35) ** 2) + floor
    half = 2 * (4 / 2 - 1 / 3 + 0.02 * 2 / 4)
    scale = 0.5 / (1 - math.exp(-half / 2) * (1 + half / 2 + (half / 2) ** 2 / 2))
    for step in range(quality_rules.STEPS + 1):
        away = x - centre
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away)
        near = x[distance <= np.quantile(distance, 0.5, method="inverted_cdf")]
        centre, spread = near.mean(axis=0), np.cov(near, rowvar=False, bias=True) * scale + floor
    return distance


def test_distances_equal_numpy(spark):
    rng = random.Random(3)
    texts = prose(rng, 250, 0.05) + prose(rng, 9, 0.9)
    docs = table(spark, [(t, "en", None) for t in texts])
    ratios = quality_rules.measure_texts(docs).withColumns(quality_rules.ratios()).orderBy("doc_id")
    expected = closest_half(np.array(ratios.select(*quality_rules.RATIOS).collect()))
    found = quality_rules.apply_quality_rules(docs).orderBy("doc_id").select("distance").collect()
    assert [r[0] for r in found] == pytest.approx(list(expected), rel=1e-6)


def test_a_small_source_is_judged_by_its_own_style_too(spark):
    rng = random.Random(4)
    rows = [(t, "en", "books") for t in prose(rng, 600)]
    rows += [(t, "en", "tables") for t in prose(rng, 150, 0.5)] + [(t, "en", "single") for t in prose(rng, 1, 0.5)]
    kept = quality_rules.apply_quality_rules(table(spark, rows)).join(table(spark, rows), "doc_id").groupBy("source").agg(
        F.count_if("kept"))
    assert dict(map(tuple, kept.collect())) == {"books": 600, "tables": 150, "single": 0}


@pytest.mark.parametrize("most_sent", [0, 100])
def test_verdicts_do_not_depend_on_how_estimates_travel(spark, monkeypatch, most_sent):
    monkeypatch.setattr(quality_rules, "MOST_SENT", most_sent)
    rng = random.Random(6)
    rows = [(t, None if i % 2 else "en", f"s{i % 5}") for i, t in enumerate(prose(rng, 100) + prose(rng, 2, 1.0))]
    rejected = quality_rules.apply_quality_rules(table(spark, rows)).where("not kept").select("doc_id").collect()
    assert sorted(r[0] for r in rejected) == [100, 101]


def test_symbols_are_counted(spark):
    counted = quality_rules.measure_texts(table(spark, [("a#*$%&|<>b! #", "en", "s"), (None, None, None)])).orderBy("doc_id")
    assert [r["n_symbols"] for r in counted.collect()] == [9, 0]
