"""Vector compression against NumPy, on small vectors dealt over many partitions."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.models.compression import VectorCompressor, mean_and_covariance


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(1)
    flat = rng.normal(size=(200, 3)) * [5.0, 2.0, 1.0]
    return flat @ rng.normal(size=(3, 6)) + 1000.0  # far from zero, in three of six directions


@pytest.fixture(scope="module")
def table(spark, points):
    rows = [(i, [float(v) for v in p]) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "id long, v array<double>").repartition(7)


def test_mean_and_covariance_equal_numpy(table, points):
    mean, covariance = mean_and_covariance(table, "v")
    assert mean == pytest.approx(points.mean(axis=0))
    assert covariance == pytest.approx(np.cov(points, rowvar=False, bias=True), rel=1e-9, abs=1e-9)


def test_codes_lead_back_to_vectors(table, points):
    compressor = VectorCompressor.fit(table, "v", 3)
    back = compressor.reconstruct(compressor.transform(table, "v")).orderBy("id").collect()
    assert np.array([r["reconstruction"] for r in back]) == pytest.approx(points)
    assert max(r["squared_error"] for r in back) < 1e-12 * np.square(points).sum()
    short = VectorCompressor.fit(table, "v", 2)
    for row in short.reconstruct(short.transform(table, "v")).collect():
        away = np.array(row["v"]) - np.array(row["reconstruction"])
        assert row["squared_error"] == pytest.approx(away @ away, abs=1e-6)


def test_codes_do_not_depend_on_partitions(table):
    one, many = (VectorCompressor.fit(t, "v", 3) for t in (table.coalesce(1), table.repartition(20)))
    assert one.components == pytest.approx(many.components, abs=1e-8)


def test_nothing_to_learn_from_is_an_error(table):
    with pytest.raises(ValueError, match="no vectors"):
        VectorCompressor.fit(table.limit(0), "v", 2)
