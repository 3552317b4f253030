"""Nearest reviews, unseen categories and corrected confidence against plain computations."""

from __future__ import annotations

import math
import threading

import numpy as np
import pytest

from reviewlens.models.calibration import Correction, fit_correction
from reviewlens.models.scorers import WeightScorer
from reviewlens.models.transfer import group_transfer
from reviewlens.plans import feature_jobs, model_jobs


def test_every_message_finds_its_reviews(spark, sf0001):
    found = feature_jobs.search_reviews(spark, sf0001).toPandas()
    vectors = feature_jobs.embed_text(spark, sf0001).select("review_id", "merged_vec").toPandas()
    assert (found.groupby("message_id").size() == 10).all() and found["review_id"].isin(vectors["review_id"]).all()
    assert found["similarity"].between(-1, 1.00001).all()


def brute_transfer(rows, group):
    """Accuracy without the group in training, each model counted from scratch."""
    train = [r for r in rows if r[1] != group]
    sides = [[set(r[2]) for r in train if r[3] == y] for y in (1, 0)]
    right = 0
    for _, own, words, label, _ in rows:
        if own == group:
            sure = math.log((len(sides[0]) + 1) / (len(sides[1]) + 1))
            for w in words:
                p, n = (sum(w in s for s in side) for side in sides)
                weight = math.log((p + 1) / (len(sides[0]) + 2)) - math.log((n + 1) / (len(sides[1]) + 2))
                sure += weight if abs(weight) >= 3 * math.sqrt(1 / (p + 1) + 1 / (n + 1)) else 0
            right += (sure > 0) == (label == 1)
    return right / sum(r[1] == group for r in rows)


def test_groups_left_out_equal_models_fitted_without_them(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(300):
        label = int(rng.random() < 0.5)
        words = {f"w{j}" for j in range(8) if rng.random() < (0.7 if j % 2 == label else 0.3)}
        rows.append((i, "abc"[int(3 * rng.random() ** 2)], sorted(words), label, bool(i % 5)))
    schema = "review_id long, category string, words array<string>, label int, is_train boolean"
    table = spark.createDataFrame(rows, schema)
    for r in group_transfer(table, "category").collect():
        labels = [row[3] for row in rows if row[1] == r["category"]]
        assert r["reviews"] == len(labels) and r["majority"] == max(labels.count(0), labels.count(1)) / len(labels)
        assert abs(r["unseen_accuracy"] - brute_transfer(rows, r["category"])) < 1e-9
    alone = group_transfer(table.where("category = 'a' and is_train"), "category").first()
    assert alone["unseen_accuracy"] is None and alone["seen_accuracy"] is None
    assert group_transfer(table.limit(0), "category").collect() == []


def test_unseen_categories_are_told_better_than_by_the_majority(spark, sf001):
    found = model_jobs.unseen_category_accuracy(spark, sf001).toPandas()
    for column in ("unseen_accuracy", "seen_accuracy"):
        assert np.average(found[column].fillna(0), weights=found["reviews"]) > 0.65


def test_correction_is_kept_for_later_scoring(spark, tmp_path):
    rows = spark.createDataFrame([(4.0, 1), (4.0, 1), (4.0, 0), (-4.0, 0), (-4.0, 0), (-4.0, 0), (-4.0, 1)], "logit double, label int")
    correction = fit_correction(rows)
    # Two of three and three of four are right, whatever the scorer thinks.
    assert math.isclose(4 * correction.slope + correction.shift, math.log(2), abs_tol=1e-9)
    assert math.isclose(-4 * correction.slope + correction.shift, -math.log(3), abs_tol=1e-9)
    correction.save(spark, str(tmp_path / "correction"))
    loaded = Correction.load(spark, str(tmp_path / "correction"))
    weights = spark.createDataFrame([("good", 4.0)], "word string, weight double")
    scored = WeightScorer(weights, ("id",), loaded).score(spark.createDataFrame([(1, "good")], "id long, text string"), "text").first()
    assert loaded == correction and scored["label"] == "POSITIVE" and math.isclose(scored["score"], 2 / 3, abs_tol=1e-9)
    assert fit_correction(rows.limit(0)) == Correction()
    fit_correction(rows.where("logit > 0 = (label = 1)"))  # no mistakes: no best correction, but an end


def test_four_classifiers_share_their_held_out_reviews(spark, sf0001):
    found = model_jobs.compare_classifiers(spark, sf0001, max_iter=3).toPandas()
    assert list(found["classifier"]) == ["tfidf", "sequence", "merged_embedding", "two_embeddings"]
    assert found["test_rows"].nunique() == found["majority"].nunique() == 1 and found["test_rows"][0] > 0
    assert found["accuracy"].between(0, 1).all() and (found["loss"] > 0).all()


def test_four_classifiers_are_fitted_side_by_side(spark, sf0001, monkeypatch):
    begun = threading.Barrier(4, timeout=60)

    def fit(*rows, **settings):
        begun.wait()
        raise InterruptedError("all four have begun")

    for place, name in ((model_jobs.TfidfSentimentModel, "fit"), (model_jobs.SequenceSentimentModel, "fit"),
                        (model_jobs, "train_dense_classifier")):
        monkeypatch.setattr(place, name, fit)
    with pytest.raises(InterruptedError, match="all four"):
        model_jobs.compare_classifiers(spark, sf0001)
