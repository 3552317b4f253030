"""Preparation jobs over the review table: columns, labels, votes, dates,
scaling, shuffles and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import date_seconds, polarity, polarity_name, weighted_rating
from reviewlens.operators import prepare, sampling
from reviewlens.plans.text_jobs import reviews

SEED = 42


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """The modelling columns that exist, body renamed ``review``, label last."""
    keep = ["review_id", "category", "date", "rating", "helpful", "title", "review_text", "sentiment"]
    return prepare.select_columns(reviews(spark, root), keep, rename={"review_text": "review"},
                                  last="sentiment")


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Null helpful, title and body become ''."""
    filled = prepare.fill_missing(reviews(spark, root))
    return filled.select("review_id", "helpful", "title", "review_text", "rating", "sentiment")


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with both a rating and a date (any text, even unparsable)."""
    kept = prepare.drop_incomplete(reviews(spark, root), ["rating", "date"])
    return kept.select("review_id", "category", "sentiment", "rating", "date", "title")


def encode_polarity(spark: SparkSession, root: str) -> DataFrame:
    """0/1 label from the sentiment text and its name back."""
    r = reviews(spark, root)
    return r.select("review_id", polarity("sentiment").alias("label"),
                    polarity_name(polarity("sentiment")).alias("name"))


def weight_rating(spark: SparkSession, root: str) -> DataFrame:
    """Ratings moved by net helpful votes, counting agreeing votes exactly."""
    r = reviews(spark, root)
    return r.select("review_id", "rating", "helpful", weighted_rating("rating", "helpful").alias("weighted"))


def weight_rating_float(spark: SparkSession, root: str) -> DataFrame:
    """Ratings moved by net helpful votes with the double-precision vote count."""
    r = reviews(spark, root)
    return r.select("review_id", "rating", "helpful",
                    weighted_rating("rating", "helpful", exact=False).alias("weighted"))


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Free-text dates as epoch seconds at UTC midnight; bad text gives null."""
    r = reviews(spark, root)
    return r.select("review_id", "date", date_seconds("date").alias("date_seconds"))


def min_max_scale(spark: SparkSession, root: str) -> DataFrame:
    """The star rating scaled to [0, 1] over the whole table."""
    r = reviews(spark, root).select("review_id", "rating")
    scaled = prepare.min_max_scale(r, ["rating"], suffix="_scaled")
    return scaled.select("review_id", "rating", F.col("rating_scaled").alias("scaled"))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Categories numbered 0..k-1 in code-point order."""
    r = reviews(spark, root).select("review_id", "category")
    return prepare.label_encode(r, "category", "code").select("review_id", "category", "code")


def prepare_full_features(spark: SparkSession, root: str) -> DataFrame:
    """Scaled category, date and weighted rating with the label."""
    return prepare.prepare_full(reviews(spark, root))


def prepare_text_features(spark: SparkSession, root: str) -> DataFrame:
    """Scaled weighted rating, raw title and body, and the label."""
    return prepare.prepare_text(reviews(spark, root))


def shuffle_rows(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Each review's place in a seeded random order, 0..n-1."""
    r = reviews(spark, root).select("review_id")
    return sampling.shuffle_rows(r, "review_id", seed)


def train_test_split(spark: SparkSession, root: str, test_size: float = 0.3, seed: int = SEED) -> DataFrame:
    """Each review is test with probability ``test_size``."""
    r = reviews(spark, root).select("review_id")
    return sampling.train_test_split(r, "review_id", test_size, seed)


def train_test_split_exact(spark: SparkSession, root: str, test_size: float = 0.2,
                           seed: int = SEED) -> DataFrame:
    """Exactly ``ceil(test_size * n)`` test reviews."""
    r = reviews(spark, root).select("review_id")
    return sampling.train_test_split_exact(r, "review_id", test_size, seed)


def first_n(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` reviews with the smallest id, sent to a paid scorer."""
    r = reviews(spark, root).select("review_id", "sentiment", "rating", "helpful", "title", "review_text")
    return sampling.first_n(r, "review_id", n)
