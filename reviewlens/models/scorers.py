"""Pretrained text scorers applied in batch: ``(label, score)`` per text.

Three kinds of scorer share one interface, ``scorer.score(df, col)``:

* :class:`WeightScorer` adds up stored word weights.

* :class:`LexiconScorer` counts hits in two word lists with JVM expressions.
  It needs no model weights and serves as an offline baseline.
* :class:`BatchScorer` wraps any model that scores a batch of strings (an
  ONNX Runtime session, for example) with ``predict_batch_udf``: the model
  is loaded once per Python worker and fed Arrow batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reviewlens.functions import blank_if_null, word_tokens
from reviewlens.models.calibration import Correction
from reviewlens.operators.lookup import lookup_words
from reviewlens.session import ship_package

# Baseline sentiment word lists: common English words of praise and complaint.
POSITIVE_WORDS = (
    "good", "great", "excellent", "amazing", "awesome", "love", "loved", "wonderful", "best",
    "favorite", "perfect", "happy", "recommend", "delightful", "beautiful", "works", "nice",
    "enjoyed", "fantastic", "sturdy",
)
NEGATIVE_WORDS = (
    "bad", "poor", "terrible", "awful", "horrible", "worst", "disappointed", "disappointing",
    "waste", "broken", "broke", "boring", "annoying", "hate", "useless", "refund", "returned",
    "junk", "cheap", "flimsy",
)

SCORE_SCHEMA = StructType([StructField("label", StringType()), StructField("score", DoubleType())])


class LexiconScorer:
    """``POSITIVE`` when more positive than negative words occur, else
    ``NEGATIVE``; score ``(max(p, n) + 1) / (p + n + 2)``, the confidence in
    the chosen label."""

    def __init__(self, positive: Sequence[str] = POSITIVE_WORDS,
                 negative: Sequence[str] = NEGATIVE_WORDS):
        self.positive = list(positive)
        self.negative = list(negative)

    def score(self, df: DataFrame, col: str, label: str = "label", score: str = "score") -> DataFrame:
        # One regex pass per list counts the words that stand alone as runs
        # of letters, the same as tokenizing and matching every token.
        text = F.lower(F.coalesce(F.col(col), F.lit("")))
        p = F.regexp_count(text, F.lit(_word_pattern(self.positive)))
        n = F.regexp_count(text, F.lit(_word_pattern(self.negative)))
        df = df.withColumn("_p", p).withColumn("_n", n)
        return (df.withColumn(label, F.when(F.col("_p") > F.col("_n"), F.lit("POSITIVE"))
                              .otherwise(F.lit("NEGATIVE")))
                  .withColumn(score, (F.greatest("_p", "_n") + 1).cast("double") / (F.col("_p") + F.col("_n") + 2))
                  .drop("_p", "_n"))


def _word_pattern(words) -> str:
    """Matches each of ``words``, in any case, that stands alone; nothing for an empty list."""
    alternatives = sorted({re.escape(w.lower()) for w in words if w}, key=len, reverse=True)
    return f"(?<![a-z])(?:{'|'.join(alternatives) or '(?!)'})(?![a-z])"


class WeightScorer:
    """``POSITIVE`` when the weights of a text's words add up to more than 0,
    else ``NEGATIVE``; score ``1 / (1 + exp(-|sum|))``, the confidence in the
    chosen label.

    ``weights`` has unique ``word`` (lower-case letters) and ``weight``; words
    that it lacks count 0.  ``keys`` tell the scored rows apart.  A fitted
    ``correction`` (see ``models.calibration``) changes the sum before it counts.
    """

    def __init__(self, weights: DataFrame, keys: Sequence[str] = ("review_id", "chunk_idx"),
                 correction: Correction = Correction()):
        self.weights = weights
        self.keys = keys
        self.correction = correction

    def add_up(self, df: DataFrame, col: str, out: str = "logit") -> DataFrame:
        """Add the sum of the word weights, which is the logit of being positive."""
        words = df.withColumns({"_words": word_tokens(F.lower(blank_if_null(col))), "_row": F.struct(*self.keys)})
        known = lookup_words(words, "_words", self.weights, "word", "weight", out="_weights",
                             keep_unknown=False, row_key="_row")
        return known.withColumn(out, F.aggregate("_weights", F.lit(0.0), lambda a, w: a + w)).drop("_words", "_row", "_weights")

    def score(self, df: DataFrame, col: str, label: str = "label", score: str = "score") -> DataFrame:
        return (self.add_up(df, col, "_total").withColumn("_total", self.correction.apply(F.col("_total")))
                     .withColumn(label, F.when(F.col("_total") > 0, "POSITIVE").otherwise("NEGATIVE"))
                     .withColumn(score, 1 / (1 + F.exp(-F.abs("_total"))))
                     .drop("_total"))


class BatchScorer:
    """Scores texts with a model loaded once per Python worker.

    ``make_predict`` is called on the worker and returns a function taking a
    NumPy array of strings and returning ``(labels, scores)`` arrays.
    """

    def __init__(self, make_predict: Callable[[], Callable[[np.ndarray], tuple]], batch_size: int = 64):
        self.make_predict = make_predict
        self.batch_size = batch_size

    def score(self, df: DataFrame, col: str, label: str = "label", score: str = "score") -> DataFrame:
        make_predict = self.make_predict

        def load():
            predict = make_predict()

            def run(texts: np.ndarray):
                labels, scores = predict(texts)
                return {"label": np.asarray(labels, dtype=object), "score": np.asarray(scores, dtype=float)}
            return run

        udf = predict_batch_udf(load, return_type=SCORE_SCHEMA, batch_size=self.batch_size,
                                input_tensor_shapes=None)
        ship_package(df.sparkSession)
        out = df.withColumn("_s", udf(F.coalesce(F.col(col), F.lit(""))))
        return out.withColumn(label, F.col("_s.label")).withColumn(score, F.col("_s.score")).drop("_s")


def score_text(df: DataFrame, col: str, scorer) -> DataFrame:
    """Add ``label`` and ``score`` from ``scorer`` to every row."""
    return scorer.score(df, col)
