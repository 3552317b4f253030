"""A quality classifier trained on two views of each document.

One view is the text's content: how often pairs of characters occur, and how
far the text compresses.  The other is metadata: language, source and layout.
Each view has a classifier of its own; in every round, each gives the other all
unlabelled documents of which it is confident.  A last fit on labelled
documents that neither has seen calibrates both and weighs them.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import add_columns
from reviewlens.llm.labelled import labelled_sample
from reviewlens.session import storage_path

MOST_LABELLED = 5_000
"""Labelled documents that the classifiers are fitted on."""

FIT_TASKS, ROWS_A_TASK = 4, 20_000
"""Least tasks of each pass over the views, which are read often, and rows for each task of a larger one."""

ROUNDS = 2
CONFIDENT = 0.95
PAIR_BITS = 8
PAIRS = 1 << PAIR_BITS
NAMES = 32
HELD_BACK = "pmod(xxhash64(doc_id, 'calibration'), 4) = 0"
"""The labelled documents that calibrate the two views."""


def content_view(texts: list[bytes]) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, then the compressed share of the text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
    pairs = ((data[:-1].astype(np.uint32) * 256 + data[1:]) * np.uint32(2654435769)) >> np.uint32(32 - PAIR_BITS)
    at = np.repeat(np.arange(len(texts)) * PAIRS, sizes) + pairs
    counts = np.bincount(at, minlength=len(texts) * PAIRS).reshape(len(texts), PAIRS)
    packed = [len(zlib.compress(t, 1)) / (len(t) + 20) for t in texts]
    return np.column_stack([np.sqrt(counts / np.maximum(sizes, 1)[:, None]), packed])


def metadata_view(texts: list[bytes], languages: list[str | None], sources: list[str | None]) -> np.ndarray:
    """Logarithms of size, lines and bytes a line, then hashed names of language and source."""
    view = np.zeros((len(texts), 3 + 2 * NAMES))
    for row, text, language, source in zip(view, texts, languages, sources):
        lines = 1 + text.count(b"\n")
        row[:3] = np.log1p([len(text), lines, len(text) / lines])
        row[3 + zlib.crc32(repr(language).encode()) % NAMES] = 1
        row[3 + NAMES + zlib.crc32(repr(source).encode()) % NAMES] = 1
    return view


def views(rows: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    texts = [t or b"" for t in rows.column(column).cast(pa.large_binary()).to_pylist()]
    return content_view(texts), metadata_view(texts, *(rows.column(c).to_pylist() for c in ("lang", "source")))


@dataclass(frozen=True)
class Classifier:
    """Weights of both views, each with its intercept last, and of the two together."""

    content: np.ndarray
    metadata: np.ndarray
    both: np.ndarray

    def scores(self, rows: pa.RecordBatch, column: str) -> np.ndarray:
        margins = [np.clip(view @ w[:-1] + w[-1], -20, 20) for view, w in zip(views(rows, column), (self.content, self.metadata))]
        return 1 / (1 + np.exp(-(np.column_stack(margins) @ self.both[:-1] + self.both[-1])))


def fit(rows: DataFrame, features: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=features, labelCol="label", weightCol="weight", rawPredictionCol="odds",
                              regParam=1e-3, maxIter=30).fit(rows.select(features, "label", "weight"))


def with_odds(rows: DataFrame, model: LogisticRegressionModel, name: str) -> DataFrame:
    """Add the log-odds that ``model`` gives each row, at most 20 either way."""
    odds = F.greatest(F.lit(-20.0), F.least(F.lit(20.0), vector_to_array("odds")[1]))
    return model.transform(rows).withColumn(name, odds).select(*rows.columns, name)


def with_confident(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """The labelled ``rows``, and all others of which ``model`` is confident with the label it gives them."""
    sure = F.abs("log_odds") > math.log(CONFIDENT / (1 - CONFIDENT))
    return with_odds(rows, model, "log_odds").where(F.col("label").isNotNull() | sure).withColumns({
        "weight": F.when(F.col("label").isNull(), 0.3).otherwise(F.col("weight")),
        "label": F.coalesce("label", (F.col("log_odds") > 0).cast("int"))}).drop("log_odds")


def weights(model: LogisticRegressionModel) -> np.ndarray:
    return np.append(model.coefficients.toArray(), model.intercept)


def train(docs: DataFrame, labels: DataFrame, column: str = "text") -> Classifier | None:
    """Fit both views on labelled documents and on labels that they give each other.

    None if the labels don't show both good and poor documents.
    """
    known = labelled_sample(docs, labels, "quality", MOST_LABELLED)
    if known.select(F.expr(HELD_BACK), "label").distinct().count() < 4:
        return None
    others = (docs.join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti")
              .withColumn("label", F.lit(None).cast("int")))

    def start():
        return lambda rows: [list(view.astype(np.float32)) for view in views(rows, column)]

    seen = add_columns(known.unionByName(others), "content array<float>, metadata array<float>", column, start)
    path = storage_path(docs.sparkSession, "views", unique=True)
    seen.select("label", "content", "metadata", F.expr(HELD_BACK).alias("held_back")).write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)
    tasks = max(FIT_TASKS, sample.count() // ROWS_A_TASK)
    sample = sample.withColumns({v: array_to_vector(v) for v in ("content", "metadata")} | {"weight": F.lit(1.0)}).coalesce(tasks)
    labelled = sample.where("label is not null").coalesce(FIT_TASKS).cache()
    learners = sample.where("label is null or not held_back")
    models: dict[str, LogisticRegressionModel] = {}
    given = dict.fromkeys(("content", "metadata"), labelled.where("not held_back"))
    for _ in range(ROUNDS):
        for view, other in (("content", "metadata"), ("metadata", "content")):
            models[view] = fit(given[view], view)
            given[other] = with_confident(learners, models[view])
    judged = labelled.where("held_back")
    for view, model in models.items():
        judged = with_odds(judged, model, f"{view}_odds")
    both = fit(judged.withColumn("views", array_to_vector(F.array("content_odds", "metadata_odds"))), "views")
    labelled.unpersist()
    return Classifier(weights(models["content"]), weights(models["metadata"]), weights(both))


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, column: str = "text") -> DataFrame:
    """Add ``quality``, the probability that a document is good, and ``kept``, whether it
    reaches ``threshold``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); without examples of both
    every document gets 1 and stays.  Whole texts are read; null counts as
    empty, and null languages and sources are names of their own.
    """
    model = train(docs.select("doc_id", "lang", "source", column), labels, column)
    if model is None:
        return docs.withColumns({"quality": F.lit(1.0), "kept": F.lit(True)})

    def start():
        return lambda rows: [pa.array(model.scores(rows, column))]

    return add_columns(docs, "quality double", column, start).withColumn("kept", F.col("quality") >= threshold)
