"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, most: int, where: Column | None = None) -> DataFrame:
    """Up to ``most`` rows of ``docs`` with their ``label`` (0 or 1) from the column ``target``.

    The sample is the same on every run; only its ids travel to the documents.
    Rows without a label, or outside of ``where``, are left out.
    """
    known = labels.where(F.col(target).isin(0, 1))
    if where is not None:
        known = known.where(where)
    chosen = (known.select("doc_id", F.col(target).cast("int").alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return stored(docs.join(F.broadcast(chosen), "doc_id"))
