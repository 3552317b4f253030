"""Sentiment analytics on large product-review collections, built on Spark.

The package reads tagged review files, archives, CSV and Parquet review tables;
cleans, weights, chunks and vectorizes the reviews; trains MLlib classifiers or
applies supplied pretrained scorers in batch or on a stream; and reports
accuracy, loss, confusion matrices and misclassified reviews.

Every operator is a plain function from DataFrame to DataFrame, so they chain
with ``DataFrame.transform``.  Query-level jobs live in :mod:`reviewlens.plans`.
"""

from reviewlens.session import build_session, read_table, storage_path

__all__ = ["build_session", "read_table", "storage_path"]
