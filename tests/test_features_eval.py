"""Vocabulary, sequences, TF-IDF, scaling, votes and metrics."""

from __future__ import annotations

import math

import pytest

from reviewlens.operators import  replies
from reviewlens.plans import feature_jobs


def test_reply_labels_are_case_sensitive(spark):
    rows = [(1, 5, 0, 1, "Positive, 0.9", None), (2, 5, 0, 2, "not positive", None),
            (3, 5, 0, 3, "", None), (4, 5, 0, 4, None, "boom"), (4, 5, 0, 4, None, "boom")]
    df = spark.createDataFrame(rows, "request_id long, review_id long, chunk_idx int, attempt int, "
                                     "reply string, error string")
    got = {r["request_id"]: r["label"] for r in replies.reply_labels(df).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: None}


def test_failed_chunks_take_latest_error(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rows = [(1, 7, 0, 1, t, None, "first"), (2, 7, 0, 2, t, None, "second"), (2, 7, 0, 2, t, None, "second"),
            (3, 7, 1, 1, t, "negative", None), (4, 8, 0, 1, t, None, None)]
    df = spark.createDataFrame(rows, "request_id long, review_id long, chunk_idx int, attempt int, "
                                     "requested_at timestamp_ntz, reply string, error string")
    got = {(r["review_id"], r["chunk_idx"]): (r["attempts"], r["last_error"])
           for r in replies.failed_chunks(df).collect()}
    assert got == {(7, 0): (2, "second"), (8, 0): (1, None)}


def test_sequence_matrix_needs_no_join(spark, sf0001):
    plan = feature_jobs.sequence_matrix(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan  # a thousand ids a review would be shuffled or sent to all workers
