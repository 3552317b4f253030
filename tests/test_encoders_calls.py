"""Sentence vectors from stored word vectors, word look-ups and concurrent model calls."""

from __future__ import annotations

import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
from reviewlens.models.language import llm_label
from reviewlens.operators.lookup import WordIndex
from reviewlens.plans import feature_jobs
from reviewlens.session import read_table


def test_sentence_vectors_are_sums_of_word_vectors(spark, sf0001):
    stored = {r["word"]: np.array(r["vector"]) for r in read_table(spark, sf0001, "word_vectors").collect()}
    titles = {r["review_id"]: r["title"] or "" for r in read_table(spark, sf0001, "product_reviews").collect()}
    known = 0
    for row in feature_jobs.embed_text(spark, sf0001).collect():
        total = sum((stored[w] for w in re.findall(r"[a-z0-9]+|[?!]", titles[row["review_id"]].lower()) if w in stored), np.zeros(384))
        known += total.any()
        np.testing.assert_allclose(row["title_vec"], total / (np.linalg.norm(total) or 1), atol=1e-6)
        assert abs(np.linalg.norm(row["merged_vec"]) - 1) < 1e-5 or not any(row["merged_vec"])
    assert known > len(titles) / 2


def test_word_index_is_built_once():
    index = WordIndex(pa.array([f"w{i}" for i in range(1000)]))
    assert index.find(pa.array(["w7", None, "x", "w999", "w7"])).to_pylist() == [7, None, None, 999, 7]
    built = index.table
    assert index.find(pa.array([], pa.string())).to_pylist() == [] and index.table is built


def test_calls_of_one_partition_overlap_and_failures_are_recorded(spark):
    prompts = spark.range(100, numPartitions=1).selectExpr("id as review_id", "0 as chunk_idx", "'system' as role", "string(id) as content")

    def make_client():
        def slow(messages):  # a stand-in for a service that takes a tenth of a second
            time.sleep(0.1)
            if messages[0]["content"] == "13":
                raise RuntimeError("no answer")
            return "positive " + messages[0]["content"]
        return slow

    llm_label(prompts.limit(1), make_client).collect()  # start the worker
    began = time.monotonic()
    rows = llm_label(prompts, make_client).collect()
    assert time.monotonic() - began < 5  # one after another they take ten seconds
    assert all(r["reply"] == f"positive {r['review_id']}" for r in rows if r["review_id"] != 13)
    assert [r["error"] for r in rows if r["reply"] is None] == ["RuntimeError: no answer"]
