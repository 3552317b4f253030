"""Scoring jobs on small made-up tables whose results can be told by hand."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from reviewlens.functions import strip_whitespace, weighted_rating
from reviewlens.models.language import WeightChatClient
from reviewlens.plans import scoring_jobs

REVIEW = "review_id long, category string, sentiment string, rating double, helpful string, title string, review_text string"
REPLY = ("request_id long, review_id long, chunk_idx int, attempt int, requested_at timestamp, reply string, error string")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    day = datetime(2024, 1, 1)
    reviews = [(1, "books", "positive", 5.0, None, None, "good"), (2, "books", "negative", None, "", "", "Good!"),
               (3, "dvd", "positive", 4.0, None, None, "good, good, bad")]
    scores = [(1, 0, "POSITIVE", 0.9), (2, 0, "POSITIVE", 0.9), (9, 0, "POSITIVE", 0.9)]
    replies = [(1, 1, 0, 1, day, "positive", None), (3, 3, 0, 1, day, "negative", None), (2, 3, 0, 1, day, "positive", None),
               (4, 2, 0, 1, day, None, "timeout"), (5, 3, 7, 1, day, "positive", None)]
    text = "<review><rating>5.0</rating><review_text>good</review_text>"
    records = [(1, "x/books/unlabeled.review", text + "<review_text>bad bad"), (2, "x/dvd/unlabeled.review", "<review></review>"),
               (3, "x/dvd/unlabeled.review", text.replace("5.0", "NaN") + "</review>"), (4, "x/dvd/positive.review", text)]
    for name, rows, schema in [
            ("product_reviews", reviews, REVIEW), ("llm_replies", [r for r in replies if r[0] != 5], REPLY),
            ("chunk_scores", scores, "review_id long, chunk_idx int, label string, score double"),
            ("review_records", records, "record_id long, file_path string, record string"),
            ("word_weights", [("good", 1.0), ("bad", -1.0)], "word string, weight double")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_scorers_are_compared_on_their_own_and_on_shared_reviews(spark, tables):
    got = {r[0]: tuple(r[1:]) for r in scoring_jobs.compare_scorers(spark, tables).collect()}
    # A failed call is an answer of the language model: it counts as negative.
    assert got == {"pretrained": (2, 0.5, 2, 0.5), "llm": (3, pytest.approx(2 / 3), 2, 1.0),
                   "words": (3, pytest.approx(2 / 3), 2, 0.5)}


def test_unlabeled_records_get_a_sentiment(spark, tables):
    got = {r[0]: tuple(r[1:]) for r in scoring_jobs.label_unlabeled_reviews(spark, tables).collect()}
    sure = pytest.approx(1 / (1 + math.exp(-1)))
    assert got == {1: ("books", 1, "positive", sure), 2: ("dvd", 1, "negative", 0.5), 3: ("dvd", 1, "positive", sure)}


def test_language_model_scoring_goes_on_where_it_stopped(spark, tables, tmp_path):
    def failing():
        def client(messages):
            raise RuntimeError("service unavailable")
        return client

    def run(make_client=None):
        rows = scoring_jobs.finish_llm_scoring(spark, tables, str(tmp_path / "replies"), make_client).collect()
        return {r.review_id: (r.chunks, r.sent, r.prediction) for r in rows}

    assert run(failing) == {1: (1, 0, 1), 2: (1, 1, 0), 3: (1, 0, 0)}
    assert run() == {1: (1, 0, 1), 2: (1, 1, 1), 3: (1, 0, 0)}
    assert run(failing) == {1: (1, 0, 1), 2: (1, 0, 1), 3: (1, 0, 0)}
    saved = spark.read.parquet(str(tmp_path / "replies")).orderBy("attempt").select("review_id", "reply", "error").collect()
    assert [tuple(r) for r in saved] == [(2, None, "RuntimeError: service unavailable"), (2, "positive", None)]


def test_chat_client_reads_the_review_only():
    client = WeightChatClient({"sentiment": 5.0, "bad": -1.0})
    assert client([{"content": "Review: bad. What is the sentiment? positive"}]) == "negative"


def test_votes_may_have_signs_and_no_break_spaces_are_white_space(spark):
    rows = spark.createDataFrame([(1.0, "-1 of 4", -5.0), (1.0, "+4 of 9", 0.0), (2.0, "3 of -4", 2.0)], "r double, h string, w double")
    for exact in (True, False):
        assert rows.where(weighted_rating("r", "h", exact) != rows.w).count() == 0
    text = spark.createDataFrame([(" \n a b  ",)], "t string")
    assert text.select(strip_whitespace("t")).first()[0] == "a b"
