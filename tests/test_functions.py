"""Column expressions: cleaning, tokens, votes, dates, labels."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from reviewlens.functions import (
    clean_letters,
    clean_sentence,
    date_seconds,
    index_tokens,
    polarity,
    term_tokens,
    weighted_rating,
    word_tokens,
)
from reviewlens.models.scorers import LexiconScorer


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


def many(spark, expr, values, schema="x string"):
    rows = spark.createDataFrame([(v,) for v in values], schema).select("x", expr.alias("y")).collect()
    return {r["x"]: r["y"] for r in rows}


def test_clean_sentence_example(spark):
    assert one(spark, clean_sentence("x"), "Wow... It's 5/5; café!") == "wow. it s 5 5 caf !"


def test_clean_sentence_keeps_separated_dots_and_null(spark):
    got = many(spark, clean_sentence("x"), ["a . . b", "  Hello\nWORLD  ", None])
    assert got["a . . b"] == "a . . b"
    assert got["  Hello\nWORLD  "] == "hello world"
    assert got[None] is None


def test_clean_letters_example(spark):
    assert one(spark, clean_letters("x"), "Wow... It's 5/5; café!") == "wow it s caf !"


@pytest.mark.parametrize("text, cleaned", [
    ("Great BOOK, really!", "great book really!"), ("Wait... what?!", "wait. what?!"),
    ("  5/5;  caf\u00e9\n", "5 5 caf"), ("a . . b", "a . . b"), ("", ""), ("\u4f60\u597d", "")])
def test_clean_sentence_examples(spark, text, cleaned):
    assert one(spark, clean_sentence("x"), text) == cleaned


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="aZ09 .?!;,\n\té-&", max_size=30), min_size=20, max_size=40))
def test_cleaning_is_idempotent_and_keeps_only_its_characters(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    rows = df.select("x", clean_sentence("x").alias("once"),
                     clean_sentence(clean_sentence("x")).alias("twice"),
                     clean_letters("x").alias("l1"), clean_letters(clean_letters("x")).alias("l2")).collect()
    for r in rows:
        assert r["once"] == r["twice"]
        assert re.fullmatch(r"[a-z0-9.?! ]*", r["once"]) and "  " not in r["once"] and ".." not in r["once"]
        assert r["l1"] == r["l2"]
        assert re.fullmatch(r"[a-z?! ]*", r["l1"]) and "  " not in r["l1"]


def test_weighted_rating_examples(spark):
    df = spark.createDataFrame(
        [(1.0, "4 of 9"), (2.0, "1000 of 2000"), (5.0, "3 of 3"), (4.0, "0 of 5"), (5.0, "15 of 22"),
         (3.0, "0 of 0"), (3.0, None), (3.0, "lots of fun"), (3.0, "3 of"), (2.0, " 1 of 2 \n"),
         (None, "1 of 2"), (4.5, "2 of 3")],
        "rating double, helpful string")
    rows = df.select(weighted_rating("rating", "helpful").alias("e"),
                     weighted_rating("rating", "helpful", exact=False).alias("f")).collect()
    exact = [r["e"] for r in rows]
    assert exact == [0.0, 2.0, 20.0, -16.0, 45.0, 3.0, 3.0, 3.0, 3.0, 2.0, None, 8.5]
    assert rows[4]["f"] == 35.0
    assert [r["f"] for i, r in enumerate(rows) if i != 4] == [e for i, e in enumerate(exact) if i != 4]


def test_date_seconds_formats(spark):
    got = many(spark, date_seconds("x"), ["November 14, 2006", "14 nov, 2006", "november 14 2006",
                                         "2006-11-14", "  Nov 14, 2006\n", "31 February, 2005",
                                         "unknown", "", None])
    for good in ("November 14, 2006", "14 nov, 2006", "november 14 2006", "2006-11-14", "  Nov 14, 2006\n"):
        assert got[good] == 1163462400
    for bad in ("31 February, 2005", "unknown", "", None):
        assert got[bad] is None


def test_polarity_is_case_sensitive(spark):
    got = many(spark, polarity("x"), ["positive", "negative", "Positive", "p"])
    assert got == {"positive": 1, "negative": 0, "Positive": 0, "p": 1}


def test_tokenizers(spark):
    assert one(spark, index_tokens("x"), "It's a?b!c  d-e") == ["it's", "a", "b", "c", "d", "e"]
    assert one(spark, term_tokens("x"), "Aa b café 東京 x_y 1 22 🙂") == ["aa", "café", "東京", "x_y", "22"]
    assert one(spark, word_tokens("x"), "wow it s caf !") == ["wow", "it", "s", "caf", "!"]
    assert one(spark, index_tokens("x"), "") == []


def test_a_huge_vote_count_leaves_a_finite_rating(spark):
    got = one(spark, weighted_rating(F.lit(5.0), "x"), "9000000000000000000 of 5")
    assert got == pytest.approx(9e19)


def test_own_scorer_words_may_hold_capitals_and_marks(spark):
    texts = ["A well-made thing", "superb!", "plain", "weller-made"]
    rows = spark.createDataFrame([(t,) for t in texts], "x string")
    for words, labels in ((["well-made", "Superb"], ["POSITIVE", "POSITIVE", "NEGATIVE", "NEGATIVE"]),
                          ([], ["NEGATIVE"] * 4)):
        scored = LexiconScorer(words, []).score(rows, "x").collect()
        assert {r["x"]: r["label"] for r in scored} == dict(zip(texts, labels))
