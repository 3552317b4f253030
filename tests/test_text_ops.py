"""Verbalizing, chunking and lemmatizing."""

from __future__ import annotations

import textwrap

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.operators import text


def test_verbalize_examples(spark):
    df = spark.createDataFrame([(1, 1.0, "4 of 9", "Dull", "Thin; plot!"), (2, 5.0, None, "Good", None),
                                (3, None, "", None, "")],
                               "review_id int, rating double, helpful string, title string, review_text string")
    got = {r["review_id"]: (r["header"], r["body"]) for r in text.verbalize(df).collect()}
    assert got[1] == ("user rating 1. deemed helpful by 4 of 9. dull", "thin plot!")
    assert got[2] == ("user rating 5. . good", "")
    assert got[3] == ("user rating . .", "")


def chunks_of(spark, bodies, width, header=True):
    df = spark.createDataFrame([(i, "h", b) for i, b in enumerate(bodies)], "review_id int, header string, body string")
    rows = text.chunk_text(df, "body", width, header="header" if header else None).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r["review_id"], r["chunk_idx"])):
        out.setdefault(r["review_id"], []).append(r["chunk"])
    return [out.get(i, []) for i in range(len(bodies))]


def test_chunk_example_and_empty_body(spark):
    got = chunks_of(spark, ["aaa bbb ccc ddd", ""], 7)
    assert got[0] == ["h aaa", "h bbb ccc", "h ddd"]
    assert got[1] == ["h"]
    assert chunks_of(spark, ["aaa bbb ccc ddd", ""], 7, header=False) == [["aaa", "bbb ccc", "ddd"], [""]]


words = st.text(alphabet="abc", min_size=1, max_size=14)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(words, min_size=0, max_size=25), min_size=30, max_size=30),
       st.sampled_from([7, 12, 20]))
def test_chunks_match_greedy_wrap(spark, docs, width):
    bodies = [" ".join(d) for d in docs]
    got = chunks_of(spark, bodies, width, header=False)
    for body, pieces in zip(bodies, got):
        expected = [p.strip() for p in textwrap.wrap(" " + body, width)] or [""]
        assert pieces == expected, (body, width)
        if all(len(w) < width for w in body.split()):
            assert " ".join(pieces).strip() == body


def test_lemmatize_sentences_example(spark):
    lexicon = spark.createDataFrame([("geese", "goose"), ("cats", "cat")], "word string, lemma string")
    df = spark.createDataFrame([(1, "two geese. three cats"), (2, ". ."), (3, "a. b."), (4, ""), (5, None),
                                (6, "cats! ok?")], "review_id int, t string")
    got = {r["review_id"]: r["text"] for r in text.lemmatize_sentences(df, "t", lexicon).collect()}
    assert got == {1: "two goose.three cat", 2: "..", 3: "a.b.", 4: "", 5: None, 6: "cat ! ok ?"}


def test_lemmatize_words_keeps_unknown(spark):
    lexicon = spark.createDataFrame([("geese", "goose")], "word string, lemma string")
    df = spark.createDataFrame([(1, ["geese", "fly", "!"]), (2, [])], "review_id int, tokens array<string>")
    got = {r["review_id"]: r["text"] for r in text.lemmatize_words(df, "tokens", lexicon).collect()}
    assert got == {1: "goose fly !", 2: ""}


def test_lemmatize_by_join_matches_broadcast(spark):
    lexicon = spark.createDataFrame([("geese", "goose"), ("cats", "cat")], "word string, lemma string")
    df = spark.createDataFrame([(1, "two geese. three cats"), (2, "cats cats. geese")], "review_id int, t string")
    small = {r[0]: r[1] for r in text.lemmatize_sentences(df, "t", lexicon).select("review_id", "text").collect()}
    big = {r[0]: r[1] for r in text.lemmatize_sentences(df, "t", lexicon, max_broadcast_rows=0)
           .select("review_id", "text").collect()}
    assert small == big


def test_build_prompts_wraps_chunk(spark):
    df = spark.createDataFrame([(1, 0, "h body")], "review_id int, chunk_idx int, chunk string")
    row = text.build_prompts(df).first()
    assert row["role"] == "system"
    assert row["content"].startswith("You are a sentiment classifier. Focus on the rating number")
    assert "Review: h body. What is the sentiment? positive or negative?" in row["content"]
    assert row["content"].endswith("how sure you are between 0-1")
