"""The corpus pipeline over small invented tables with copies, junk, a benchmark passage and odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ri", "sto", "map", "pa", "clo", "win", "li", "car", "sig", "ope") for b in ("ver", "ne", "le", "per", "ud", "ter")]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, JUNK = range(0, 120), range(200, 260)
COPIES, CONTAMINATED, ODD = range(300, 304), 400, range(500, 504)


def stored_tables(spark, folder, texts: dict[int, str | None]) -> str:
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 2}", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in CLEAN), 0) for i in (*CLEAN, *JUNK) if i % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("passage", " ".join(WORDS[:12])), ("none", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def invented_texts() -> dict[int, str | None]:
    rng = random.Random(8)

    def prose() -> str:
        return " ".join(rng.choice(WORDS) for _ in range(rng.randrange(80, 200))) + "."

    texts: dict[int, str | None] = {i: prose() for i in CLEAN}
    texts |= {i: " ".join(rng.choice(["$$$", "||", "click", "buy", "%%"]) for _ in range(90)) for i in JUNK}
    texts |= dict.fromkeys(COPIES, prose())
    texts[CONTAMINATED] = f"{prose()} {' '.join(WORDS[:12]).upper()} {prose()}"
    return texts | dict(zip(ODD, (None, "", " \n ", "word " * 3000)))


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    texts = invented_texts()
    return texts, corpus_pipeline.run(spark, stored_tables(spark, tmp_path_factory.mktemp("corpus"), texts)).collect()


def test_clean_documents_stay_and_the_rest_goes(kept):
    left = sorted(r["doc_id"] for r in kept[1])
    assert left == [*CLEAN, COPIES[0]]


def test_token_ids_stand_for_whole_texts(kept):
    assert all(r["lossless"] and r["n_tokens"] == len(r["token_ids"]) > 0 for r in kept[1])


def test_no_documents_give_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored_tables(spark, tmp_path, {})).collect() == []
