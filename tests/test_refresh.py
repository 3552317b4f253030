"""A review table kept up to date with its files, and stored results of changed data."""

from __future__ import annotations

import os

from reviewlens.session import storage_path
from reviewlens.sources import refresh, store

REVIEW = "<review>\n<title>{}</title>\n<rating>4.0</rating>\n</review>\n"


def titles(table) -> list[tuple]:
    return sorted((r["path"].split("/tree/")[1], r["record_idx"], r["title"], r["run"]) for r in table.collect())


def test_only_changed_files_are_read_again(spark, tmp_path):
    tree = tmp_path / "tree"
    for path, records in {"books/positive.review": "ab", "books/negative.review": "c", "toys/positive.review": "d", "toys/unlabeled.review": "e"}.items():
        (tree / path).parent.mkdir(parents=True, exist_ok=True)
        (tree / path).write_text("head\n" + "".join(map(REVIEW.format, records)))
    location = storage_path(spark, "test_refresh", unique=True)
    assert titles(refresh.refresh_reviews(spark, str(tree), location)) == [
        ("books/negative.review", 0, "c", 1), ("books/positive.review", 0, "a", 1), ("books/positive.review", 1, "b", 1),
        ("toys/positive.review", 0, "d", 1)]
    (tree / "books/negative.review").unlink()
    (tree / "toys/positive.review").write_text(REVIEW.format("new") + "<review>\n<title>cut</title>")
    (tree / "toys/negative.review").write_text("")
    refresh.list_files(spark, str(tree)).write.parquet(f"{location}/files/2/v-0/unfinished")  # a run that was stopped
    second = titles(refresh.refresh_reviews(spark, str(tree), location))
    assert second == [("books/positive.review", 0, "a", 1), ("books/positive.review", 1, "b", 1), ("toys/positive.review", 0, "new", 2),
                      ("toys/positive.review", 1, "cut", 2)]
    assert titles(refresh.refresh_reviews(spark, str(tree), location)) == second
    assert refresh.latest_list(spark, location)[0] == 2
    fresh = refresh.refresh_reviews(spark, str(tree), storage_path(spark, "test_refresh", unique=True))
    assert [r[:3] for r in titles(fresh)] == [r[:3] for r in second]


def test_records_of_a_file_in_many_blocks_keep_their_order(spark, tmp_path):
    (tmp_path / "tree" / "a").mkdir(parents=True)
    (tmp_path / "tree" / "a" / "positive.review").write_text("".join(REVIEW.format(f"title {i}") for i in range(3000)))
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        table = refresh.refresh_reviews(spark, str(tmp_path / "tree"), storage_path(spark, "test_refresh", unique=True))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert [r["title"] for r in table.orderBy("record_idx").collect()] == [f"title {i}" for i in range(3000)]


def test_changed_files_change_the_state(spark, tmp_path):
    (tmp_path / "a").write_text("1")
    first = store.source_state(spark, str(tmp_path))
    assert store.source_state(spark, str(tmp_path)) == first
    os.utime(tmp_path / "a", (5, 5))
    touched = store.source_state(spark, str(tmp_path))
    (tmp_path / "b").write_text("2")
    assert len({first, touched, store.source_state(spark, str(tmp_path))}) == 3
