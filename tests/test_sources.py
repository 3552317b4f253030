"""Reading a review tree from files, spreading vectors, and scoring only
what is not stored yet."""

from __future__ import annotations

import io
import random
import tarfile
import tracemalloc
import uuid

from reviewlens.models.language import LexiconChatClient, score_incrementally
from reviewlens.session import storage_path
from reviewlens.sources import archives, review_tree

# Made-up review records for the test; the second file is unlabeled.
NEGATIVE = """<review>
<id>first</id>
<id>second</id>
<rating>
1.0
</rating>
<title>Dull & slow</title>
<review_text>Thin plot &amp; <b>no</b> ending.</review_text>
</review>
<review>
<rating>2.0</rating>
<title>Meh</title>
</review>
"""
UNLABELED = "<review>\n<rating>5.0</rating>\n</review>\n"


def test_read_review_files_keeps_labeled_records(spark, tmp_path):
    books = tmp_path / "books"
    books.mkdir()
    (books / "negative.review").write_text(NEGATIVE)
    (books / "unlabeled.review").write_text(UNLABELED)
    (books / "notes.txt").write_text("<note>not a review</note>")
    records = review_tree.read_review_files(spark, str(tmp_path))
    table = review_tree.ingest_review_tree(records.withColumn("record_id", records.file_path), keys=())
    rows = sorted((r["category"], r["sentiment"], r["rating"], r["title"]) for r in table.collect())
    assert rows == [("books", "negative", 1.0, "Dull & slow"), ("books", "negative", 2.0, "Meh")]
    assert records.count() == 3


def test_score_incrementally_sends_each_prompt_until_answered(spark):
    prompts = spark.createDataFrame(
        [(1, 0, "system", "Review: amazing. What is the sentiment?"),
         (1, 1, "system", "Review: awful. What is the sentiment?"),
         (2, 0, "system", "Review: fail me. What is the sentiment?")],
        "review_id long, chunk_idx int, role string, content string")
    path = storage_path(spark, "test_incremental", uuid.uuid4().hex)

    def failing():
        # Made-up outage for the test: the third prompt fails on the first run.
        return LexiconChatClient(fail_when=lambda text: "fail me" in text)

    first = score_incrementally(prompts, path, failing).toPandas()
    assert first.reply.notna().sum() == 2 and first.error.notna().sum() == 1
    second = score_incrementally(prompts, path, LexiconChatClient).toPandas()
    assert len(second) == 4
    retried = second[(second.review_id == 2)]
    assert sorted(retried.attempt) == [1, 2] and retried.reply.notna().sum() == 1
    third = score_incrementally(prompts, path, LexiconChatClient).toPandas()
    assert len(third) == 4


def test_very_many_prompts_go_in_a_bounded_number_of_batches(spark):
    prompts = spark.range(60).selectExpr("id AS review_id", "0 AS chunk_idx", "'system' AS role", "'Review: good.' AS content")
    path = storage_path(spark, "test_batches", uuid.uuid4().hex)
    found = score_incrementally(prompts, path, LexiconChatClient, batch_size=2, most_batches=3).toPandas()
    assert sorted(found.review_id) == list(range(60)) and found.reply.notna().all()
    assert found.requested_at.nunique() == 3


def test_review_files_keep_records_that_are_cut_off(spark, tmp_path):
    # Invented records: the second and the last one have no end tag.
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "positive.review").write_text(
        "<?xml version='1.0'?>\n<review>\n<title>one</title>\n</review>\n<review>\n<title>two</title>\n<rati"
        "<review>\n<title>three</title>\n</review>\n<review>\n<title>four</title>\n<review_te")
    table = review_tree.ingest_review_tree(review_tree.read_review_files(spark, str(tmp_path)), keys=())
    assert {(r["title"], r["complete"]) for r in table.collect()} == {
        ("one", True), ("two", False), ("three", True), ("four", False)}


def test_archives_give_their_last_versions_and_report_breaks(spark):
    # Invented files; the first one comes twice and the second archive is cut off.
    def pack(files: list[tuple[str, str]]) -> bytearray:
        packed = io.BytesIO()
        with tarfile.open(fileobj=packed, mode="w:gz") as archive:
            for path, text in files:
                entry = tarfile.TarInfo(path)
                entry.size = len(text.encode())
                archive.addfile(entry, io.BytesIO(text.encode()))
        return bytearray(packed.getvalue())

    path = "reviews/books/positive.review"
    whole = pack([(path, "old"), (path, "x<review><title>a</title></review>\n<review><title>b"), ("notes.txt", "é")])
    rows = [(1, whole), (2, whole[:len(whole) // 2]), (3, None)]
    found = archives.expand_archives(spark.createDataFrame(rows, "archive_id long, content binary")).cache()
    assert {r["path"]: r["content"] for r in found.where("archive_id = 1").collect()} == {
        path: "x<review><title>a</title></review>\n<review><title>b", "notes.txt": "é"}
    assert {r["archive_id"] for r in found.where("error is not null").collect()} == {2, 3}
    records = archives.split_records(found.where("archive_id = 1")).orderBy("record_idx").collect()
    assert [(r["record_idx"], r["record"]) for r in records] == [
        (0, "<review><title>a</title></review>"), (1, "<review><title>b")]


def pack_archive(files: list[tuple[str, str]]) -> bytes:
    packed = io.BytesIO()
    with tarfile.open(fileobj=packed, mode="w:gz") as archive:
        for path, text in files:
            entry = tarfile.TarInfo(path)
            entry.size = len(text.encode())
            archive.addfile(entry, io.BytesIO(text.encode()))
    return packed.getvalue()


def test_a_folder_of_archives_is_listed_with_its_damage(spark, tmp_path):
    # Invented archives: one with a replaced file, one cut off, one without files, one that is none.
    rng = random.Random(2)
    noise = "".join(rng.choice("abcdefgh ") for _ in range(200_000))
    whole = pack_archive([("r/a/positive.review", "old<review>"), ("r/a/notes.txt", "<review>"),
                          ("r/a/positive.review", "<review>x</review>\n<review>y"), ("r/b/negative.review", noise)])
    (tmp_path / "deep").mkdir()
    (tmp_path / "1.tar.gz").write_bytes(whole)
    (tmp_path / "deep" / "2.tar.gz").write_bytes(whole[:len(whole) // 2])
    (tmp_path / "3.tar.gz").write_bytes(pack_archive([]))
    (tmp_path / "4.tar.gz").write_bytes(b"")
    (tmp_path / "5.tar.gz").write_bytes(whole[:-6])  # only the checksum is cut
    (tmp_path / "other.zip").write_bytes(whole)
    files = archives.read_archives(spark, str(tmp_path), "*.tar.gz", "*.review")
    found = {r["archive"].rsplit("/")[-1][0]: tuple(r)[1:] for r in archives.inventory(files).collect()}
    assert found == {"1": (True, 2, 1, 2, 1), "2": (False, 1, 1, 2, 1), "3": (True, 0, 0, 0, 0), "4": (False, 0, 0, 0, 0),
                     "5": (False, 2, 1, 2, 1)}
    assert files.where("path like '%notes%'").count() == 0


def test_an_archive_is_read_one_file_at_a_time():
    whole = pack_archive([(f"{i}.review", "x" * 3_000_000) for i in range(20)])
    tracemalloc.start()
    assert sum(len(text or "") for _, text, *_ in archives.read_members(lambda: io.BytesIO(whole))) == 60_000_000
    assert tracemalloc.get_traced_memory()[1] < 15_000_000
    tracemalloc.stop()
