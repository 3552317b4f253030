"""Jobs over the test tables: laws of splits and shuffles, brute-force checks
of the running minimum and the vector compression, ingest, CSV and stores."""

from __future__ import annotations

import math
import os
import uuid

import numpy as np
import pandas as pd
import pytest

from reviewlens.operators import training
from reviewlens.plans import feature_jobs, ingest_jobs, prepare_jobs, scoring_jobs
from reviewlens.session import storage_path
from reviewlens.sources import review_tree, store


def test_splits(spark, sf001):
    approx = prepare_jobs.train_test_split(spark, sf001).toPandas()
    n = len(approx)
    assert abs(approx.is_test.sum() - 0.3 * n) <= 3 * math.sqrt(n * 0.3 * 0.7)
    exact = prepare_jobs.train_test_split_exact(spark, sf001).toPandas()
    assert exact.is_test.sum() == math.ceil(0.2 * n)
    again = prepare_jobs.train_test_split_exact(spark, sf001).toPandas()
    assert exact.sort_values("review_id").is_test.tolist() == again.sort_values("review_id").is_test.tolist()


def brute_best_loss(log: pd.DataFrame, every: int = 100) -> set:
    log = log.drop_duplicates()
    log = log.assign(_l=log.loss.fillna(np.inf)).sort_values(["run_id", "step", "logged_at", "_l"],
                                                               ascending=[True, True, False, True])
    counted = log.groupby(["run_id", "step"], as_index=False).first()
    out = set()
    for run, g in counted.sort_values("step").groupby("run_id"):
        best = None
        for _, r in g.iterrows():
            if r.loss is not None and not pd.isna(r.loss):
                best = r.loss if best is None else min(best, r.loss)
            if r.step % every == 0 and best is not None:
                out.add((run, int(r.epoch), int(r.step), best))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_best_loss_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r[0], r[1], r[2], r[3]) for r in scoring_jobs.training_best_loss(spark, root).collect()}
    expected = brute_best_loss(pd.read_parquet(os.path.join(root, "training_log.parquet")))
    assert got == expected


def test_best_loss_with_tiny_segments(spark, sf001):
    log = spark.read.parquet(f"{sf001}/training_log.parquet")
    small = {tuple(r) for r in training.best_loss_so_far(log, 100, blocks_per_segment=2).collect()}
    big = {tuple(r) for r in training.best_loss_so_far(log, 100).collect()}
    assert small == big


def test_vector_reconstruction_error_matches_numpy(spark, sf001):
    got = feature_jobs.vector_reconstruction_error(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/review_vectors.parquet")
    raw = raw[raw.embedding.map(lambda e: e is not None and len(e) == 384)]
    raw = raw.assign(key=raw.embedding.map(lambda e: tuple(np.asarray(e, dtype=np.float32)))) \
        .drop_duplicates(["review_id", "field", "key"])
    x = np.vstack(raw.embedding.map(lambda e: np.asarray(e, dtype=np.float64)).to_numpy())
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:32]]
    err = ((xc - xc @ top @ top.T) ** 2).sum(axis=1)
    assert len(got) == len(err)
    assert sorted(got.error) == pytest.approx(sorted(err), rel=1e-6, abs=1e-9)
    assert (got.error >= 0).all()


def test_images_flatten_and_reshape_round_trip(spark, sf001):
    flat = feature_jobs.flatten_images(spark, sf001).toPandas().set_index("image_id")
    back = feature_jobs.reshape_images(spark, sf001).toPandas().set_index("image_id")
    raw = pd.read_parquet(f"{sf001}/digit_images.parquet").set_index("image_id")
    for image_id, pixels in raw.pixels.items():
        rows = [list(r) for r in pixels]
        assert len(flat.loc[image_id, "values"]) == sum(len(r) for r in rows)
        restored = [[round(v * 255) for v in r] for r in back.loc[image_id, "pixels"]]
        assert restored == rows


RECORD = """<review>
<id>first</id>
<id>second</id>
<rating>
1.0
</rating>
<helpful>4 of 9</helpful>
<date>November 14, 2006</date>
<title>Dull & slow</title>
<review_text>Thin plot &amp; <b>no</b> ending.</review_text>
</review>
"""


def test_parse_fields_example_record(spark):
    # A made-up record with a repeated tag, a bare '&', an entity and inner markup.
    df = spark.createDataFrame([(1, "x/books/negative.review", RECORD), (2, "x/books/unlabeled.review", RECORD),
                                (3, "x/books/notes.txt", "<note>n</note>")],
                               "record_id long, file_path string, record string")
    fields = review_tree.parse_fields(df.filter("record_id = 1"), "record", "strip").first()["fields"]
    assert fields["id"] == "second" and fields["rating"] == "1.0"
    assert fields["title"] == "Dull & slow" and fields["review_text"] == "Thin plot & no ending."
    raw = review_tree.parse_fields(df.filter("record_id = 1"), "record", "raw").first()["fields"]
    assert raw["rating"] == "\n1.0\n"
    clean = review_tree.parse_fields(df.filter("record_id = 1"), "record", "clean").first()["fields"]
    assert clean["review_text"] == "thin plot no ending."
    typed = review_tree.ingest_review_tree(df).collect()
    assert [(r["record_id"], r["category"], r["sentiment"], r["rating"], r["complete"]) for r in typed] == \
        [(1, "books", "negative", 1.0, True)]


def test_ingest_skips_unlabeled_and_flags_truncated(spark, sf001):
    table = ingest_jobs.ingest_review_tree(spark, sf001).toPandas()
    records = pd.read_parquet(f"{sf001}/review_records.parquet")
    labeled = records[records.file_path.str.contains(r"/(?:positive|negative)\.review$")
                      & records.record.str.contains("<review>", regex=False)]
    assert len(table) == len(labeled)
    assert set(table.sentiment) <= {"positive", "negative"}
    truncated = set(labeled[~labeled.record.str.contains("</review>", regex=False)].record_id)
    assert set(table[~table.complete].record_id) == truncated
    assert "misc" not in set(table.category)


def test_csv_round_trip_keeps_text(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        back = ingest_jobs.review_csv_roundtrip(spark, root).toPandas().sort_values("review_id")
        src = pd.read_parquet(os.path.join(root, "product_reviews.parquet")).sort_values("review_id")
        assert len(back) == len(src)
        for col in src.columns:
            a = src[col].tolist()
            b = back[col].tolist()
            for x, y in zip(a, b):
                if isinstance(x, str) and x == "":
                    assert y is None or y == ""
                elif x is None or (isinstance(x, float) and math.isnan(x)):
                    assert y is None or (isinstance(y, float) and math.isnan(y))
                else:
                    assert x == y, (col, x, y)
        blank = ingest_jobs.review_csv_blank_convention(spark, root).toPandas()
        strings = [c for c in blank.columns if blank[c].dtype == object and c != "loaded_at"]
        assert blank[strings].notna().all().all()


def test_materialize_reads_stored_table_without_rebuilding(spark, sf001):
    location = storage_path(spark, "test_cache", uuid.uuid4().hex)
    built = []

    def build():
        built.append(1)
        return ingest_jobs.ingest_review_tree(spark, sf001)

    first = store.materialize(spark, location, build).count()
    second = store.materialize(spark, location, build).count()
    assert first == second and built == [1]
    assert store.complete_version(spark, location) is not None
