"""Models beat the majority class and survive save and load; language-model
labelling records failures and resumes; chat streams equal their batch
result, without duplicates, across restarts."""

from __future__ import annotations

import os
import shutil
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.functions import clean_letters, join_text, space_tokens
from reviewlens.models.language import LexiconChatClient, llm_label
from reviewlens.models.scorers import LexiconScorer
from reviewlens.operators import replies
from reviewlens.plans import model_jobs, scoring_jobs, stream_jobs
from reviewlens.plans.text_jobs import build_prompts, chunk_text_12500
from reviewlens.session import storage_path
from reviewlens.sources import store
from reviewlens.streaming import chat


def accuracy_and_majority(df: pd.DataFrame) -> tuple[float, float]:
    share = df.label.mean()
    return (df.label == df.prediction).mean(), max(share, 1 - share)


@pytest.mark.parametrize("job", ["train_sequence_classifier", "train_tfidf_classifier",
                                 "train_merged_embedding_classifier"])
def test_text_classifiers_beat_majority(spark, sf001, job):
    out = getattr(model_jobs, job)(spark, sf001).toPandas()
    acc, majority = accuracy_and_majority(out)
    assert acc > majority
    assert out.probability.between(0, 1).all()
    assert ((out.probability > 0.5).astype(int) == out.prediction).all()


def test_held_out_share_and_disjoint_split(spark, sf001):
    out = model_jobs.train_tfidf_classifier(spark, sf001).toPandas()
    n = spark.read.parquet(f"{sf001}/product_reviews.parquet").count()
    assert abs(len(out) - 0.2 * n) < 0.05 * n
    assert out.review_id.is_unique


def test_saved_model_predicts_the_same(spark, sf001):
    out = model_jobs.model_save_load(spark, sf001).toPandas()
    assert len(out) == spark.read.parquet(f"{sf001}/product_reviews.parquet").count()
    assert (out.prediction == out.prediction_before).all()
    assert (out.probability - out.probability_before).abs().max() <= 1e-9


def test_llm_label_records_failures(spark, sf0001):
    prompts = build_prompts(spark, sf0001)

    def make_client():
        # Made-up failure rule for the test: calls on some reviews fail.
        return LexiconChatClient(fail_when=lambda text: "user rating 1" in text)

    out = llm_label(prompts, make_client).toPandas()
    assert len(out) == prompts.count()
    failed = out[out.reply.isna()]
    assert len(failed) > 0 and failed.error.notna().all() and failed.label.isna().all()
    ok = out[out.reply.notna()]
    assert ok.error.isna().all() and set(ok.label) <= {0, 1}
    negative = llm_label(prompts, make_client, on_error="negative").toPandas()
    assert negative.label.notna().all()


def test_resume_sends_only_pending_chunks(spark, sf0001):
    chunks = chunk_text_12500(spark, sf0001).select("review_id", "chunk_idx")
    stored = spark.read.parquet(f"{sf0001}/llm_replies.parquet")
    location = storage_path(spark, "test_replies", uuid.uuid4().hex)
    store.append_results(stored, location)
    pending = replies.pending_chunks(chunks, spark.read.parquet(location))
    assert pending.count() == scoring_jobs.resume_llm_scoring(spark, sf0001).count() > 0
    prompts = build_prompts(spark, sf0001).join(pending.select("review_id", "chunk_idx"),
                                                ["review_id", "chunk_idx"], "left_semi")
    answered = llm_label(prompts, LexiconChatClient).select(
        F.monotonically_increasing_id().alias("request_id"), "review_id", "chunk_idx",
        F.lit(1).alias("attempt"), F.current_timestamp().cast("timestamp_ntz").alias("requested_at"),
        "reply", "error")
    store.append_results(answered, location)
    again = replies.pending_chunks(chunks, spark.read.parquet(location))
    assert again.count() == 0


def split_messages(data_dir: str, target: str, parts: int) -> list[str]:
    messages = pd.read_parquet(os.path.join(data_dir, "odd", "chat_messages.parquet"))
    messages = messages.sort_values("received_at", kind="stable", ascending=False)  # late ones come last
    size = -(-len(messages) // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        messages.iloc[i * size:(i + 1) * size].to_parquet(path, index=False)
        paths.append(path)
    return paths


def batch_clean(spark, data_dir):
    m = spark.read.parquet(os.path.join(data_dir, "odd", "chat_messages.parquet")).dropDuplicates(["message_id"])
    text = clean_letters(F.coalesce("text", F.lit("")))
    return m.select("message_id", "session_id", "sent_at", text.alias("text"),
                    F.size(space_tokens(text)).cast("int").alias("tokens"))


def test_chat_stream_clean_resumes_without_loss_or_duplicates(spark, data_dir, tmp_path):
    landing = tmp_path / "landing"
    staged = tmp_path / "staged"
    landing.mkdir()
    staged.mkdir()
    files = split_messages(data_dir, str(staged), 4)
    run = storage_path(spark, "test_stream", uuid.uuid4().hex)
    sink, checkpoint = f"{run}/sink", f"{run}/checkpoint"
    for path in files[:2]:
        shutil.copy(path, landing)
    first = stream_jobs.chat_stream_clean(spark, "", source=str(landing), sink=sink, checkpoint=checkpoint)
    first_ids = {r[0] for r in first.select("message_id").collect()}
    for path in files[2:]:
        shutil.copy(path, landing)
    final = stream_jobs.chat_stream_clean(spark, "", source=str(landing), sink=sink, checkpoint=checkpoint)
    got = final.toPandas()
    assert got.message_id.is_unique
    assert first_ids <= set(got.message_id)
    expected = batch_clean(spark, data_dir).toPandas()
    merged = expected.merge(got, on="message_id", suffixes=("", "_s"))
    assert len(merged) == len(expected) == len(got)
    assert (merged.text == merged.text_s).all() and (merged.tokens == merged.tokens_s).all()


def test_chat_stream_chunks_and_votes(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    chunks = stream_jobs.chat_stream_chunks(spark, root).toPandas()
    assert not chunks.duplicated(["message_id", "chunk_idx"]).any()
    distinct = spark.read.parquet(os.path.join(root, "chat_messages.parquet")).select("message_id").distinct().count()
    assert chunks.message_id.nunique() == distinct
    per = chunks.groupby("message_id").chunk_idx.agg(["min", "max", "count"])
    assert (per["min"] == 0).all() and (per["max"] == per["count"] - 1).all()
    assert chunks.chunk.map(len).max() <= 450
    votes = stream_jobs.chat_stream_chunk_vote(spark, root, scorer=LexiconScorer()).toPandas()
    assert votes.message_id.is_unique and len(votes) == distinct


def test_chat_stream_sentiment_scores_every_message(spark, data_dir, sf001):
    root = os.path.join(data_dir, "odd")
    model_dir = storage_path(spark, "test_models", uuid.uuid4().hex)
    out = stream_jobs.chat_stream_sentiment(spark, sf001, source=f"{root}/chat_messages.parque[t]",
                                            model_location=model_dir).toPandas()
    distinct = spark.read.parquet(os.path.join(root, "chat_messages.parquet")).select("message_id").distinct().count()
    assert out.message_id.is_unique and len(out) == distinct
    assert set(out.sentiment) <= {"positive", "negative"}
    assert ((out.probability > 0.5) == (out.sentiment == "positive")).all()
    messages = spark.read.parquet(os.path.join(root, "chat_messages.parquet")).dropDuplicates(["message_id"])
    cue = messages.select("message_id", join_text(F.lit(""), "text").alias("t")).toPandas()
    positive = cue.t.str.contains("delightful|amazing|excellent|love|recommend", regex=True)
    negative = cue.t.str.contains("horrible|terrible|awful|waste|broke", regex=True)
    labelled = cue[positive ^ negative].assign(truth=lambda d: positive[d.index].map(int))
    joined = labelled.merge(out, on="message_id")
    assert ((joined.probability > 0.5).astype(int) == joined.truth).mean() > 0.5


def test_a_broken_off_batch_adds_no_rows(spark, tmp_path):
    source, sink = str(tmp_path / "in"), str(tmp_path / "out")
    spark.range(60).selectExpr("id AS message_id").write.parquet(source)
    # Files of an attempt that never finished, as a lost driver leaves them.
    spark.range(10).selectExpr("id AS message_id").write.parquet(f"{sink}/batch=0/v-0")
    os.remove(f"{sink}/batch=0/v-0/_SUCCESS")
    for run in range(2):  # the second run finds nothing new
        stream = spark.readStream.schema("message_id bigint").parquet(source)
        chat.write_batches(stream, lambda batch: batch, sink, str(tmp_path / "checkpoint")).awaitTermination()
    assert chat.read_batches(spark, sink, "message_id bigint").count() == 60
