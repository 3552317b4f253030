"""Chat-stream jobs.  Each runs a Structured Streaming query over the chat
message files until every available file is processed, with its sink and
checkpoint in the shared storage folder, and returns the sink's contents.

Pass ``source`` (a folder new message files land in), ``sink`` and
``checkpoint`` to run the same job on a live feed; rerunning with the same
checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans.model_jobs import sequence_model
from reviewlens.plans.scoring_jobs import stored_scorer
from reviewlens.session import storage_path, zoned_timestamps
from reviewlens.streaming import chat


def _places(spark: SparkSession, name: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    run = storage_path(spark, "streams", name, unique=True)
    return sink or f"{run}/sink", checkpoint or f"{run}/checkpoint"


def _source(root: str, source: str | None) -> str:
    # A glob keeps the single table file a valid file-source path.
    return source or f"{root.rstrip('/')}/chat_messages.parque[t]"


def chat_stream_clean(spark: SparkSession, root: str, source: str | None = None, sink: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Each distinct message cleaned for the word model, with its token count."""
    sink, checkpoint = _places(spark, "chat_clean", sink, checkpoint)
    stream = chat.distinct_messages(chat.read_messages(spark, _source(root, source)))
    chat.write_files(chat.clean_messages(stream), sink, checkpoint).awaitTermination()
    return zoned_timestamps(spark.read.parquet(sink))


def chat_stream_chunks(spark: SparkSession, root: str, source: str | None = None, sink: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Each distinct message cut into word-boundary chunks of 450 characters."""
    sink, checkpoint = _places(spark, "chat_chunks", sink, checkpoint)
    stream = chat.distinct_messages(chat.read_messages(spark, _source(root, source)))
    chat.write_files(chat.message_chunks(stream), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def chat_stream_sentiment(spark: SparkSession, root: str, source: str | None = None, sink: str | None = None,
                          checkpoint: str | None = None, model_location: str | None = None) -> DataFrame:
    """Each distinct message scored by the word-order model fitted on the
    reviews (loaded once), with the training text preparation."""
    model = sequence_model(spark, root, model_location)
    sink, checkpoint = _places(spark, "chat_sentiment", sink, checkpoint)
    stream = chat.distinct_messages(chat.read_messages(spark, _source(root, source)))
    chat.write_batches(stream, chat.score_messages(model), sink, checkpoint).awaitTermination()
    return chat.read_batches(spark, sink, "message_id bigint, session_id bigint, probability double, "
                                          "sentiment string")


def chat_stream_chunk_vote(spark: SparkSession, root: str, source: str | None = None, sink: str | None = None,
                           checkpoint: str | None = None, scorer=None) -> DataFrame:
    """Each distinct message scored chunk by chunk by a pretrained scorer and
    voted into one label (by the stored word weights when no scorer is given)."""
    sink, checkpoint = _places(spark, "chat_chunk_vote", sink, checkpoint)
    stream = chat.distinct_messages(chat.read_messages(spark, _source(root, source)))
    chat.write_batches(stream, chat.vote_message_chunks(scorer or stored_scorer(spark, root, ("message_id", "chunk_idx"))), sink,
                       checkpoint).awaitTermination()
    return chat.read_batches(spark, sink, "message_id bigint, chunks bigint, prediction int, score double, "
                                          "sentiment string")
