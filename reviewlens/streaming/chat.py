"""Structured Streaming jobs over arriving chat messages.

Messages are read from a file source (any folder of Parquet files that new
files land in).  De-duplication keeps every ``message_id`` it has seen, without
a watermark: files may arrive in any order, and a message is never dropped for
being late.  The ids live in the RocksDB state store, on disk, so their number
is not bounded by memory.

Sinks are exactly-once: the Parquet file sink commits through its own log,
and ``foreachBatch`` sinks write each attempt at a batch into a folder of its
own and read only one finished attempt, so neither a replayed nor a broken-off
batch adds rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions import clean_letters, clean_sentence, space_tokens
from reviewlens.operators.evaluate import positive_flag, vote
from reviewlens.operators.text import chunk_text
from reviewlens.sources.store import MARKER, complete_version, new_version

MESSAGE_SCHEMA = ("message_id bigint, session_id bigint, sent_at timestamp_ntz, "
                  "received_at timestamp_ntz, text string")
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_messages(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                  schema: str = MESSAGE_SCHEMA) -> DataFrame:
    """A streaming DataFrame of messages from Parquet files under ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies across all micro-batches, however late they arrive."""
    messages.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return messages.dropDuplicates(["message_id"])


def clean_messages(messages: DataFrame) -> DataFrame:
    """``message_id, session_id, sent_at, text, tokens``: word-cleaned text."""
    text = clean_letters(F.coalesce(F.col("text"), F.lit("")))
    return (messages.select("message_id", "session_id", "sent_at", text.alias("text"))
                    .withColumn("tokens", F.size(space_tokens("text")).cast("int")))


def message_chunks(messages: DataFrame, width: int = 450) -> DataFrame:
    """``message_id, chunk_idx, chunk``: sentence-cleaned text wrapped at width."""
    body = messages.withColumn("_body", clean_sentence(F.coalesce(F.col("text"), F.lit(""))))
    return chunk_text(body, "_body", width, header=None, keys=("message_id",))


def write_files(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder, committed through the checkpoint."""
    writer = stream.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def write_batches(stream: DataFrame, process: Callable[[DataFrame], DataFrame], sink: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply a batch function to each micro-batch and store its result.

    Each attempt goes to a new folder under ``sink/batch=<id>``.  A batch
    replayed after a restart is written again only if no attempt was finished;
    nothing is deleted.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink}/batch={batch_id}"
        if complete_version(batch.sparkSession, target) is None:
            process(batch).write.mode("errorifexists").parquet(new_version(target))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The rows of one finished attempt at each batch of a ``write_batches`` sink."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{sink}/batch=*/*/{MARKER}")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
    attempts = sorted((str(status.getPath().getParent().toString()) for status in found), reverse=True)
    one_each = {path.rpartition("/")[0]: path for path in attempts}
    if not one_each:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*one_each.values())


def score_messages(model, threshold: float = 0.5) -> Callable[[DataFrame], DataFrame]:
    """A batch function scoring messages with a fitted text model."""
    def process(batch: DataFrame) -> DataFrame:
        prepared = batch.withColumn("_title", F.lit(""))
        scored = model.transform(prepared, threshold=threshold, title="_title", body="text",
                                 key="message_id")
        return scored.select("message_id", "session_id", "probability",
                             F.when(F.col("prediction") == 1, F.lit("positive"))
                              .otherwise(F.lit("negative")).alias("sentiment"))
    return process


def vote_message_chunks(scorer, width: int = 450) -> Callable[[DataFrame], DataFrame]:
    """A batch function: chunk each message, score the chunks, vote per message.

    All chunks of a message are made from one row, so they are in the same
    micro-batch and the vote needs no state.
    """
    def process(batch: DataFrame) -> DataFrame:
        chunks = message_chunks(batch, width)
        scored = scorer.score(chunks, "chunk")
        votes = vote(scored, "message_id", positive_flag("label"), "score")
        return votes.select("message_id", "chunks", "prediction", "score",
                            F.when(F.col("prediction") == 1, F.lit("positive"))
                             .otherwise(F.lit("negative")).alias("sentiment"))
    return process
