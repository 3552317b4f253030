"""Language-model replies: labels, failed chunks, votes and pending work.

Reply tables hold retries and redelivered copies.  They are hash-partitioned
by ``review_id`` once; removing copies (identical rows share every column),
the per-chunk aggregate and the per-review vote all reuse that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.evaluate import vote


def reply_label(reply: Column | str) -> Column:
    """1 when the reply contains lowercase 'positive' anywhere, 0 for any other
    reply (empty included), null when there is no reply."""
    reply = F.col(reply) if isinstance(reply, str) else reply
    return F.when(reply.isNull(), F.lit(None).cast("int")) \
        .when(reply.contains("positive"), F.lit(1)).otherwise(F.lit(0))


def distinct_requests(replies: DataFrame) -> DataFrame:
    """One row per request: delivered copies are identical rows."""
    return replies.repartition("review_id").dropDuplicates()


def reply_labels(replies: DataFrame) -> DataFrame:
    """Each stored reply with its 0/1 label; reply and error pass unchanged."""
    return (replies.dropDuplicates(["request_id"])
                   .select("request_id", "review_id", "chunk_idx", "attempt", "reply", "error",
                           reply_label("reply").alias("label")))


def failed_chunks(replies: DataFrame) -> DataFrame:
    """Chunks all of whose calls failed: attempts and the latest error."""
    latest = F.struct("attempt", "requested_at", "request_id")
    per_chunk = (distinct_requests(replies)
                 .groupBy("review_id", "chunk_idx")
                 .agg(F.count(F.lit(1)).alias("attempts"),
                      F.count("reply").alias("answered"),
                      F.max_by("error", latest).alias("last_error")))
    return per_chunk.filter(F.col("answered") == 0).select("review_id", "chunk_idx", "attempts",
                                                          "last_error")


def chunk_answers(replies: DataFrame) -> DataFrame:
    """Per chunk: the non-null reply of the highest attempt (ties: the highest
    request id; null if every call failed) and the number of distinct requests made."""
    answered = F.col("reply").isNotNull()
    order = F.when(answered, F.struct("attempt", "request_id"))
    return (distinct_requests(replies)
            .groupBy("review_id", "chunk_idx")
            .agg(F.max_by(F.when(answered, F.col("reply")), order).alias("answer"),
                 F.count(F.lit(1)).alias("attempts")))


def vote_replies(replies: DataFrame) -> DataFrame:
    """Per review: the majority of chunk answers; a chunk without any answer
    counts as negative, as a failed call did."""
    answers = chunk_answers(replies)
    flag = F.coalesce(reply_label("answer"), F.lit(0))
    return vote(answers, "review_id", flag).select("review_id", "chunks", "prediction")


def pending_chunks(chunks: DataFrame, replies: DataFrame) -> DataFrame:
    """Chunks still lacking a stored answer, with the requests already made."""
    answers = chunk_answers(replies)
    joined = chunks.select("review_id", "chunk_idx").join(answers, ["review_id", "chunk_idx"], "left")
    return (joined.filter(F.col("answer").isNull())
                  .select("review_id", "chunk_idx",
                          F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")))
