"""Labelling prompts with a language-model client, as a batch job.

Prompts are sent from ``mapInPandas``: one client per partition with a bounded
number of calls in flight, as a call mostly waits.  Tasks that run at once,
times that bound, cap the load on the service.  A failed call
yields a null reply and its error text instead of stopping the job.  Spark
may retry a task, so calls are at-least-once: store the output (see
``store.append_results``) before using it twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.models.scorers import NEGATIVE_WORDS, POSITIVE_WORDS
from reviewlens.operators.replies import reply_label
from reviewlens.session import ship_package, storage_path
from reviewlens.sources.store import append_results, stored_or_empty


def llm_label(prompts: DataFrame, make_client: Callable[[], Callable[[list[dict]], str]],
              keys: tuple[str, ...] = ("review_id", "chunk_idx"), content: str = "content",
              role: str = "role", on_error: str = "null", partitions: int | None = None,
              in_flight: int = 8) -> DataFrame:
    """Send each prompt as one message; return keys, ``reply``, ``error``, ``label``.

    ``make_client()`` is called once per partition and returns a function
    taking a list of chat messages and returning the reply text; up to
    ``in_flight`` threads call it at once.  With
    ``on_error='negative'`` a failed call counts as label 0, as in the
    original scripts; by default its label is null.
    """
    if partitions:
        prompts = prompts.repartition(partitions, *keys)
    key_fields = [f for f in prompts.schema.fields if f.name in keys]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields) + \
        ", reply string, error string"

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_client()

        def ask(speaker: str, text: str) -> tuple[str | None, str | None]:
            try:
                return client([{"role": speaker, "content": text}]), None
            except Exception as exc:  # a failed call is recorded, not raised
                return None, f"{type(exc).__name__}: {exc}"

        with ThreadPoolExecutor(in_flight) as pool:
            for batch in batches:
                answers = list(pool.map(ask, batch[role], batch[content]))
                yield batch[list(keys)].assign(reply=[a[0] for a in answers], error=[a[1] for a in answers])

    ship_package(prompts.sparkSession)
    result = prompts.select(*keys, role, content).mapInPandas(call, schema)
    label = reply_label("reply")
    if on_error == "negative":
        label = F.coalesce(label, F.lit(0))
    return result.withColumn("label", label)


class LexiconChatClient:
    """An offline stand-in for a chat model: replies 'positive, <confidence>'
    or 'negative, <confidence>' from the baseline word lists.  Useful for dry
    runs of the batch job without a paid service."""

    def __init__(self, fail_when: Callable[[str], bool] | None = None):
        self.fail_when = fail_when
        self.positive = set(POSITIVE_WORDS)
        self.negative = set(NEGATIVE_WORDS)

    def __call__(self, messages: list[dict]) -> str:
        text = messages[-1]["content"]
        if self.fail_when is not None and self.fail_when(text):
            raise RuntimeError("service unavailable")
        review = text.split("Review: ", 1)[-1].rsplit(". What is the sentiment?", 1)[0]
        words = [w.strip(".,!?;:") for w in review.lower().split()]
        p = sum(w in self.positive for w in words)
        n = sum(w in self.negative for w in words)
        confidence = (max(p, n) + 1) / (p + n + 2)
        return f"{'positive' if p > n else 'negative'}, {confidence:.2f}"


class WeightChatClient:
    """An offline stand-in for a chat model: replies 'positive' when the word
    weights of the review in the prompt add up to more than 0, else 'negative'."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __call__(self, messages: list[dict]) -> str:
        review = messages[-1]["content"].split("Review: ", 1)[-1].rsplit(". What is the sentiment?", 1)[0]
        total = sum(self.weights.get(w, 0.0) for w in re.findall("[a-z]+", review.lower()))
        return "positive" if total > 0 else "negative"


def score_incrementally(prompts: DataFrame, store_path: str,
                        make_client: Callable[[], Callable[[list[dict]], str]],
                        keys: tuple[str, ...] = ("review_id", "chunk_idx"),
                        batch_size: int = 10_000, most_batches: int = 200) -> DataFrame:
    """Send only the prompts that have no stored answer yet, append the new
    replies to the reply table at ``store_path`` and return the whole table.

    Prompts are sent in batches of about ``batch_size``, each stored before the
    next one starts, so a run that breaks off loses one batch at most.  Very many
    prompts go in ``most_batches`` larger ones, as each batch is a job of its own.

    A prompt counts as answered when a stored row with its keys has a reply;
    failed calls are stored too (with their error) and are sent again on the
    next run.  The new replies are written before they are read back, so a
    retried task can never make the table disagree with what was sent.
    """
    spark = prompts.sparkSession
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prompts.schema.fields
                       if f.name in keys) + ", attempt int, requested_at timestamp, reply string, error string"
    stored = stored_or_empty(spark, store_path, schema)
    answered = stored.filter(F.col("reply").isNotNull()).select(*keys).distinct()
    tried = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tries"))
    # Earlier attempts are joined before any call is made: replies go straight
    # from the calls to the table.
    pending = (prompts.join(answered, list(keys), "left_anti").join(tried, list(keys), "left")
                      .withColumn("attempt", (F.coalesce("_tries", F.lit(0)) + 1).cast("int")).drop("_tries")).persist()
    batches = min(most_batches, max(1, -(-pending.count() // batch_size)))
    # Each batch has a folder of its own, so that no batch goes through the prompts of the others.
    batch, folder = F.pmod(F.xxhash64(*keys), F.lit(batches)).cast("int"), storage_path(spark, "pending_prompts", unique=True)
    batched = pending.withColumn("_batch", batch)
    batched.repartition(batches, "_batch").write.partitionBy("_batch").parquet(folder)
    pending.unpersist()
    waiting = spark.read.schema(batched.schema).parquet(folder)
    for number in range(batches):
        replies = llm_label(waiting.where(F.col("_batch") == number), make_client, keys=(*keys, "attempt"),
                            partitions=spark.sparkContext.defaultParallelism)
        append_results(replies.select(*keys, "attempt", F.current_timestamp().alias("requested_at"),
                                      "reply", "error"), store_path)
    return spark.read.schema(schema).parquet(store_path)
