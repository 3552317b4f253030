"""Scoring and evaluation jobs: chunk votes, metrics, language-model replies
and training logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import cross_entropy_logits, join_text, polarity
from reviewlens.models.calibration import fit_correction
from reviewlens.models.language import WeightChatClient, llm_label, score_incrementally
from reviewlens.models.scorers import WeightScorer, score_text
from reviewlens.operators import evaluate, replies, text, training
from reviewlens.plans.text_jobs import chunk_text_12500, chunk_text_450, reviews, verbalized
from reviewlens.session import read_table, storage_path
from reviewlens.sources import review_tree
from reviewlens.sources.store import stored_or_empty

REPLY_STORE = "review_id bigint, chunk_idx int, attempt int, requested_at timestamp, reply string, error string"
"""The replies that scoring runs append."""


def chunk_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chunk_scores")


def llm_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "llm_replies")


def stored_scorer(spark: SparkSession, root: str, keys: tuple[str, ...] = ("review_id", "chunk_idx")) -> WeightScorer:
    """The small pretrained scorer whose word weights are stored with the tables."""
    return WeightScorer(read_table(spark, root, "word_weights"), keys)


def vote_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Majority label and mean confidence per review from stored chunk scores."""
    return evaluate.vote_chunks(chunk_scores(spark, root))


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Voted predictions paired with each review's label and category."""
    votes = evaluate.vote_chunks(chunk_scores(spark, root)).select("review_id", "prediction", "score")
    aligned = evaluate.align_predictions(votes, reviews(spark, root))
    return aligned.select("review_id", "category", "label", "prediction", "score", "correct")


def accuracy_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of voted predictions per category, plus a total row."""
    return evaluate.accuracy_by(align_predictions(spark, root), "category") \
        .select("category", "n", "correct", "accuracy")


def confusion_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """Two-by-two confusion matrix of voted predictions, one row per label."""
    return evaluate.confusion_matrix_wide(align_predictions(spark, root))


def pretrained_vote_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix (long form) of voted stored chunk scores."""
    return evaluate.confusion_matrix(align_predictions(spark, root))


def misclassified_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose voted prediction disagrees with the label, with their
    verbalized header and body, as candidate outliers."""
    aligned = align_predictions(spark, root)
    wrong = evaluate.misclassified(aligned).select("review_id", "label", "prediction", "score")
    words = verbalized(spark, root).select("review_id", "header", "body")
    return wrong.join(words, "review_id").select("review_id", "label", "prediction", "score", "header", "body")


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy of chunk probabilities of positive against labels."""
    return evaluate.chunk_log_loss(chunk_scores(spark, root), reviews(spark, root))


def word_weight_loss(spark: SparkSession, root: str) -> DataFrame:
    """How far the stored word weights can be trusted, per category and in total.

    The weights of a review's title and text add up to a logit.  Its mean
    cross-entropy against the label shows confident mistakes that accuracy
    hides; always saying "even odds" costs 0.693.
    """
    r = reviews(spark, root).select("review_id", "category", polarity("sentiment").alias("label"),
                                    join_text("title", "review_text").alias("text"))
    return evaluate.log_loss_by(stored_scorer(spark, root, ("review_id",)).add_up(r, "text"), "category",
                                score="logit", from_logits=True)


def calibrate_scorer(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """How often the stored word weights are right when they are 50, 60, ... 90%
    sure, before and after a correction of their confidence.

    The correction is fitted on all reviews and saved under ``location``, from
    where a later ``WeightScorer`` can take it.
    """
    r = reviews(spark, root).select("review_id", polarity("sentiment").alias("label"), join_text("title", "review_text").alias("text"))
    scored = stored_scorer(spark, root, ("review_id",)).add_up(r, "text").select("label", "logit").persist()
    correction = fit_correction(scored)
    correction.save(spark, location or storage_path(spark, "models", "correction", unique=True))
    z, y, better = F.col("logit"), F.col("label"), correction.apply(F.col("logit"))
    confidence, positive = 1 / (1 + F.exp(-F.abs(z))), z > 0
    return scored.groupBy(F.least(F.floor(confidence * 10) * 10, F.lit(90)).cast("int").alias("band")).agg(
        F.count("*").alias("reviews"), F.avg((positive == (y == 1)).cast("double")).alias("accuracy"),
        F.avg(confidence).alias("confidence"),
        F.avg(1 / (1 + F.exp(F.when(positive, -better).otherwise(better)))).alias("corrected"),
        F.avg(cross_entropy_logits(y, z)).alias("loss_before"), F.avg(cross_entropy_logits(y, better)).alias("loss_after"))


def score_chunks_pretrained(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """A label and confidence for every 450-character chunk.

    ``scorer`` is any object with ``score(df, col)`` (see
    ``models.scorers``); the stored word weights are used when none is given.
    """
    chunks = chunk_text_450(spark, root)
    scored = score_text(chunks, "chunk", scorer or stored_scorer(spark, root))
    return scored.select("review_id", "chunk_idx", "label", "score")


def llm_reply_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each stored reply (copies once) with its 0/1 label."""
    return replies.reply_labels(llm_replies(spark, root))


def llm_failed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunks whose every call failed, with attempts and the last error."""
    return replies.failed_chunks(llm_replies(spark, root))


def llm_vote_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix and accuracy of language-model votes per review."""
    votes = replies.vote_replies(llm_replies(spark, root))
    truth = reviews(spark, root).select("review_id", polarity("sentiment").alias("label"))
    aligned = votes.join(truth, "review_id")
    return evaluate.confusion_with_accuracy(aligned)


def resume_llm_scoring(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Chunks still lacking a stored answer, with requests already made.

    With the ``location`` of :func:`finish_llm_scoring`, the replies that it
    appended there count too.
    """
    chunks = chunk_text_12500(spark, root).select("review_id", "chunk_idx")
    known = llm_replies(spark, root).select("request_id", "review_id", "chunk_idx", "attempt", "requested_at", "reply", "error")
    if location:
        added = stored_or_empty(spark, location, REPLY_STORE)
        request = F.xxhash64("review_id", "chunk_idx", "attempt", "requested_at")  # a call has no id of its own
        known = known.unionByName(added.withColumn("request_id", request).withColumn(
            "requested_at", F.col("requested_at").cast("timestamp_ntz")))
    return replies.pending_chunks(chunks, known)


def llm_label_batch(spark: SparkSession, root: str, make_client=None, partitions: int | None = None) -> DataFrame:
    """Prompts of every chunk sent to a language model, replies turned into
    labels, failures recorded.  ``make_client`` builds a client per task;
    without one the stored word weights answer."""
    prompts = text.build_prompts(chunk_text_12500(spark, root))
    return llm_label(prompts, make_client or stored_client(spark, root), partitions=partitions)


def training_best_loss(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """Best loss so far of each run at every 100th step."""
    return training.best_loss_so_far(read_table(spark, root, "training_log"), every)


def scorer_votes(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """``review_id, label, prediction``: every review verbalized, cut into
    450-character chunks, each chunk scored, the chunk labels voted per review.

    The true label travels with the chunks of its review, so the vote and the
    label come from one pass over the review table with no join.
    """
    v = text.verbalize(reviews(spark, root)).select("review_id", "header", "body", polarity("sentiment").alias("_truth"))
    chunks = text.chunk_text(v, "body", 450, header="header", keys=("review_id", "_truth"))
    scored = score_text(chunks, "chunk", scorer or stored_scorer(spark, root))
    return scored.groupBy("review_id").agg(
        F.first("_truth").alias("label"),
        F.bround(F.avg(evaluate.positive_flag("label").cast("double")), 0).cast("int").alias("prediction"))


def scorer_vote_evaluation(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """How well a pretrained scorer classifies long reviews: the confusion matrix
    (long form) of its votes, with the overall accuracy on every row."""
    return evaluate.confusion_with_accuracy(scorer_votes(spark, root, scorer))


def compare_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Which way of scoring classifies reviews best: accuracy of the stored
    chunk scores, the language-model replies and the word weights, each on all
    reviews that it scored and on those that all three scored."""
    names = ("pretrained", "llm", "words")
    votes = scorer_votes(spark, root).withColumnRenamed("prediction", "words")
    for name, others in (("pretrained", evaluate.vote_chunks(chunk_scores(spark, root))),
                         ("llm", replies.vote_replies(llm_replies(spark, root)))):
        votes = votes.join(others.select("review_id", F.col("prediction").alias(name)), "review_id", "left")
    shared = F.lit(True)
    for name in names:
        shared &= F.col(name).isNotNull()
    sums = votes.agg(F.count_if(shared).alias("shared"), *[F.struct(
        F.lit(name).alias("scorer"), F.count(name).alias("n"), F.count_if(F.col(name) == F.col("label")).alias("right"),
        F.count_if(shared & (F.col(name) == F.col("label"))).alias("shared_right")).alias(name) for name in names])
    return sums.select("shared", F.inline(F.array(*names))).select(
        "scorer", F.col("n").alias("reviews"), F.try_divide("right", "n").alias("accuracy"),
        F.col("shared").alias("shared_reviews"), F.try_divide("shared_right", "shared").alias("shared_accuracy"))


def label_unlabeled_reviews(spark: SparkSession, root: str) -> DataFrame:
    """A sentiment for every unlabeled review record: verbalized, cut and scored
    as the labeled reviews are when the pretrained scorer is evaluated."""
    records = read_table(spark, root, "review_records")
    r = text.verbalize(review_tree.ingest_review_tree(records, files=review_tree.UNLABELED_FILE))
    chunks = text.chunk_text(r, "body", 450, header="header", keys=("record_id", "category"))
    scored = score_text(chunks, "chunk", stored_scorer(spark, root, ("record_id", "chunk_idx")))
    votes = scored.groupBy("record_id").agg(
        F.first("category").alias("category"), F.count("*").alias("chunks"), F.avg("score").alias("score"),
        F.bround(F.avg(evaluate.positive_flag("label").cast("double")), 0).alias("positive"))
    return votes.select("record_id", "category", "chunks",
                        F.when(F.col("positive") == 1, "positive").otherwise("negative").alias("sentiment"), "score")


MOST_WEIGHTS = 1_000_000
"""Word weights that a stand-in language model may hold in memory."""


def stored_client(spark: SparkSession, root: str) -> Callable[[], WeightChatClient]:
    """Makes clients of a stand-in language model that answers by the stored word weights."""
    weights = read_table(spark, root, "word_weights").limit(MOST_WEIGHTS + 1).collect()
    if len(weights) > MOST_WEIGHTS:
        raise ValueError(f"more than {MOST_WEIGHTS} word weights")
    known = dict(map(tuple, weights))
    return lambda: WeightChatClient(known)


def finish_llm_scoring(spark: SparkSession, root: str, location: str | None = None, make_client=None) -> DataFrame:
    """Finish an interrupted language-model scoring of all reviews.

    Only chunks without a saved reply are sent; their raw replies and errors
    are saved in batches under ``location``, where a run that was stopped goes
    on.  Returns per review its ``chunks``, how many were ``sent`` in this run
    and the voted ``prediction``; a chunk whose call failed counts 0 until a
    later run gets an answer.  Without ``make_client`` the word weights answer.
    """
    keys = ["review_id", "chunk_idx"]
    chunks = chunk_text_12500(spark, root)
    saved = replies.chunk_answers(llm_replies(spark, root)).where("answer is not null").select(*keys, "answer")
    started = spark.sql("select unix_micros(current_timestamp())").first()[0]
    new = score_incrementally(text.build_prompts(chunks.join(saved, keys, "left_anti")),
                              location or storage_path(spark, "llm_replies", unique=True),
                              make_client or stored_client(spark, root))
    sent = new.groupBy(*keys).agg(F.max_by("reply", F.when(F.col("reply").isNotNull(), F.col("attempt"))).alias("reply"),
                                  F.count_if(F.unix_micros("requested_at") >= started).alias("sent"))
    answered = chunks.select(*keys).join(saved, keys, "left").join(sent, keys, "left")
    flag = F.coalesce(replies.reply_label(F.coalesce("answer", "reply")), F.lit(0))
    return answered.groupBy("review_id").agg(
        F.count("*").alias("chunks"), F.sum(F.coalesce("sent", F.lit(0))).alias("sent"),
        F.bround(F.avg(flag.cast("double")), 0).cast("int").alias("prediction"))
