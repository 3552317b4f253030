"""Model jobs: train sentiment classifiers, predict held-out reviews, and
reuse a saved model in a later job.

Held-out rows are chosen by a seeded hash of ``review_id``, so the split does
not depend on order or partitioning.  Every fitted state (scaling bounds,
category list, vocabulary, document frequencies) is fitted on training rows
only.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import clean_sentence, join_text, polarity, term_tokens
from reviewlens.models.classifiers import predict, train_dense_classifier
from reviewlens.models.text_models import SequenceSentimentModel, TfidfSentimentModel
from reviewlens.models.transfer import group_transfer
from reviewlens.operators import prepare, text, vectors
from reviewlens.operators.evaluate import row_log_loss
from reviewlens.operators.sampling import train_test_split
from reviewlens.plans.feature_jobs import add_vectors, stored_encoder
from reviewlens.plans.text_jobs import lexicon, reviews
from reviewlens.session import read_table, stable_key, storage_path
from reviewlens.sources import store

SEED = 42
OUTPUT = ("review_id", "label", "probability", "prediction")


def _split(df: DataFrame, test_size: float, seed: int = SEED) -> DataFrame:
    split = train_test_split(df, "review_id", test_size, seed)
    return split.withColumn("is_train", ~F.col("is_test"))


def train_two_embedding_classifier(spark: SparkSession, root: str, seed: int = SEED,
                                   max_iter: int = 100) -> DataFrame:
    """Feed-forward net (512, 256, 128 hidden units) on scaled category, date,
    rating and the stored title and body vectors; predicts 30% held out."""
    r = _split(reviews(spark, root), 0.3, seed)
    prepared = prepare.prepare_full(r, fit_mask="is_train")
    attached = vectors.attach_vectors(prepared, read_table(spark, root, "review_vectors"))
    rows = vectors.assemble_features(attached,
                                     ["category", "date", "rating"], ["title_vec", "review_vec"])
    rows = rows.withColumn("_features", array_to_vector("features"))
    model = train_dense_classifier(rows.filter("is_train"), "_features", "label", (512, 256, 128),
                                   seed, max_iter)
    return predict(rows.filter(~F.col("is_train")), model).select(*OUTPUT)


def train_merged_embedding_classifier(spark: SparkSession, root: str, encoder=None, seed: int = SEED,
                                      max_iter: int = 100) -> DataFrame:
    """Net (192, 96 hidden units) on the scaled rating and one sentence vector
    of the cleaned, lemmatized 'title. body'; predicts 30% held out.

    ``encoder`` is any object with ``encode(df, col, out)`` (see
    ``models.encoders``); without one, the stored word vectors encode.
    The text is embedded before any text column is dropped.
    """
    r = _split(reviews(spark, root), 0.3, seed)
    prepared = prepare.prepare_text(r, fit_mask="is_train")
    merged = prepared.withColumn("_clean", clean_sentence(join_text("title", "review_text", ". ")))
    merged = text.lemmatize_sentences(merged, "_clean", lexicon(spark, root), out="_lemmas")
    encoded = (encoder or stored_encoder(spark, root)).encode(merged, "_lemmas", "_vec")
    rows = vectors.assemble_features(encoded, ["rating"], ["_vec"]) \
        .withColumn("_features", array_to_vector("features"))
    model = train_dense_classifier(rows.filter("is_train"), "_features", "label", (192, 96), seed, max_iter)
    return predict(rows.filter(~F.col("is_train")), model).select(*OUTPUT)


def train_tfidf_classifier(spark: SparkSession, root: str, seed: int = SEED, max_iter: int = 20) -> DataFrame:
    """Net with 32 hidden units on TF-IDF of 'title body'; predicts 20% held
    out, with each row's clipped cross-entropy."""
    r = reviews(spark, root).select("review_id", "title", "review_text",
                                    polarity("sentiment").alias("label"))
    r = _split(prepare.fill_missing(r, ["title", "review_text"]), 0.2, seed)
    model = TfidfSentimentModel.fit(r.filter("is_train"), seed=seed, max_iter=max_iter)
    scored = model.transform(r.filter("is_test"))
    return scored.select(*OUTPUT, row_log_loss(F.col("label"), F.col("probability")).alias("loss"))


def train_sequence_classifier(spark: SparkSession, root: str, seed: int = SEED,
                              location: str | None = None) -> DataFrame:
    """Word-order-aware model on padded id sequences of cleaned, lemmatized
    reviews; saved with its vocabulary, then used on 20% held out."""
    r = reviews(spark, root).select("review_id", "title", "review_text",
                                    polarity("sentiment").alias("label"))
    r = _split(r, 0.2, seed)
    model = SequenceSentimentModel.fit(r.filter("is_train"), lexicon(spark, root))
    location = location or storage_path(spark, "models", "sequence", unique=True)
    model.save(location)
    return model.transform(r.filter("is_test")).select(*OUTPUT)


def rating_leak_check(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """How much of the word-order model's accuracy comes from the star rating,
    which may give the label away: held-out accuracy without and with it."""
    r = reviews(spark, root).select("review_id", "title", "review_text", "rating", polarity("sentiment").alias("label"))
    results = SequenceSentimentModel.compare_with_input(_split(r, 0.2, seed), lexicon(spark, root), "rating")
    return spark.createDataFrame(results, "with_rating boolean, test_rows bigint, accuracy double, majority double")


def compare_classifiers(spark: SparkSession, root: str, seed: int = SEED, max_iter: int = 100) -> DataFrame:
    """Which way of training works best: accuracy and loss of four classifiers,
    all trained on the same reviews and tested on the same 30% held out.

    Only reviews with a rating and a date take part, as all four can use them.
    The prepared rows are stored once, in at least one file for each core, and
    read by every fit.  The fits run side by side, as each of them often waits
    for its last task or for the driver.
    """
    location = storage_path(spark, "compared", unique=True)
    source = reviews(spark, root)
    files = max(source.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    prepared = prepare.prepare_full(_split(source, 0.3, seed), fit_mask="is_train", keep=("title", "review_text"))
    add_vectors(spark, root, prepared.repartition(files)).write.parquet(location)
    rows = spark.read.parquet(location)
    train, held_out = rows.filter("is_train"), rows.filter("not is_train")

    def dense(scalars: list[str], fields: list[str], hidden: tuple[int, ...]) -> DataFrame:
        packed = [vectors.assemble_features(r, scalars, fields).select("label", array_to_vector("features").alias("_features"))
                  for r in (train, held_out)]
        return predict(packed[1], train_dense_classifier(packed[0], "_features", "label", hidden, seed, max_iter))

    classifiers = {
        "tfidf": lambda: TfidfSentimentModel.fit(train, seed=seed, max_iter=20).transform(held_out),
        "sequence": lambda: SequenceSentimentModel.fit(train, lexicon(spark, root)).transform(held_out),
        "merged_embedding": lambda: dense(["rating"], ["merged_vec"], (192, 96)),
        "two_embeddings": lambda: dense(["category", "date", "rating"], ["title_vec", "review_vec"], (512, 256, 128)),
    }
    with ThreadPool(len(classifiers)) as pool:
        fits = [pool.apply_async(inheritable_thread_target(spark)(fit)) for fit in classifiers.values()]
        scored = dict(zip(classifiers, [fit.get() for fit in fits]))
    positive = F.avg(F.col("label").cast("double"))
    return reduce(DataFrame.union, [df.agg(
        F.lit(name).alias("classifier"), F.count("*").alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(row_log_loss(F.col("label"), F.col("probability"))).alias("loss"),
        F.greatest(positive, 1 - positive).alias("majority")) for name, df in scored.items()])


def unseen_category_accuracy(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """How well a classifier of title and body serves each category without
    having seen it in training, next to one trained on 80% of all reviews."""
    r = reviews(spark, root).select("review_id", "category", polarity("sentiment").alias("label"),
                                    F.array_distinct(term_tokens(join_text("title", "review_text"))).alias("words"))
    return group_transfer(_split(r, 0.2, seed), "category")


def train_vector_classifier(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Logistic regression on the stored title and body vectors (768 values,
    rating left out); predicts 30% held out."""
    attached = vectors.attach_features(reviews(spark, root), read_table(spark, root, "review_vectors"))
    rows = vectors.assemble_features(_split(attached, 0.3, seed), [], ["title_vec", "review_vec"]) \
        .withColumn("_features", array_to_vector("features"))
    model = train_dense_classifier(rows.filter("is_train"), "_features", "label", (), seed)
    return predict(rows.filter(~F.col("is_train")), model).select(*OUTPUT)


def sequence_model(spark: SparkSession, root: str, location: str | None = None) -> SequenceSentimentModel:
    """The word-order model fitted on every review, saved once and loaded by
    later jobs.  Each fit goes to a new version folder that counts once its
    marker file exists; the first complete version is loaded.  Changed reviews or
    lemmas get a new model."""
    location = location or storage_path(spark, "models", "sequence_all", stable_key(
        store.source_state(spark, f"{root}/product_reviews.parquet", f"{root}/lemma_lexicon.parquet")))
    version = store.complete_version(spark, location)
    if version is None:
        version = store.new_version(location)
        r = reviews(spark, root).select("review_id", "title", "review_text",
                                        polarity("sentiment").alias("label"))
        SequenceSentimentModel.fit(r, lexicon(spark, root)).save(version)
        store.mark_complete(spark, version)
    return SequenceSentimentModel.load(spark, version)


def model_save_load(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Predictions of every review from a fitted model and from the same
    model saved with its vocabulary and loaded back."""
    r = reviews(spark, root).select("review_id", "title", "review_text",
                                    polarity("sentiment").alias("label"))
    model = SequenceSentimentModel.fit(_split(r, 0.2, seed).filter("is_train"), lexicon(spark, root))
    before = model.transform(r).select("review_id", F.col("probability").alias("probability_before"),
                                       F.col("prediction").alias("prediction_before"))
    before = before.persist()
    before.count()
    location = storage_path(spark, "models", "saved_sequence", unique=True)
    model.save(location)
    loaded = SequenceSentimentModel.load(spark, location)
    after = loaded.transform(r).select("review_id", "probability", "prediction")
    return after.join(before, "review_id").select(
        "review_id", "probability", "prediction", "probability_before", "prediction_before")
