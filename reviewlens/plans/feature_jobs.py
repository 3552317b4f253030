"""Feature jobs: vocabulary, id sequences, TF-IDF, sentence vectors, stored
vectors and digit images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import clean_letters, clean_sentence, join_text, polarity, space_tokens, word_tokens
from reviewlens.models.compression import VectorCompressor
from reviewlens.models.encoders import WordVectorEncoder, embed_text as encode
from reviewlens.operators import features, prepare, text, vectors
from reviewlens.operators.sampling import train_test_split
from reviewlens.operators.search import nearest
from reviewlens.plans.text_jobs import lexicon, reviews, tokenize_index, tokenize_terms
from reviewlens.session import read_table, storage_path

NUM_WORDS = 30000
SEQUENCE_LENGTH = 1000
SEED = 42


def fit_vocabulary(spark: SparkSession, root: str, num_words: int = NUM_WORDS) -> DataFrame:
    """The most frequent index tokens over all reviews, ids 1..num_words-1."""
    return features.fit_vocabulary(tokenize_index(spark, root), "tokens", num_words)


def encode_sequences(spark: SparkSession, root: str, num_words: int = NUM_WORDS) -> DataFrame:
    """Each review's index tokens as vocabulary ids, unknown tokens dropped."""
    tokens = tokenize_index(spark, root)
    vocab = features.fit_vocabulary(tokens, "tokens", num_words)
    ids = features.encode_sequences(tokens, "tokens", vocab, "ids", num_words)
    return ids.select("review_id", "ids")


def pad_sequences(spark: SparkSession, root: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Id sequences left-padded with 0 or cut to their last ``length`` ids."""
    return features.pad_sequences(encode_sequences(spark, root), "ids", length)


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed, unit-length TF-IDF weight of each review's terms."""
    return features.tfidf(tokenize_terms(spark, root), "review_id", "terms")


def sequence_matrix(spark: SparkSession, root: str, num_words: int = NUM_WORDS,
                    length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Scaled rating, padded ids of the lemmatized text, and the label.

    Rating and label stay beside the text, so the wide id arrays are never joined."""
    r = prepare.min_max_scale(reviews(spark, root), ["rating"])
    r = r.withColumn("tokens", word_tokens(clean_letters(join_text("title", "review_text"))))
    words = text.lemmatize_words(r, "tokens", lexicon(spark, root)).select(
        "review_id", "rating", space_tokens("text").alias("words"), polarity("sentiment").alias("label"))
    vocab = features.fit_vocabulary(words, "words", num_words)
    ids = features.encode_sequences(words, "words", vocab, "ids", num_words)
    return features.pad_sequences(ids, "ids", length).select("review_id", "rating", "ids", "label")


def stored_encoder(spark: SparkSession, root: str) -> WordVectorEncoder:
    """The small sentence encoder whose word vectors are stored beside the reviews."""
    return WordVectorEncoder(read_table(spark, root, "word_vectors"))


def embed_text(spark: SparkSession, root: str, encoder=None) -> DataFrame:
    """Sentence vectors of title, body and the merged, lemmatized text.

    ``encoder`` is any object with ``encode(df, col, out)``, such as a
    ``BatchEncoder`` around a pretrained network; the stored one by default.
    """
    out = add_vectors(spark, root, reviews(spark, root).select("review_id", "title", "review_text"), encoder)
    return out.select("review_id", "title_vec", "review_vec", "merged_vec")


def add_vectors(spark: SparkSession, root: str, rows: DataFrame, encoder=None) -> DataFrame:
    """Add ``title_vec``, ``review_vec`` and ``merged_vec`` to reviews."""
    merged = rows.withColumn("_clean", clean_sentence(join_text("title", "review_text", ". ")))
    merged = text.lemmatize_sentences(merged, "_clean", lexicon(spark, root), out="merged")
    return encode(merged, {"title": "title_vec", "review_text": "review_vec", "merged": "merged_vec"},
                  encoder or stored_encoder(spark, root)).drop("_clean", "merged")


def search_reviews(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` reviews closest in meaning to each chat message, among all reviews.

    Messages are prepared and encoded as the merged text of reviews is.  The
    search is exact; a message or review without a known word has no neighbours.
    """
    messages = read_table(spark, root, "chat_messages").select("message_id", "text").dropDuplicates(["message_id"])
    cleaned = messages.withColumn("_clean", clean_sentence(F.coalesce("text", F.lit(""))))
    lemmas = text.lemmatize_sentences(cleaned, "_clean", lexicon(spark, root), out="_lemmas", row_key="message_id")
    asked = stored_encoder(spark, root).encode(lemmas, "_lemmas", "vector").select(F.col("message_id").alias("query"), "vector")
    known = embed_text(spark, root).select(F.col("review_id").alias("id"), F.col("merged_vec").alias("vector"))
    return nearest(asked, known, k).select(F.col("query").alias("message_id"), "rank", F.col("id").alias("review_id"), "similarity")


def attach_features(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with their stored title and body vectors."""
    return vectors.attach_features(reviews(spark, root), read_table(spark, root, "review_vectors"))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Scaled category, date, rating and both vectors packed in 771 values."""
    joined = vectors.attach_vectors(prepare.prepare_full(reviews(spark, root)), read_table(spark, root, "review_vectors"))
    packed = vectors.assemble_features(joined, ["category", "date", "rating"], ["title_vec", "review_vec"])
    return packed.select("review_id", "features", "label")


def images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "digit_images")


def flatten_images(spark: SparkSession, root: str) -> DataFrame:
    """Pixels scaled to [0, 1] and flattened row by row."""
    return vectors.flatten_images(images(spark, root)).select("image_id", "label", "values")


def reshape_images(spark: SparkSession, root: str, width: int = 28) -> DataFrame:
    """Flattened images cut back into rows of ``width`` pixels."""
    return vectors.reshape_images(flatten_images(spark, root), "values", width).select("image_id", "pixels")


def vector_reconstruction_error(spark: SparkSession, root: str, k: int = 32) -> DataFrame:
    """Squared distance of each centred stored vector from its projection on
    the ``k`` leading principal components.

    The distinct vectors are stored first, as learning and measuring both read them."""
    found = read_table(spark, root, "review_vectors")
    location = storage_path(spark, "distinct_vectors", unique=True)
    (found.filter(F.col("embedding").isNotNull() & (F.size("embedding") == 384))
          .dropDuplicates().write.parquet(location))
    rows = spark.read.parquet(location)
    compressor = VectorCompressor.fit(rows, "embedding", k)
    return compressor.transform(rows, "embedding").select(
        "review_id", "field", F.col("squared_error").alias("error"))


def digit_autoencoder(spark: SparkSession, root: str, k: int = 32, test_size: float = 0.2,
                      seed: int = SEED) -> DataFrame:
    """A 32-value code per held-out image and its mean squared reconstruction
    error; the code is fitted on the other images."""
    imgs = vectors.well_formed_images(images(spark, root))
    flat = vectors.flatten_images(imgs).select("image_id", "label", "values")
    split = train_test_split(flat, "image_id", test_size, seed)
    compressor = VectorCompressor.fit(split.filter(~F.col("is_test")), "values", k)
    held = compressor.transform(split.filter(F.col("is_test")), "values")
    return held.select("image_id", "label", "code",
                       (F.col("squared_error") / F.size("values")).alias("error"))
