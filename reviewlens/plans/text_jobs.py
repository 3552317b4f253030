"""Text jobs over the review table: cleaning, verbalizing, chunking, tokens,
lemmas and length profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.functions import (
    blank_if_null,
    clean_letters,
    clean_sentence,
    index_tokens,
    join_text,
    term_tokens,
    word_tokens,
)
from reviewlens.operators import profile, sampling, text
from reviewlens.session import read_table


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_reviews")


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lemma_lexicon")


def clean_text_sentence(spark: SparkSession, root: str) -> DataFrame:
    """Title and body cleaned for sentence models; null stays null."""
    r = reviews(spark, root)
    return r.select("review_id", clean_sentence("title").alias("title"),
                    clean_sentence("review_text").alias("review_text"))


def clean_text_letters(spark: SparkSession, root: str) -> DataFrame:
    """Title and body cleaned for word models; null becomes ''."""
    r = reviews(spark, root)
    return r.select("review_id", clean_letters(blank_if_null("title")).alias("title"),
                    clean_letters(blank_if_null("review_text")).alias("review_text"))


def combine_text(spark: SparkSession, root: str, sep: str = " ") -> DataFrame:
    """Title and body joined with ``sep``; a null part counts as ''."""
    r = reviews(spark, root)
    return r.select("review_id", join_text("title", "review_text", sep).alias("text"))


def verbalized(spark: SparkSession, root: str) -> DataFrame:
    return text.verbalize(reviews(spark, root))


def verbalize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Rating, votes and title as a cleaned header, next to the cleaned body."""
    return verbalized(spark, root).select("review_id", "header", "body")


def review_chunks(spark: SparkSession, root: str, width: int) -> DataFrame:
    v = verbalized(spark, root).select("review_id", "header", "body")
    return text.chunk_text(v, "body", width, header="header")


def chunk_text_450(spark: SparkSession, root: str) -> DataFrame:
    """Chunks of at most 450 body characters led by the header (pretrained scorer)."""
    return review_chunks(spark, root, 450)


def chunk_text_12500(spark: SparkSession, root: str) -> DataFrame:
    """Chunks of at most 12,500 body characters led by the header (language model)."""
    return review_chunks(spark, root, 12500)


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Every 12,500-character chunk wrapped in the classification prompt."""
    return text.build_prompts(chunk_text_12500(spark, root))


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of word-cleaned title and body, '?' and '!' on their own."""
    r = reviews(spark, root)
    return r.select("review_id", word_tokens(clean_letters(join_text("title", "review_text"))).alias("tokens"))


def tokenize_index(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case words for vocabulary indexing, punctuation dropped."""
    r = reviews(spark, root)
    return r.select("review_id", index_tokens(join_text("title", "review_text")).alias("tokens"))


def tokenize_terms(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case terms of two or more word characters, for TF-IDF."""
    r = reviews(spark, root)
    return r.select("review_id", term_tokens(join_text("title", "review_text")).alias("terms"))


def lemmatize_words(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens replaced by their lexicon lemma, joined by spaces."""
    tokens = tokenize_words(spark, root)
    return text.lemmatize_words(tokens, "tokens", lexicon(spark, root), out="text",
                                row_key="review_id").select("review_id", "text")


def lemmatize_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentence-cleaned 'title. body' lemmatized piece by piece between dots."""
    r = reviews(spark, root).select(
        "review_id", clean_sentence(join_text("title", "review_text", ". ")).alias("_clean"))
    return text.lemmatize_sentences(r, "_clean", lexicon(spark, root), out="text",
                                    row_key="review_id").select("review_id", "text")


def _lengths(spark: SparkSession, root: str) -> DataFrame:
    return reviews(spark, root).select("review_id", profile.review_length().alias("length"))


def length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Maximum, mean and median length of word-cleaned title plus body."""
    return profile.length_stats(_lengths(spark, root))


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and 99th percentile of review length in one sketch pass."""
    return profile.approx_quantiles(_lengths(spark, root))


def length_outliers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k shortest and k longest reviews by cleaned length."""
    return sampling.length_outliers(_lengths(spark, root), "review_id", "length", k)

