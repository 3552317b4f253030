"""Text operators: verbalizing, chunking and lemmatizing reviews.

Chunking is one Java regex per body plus ``posexplode``; lemmatizing looks
words up with a hash join against the lexicon (broadcast under a checked
size), gathering tokens back per row without shuffling them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import blank_if_null, clean_sentence
from reviewlens.functions.text import SENTENCE_TOKEN_PATTERN
from reviewlens.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, lookup_words


def verbalize(df: DataFrame, rating: str = "rating", helpful: str = "helpful",
              title: str = "title", body: str = "review_text") -> DataFrame:
    """Add ``header`` and ``body``: rating, votes and title as a cleaned sentence.

    ``header = clean('user rating ' + R + '. ' + V + '. ' + title)`` where R is
    the truncated rating ('' when null) and V is ``'deemed helpful by ' + helpful``
    when ``helpful`` is non-empty; ``body = clean(review_text)``.  Null text
    counts as ''; neither column is null.
    """
    stars = F.coalesce(F.col(rating).try_cast("long").cast("string"), F.lit(""))
    votes = blank_if_null(helpful)
    votes = F.when(F.length(votes) > 0, F.concat(F.lit("deemed helpful by "), votes)).otherwise(F.lit(""))
    header = F.concat(F.lit("user rating "), stars, F.lit(". "), votes, F.lit(". "), blank_if_null(title))
    return (df.withColumn("header", clean_sentence(header))
              .withColumn("body", clean_sentence(blank_if_null(body))))


def wrap_pattern(width: int) -> str:
    """A Java regex whose successive matches are greedy word-wrap pieces.

    Applied to ``' ' + text`` (single-spaced, no hyphens), each match, trimmed,
    is one line of a greedy wrap at ``width`` characters: the longest run of
    whole words that fits, except that a word longer than ``width`` is cut to
    fill the room left and continues on the next line.
    """
    if width < 2:
        raise ValueError("width must be at least 2")
    w = width
    return (r"(?:^|(?=\S))(?:(?=.{0,%d}?(?<!\S)\S{%d}|\S{%d}).{%d}|.{1,%d}(?<=\S)(?= |$))"
            % (w - 1, w + 1, w + 1, w, w))


def wrap_pieces(body: Column | str, width: int) -> Column:
    """Array of trimmed wrap pieces of a body; an empty body gives ``['']``."""
    body = F.col(body) if isinstance(body, str) else body
    pieces = F.regexp_extract_all(F.concat(F.lit(" "), blank_if_null(body)), F.lit(wrap_pattern(width)), 0)
    pieces = F.transform(pieces, lambda p: F.trim(p))
    return F.when(F.size(pieces) == 0, F.array(F.lit(""))).otherwise(pieces)


def chunk_text(df: DataFrame, body: str, width: int, header: str | None = None,
               keys: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """One row per chunk: ``keys``, ``chunk_idx`` from 0 and ``chunk``.

    With a header, each chunk is ``header + ' ' + piece``, and an empty body
    gives one chunk equal to the header; without one, the chunk is the piece.
    Pieces of one body stay in the partition of their row: no shuffle.
    """
    exploded = df.select(*keys, *([header] if header else []),
                         F.posexplode(wrap_pieces(body, width)).alias("chunk_idx", "piece"))
    if header:
        chunk = F.when(F.col("piece") == "", F.col(header)) \
            .otherwise(F.concat(F.col(header), F.lit(" "), F.col("piece")))
    else:
        chunk = F.col("piece")
    return exploded.select(*keys, F.col("chunk_idx").cast("int"), chunk.alias("chunk"))


PROMPT_TEMPLATE = (
    "You are a sentiment classifier. Focus on the rating number, how many people found the "
    "review useful, and then the review text itself. Review: {chunk}. What is the sentiment? "
    "positive or negative? and how sure you are between 0-1"
)


def build_prompts(chunks: DataFrame, chunk: str = "chunk", template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Wrap each chunk into the classification prompt, as one system message."""
    before, after = template.split("{chunk}")
    return (chunks.withColumn("role", F.lit("system"))
                  .withColumn("content", F.concat(F.lit(before), F.col(chunk), F.lit(after)))
                  .drop(chunk))


DOT = "\u0001"
"""Stands for a dot between pieces while their words are replaced."""


def lemmatize_words(df: DataFrame, tokens: str, lexicon: DataFrame, out: str = "text",
                    row_key: str = "review_id",
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Replace each token found in ``lexicon(word, lemma)``; join with spaces."""
    lemmas = lookup_words(df, tokens, lexicon, "word", "lemma", out="_lemmas",
                          keep_unknown=True, row_key=row_key, max_broadcast_rows=max_broadcast_rows)
    return lemmas.withColumn(out, F.array_join("_lemmas", " ")).drop("_lemmas")


def lemmatize_sentences(df: DataFrame, text: str, lexicon: DataFrame, out: str = "text",
                        row_key: str = "review_id",
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Lemmatize sentence-cleaned text piece by piece between dots.

    Each piece between '.' keeps its tokens (runs of a-z0-9, and ? or !),
    replaced by their lemma when listed, joined by single spaces; pieces are
    rejoined with '.' and no space.  Null or empty text passes through.

    Dots are looked up as tokens of their own, which the lexicon lacks, so they
    stay in place.  A mark stands for them meanwhile: a lemma may hold a dot.
    """
    marked = F.replace(F.replace(text, F.lit(DOT), F.lit(" ")), F.lit("."), F.lit(DOT))
    tokens = F.regexp_extract_all(marked, F.lit(f"{SENTENCE_TOKEN_PATTERN}|{DOT}"), 0)
    joined = lemmatize_words(df.withColumn("_words", tokens), "_words", lexicon, out="_joined",
                             row_key=row_key, max_broadcast_rows=max_broadcast_rows)
    tight = F.replace(F.replace("_joined", F.lit(f" {DOT}"), F.lit(DOT)), F.lit(f"{DOT} "), F.lit(DOT))
    return joined.withColumn(out, F.replace(tight, F.lit(DOT), F.lit("."))).drop("_words", "_joined")
