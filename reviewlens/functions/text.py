"""Column expressions for cleaning and tokenizing review text.

All of them compile to JVM expressions, so they stay inside whole-stage code
generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of the characters that the sentence cleaner keeps; what lies between them becomes a space.
SENTENCE_RUN = r"[a-z0-9.?!]+"
# Runs of the characters that the word cleaner keeps.
LETTERS_RUN = r"[a-z?!]+"
# ASCII punctuation except the apostrophe, plus white space: the separators
# of the vocabulary tokenizer.
INDEX_SEPARATORS = r"[\s!-&(-/:-@\[-`{-~]+"
# Runs of two or more Unicode letters, digits or underscores: TF-IDF terms.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Word tokens of cleaned text: runs of a-z, and each '?' or '!' alone.
WORD_PATTERN = r"[a-z]+|[?!]"
# Word tokens of sentence-cleaned text: runs of a-z and 0-9, and each '?' or '!'.
SENTENCE_TOKEN_PATTERN = r"[a-z0-9]+|[?!]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, newlines and no-break spaces included.

    ``trim`` only removes spaces, so a regex does the job of Python's strip.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def _runs(c: Column | str, pattern: str) -> Column:
    """The runs of the lower-cased text that match, joined by single spaces.

    Finding what is kept takes a tenth of the time of replacing what is not."""
    return F.array_join(F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0), " ")


def clean_sentence(c: Column | str) -> Column:
    """Lower-case, keep a-z 0-9 . ? ! and spaces, collapse dot runs and spaces.

    Only dots side by side collapse, so ``'. .'`` survives.  Null stays null.
    """
    return F.regexp_replace(_runs(c, SENTENCE_RUN), r"\.{2,}", ".")


def clean_letters(c: Column | str) -> Column:
    """Lower-case, keep a-z ? ! and spaces, collapse spaces.  Null stays null."""
    return _runs(c, LETTERS_RUN)


def blank_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def join_text(left: Column | str, right: Column | str, sep: str = " ") -> Column:
    """``left + sep + right`` with a null part taken as ''."""
    return F.concat(blank_if_null(left), F.lit(sep), blank_if_null(right))


def word_tokens(c: Column | str) -> Column:
    """Runs of a-z, with '?' and '!' as tokens of their own."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)


def sentence_tokens(c: Column | str) -> Column:
    """Runs of a-z and 0-9, with '?' and '!' as tokens of their own."""
    return F.regexp_extract_all(_col(c), F.lit(SENTENCE_TOKEN_PATTERN), 0)


def index_tokens(c: Column | str) -> Column:
    """Lower-cased pieces between white space and ASCII punctuation but '''."""
    parts = F.split(F.lower(_col(c)), INDEX_SEPARATORS)
    return F.filter(parts, lambda t: t != "")


def term_tokens(c: Column | str) -> Column:
    """Lower-cased runs of two or more Unicode word characters."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TERM_PATTERN), 0)


def space_tokens(c: Column | str) -> Column:
    """Non-empty pieces between single spaces of already cleaned text."""
    return F.filter(F.split(_col(c), " "), lambda t: t != "")
