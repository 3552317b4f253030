"""Column-level building blocks: text cleaning, tokens, votes, dates, labels."""

from reviewlens.functions.markup import decode_entities, drop_inner_tags, record_body
from reviewlens.functions.text import (
    blank_if_null,
    clean_letters,
    clean_sentence,
    index_tokens,
    join_text,
    sentence_tokens,
    space_tokens,
    strip_whitespace,
    term_tokens,
    word_tokens,
)
from reviewlens.functions.values import (
    clip_probability,
    cross_entropy,
    cross_entropy_logits,
    date_seconds,
    helpful_votes,
    polarity,
    polarity_name,
    seeded_hash,
    seeded_unit,
    weighted_rating,
)

__all__ = [
    "blank_if_null", "clean_letters", "clean_sentence", "clip_probability",
    "cross_entropy", "cross_entropy_logits", "date_seconds", "decode_entities",
    "drop_inner_tags", "helpful_votes", "index_tokens", "join_text", "polarity",
    "polarity_name", "record_body", "seeded_hash", "seeded_unit", "sentence_tokens",
    "space_tokens", "strip_whitespace", "term_tokens", "weighted_rating", "word_tokens",
]
