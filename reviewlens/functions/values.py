"""Column expressions for ratings, votes, dates, labels and seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import strip_whitespace

# Helpful votes: '<a> of <b>', whole numbers with or without a sign, and optional spaces around 'of'.
HELPFUL_PATTERN = r"^([+-]?\d+) *of *([+-]?\d+)$"

# Date layouts accepted in review dates; month names match in any case.
DATE_FORMATS = (
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMM, yyyy",
    "d MMMM, yyyy",
    "MMMM d yyyy",
    "MMM d yyyy",
    "yyyy-MM-dd",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def helpful_votes(helpful: Column | str) -> tuple[Column, Column]:
    """Parse ``'a of b'`` into two longs; both null unless it parses with b > 0."""
    text = strip_whitespace(helpful)
    ok = text.rlike(HELPFUL_PATTERN)
    a = F.when(ok, F.regexp_extract(text, HELPFUL_PATTERN, 1)).try_cast("long")
    b = F.when(ok, F.regexp_extract(text, HELPFUL_PATTERN, 2)).try_cast("long")
    valid = a.isNotNull() & b.isNotNull() & (b > 0)
    return F.when(valid, a), F.when(valid, b)


def weighted_rating(rating: Column | str, helpful: Column | str, exact: bool = True) -> Column:
    """Move the rating by its net helpful votes.

    ``rating + trunc(rating) * (2 * agreed - b)``, where ``agreed`` is ``a``,
    or with ``exact=False`` the double-precision ``trunc(b * (a / b))`` that
    can fall one short of ``a``.  Unparsable votes leave the rating unchanged.
    """
    rating = _col(rating)
    a, b = helpful_votes(helpful)
    if exact:
        agreed = a.cast("double")
    else:
        agreed = b.cast("double") * (a.cast("double") / b.cast("double"))
        agreed = F.when(agreed < 0, F.ceil(agreed)).otherwise(F.floor(agreed)).cast("double")
    stars = rating.cast("long").cast("double")
    moved = rating + stars * (F.lit(2.0) * agreed - b.cast("double"))
    return F.when(b.isNotNull(), moved).otherwise(rating)


def date_seconds(date: Column | str) -> Column:
    """Epoch seconds at UTC midnight of a free-text review date, else null."""
    text = strip_whitespace(date)
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in DATE_FORMATS])
    # Casting to a date in the same zone the text was parsed in removes any
    # dependence on the session time zone.
    return (F.unix_date(parsed.cast("date")).cast("long") * F.lit(86400)).cast("long")


def polarity(sentiment: Column | str, positive: int = 1) -> Column:
    """0/1 label from sentiment text: it is positive when it starts with 'p'."""
    is_pos = _col(sentiment).startswith("p")
    pos, neg = (1, 0) if positive == 1 else (0, 1)
    return F.when(is_pos, F.lit(pos)).when(is_pos.isNotNull(), F.lit(neg)).cast("int")


def polarity_name(label: Column | str, positive: int = 1) -> Column:
    """Name of a 0/1 label: 'positive' or 'negative'."""
    label = _col(label)
    return (F.when(label == positive, F.lit("positive"))
            .when(label.isNotNull(), F.lit("negative")))


def seeded_unit(key: Column | str, seed: int) -> Column:
    """A uniform number in [0, 1) that depends only on the seed and the key.

    The first 8 hex digits of ``md5(seed ':' key)`` divided by 2^32; unlike
    ``rand`` it does not depend on partitioning or row order.
    """
    return seeded_hash(key, seed).cast("double") / F.lit(float(2 ** 32))


def seeded_hash(key: Column | str, seed: int) -> Column:
    """The first 8 hex digits of ``md5(seed ':' key)`` as a long in [0, 2^32)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def clip_probability(p: Column, eps: float = 1e-7) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def cross_entropy(y: Column, p: Column, eps: float = 1e-7) -> Column:
    """Binary cross-entropy of a probability clipped to [eps, 1 - eps]."""
    q = clip_probability(p, eps)
    y = y.cast("double")
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def cross_entropy_logits(y: Column, z: Column) -> Column:
    """Binary cross-entropy computed stably from a logit."""
    y = y.cast("double")
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
