"""Column expressions for the tagged review markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A child element of <review>: its tag, then everything up to the matching
# closing tag (case-insensitive).  A child that was cut off has none and is no match.
CHILD_PATTERN = r"(?si)<([A-Za-z_][\w.-]*)>(.*?)</\1\s*>"
# Inner markup such as <b> or <br />; a bare '<' followed by a space stays text.
INNER_TAG = r"</?[A-Za-z][^<>]*>"

# The entities that are decoded, in decoding order: '&amp;' must come last so
# that '&amp;lt;' becomes the text '&lt;'.
ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&amp;", "&"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_body(record: Column | str) -> Column:
    """The text between <review> and </review>, or to the end when truncated."""
    return F.regexp_extract(_col(record), r"(?si)<review>(.*?)(?:</review>|\z)", 1)


def drop_inner_tags(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), INNER_TAG, "")


def decode_entities(c: Column | str) -> Column:
    c = _col(c)
    for entity, char in ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c
