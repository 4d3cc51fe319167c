"""Text helpers: white space, placeholders and the merged review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# White space as Python's str.strip() sees it: the ASCII set, the separators
# U+001C..U+001F, NEL, no-break space, Ogham space, the U+2000..U+200A spaces,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITESPACE = (
    ASCII_WHITESPACE
    + "\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class for Java regexes.
UNICODE_WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def strip_unicode(col: Column) -> Column:
    """Remove surrounding Unicode white space, as Python's ``str.strip()``."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def strip_ascii(col: Column) -> Column:
    """Remove surrounding ASCII white space only."""
    return F.btrim(col, F.lit(ASCII_WHITESPACE))


def blank_placeholder(col: Column, placeholder: str) -> Column:
    """Null or exactly ``placeholder`` (case-sensitive, untrimmed) becomes ''."""
    return F.coalesce(F.nullif(col, F.lit(placeholder)), F.lit(""))


def merge_review_text(
    positive: Column,
    negative: Column,
    positive_placeholder: str = "No Positive",
    negative_placeholder: str = "No Negative",
) -> Column:
    """Positive half followed by the negative half, with no separator.

    Each half is blanked first when it is null or exactly its placeholder.
    The result is never null; '' means the review has no text.
    """
    return F.concat(
        blank_placeholder(positive, positive_placeholder),
        blank_placeholder(negative, negative_placeholder),
    )
