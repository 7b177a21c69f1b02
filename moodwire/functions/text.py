"""Column expressions for article text, titles and URLs.

A word is a maximal sequence of ASCII letters; the regex classes `Alpha` and `Lower` match ASCII
only.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only two non-ASCII characters whose lowercase form contains an ASCII letter.
_CHARS_WITH_ASCII_LOWERCASE = (
    "\N{KELVIN SIGN}",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
)


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Check whether a string is null or contains only spaces and control characters."""
    return text.isNull() | ~text.rlike(r"[^\x00-\x20]")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates."""
    # On long texts `lower` is several times faster than `ascii_lower`.
    for character in _CHARS_WITH_ASCII_LOWERCASE:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{Lower}++"), 0)


def word_count(text: Column) -> Column:
    """Count the words in a string."""
    return F.regexp_count(text, F.lit(r"\p{Alpha}+"))


def passages(text: Column, size: int) -> Column:
    """Split text into consecutive passages of `size` words; the last may be shorter."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?:\p{{Alpha}}++\P{{Alpha}}*+){{1,{size}}}+"), 0
    )


def url_host(url: Column) -> Column:
    """Extract a URL's lowercase host without the port or leading `www.`, or null if it has none."""
    host = F.lower(F.regexp_extract(url, r"://(?i:www\.)?+([^/?#:]*)", 1))
    return F.nullif(host, F.lit(""))
