"""Text expressions that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.strip() sees it.
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# A search token: a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, tabs and line breaks included."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def tokens(c: Column | str) -> Column:
    """Lower-cased word tokens of a text; null stays null, empty text gives []."""
    found = F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def single_line(c: Column | str, separator: str = ", ") -> Column:
    """Replace each newline with a separator."""
    return F.regexp_replace(_col(c), "\n", separator)
