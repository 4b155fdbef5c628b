"""Text expressions as native Column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def norm_key(col) -> Column:
    """Upper-cased text without surrounding blanks, for matching codes."""
    return F.upper(F.trim(_c(col)))


def before_first(col, sep: str) -> Column:
    """Text before the first ``sep``; empty when ``sep`` is absent (not the whole text)."""
    c = _c(col)
    return F.when(F.instr(c, sep) > 0, F.substring_index(c, sep, 1)).when(c.isNotNull(), F.lit(""))


def last_token(col, sep: str) -> Column:
    """Text after the last ``sep``."""
    return F.substring_index(_c(col), sep, -1)


def first_word(col) -> Column:
    """First blank-separated word."""
    return F.substring_index(F.trim(_c(col)), " ", 1)


def capitalize_first(col) -> Column:
    """Upper-case only the first letter, leaving the rest as is (unlike initcap)."""
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, F.lit(2), F.length(c)))


def replace_all(col, replacements: dict) -> Column:
    """Chained literal replacements."""
    c = _c(col)
    for old, new in replacements.items():
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def html_escape(col) -> Column:
    """Escape ``&``, ``<``, ``>`` and double quotes for HTML text."""
    return replace_all(col, {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"})


def two_places(col) -> Column:
    """Decimal text with exactly two places (half up), no thousands separators."""
    return _c(col).cast("decimal(38,2)").cast("string")
