"""Number and time expressions as native Column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def extract_id(col, pattern: str, group: int = 1) -> Column:
    """The regex ``group`` of ``col`` as a 64-bit integer; null when it does not match or is not a number.

    For ids embedded in text such as ``RUN-000123-A``; ``pattern`` uses Java
    regex syntax, e.g. ``r"RUN-(\\d+)"``.
    """
    text = F.regexp_extract(_c(col), pattern, group)
    return F.when(text == "", F.lit(None).cast("long")).otherwise(F.try_to_number(text, F.lit("9" * 19)).cast("long"))


def format_amount(col, places: int = 2) -> Column:
    """Amount text with thousands separators and ``places`` decimals (half even), e.g. ``1,234.50``."""
    return F.format_number(_c(col).cast("double"), places)


def to_local_time(col, zone: str) -> Column:
    """A UTC timestamp shown as wall-clock time in ``zone`` (no zone attached)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(col).cast("timestamp_ntz"))


def shift_seconds(col, seconds: int) -> Column:
    """Timestamp plus a whole number of seconds (negative moves back)."""
    return F.timestamp_add("SECOND", F.lit(seconds), _c(col))
