"""Effective-dated predicates and joins.

Four interval conventions occur in the data model and each has a named
predicate so the boundaries are explicit:

* ``within``           ``start <= t < end``        (half-open membership)
* ``overlaps``         ``a.start < b.end and a.end > b.start``
* ``in_force_at_end``  ``start < t <= end``        (version in force just before t)
* ``covers_inclusive`` ``start <= a and end >= b`` (both window ends covered)
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptide.constants import LIVE_UNTIL


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, (_dt.date, _dt.datetime, int, float)):
        return F.lit(x)
    return F.col(x)


def is_live(remove_col="remove_date") -> Column:
    """A row is live when its remove_date is the open sentinel."""
    return _c(remove_col) == F.lit(LIVE_UNTIL)


def live_rows(df: DataFrame, remove_col: str = "remove_date", last_only: bool = False) -> DataFrame:
    """Keep live rows; optionally only the latest version (``is_last``)."""
    out = df.filter(is_live(remove_col))
    if last_only:
        out = out.filter(F.col("is_last"))
    return out


def within(t, start, end) -> Column:
    """Half-open membership ``start <= t < end``."""
    return (_c(t) >= _c(start)) & (_c(t) < _c(end))


def overlaps(a_start, a_end, b_start, b_end) -> Column:
    """Two half-open intervals share at least one instant."""
    return (_c(b_start) < _c(a_end)) & (_c(b_end) > _c(a_start))


def in_force_at_end(start, end, t) -> Column:
    """The version in force just before ``t`` ends: ``start < t <= end``."""
    return (_c(start) < _c(t)) & (_c(t) <= _c(end))


def covers_inclusive(start, end, a, b) -> Column:
    """The version covers both ends of ``[a, b]``, inclusively."""
    return (_c(start) <= _c(a)) & (_c(end) >= _c(b))


def effective_at(df: DataFrame, date, start="valid_from", end="valid_to") -> DataFrame:
    """Versions in force on ``date``."""
    return df.filter(within(date, start, end))


def first_year_end(start) -> Column:
    """End of the first policy year: start plus 12 calendar months."""
    return F.add_months(_c(start), 12)


def in_first_year(t, start) -> Column:
    return (_c(t) >= _c(start)) & (_c(t) < first_year_end(start))


def whole_months(earlier, later) -> Column:
    """Whole calendar months from ``earlier`` to ``later``.

    Month difference, less one when ``later``'s day of month has not yet
    reached ``earlier``'s (31 January to 28 February is 0 months).  Negative
    when ``later`` precedes ``earlier``.
    """
    e, l = _c(earlier), _c(later)
    months = (F.year(l) - F.year(e)) * 12 + (F.month(l) - F.month(e))
    return (F.when((months > 0) & (F.dayofmonth(l) < F.dayofmonth(e)), months - 1)
             .when((months < 0) & (F.dayofmonth(l) > F.dayofmonth(e)), months + 1)
             .otherwise(months))


def period_days(periods: DataFrame, start="start_date", end="end_date") -> DataFrame:
    """One row per day of each period, for point-in-interval equi-joins."""
    return periods.withColumn(
        "day", F.explode(F.sequence(F.col(start), F.date_sub(F.col(end), 1))))


def assign_period(df: DataFrame, date_col: str, periods: DataFrame, keep=("period_id",)) -> DataFrame:
    """Attach the period whose ``[start_date, end_date)`` holds ``date_col``.

    A point-in-interval join has no equality key, so the (small, fixed)
    period table is expanded to days and joined on the date.
    """
    days = period_days(periods).select(F.col("day").alias("_day"), *keep)
    return df.join(days, F.col(date_col) == F.col("_day"), "inner").drop("_day")
