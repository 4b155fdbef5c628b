"""Ordered and text aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_by(value, *order) -> Column:
    """Value of the row with the greatest ``order`` tuple (nulls kept)."""
    return F.max_by(value if isinstance(value, Column) else F.col(value), F.struct(*order))


def first_by(value, *order) -> Column:
    """Value of the row with the smallest ``order`` tuple (nulls kept)."""
    return F.min_by(value if isinstance(value, Column) else F.col(value), F.struct(*order))


def sorted_distinct_list(col: str, sep: str = ", ") -> Column:
    """Distinct non-null values joined in ascending binary order."""
    return F.array_join(F.array_sort(F.collect_set(F.col(col))), sep)


def pivot_sum(df: DataFrame, rows, column: str, values, value: str) -> DataFrame:
    """One summed column per listed value of ``column``."""
    return df.groupBy(*rows).pivot(column, list(values)).agg(F.sum(value))


def money_sum(col) -> Column:
    """Sum of a decimal(25,10) amount, kept at that type."""
    return F.sum(col).cast("decimal(25,10)")
