"""Resolving named periods to their bounds."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptide.operators.temporal import is_live


@dataclass(frozen=True)
class Period:
    period_id: int
    name: str
    start: _dt.date
    end: _dt.date


def resolve_period(periods: DataFrame, name: str, period_type: str | None = None) -> Period:
    """Look up one live period by name; its bounds become literal filters.

    Only the single matching calendar row reaches the driver, and literal
    bounds let Parquet scans of the fact tables skip row groups.
    """
    q = periods.filter(is_live() & (F.col("name") == name))
    if period_type:
        q = q.filter(F.col("period_type") == period_type)
    rows = q.select("period_id", "name", "start_date", "end_date").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one live period named {name!r}, found {len(rows)}")
    r = rows[0]
    return Period(r.period_id, r.name, r.start_date, r.end_date)


def live_months(periods: DataFrame) -> DataFrame:
    """Live month periods."""
    return periods.filter(is_live() & (F.col("period_type") == "month"))
