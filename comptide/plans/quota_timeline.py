"""One timeline of values per position and quota, from territory quotas with dated windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptide.plans.ingest import MONEY
from comptide.sources.tables import Tables

QUOTA = ["position_id", "target", "unit"]


def merged_timeline(rows: DataFrame, keys: list[str], start: str, end: str, value: str) -> DataFrame:
    """Dated values added up to one value per day, as the longest runs of days with the same value.

    Rows hold from ``start`` up to, not including, ``end``; those that end before they start
    never hold.  Null values are skipped in the sum, and days on which nothing but nulls or no
    row at all holds have a null value.  Each row adds its value at its start and takes it back
    at its end; these changes are summed by day before they are run through, so that a key's
    window holds days and not rows.
    """
    known = F.col(value).isNotNull().cast("long")
    held = rows.filter(F.col(start) < F.col(end)).select(*keys, F.explode(F.array(
        F.struct(F.col(start).alias("day"), F.col(value).alias("change"), known.alias("known")),
        F.struct(F.col(end).alias("day"), (-F.col(value)).alias("change"), (-known).alias("known")))).alias("step"))
    days = held.groupBy(*keys, F.col("step.day").alias("valid_from")).agg(
        F.sum("step.change").alias("change"), F.sum("step.known").alias("known"))
    by_day = Window.partitionBy(*keys).orderBy("valid_from")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    valued = days.select(
        *keys, "valid_from", F.lead("valid_from").over(by_day).alias("next_day"),
        F.max("valid_from").over(Window.partitionBy(*keys)).alias("last_day"),
        F.when(F.sum("known").over(so_far) > 0, F.sum("change").over(so_far)).cast(MONEY).alias("value"))
    turns = valued.filter("next_day IS NOT NULL").withColumns({
        "place": F.row_number().over(by_day), "before": F.lag("value").over(by_day)})
    turns = turns.filter((F.col("place") == 1) | ~F.col("value").eqNullSafe(F.col("before")))
    return turns.select(*keys, "valid_from",
                        F.coalesce(F.lead("valid_from").over(by_day), "last_day").alias("valid_to"), "value")


def quota_timeline(territory_quotas: DataFrame) -> DataFrame:
    """Final quota of each position, target and unit by day: rows hold while program, quota and link all do."""
    rows = territory_quotas.filter(F.col("position_id").isNotNull()).select(
        *QUOTA, "final_quota", F.greatest("program_start", "tq_valid_from", "link_valid_from").alias("start"),
        F.least("program_end", "tq_valid_to", "link_valid_to").alias("end"))
    return merged_timeline(rows, QUOTA, "start", "end", "final_quota")


def run_quota_timeline(spark, base: str) -> DataFrame:
    return quota_timeline(Tables(spark, base)["territory_quotas"])
