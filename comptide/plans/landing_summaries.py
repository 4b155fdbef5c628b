"""Summaries of all landing batches, with the redemption rules held in a table.

A sale line is a redemption if it matches any rule.  A policy's group of sale lines with a
redemption gets a summary of its redemption lines, any other group one of all its lines.  A
batch that is loaded again replaces its own summaries and leaves those of others alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptide import constants as K
from comptide.operators.windows import number_within
from comptide.plans.ingest import GROUP, MONEY
from comptide.session import new_work_path
from comptide.sources.batches import replace_batches
from comptide.sources.sinks import write_version
from comptide.sources.tables import Tables

RULES = "business_unit string, pairs array<struct<name: string, value: string>>"
#: A business unit (null: any) and the values that a redemption line holds.
DEFAULT_RULES = [
    (None, [("action_code", "OMTG")]),
    ("PRIVATE", [("action_code", "FORN"), ("channel", "AGENT")]),
    ("COMMERCIAL", [("action_code", "NYTG"), ("channel", "BROKER"), ("unit", "DKK")]),
]
SUMMARY = [*GROUP, "kind", "order_no", "old_premium", "new_premium", "lines", "positions"]


def active_rules(rules: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rules without their switched-off pairs, ordered by column, with the ``unknown`` columns that they name."""
    pairs = F.filter("pairs", lambda p: p["value"].isNotNull() & (p["value"] != K.RULE_SKIP_VALUE))
    names = F.transform("pairs", lambda p: F.coalesce(p["name"], F.lit("")))
    return (rules.withColumn("pairs", F.array_sort(F.coalesce(pairs, F.array())))
            .withColumn("columns", names)
            .withColumn("unknown", F.array_except("columns", F.array(*map(F.lit, columns)))))


def matches_any(lines: DataFrame, rules: DataFrame, flag: str) -> DataFrame:
    """``lines`` with ``flag``: whether a line matches any of the ``rules``.

    Rules that name the same columns form one table of wanted values, joined on these columns,
    so the number of joins depends on the combinations of columns and not on that of rules.
    A value is read as its column's type; one that can't be read matches nothing.
    """
    known = active_rules(rules, lines.columns).filter(F.size("unknown") == 0)
    shapes = known.select("columns", F.col("business_unit").isNotNull().alias("by_unit")).distinct().collect()
    found = F.lit(False)
    for n, (columns, by_unit) in enumerate(sorted(map(tuple, shapes))):
        wanted = known.filter((F.col("columns") == F.lit(columns).cast("array<string>"))
                              & (F.col("business_unit").isNotNull() == F.lit(by_unit)))
        values = [F.col("pairs")[i]["value"].try_cast(lines.schema[c].dataType) for i, c in enumerate(columns)]
        names = list(columns)
        if by_unit:
            values, names = [*values, F.col("business_unit")], [*names, "business_unit"]
        if not names:
            found = F.lit(True)
            continue
        keys = [f"_rule{n}_{i}" for i in range(len(names))]
        wanted = wanted.select(*(v.alias(k) for v, k in zip(values, keys, strict=True))).distinct()
        on = reduce(and_, (F.col(c) == F.col(k) for c, k in zip(names, keys, strict=True)))
        lines = lines.join(wanted, on, "left")
        found = found | F.col(keys[0]).isNotNull()
    return lines.withColumn(flag, found).drop(*(c for c in lines.columns if c.startswith("_rule")))


def landing_summaries(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """One summary per policy and subline of every batch in ``sales``."""
    lines = matches_any(sales, rules, "redeemed")
    redeemed = F.bool_or("redeemed")
    of_redeemed = lambda c: F.sum(F.when(F.col("redeemed"), F.col(c)))
    last_replaced = F.max_by("replaced_premium", F.when(F.col("redeemed"), F.struct("comp_date", "stage_id")))
    return lines.groupBy(*GROUP).agg(
        F.when(redeemed, "REDEMPTION").otherwise("STANDARD").alias("kind"),
        F.when(redeemed, F.coalesce(last_replaced, F.lit(0))).otherwise(F.sum("old_premium")).cast(MONEY).alias("old_premium"),
        F.when(redeemed, of_redeemed("new_premium")).otherwise(F.sum("new_premium")).cast(MONEY).alias("new_premium"),
        F.when(redeemed, F.count_if("redeemed")).otherwise(F.count(F.lit(1))).alias("lines"),
        F.count_distinct("position_name").alias("positions"),
    ).withColumn("order_no", F.concat("policy_no", F.when(F.col("kind") == "REDEMPTION", K.REDEMPTION_SUFFIX)
                                      .otherwise(K.STANDARD_SUFFIX))).select(*SUMMARY)


def summary_positions(sales: DataFrame) -> DataFrame:
    """The distinct positions of each summary's group of sale lines, numbered by name."""
    rows = sales.filter(F.col("position_name").isNotNull()).select(*GROUP, "position_name").distinct()
    numbered = number_within(rows, GROUP, ["position_name"], col="set_number")
    return numbered.withColumn("set_number", F.col("set_number").cast("int"))


def run_summarise_landing_batches(spark, base: str, batches: Sequence[str] | None = None,
                                  rules: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Summarise landing batches, by default all, and return their summaries.

    Below ``out``, ``summaries`` and ``assignments`` hold all batches summarised so far, and
    ``unknown_columns`` the rules that name a column which staging lacks.
    """
    stage = Tables(spark, base)["stage_lines"]
    out = out or new_work_path(spark, "summarise_landing_batches")
    if rules is None:
        rules = spark.createDataFrame(DEFAULT_RULES, RULES)
    if batches is None:
        loaded = stage.select("batch").distinct()
    else:
        loaded = spark.createDataFrame([(b,) for b in sorted(set(batches))], "batch string")
        stage = stage.filter(F.col("batch").isin(*set(batches)))
    write_version(active_rules(rules, stage.columns).filter(F.size("unknown") > 0)
                  .select("business_unit", "pairs", "unknown"), f"{out}/unknown_columns")
    sales = stage.filter((F.col("event_type") == K.SALE) & F.col("policy_no").isNotNull())
    replace_batches(summary_positions(sales), loaded, "batch", f"{out}/assignments")
    stored = replace_batches(landing_summaries(sales, rules), loaded, "batch", f"{out}/summaries")
    return stored.join(loaded, "batch", "left_semi").select(*SUMMARY)
