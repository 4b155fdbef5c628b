"""Premium totals per policy, kept up to date from refresh to refresh.

The refresh at a time T makes the totals equal ``policy_premium_totals`` over the transactions
loaded before T.  Only totals that new loads touch are worked out again: those of the policies
that new lines name, and of the policies that the lines' earlier deliveries named.  What comes
out different goes into a log of changes, whose newest entry for each policy and event type is
the table as it stands; a total left without lines is logged with no rows.

Several refreshes are made up for in one plan: a delivery holds from the first refresh after
its load to the first refresh after the next delivery of its line, and counts at those
refreshes between which touch its policy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptide.operators.windows import latest_per_key
from comptide.plans.ingest import KEY, MONEY
from comptide.session import new_work_path
from comptide.sources.sinks import newest_version, write_version
from comptide.sources.tables import Tables

GROUP = ["policy_no", "event_type"]
TOTALS = ["rows", "orders", "old_total", "new_total", "first_date", "last_date"]
ADD_UP = dict.fromkeys(TOTALS, F.sum) | {"first_date": F.min, "last_date": F.max}
#: Later than any refresh.
NEVER = dt.datetime(9999, 1, 1)
CHANGES = ("policy_no string, event_type string, rows bigint, orders bigint, old_total decimal(25,10), "
           "new_total decimal(25,10), first_date date, last_date date, changed_at timestamp_ntz")


def monthly_refreshes(txns: DataFrame) -> list[dt.datetime]:
    """Midnight on the first of each month, from the first after the earliest load to the first after the latest."""
    first, last = txns.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is None:
        return []
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.datetime(m // 12, m % 12 + 1, 1) for m in months]


def lines_to_rework(txns: DataFrame, since: dt.datetime) -> DataFrame:
    """All deliveries of the lines that ever belonged to a total touched by loads from ``since`` on."""

    def among(rows: DataFrame, keys: list[str]) -> DataFrame:
        wanted = rows.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
        return txns.join(wanted, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys)), "left_semi")

    return among(among(among(txns.filter(F.col("loaded_at") >= F.lit(since)), KEY), GROUP), KEY)


def summed_lines(held: DataFrame) -> DataFrame:
    """What the lines held from ``start`` to before ``until`` add to each total.

    A total has no more of these rows than there are pairs of refreshes, however many lines it has.
    """
    # An order counts from its first line on: each line adds the time that the lines before it do not cover.
    end = F.coalesce("until", F.lit(NEVER))
    covered = F.max(end).over(Window.partitionBy(*GROUP, "order_no").orderBy("start", end).rowsBetween(
        Window.unboundedPreceding, -1))
    lines = held.withColumn("alone", F.greatest("start", covered))
    first = F.col("alone") == F.col("start")
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    amounts = {"old_total": "old_premium", "new_total": "new_premium", "first_date": "comp_date", "last_date": "comp_date"}
    line_of = F.struct("start", "until", one.alias("rows"), F.when(first, one).otherwise(none).alias("orders"),
                       *(F.col(c).alias(total) for total, c in amounts.items()))
    order_of = F.struct(F.col("alone").alias("start"), "until", none.alias("rows"), one.alias("orders"),
                        *(F.lit(None).cast(held.schema[c].dataType).alias(total) for total, c in amounts.items()))
    both = F.when(~first & (F.col("alone") < end), F.array(line_of, order_of)).otherwise(F.array(line_of))
    return lines.select(*GROUP, F.inline(both)).groupBy(*GROUP, "start", "until").agg(
        *(ADD_UP[c](c).alias(c) for c in TOTALS))


def reworked_totals(txns: DataFrame, times: Sequence[dt.datetime], since: dt.datetime | None = None) -> DataFrame:
    """The totals at each of the refresh ``times`` (ascending) that touches them; ``rows`` is 0 where none are left.

    With ``since``, the time of the refresh before, only totals touched by later loads are returned.
    """
    lines = txns.select("txn_id", *KEY, "policy_no", "comp_date", "loaded_at", "old_premium", "new_premium")
    lines = lines.filter(F.col("loaded_at") < F.lit(times[-1]))
    if since is not None:
        lines = lines_to_rework(lines, since)
    steps = F.array(*map(F.lit, ([since] if since else []) + list(times)))
    lines = lines.withColumn("start", F.element_at(F.filter(steps, lambda t: t > F.col("loaded_at")), 1))
    # One delivery for each line and refresh, so a line's window holds no more rows than there are refreshes.
    # Dealt by order, as all steps up to the sums of an order need no other exchange.
    held = latest_per_key(lines, [*KEY, "start"], ["loaded_at", "txn_id"]).repartition("order_no", "event_type").withColumn(
        "until", F.lead("start").over(Window.partitionBy(*KEY).orderBy("start")))
    parts = summed_lines(held)
    total = Window.partitionBy(*GROUP)
    touches = F.array_union(F.collect_set("start").over(total), F.collect_set("until").over(total))
    # A delivery also appears, without counting, at the refresh that ends it: its total may have no other line.
    at = F.filter("touches", lambda t: (t >= F.col("start")) & (F.col("until").isNull() | (t <= F.col("until")))
                  & (F.lit(True) if since is None else t > F.lit(since)))
    states = parts.withColumn("touches", touches).select(*parts.columns, F.explode(at).alias("changed_at"))
    counts = F.col("until").isNull() | (F.col("changed_at") < F.col("until"))
    result = {c: ADD_UP[c](F.when(counts, F.col(c))) for c in TOTALS}
    result |= {c: F.coalesce(result[c], F.lit(0)) for c in ("rows", "orders")}
    result |= {c: result[c].cast(MONEY) for c in ("old_total", "new_total")}
    return states.groupBy(*GROUP, "changed_at").agg(*(v.alias(c) for c, v in result.items())).select(
        *GROUP, *TOTALS, "changed_at")


def changed_totals(reworked: DataFrame, earlier: DataFrame) -> DataFrame:
    """The reworked totals that differ from their state before; ``earlier`` are the totals before all of them."""
    order = Window.partitionBy(*GROUP).orderBy("changed_at")
    state = F.struct(*TOTALS)
    both = earlier.withColumn("_new", F.lit(False)).unionByName(reworked.withColumn("_new", F.lit(True)))
    return (both.withColumn("_before", F.lag(state).over(order))
            .filter(F.col("_new") & ~state.eqNullSafe(F.col("_before")) & (F.col("_before").isNotNull() | (F.col("rows") > 0)))
            .drop("_new", "_before"))


def totals_at(changes: DataFrame, time: dt.datetime | None = None) -> DataFrame:
    """The totals as the refresh at ``time`` left them, by default the last one."""
    known = changes if time is None else changes.filter(F.col("changed_at") <= F.lit(time))
    return latest_per_key(known, GROUP, ["changed_at"]).filter(F.col("rows") > 0)


def refresh(txns: DataFrame, path: str, times: Sequence[dt.datetime]) -> DataFrame:
    """Bring the totals at ``path`` up to date at each of ``times`` and return them.

    The log of changes grows by what changed; the totals get a new version.  Times up to the
    last logged change are done already and are passed over.
    """
    spark = txns.sparkSession
    log = f"{path}/changes"
    started = newest_version(spark, f"{path}/totals") is not None
    changes = spark.read.schema(CHANGES).parquet(log) if started else spark.createDataFrame([], CHANGES)
    since = changes.agg(F.max("changed_at")).first()[0]
    times = sorted(t for t in set(times) if since is None or t > since)
    if times:
        found = changed_totals(reworked_totals(txns, times, since), totals_at(changes))
        found.write.mode("append").parquet(log)
        changes = spark.read.schema(CHANGES).parquet(log)
    return write_version(totals_at(changes), f"{path}/totals")


def run_refresh_premium_totals(spark, base: str, times: Sequence[dt.datetime] | None = None,
                               out: str | None = None) -> DataFrame:
    """Premium totals after monthly refreshes, with the refresh that last changed each."""
    txns = Tables(spark, base)["txns"]
    return refresh(txns, out or new_work_path(spark, "refresh_premium_totals"),
                   monthly_refreshes(txns) if times is None else times)
