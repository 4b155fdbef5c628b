"""What payees and whole teams earn, followed across positions and reporting lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptide.operators.temporal import is_live
from comptide.session import new_work_path
from comptide.sources.sinks import write_and_read, write_version
from comptide.sources.tables import Tables

MONEY = "decimal(25,10)"


def payee_month_statements(credits: DataFrame, payouts: DataFrame, positions: DataFrame, periods: DataFrame) -> DataFrame:
    """Credits, payouts and payouts to date of each payee and month.

    A position's payee is that of the version which started last before the month's end,
    so amounts after a position ended reach its last holder.
    """
    months = periods.filter(is_live() & (F.col("period_type") == "month")).select("period_id", "start_date", "end_date")
    none = F.lit(0).cast(MONEY)
    sums = (credits.select("position_id", "period_id", F.col("value").alias("credit"), none.alias("payout"))
            .unionByName(payouts.select("position_id", "period_id", none.alias("credit"), F.col("value").alias("payout")))
            .groupBy("position_id", "period_id")
            .agg(*(F.coalesce(F.sum(c), none).cast(MONEY).alias(c) for c in ("credit", "payout")))
            .join(months, "period_id"))
    versions = positions.filter(is_live()).select("position_id", "payee_id", "valid_from")
    started = F.col("valid_from") < F.col("end_date")
    age = F.unix_date(F.col("valid_from").cast("date"))
    holder = (sums.select("position_id", "period_id", "end_date").join(versions, "position_id")
              .groupBy("position_id", "period_id")
              .agg(F.max(F.struct(started, F.when(started, age).otherwise(-age), "payee_id")).alias("version"))
              .select("position_id", "period_id", "version.payee_id"))
    rows = (sums.join(holder, ["position_id", "period_id"], "left").groupBy("payee_id", "period_id", "start_date")
            .agg(F.count("position_id").alias("positions"), *(F.sum(c).cast(MONEY).alias(c) for c in ("credit", "payout"))))
    so_far = Window.partitionBy("payee_id", F.year("start_date")).orderBy("start_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.select("payee_id", "period_id", "positions", "credit", "payout",
                       F.sum("payout").over(so_far).cast(MONEY).alias("payout_to_date"))


def team_members(positions: DataFrame) -> DataFrame:
    """(position_id, manager_id) over any number of reporting lines; nobody is in their own team.

    Each round follows the newest pairs one line further up and is written, until none is new.
    """
    path = new_work_path(positions.sparkSession, "team_members")
    lines = positions.filter(is_live() & F.col("is_last") & F.col("manager_id").isNotNull()).select(
        "position_id", "manager_id").distinct()
    lines = fresh = found = write_and_read(lines, f"{path}/level=1")
    up = lines.toDF("manager_id", "above")
    level = 1
    while not fresh.isEmpty():
        level += 1
        further = fresh.join(up, "manager_id").select("position_id", F.col("above").alias("manager_id")).distinct()
        fresh = write_and_read(further.join(found, ["position_id", "manager_id"], "left_anti"), f"{path}/level={level}")
        found = found.unionByName(fresh)
    return found.filter("position_id != manager_id")


def manager_team_payouts(positions: DataFrame, payouts: DataFrame) -> DataFrame:
    """Payouts of each manager's whole team per month."""
    paid = payouts.groupBy("position_id", "period_id").agg(F.sum("value").alias("value"))
    return (team_members(positions).join(paid, "position_id").groupBy("manager_id", "period_id")
            .agg(F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("payout"), F.count("*").alias("paid_positions")))


# ----- jobs over a folder of tables -------------------------------------------------------------

def run_payee_month_statements(spark, base: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    rows = payee_month_statements(t["credits"], t["payouts"], t["positions"], t["periods"])
    return write_version(rows, f"{out or new_work_path(spark, 'payee_month_statements')}/statements")


def run_manager_team_payouts(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return manager_team_payouts(t["positions"], t["payouts"])
