"""Payment credit: worklists, successor positions and credit since the last payment.

For a month's policy payments the job resolves each assigned position in
force at the start of the month, moves it to the payee's successor position
where one took over after the cutover, and sums the credit the payee's
positions earned on the policy between the previous payment and this one.
The result is written into the payment assignments.  Portfolio departures
and tiered bonuses are smaller period jobs over the same facts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptide import constants as K
from comptide.operators.asof import events_in_ranges, running_totals_before
from comptide.operators.lookups import with_distinct_links
from comptide.operators.temporal import assign_period, is_live, overlaps, whole_months, within
from comptide.plans.calendar import Period, live_months, resolve_period
from comptide.session import ensure_checkpoint_dir, new_work_path
from comptide.sources.sinks import write_version
from comptide.sources.tables import Tables

MONEY = "decimal(25,10)"
DEFAULT_MONTH = "September 2023"


def live_versions(positions: DataFrame) -> DataFrame:
    return positions.filter(is_live()).select("position_id", "name", "payee_id", "valid_from", "valid_to")


def successors(positions: DataFrame, points: DataFrame, cutover: _dt.date = K.SUCCESSOR_CUTOVER) -> DataFrame:
    """The successor of each (position_id, m_start, m_end) point, if any.

    A successor is another position of the same payee with a different name,
    whose version starts on or after ``cutover``; both positions have a live
    version overlapping the month.  The latest start wins, then the greatest
    name.  Returns ``position_id, m_start, m_end, successor_id``.
    """
    v = live_versions(positions)
    orig = (points.join(v, "position_id")
                  .filter(overlaps("m_start", "m_end", "valid_from", "valid_to"))
                  .select("position_id", "m_start", "m_end", "payee_id", F.col("name").alias("_orig_name")))
    succ = v.filter(F.col("valid_from") >= F.lit(cutover)).select(
        "payee_id", F.col("position_id").alias("successor_id"), F.col("name").alias("_succ_name"),
        F.col("valid_from").alias("_s_from"), F.col("valid_to").alias("_s_to"))
    cand = (orig.join(succ, "payee_id")
                .filter((F.col("_succ_name") != F.col("_orig_name"))
                        & overlaps("m_start", "m_end", "_s_from", "_s_to")))
    return cand.groupBy("position_id", "m_start", "m_end").agg(
        F.max_by("successor_id", F.struct("_s_from", "_succ_name")).alias("successor_id"))


def remap_successor_positions(assignments: DataFrame, txns: DataFrame, positions: DataFrame,
                              periods: DataFrame, cutover: _dt.date = K.SUCCESSOR_CUTOVER) -> DataFrame:
    """Payment assignments with the position they move to (or their own)."""
    pays = txns.filter(F.col("event_type") == K.PAYMENT).select("txn_id", "comp_date")
    months = live_months(periods).select(F.col("start_date").alias("m_start"), F.col("end_date").alias("m_end"),
                                         "start_date", "end_date")
    pays = assign_period(pays, "comp_date", months, keep=("m_start", "m_end"))
    rows = assignments.select("txn_id", "position_id", "set_number").join(pays.drop("comp_date"), "txn_id")
    points = rows.select("position_id", "m_start", "m_end").distinct()
    succ = successors(positions, points, cutover)
    return (rows.join(succ, ["position_id", "m_start", "m_end"], "left")
                .select("txn_id", "position_id", "set_number",
                        F.coalesce(F.col("successor_id"), F.col("position_id")).alias("new_position_id")))


def payment_worklist(txns: DataFrame, assignments: DataFrame, positions: DataFrame, period: Period,
                     cutover: _dt.date = K.SUCCESSOR_CUTOVER) -> DataFrame:
    """The month's payment lines per position in force at its start, after remapping."""
    pays = (txns.filter((F.col("event_type") == K.PAYMENT) & within("comp_date", period.start, period.end))
                .select("txn_id", "order_no", "policy_no", "comp_date", "last_payment_date"))
    in_force = (positions.filter(is_live() & within(F.lit(period.start), "valid_from", "valid_to"))
                         .select("position_id").distinct())
    rows = (with_distinct_links(pays, assignments, "txn_id", "position_id")
                .join(in_force, "position_id", "left_semi"))
    points = rows.select("position_id").distinct() \
                 .withColumn("m_start", F.lit(period.start)).withColumn("m_end", F.lit(period.end))
    succ = successors(positions, points, cutover).drop("m_start", "m_end")
    return (rows.join(succ, "position_id", "left")
                .withColumn("position_id", F.coalesce(F.col("successor_id"), F.col("position_id")))
                .select("txn_id", "position_id", "order_no", "policy_no", "comp_date", "last_payment_date",
                        F.lit(period.period_id).alias("period_id"))
                .distinct())


def positions_in_period(positions: DataFrame, period: Period) -> DataFrame:
    v = live_versions(positions)
    return (v.filter(overlaps(F.lit(period.start), F.lit(period.end), "valid_from", "valid_to"))
             .select("position_id", "payee_id").distinct())


def held_positions(positions: DataFrame) -> DataFrame:
    """Every distinct position each payee has held in a live version."""
    return live_versions(positions).select("payee_id", F.col("position_id").alias("held_position_id")).distinct()


def payee_history_for(positions: DataFrame, period: Period) -> DataFrame:
    """``position_id, held_position_id`` for positions live in ``period``."""
    return (positions_in_period(positions, period)
            .join(held_positions(positions), "payee_id")
            .select("position_id", "held_position_id").distinct())


def _creditable_days(worklist: DataFrame, txns: DataFrame, credits: DataFrame, positions: DataFrame,
                     periods: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The worklist, its rows that can have credit, and the credits that can count for them.

    The last are sums ``_v`` and numbers ``_n`` per policy ``_pol``, worklist position ``_wpos`` and day ``_t``.
    """
    ensure_checkpoint_dir(worklist.sparkSession)
    # One month of payment lines, read by several steps below: stored once.
    w = worklist.select("txn_id", "position_id", "policy_no", "comp_date", "last_payment_date").checkpoint(eager=True)
    # Worklist rows that can have credit: a policy and a non-empty [last payment, payment) range.
    ok = w.filter(F.col("policy_no").isNotNull() & F.col("last_payment_date").isNotNull()
                  & (F.col("last_payment_date") < F.col("comp_date")))
    pols = ok.select(F.col("policy_no").alias("_pol")).distinct()
    src = (txns.filter(F.col("event_type").isin(K.SALE, K.SUMMARY))
               .select("txn_id", F.col("policy_no").alias("_pol"))
               .join(pols, "_pol", "left_semi"))
    daily = (credits.select("txn_id", "comp_date", "position_id", "period_id", "value")
                    .join(src, "txn_id")
                    .groupBy("_pol", F.col("comp_date").alias("_cdate"), F.col("position_id").alias("_cpos"),
                             F.col("period_id").alias("_cper"))
                    .agg(F.sum("value").alias("_v"), F.count(F.lit(1)).alias("_n")))
    # Payee of the worklist position during the credit's period, then the positions it held.
    v = live_versions(positions)
    needed = ok.select(F.col("policy_no").alias("_pol"), F.col("position_id").alias("_wpos")).distinct()
    asked = daily.select("_pol", "_cper").distinct().join(needed, "_pol").select("_wpos", "_cper").distinct()
    per = periods.select(F.col("period_id").alias("_cper"), "start_date", "end_date")
    payee_in = (asked.join(per, "_cper")
                     .join(v.select(F.col("position_id").alias("_wpos"), "payee_id", "valid_from", "valid_to"), "_wpos")
                     .filter(overlaps("start_date", "end_date", "valid_from", "valid_to"))
                     .select("_wpos", "_cper", "payee_id").distinct())
    held = held_positions(positions).withColumnRenamed("held_position_id", "_cpos")
    allowed = payee_in.join(held, "payee_id").select("_wpos", "_cper", "_cpos").distinct()
    usable = (daily.join(allowed, ["_cper", "_cpos"])
                   .join(needed, ["_pol", "_wpos"], "left_semi")
                   .groupBy("_pol", "_wpos", F.col("_cdate").alias("_t"))
                   .agg(F.sum("_v").alias("_v"), F.sum("_n").alias("_n")))
    return w, ok, usable


def credit_since_last_payment(worklist: DataFrame, txns: DataFrame, credits: DataFrame,
                              positions: DataFrame, periods: DataFrame) -> DataFrame:
    """Credit on the paid policy between the last payment and this payment.

    Credits of the policy's sales and summaries dated in
    ``[last_payment_date, payment date)`` count when their position was held
    by the payee of the worklist position during the credit's period; the
    sum is null when no credit counts.

    Only the worklist's policies are read.  Credits are summed per policy,
    worklist position and day; one window pass per policy and worklist
    position keeps a running total over those days and reads it at each
    payment's two range ends, so a policy with many payments and many credit
    days is never expanded into payment x day pairs.
    """
    w, ok, usable = _creditable_days(worklist, txns, credits, positions, periods)
    # Each worklist row reads the running totals twice: at its payment date (+) and at its last
    # payment date (-); the signed sum of both readings is the total of its range.
    probe = lambda t, sign: ok.select("txn_id", "position_id", F.col("policy_no").alias("_pol"),
                                      F.col("position_id").alias("_wpos"), F.col(t).alias("_t"),
                                      F.lit(sign).alias("_sign"))
    probes = probe("comp_date", 1).unionByName(probe("last_payment_date", -1))
    running = (running_totals_before(probes, usable, ["_pol", "_wpos"], "_t", ["_v", "_n"])
                   .withColumnsRenamed({"_v": "_cv", "_n": "_cn"}))
    per_row = running.groupBy("txn_id", "position_id").agg(
        F.sum(F.when(F.col("_sign") > 0, F.col("_cv")).otherwise(-F.col("_cv"))).alias("_total"),
        F.sum(F.col("_cn") * F.col("_sign")).alias("_count"))
    credited = per_row.select("txn_id", "position_id",
                              F.when(F.col("_count") > 0, F.col("_total")).cast(MONEY).alias("credit"))
    without = w.join(ok.select("txn_id", "position_id"), ["txn_id", "position_id"], "left_anti") \
               .select("txn_id", "position_id", F.lit(None).cast(MONEY).alias("credit"))
    return credited.unionByName(without)


def credit_days(worklist: DataFrame, txns: DataFrame, credits: DataFrame, positions: DataFrame, periods: DataFrame) -> DataFrame:
    """``credit_since_last_payment`` day by day, with the running sum; rows without credit are absent."""
    _, ok, usable = _creditable_days(worklist, txns, credits, positions, periods)
    ranges = ok.select("txn_id", "position_id", F.col("policy_no").alias("_pol"), F.col("position_id").alias("_wpos"),
                       "last_payment_date", "comp_date")
    days = events_in_ranges(ranges, usable, ["_pol", "_wpos"], "last_payment_date", "comp_date", "_t")
    so_far = Window.partitionBy("txn_id", "position_id").orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("txn_id", "position_id", F.col("_t").alias("credit_date"), F.col("_n").alias("credits"),
                       F.col("_v").cast(MONEY).alias("credit"), F.sum("_v").over(so_far).cast(MONEY).alias("running_credit"))


def apply_payment_credit(assignments: DataFrame, txns: DataFrame, credit: DataFrame, period: Period) -> DataFrame:
    """Assignments after writing the month's payment credit.

    Assignments of the month's payments take the credit of their
    (txn_id, position_id) worklist row with unit DKK, or null amount and unit
    when the pair has no worklist row; all of them become processed.  Other
    rows keep their values.  No row is added or removed, and all columns stay;
    ``unit`` comes last.
    """
    month_pays = (txns.filter((F.col("event_type") == K.PAYMENT) & within("comp_date", period.start, period.end))
                      .select("txn_id").withColumn("_listed", F.lit(True)))
    src = credit.select("txn_id", "position_id", F.col("credit").alias("_credit")).withColumn("_matched", F.lit(True))
    j = assignments.join(month_pays, "txn_id", "left").join(src, ["txn_id", "position_id"], "left")
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return j.withColumns({
        "payable_credit": F.when(listed & matched, F.col("_credit")).when(listed, F.lit(None))
                           .otherwise(F.col("payable_credit")).cast(MONEY),
        "unit": F.when(listed & matched, F.lit(K.DEFAULT_CURRENCY)).otherwise(F.lit(None).cast("string")),
        "is_processed": F.when(listed, F.lit(True)).otherwise(F.col("is_processed")),
    }).select(*assignments.columns, "unit")


def flag_departures(txns: DataFrame, months: int = 3) -> DataFrame:
    """Departures whose policy had a relocation at most ``months`` whole months before."""
    mv = txns.filter(F.col("event_type") == K.MOVEMENT).select("txn_id", "policy_no", "comp_date", "movement_code")
    reloc = (mv.filter(F.col("movement_code").isin(*K.RELOCATION_CODES) & F.col("policy_no").isNotNull())
               .groupBy("policy_no").agg(F.max("comp_date").alias("last_relocation")))
    dep = mv.filter(F.col("movement_code").isin(*K.DEPARTURE_CODES))
    out = dep.join(reloc, "policy_no", "left")
    flagged = F.coalesce(whole_months("last_relocation", "comp_date") <= months, F.lit(False))
    return out.select("txn_id", "policy_no", "last_relocation", flagged.alias("flagged"))


def tier_bonus(payouts: DataFrame, low: float = 500, high: float = 1500,
               low_from: float = 25_000, high_from: float = 50_000) -> DataFrame:
    """Tiered bonus from total payouts per position and period."""
    totals = payouts.groupBy("position_id", "period_id").agg(
        F.sum(F.coalesce(F.col("value"), F.lit(0))).cast(MONEY).alias("total"))
    bonus = (F.when(F.col("total") >= F.lit(high_from), F.lit(high))
              .when(F.col("total") >= F.lit(low_from), F.lit(low))
              .otherwise(F.lit(0)))
    return totals.withColumn("bonus", bonus.cast(MONEY))


# ----- jobs over a folder of tables -------------------------------------------------------------

def run_remap_successor_positions(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return remap_successor_positions(t["assignments"], t["txns"], t["positions"], t["periods"])


def run_payment_worklist(spark, base: str, month: str = DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, base)
    p = resolve_period(t["periods"], month, "month")
    return payment_worklist(t["txns"], t["assignments"], t["positions"], p)


def run_payee_position_history(spark, base: str, month: str = DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, base)
    return payee_history_for(t["positions"], resolve_period(t["periods"], month))


def run_credit_since_last_payment(spark, base: str, month: str = DEFAULT_MONTH) -> DataFrame:
    t = Tables(spark, base)
    p = resolve_period(t["periods"], month, "month")
    wl = payment_worklist(t["txns"], t["assignments"], t["positions"], p)
    return credit_since_last_payment(wl, t["txns"], t["credits"], t["positions"], t["periods"])


def run_credit_days(spark, base: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The credits behind each payment of the month, day by day, for auditing."""
    t = Tables(spark, base)
    wl = payment_worklist(t["txns"], t["assignments"], t["positions"], resolve_period(t["periods"], month, "month"))
    return credit_days(wl, t["txns"], t["credits"], t["positions"], t["periods"])


def run_apply_payment_credit(spark, base: str, month: str = DEFAULT_MONTH, out: str | None = None) -> DataFrame:
    """Write the assignments table after applying the month's payment credit."""
    t = Tables(spark, base)
    p = resolve_period(t["periods"], month, "month")
    wl = payment_worklist(t["txns"], t["assignments"], t["positions"], p)
    credit = credit_since_last_payment(wl, t["txns"], t["credits"], t["positions"], t["periods"])
    nxt = apply_payment_credit(t["assignments"], t["txns"], credit, p)
    out = out or new_work_path(spark, "apply_payment_credit")
    return write_version(nxt, f"{out}/assignments").select(
        "txn_id", "position_id", "set_number", "payable_credit", "unit", "is_processed")


def run_flag_departures(spark, base: str, months: int = 3) -> DataFrame:
    return flag_departures(Tables(spark, base)["txns"], months)


def run_tier_bonus(spark, base: str, low: float = 500, high: float = 1500) -> DataFrame:
    return tier_bonus(Tables(spark, base)["payouts"], low, high)
