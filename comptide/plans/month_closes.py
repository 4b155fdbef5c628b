"""Closing many months in one job, with the month as a column instead of one plan a month.

The flags that one month's close writes count for the months after it: a flagged summary no
longer qualifies for the clawback base of a later decrease.  Flags themselves depend on
their own month alone, so all of them are found in one pass, and what a month sees of them is
a running count of flagged summaries up to its end.  Prior premiums and the credits of cancelled
terms are as-of readings in the same way.  Every fact table is read once, however many months close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptide.operators.asof import asof_nearest, running_totals_before
from comptide.operators.lookups import with_distinct_links
from comptide.operators.temporal import assign_period, in_first_year, is_live, within
from comptide.plans.calendar import live_months
from comptide.plans.period_close import (
    DEFAULT_UNIT, MONEY, _summaries, cancelled_in_first_year, merged_assignments, term_flags,
)
from comptide.session import ensure_checkpoint_dir, new_work_path
from comptide.sources.sinks import write_version
from comptide.sources.tables import Tables

MONTH = ("period_id", "start_date", "end_date")


def _term() -> Column:
    """Policy and start of its term; missing values equal each other."""
    return F.struct("policy_no", "policy_start").alias("term")


def _in_months(txns: DataFrame, months: DataFrame) -> DataFrame:
    """Summary rows of the months, with the month of each."""
    return assign_period(_summaries(txns), "comp_date", months.select(*MONTH), keep=MONTH)


def month_flags(txns: DataFrame, credits: DataFrame, months: DataFrame) -> DataFrame:
    """txn_id and ``new_flag`` of the transactions that the closes of ``months`` flag."""
    ensure_checkpoint_dir(txns.sparkSession)
    flags = term_flags(_in_months(txns, months), credits, by=["period_id"])
    return flags.filter(F.col("new_flag").isNotNull()).select("txn_id", "new_flag").checkpoint(eager=True)


def _prior_premiums(rows: DataFrame, txns: DataFrame, assignments: DataFrame) -> DataFrame:
    """``rows`` with ``prior_premium``: the policy's latest premium before the month on any position of its rows there.

    Rows of different units are different closes.
    """
    pairs = rows.filter(F.col("policy_no").isNotNull()).select("policy_no", "position_id").distinct()
    history = (_summaries(txns).filter(F.col("cancel_date").isNull())
               .select("txn_id", "policy_no", "comp_date", "subline", "new_premium")
               .join(pairs.select("policy_no").distinct(), "policy_no", "left_semi"))
    days = (with_distinct_links(history, assignments, "txn_id", "position_id")
            .join(pairs, ["policy_no", "position_id"], "left_semi")
            .groupBy("policy_no", "position_id", F.col("comp_date").alias("start_date"))
            .agg(F.max(F.struct("comp_date", "subline", "txn_id", "new_premium")).alias("latest")))
    found = asof_nearest(rows.filter(F.col("policy_no").isNotNull()), days, ["policy_no", "position_id"], "start_date", "latest")
    close = ["start_date", "unit_id", "policy_no"]
    best = (rows.join(found, ["policy_no", "position_id", "start_date"]).groupBy(*close)
            .agg(F.max("latest").getField("new_premium").cast(MONEY).alias("prior_premium")))
    return rows.join(best, close, "left")


def month_decreases(txns: DataFrame, assignments: DataFrame, credits: DataFrame, months: DataFrame, flags: DataFrame,
                    build_on_earlier: bool = True) -> DataFrame:
    """Clawback base and prior premium of the months' decreases, per assigned position.

    With ``build_on_earlier`` the flags of earlier months count as written; without, each month
    sees its own flags alone, as if it were the first to close.
    """
    kept = ["txn_id", "policy_no", _term(), "unit_id", *MONTH]
    decreases = (_in_months(txns, months)
                 .filter((F.col("old_premium") > F.col("new_premium")) & F.col("cancel_date").isNull() & F.col("offset_flag").isNull())
                 .select(*kept).join(flags, "txn_id", "left_anti"))
    rows = with_distinct_links(decreases, assignments, "txn_id", "position_id").checkpoint(eager=True)
    terms = rows.select("term").distinct()

    qualifying = (_summaries(txns).filter(F.col("cancel_date").isNull() & F.col("offset_flag").isNull()
                                          & in_first_year("comp_date", "policy_start"))
                  .select("txn_id", _term(), "comp_date").join(terms, "term", "left_semi")
                  .join(flags.select("txn_id", F.lit(1).alias("flagged")), "txn_id", "left"))
    days = (with_distinct_links(qualifying, assignments, "txn_id", "position_id").groupBy("term", "position_id", "comp_date")
            .agg(F.count(F.lit(1)).alias("n"), F.count("flagged").alias("flagged")).checkpoint(eager=True))
    totals = days.groupBy("term", "position_id").agg(F.sum("n").alias("n"))
    place = ["term", "position_id"]
    flagged = days.filter(F.col("flagged") > 0).withColumnRenamed("comp_date", "t")
    ends = [("end_date", 1)] if build_on_earlier else [("end_date", 1), ("start_date", -1)]
    seen = rows.select(*place, *MONTH).distinct().select(*place, "period_id", F.explode(F.array(
        *(F.struct(F.col(end).alias("t"), F.lit(sign).alias("sign")) for end, sign in ends))).alias("end")).select(*place, "period_id", "end.*")
    seen = (running_totals_before(seen, flagged, place, "t", ["flagged"]).groupBy(*place, "period_id")
            .agg(F.sum(F.col("flagged") * F.col("sign")).alias("flagged")))

    first_year = (credits.filter(in_first_year("comp_date", "policy_start")).select(_term(), "value")
                  .join(terms, "term", "left_semi").groupBy("term").agg(F.sum("value").alias("credit")))
    times = F.coalesce("n", F.lit(0)) - F.coalesce("flagged", F.lit(0))
    base = F.when(times > 0, F.coalesce("credit", F.lit(0)) * times).cast(MONEY)
    based = (rows.join(totals, place, "left").join(seen, [*place, "period_id"], "left").join(first_year, "term", "left")
             .withColumn("clawback_base", base))
    return _prior_premiums(based, txns, assignments)


def month_cancellations(txns: DataFrame, assignments: DataFrame, credits: DataFrame, months: DataFrame) -> DataFrame:
    """Credits up to the month's end and prior premium of first-year cancellations that have such credits."""
    rows = (_in_months(txns, months).filter(cancelled_in_first_year())
            .select("txn_id", "policy_no", _term(), "unit_id", *MONTH).checkpoint(eager=True))
    ends = rows.select("term", F.col("end_date").alias("t")).distinct()
    days = (credits.select(_term(), F.col("comp_date").alias("t"), "value").join(ends.select("term").distinct(), "term", "left_semi")
            .groupBy("term", "t").agg(F.sum("value").alias("credit"), F.count(F.lit(1)).alias("n")))
    sums = running_totals_before(ends, days, ["term"], "t", ["credit", "n"]).filter(F.col("n") > 0)
    based = rows.join(sums.withColumnRenamed("t", "end_date"), ["term", "end_date"]).withColumn("clawback_base", F.col("credit").cast(MONEY))
    based = with_distinct_links(based, assignments, "txn_id", "position_id").checkpoint(eager=True)
    return _prior_premiums(based, txns, assignments)


def close_months(txns: DataFrame, assignments: DataFrame, credits: DataFrame, months: DataFrame):
    """``(txn_changes, assignment_changes, results)`` of closing ``months`` from the earliest to the latest, all units.

    Change sets as in ``period_close.close_period``; ``results`` has the month and the kind of each row.
    """
    flags = month_flags(txns, credits, months)
    txn_changes = (txns.join(flags, "txn_id").withColumn("offset_flag", F.coalesce("offset_flag", "new_flag"))
                   .select(*txns.columns))
    columns = ("txn_id", "position_id", "period_id", "kind", "clawback_base", "prior_premium")
    decreases = month_decreases(txns, assignments, credits, months, flags).withColumn("kind", F.lit("DECREASE"))
    cancellations = month_cancellations(txns, assignments, credits, months).withColumn("kind", F.lit("CANCELLATION"))
    results = decreases.select(*columns).unionByName(cancellations.select(*columns)).checkpoint(eager=True)
    return txn_changes, merged_assignments(assignments, results), results


def trailing_bases(txns: DataFrame, assignments: DataFrame, credits: DataFrame, months: DataFrame) -> DataFrame:
    """The older clawback base of every decrease: credits of its policy, position and start in the twelve months before.

    Such credits are summed by the end of their term.  Of several totals the decrease takes that of its
    own end, else that of the latest; ``matches`` counts them.  The windows of successive months overlap: the credits
    of a day are summed once and then added to each of the twelve months that look back on it.
    """
    decreases = (_in_months(txns, months).filter((F.col("old_premium") > F.col("new_premium")) & F.col("cancel_date").isNull())
                 .select("txn_id", "policy_no", _term(), "policy_end", "period_id"))
    ensure_checkpoint_dir(txns.sparkSession)
    rows = with_distinct_links(decreases, assignments, "txn_id", "position_id").checkpoint(eager=True)
    key = ["term", "position_id"]
    wanted = rows.filter(F.col("policy_no").isNotNull()).select(*key, "period_id").distinct()
    sources = (txns.filter(F.col("cancel_date").isNull()).select("txn_id", _term(), F.col("policy_end").alias("matched_end"), "comp_date")
               .join(wanted.select("term").distinct(), "term", "left_semi"))
    daily = (credits.select("txn_id", "position_id", "value").join(sources, "txn_id")
             .join(wanted.select(*key).distinct(), key, "left_semi")
             .groupBy(*key, "matched_end", "comp_date").agg(F.sum("value").alias("value")))
    looks_back = months.select("period_id", F.explode(F.sequence(
        F.add_months("start_date", -12), F.date_sub("start_date", 1))).alias("comp_date"))
    totals = (daily.join(looks_back, "comp_date").join(wanted, [*key, "period_id"], "left_semi")
              .groupBy(*key, "period_id", "matched_end").agg(F.sum("value").cast(MONEY).alias("base")))
    choices = totals.groupBy(*key, "period_id").agg(F.collect_list(F.struct("matched_end", "base")).alias("totals"))
    own = F.filter("totals", lambda t: t["matched_end"].eqNullSafe(F.col("policy_end")))
    best = F.coalesce(F.get(own, F.lit(0)), F.array_max("totals"))  # nulls sort first
    return rows.join(choices, [*key, "period_id"], "left").select(
        "txn_id", "position_id", "policy_end", F.coalesce(F.size("totals"), F.lit(0)).cast("long").alias("matches"),
        best["matched_end"].alias("matched_end"), best["base"].alias("base"))


# ----- jobs over a folder of tables -------------------------------------------------------------

def _months(t: Tables, names=None) -> DataFrame:
    months = live_months(t["periods"])
    return months.filter(F.col("name").isin(*names)) if names else months


def run_close_months(spark, base: str, months=None, out: str | None = None) -> DataFrame:
    """Close the named months, or all, and write their change sets and results below ``out``."""
    t = Tables(spark, base)
    txn_changes, assignment_changes, results = close_months(t["txns"], t["assignments"], t["credits"], _months(t, months))
    out = out or new_work_path(spark, "close_months")
    write_version(txn_changes, f"{out}/txn_changes")
    write_version(assignment_changes, f"{out}/assignment_changes")
    return write_version(results, f"{out}/results")


def run_trailing_bases(spark, base: str, months=None) -> DataFrame:
    """The older clawback base of each decrease of the named months, or of all."""
    t = Tables(spark, base)
    return trailing_bases(t["txns"], t["assignments"], t["credits"], _months(t, months))


def run_clawback_exposure_by_manager(spark, base: str, months=("July 2023", "August 2023", "September 2023"),
                                     unit_id: int = DEFAULT_UNIT) -> DataFrame:
    """Per manager and month, the summed decrease clawback base of their direct reports."""
    t = Tables(spark, base)
    chosen = _months(t, months)
    flags = month_flags(t["txns"], t["credits"], chosen)
    rows = month_decreases(t["txns"], t["assignments"], t["credits"], chosen, flags, build_on_earlier=False)
    managers = t["positions"].filter(is_live() & F.col("manager_id").isNotNull()).select("position_id", "manager_id", "valid_from", "valid_to")
    return (rows.filter(F.col("unit_id") == unit_id).join(managers, "position_id").filter(within("start_date", "valid_from", "valid_to"))
            .groupBy("manager_id", "period_id")
            .agg(F.sum("clawback_base").cast(MONEY).alias("base"), F.count_distinct("txn_id").alias("decreases")))
