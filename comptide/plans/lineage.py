"""Lineage, explanations and directories, answered for all keys at once.

Questions that a support desk asks one key at a time (which orders fed a
measurement, why an invoice was not credited, what a position earned) are
expressed as joins over whole tables; asking about one key is a filter that
Catalyst pushes into the scans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptide import constants as K
from comptide.functions.text import first_word, norm_key
from comptide.operators.aggregates import sorted_distinct_list
from comptide.operators.lookups import normalized_lookup
from comptide.operators.temporal import assign_period, is_live, within
from comptide.operators.windows import earliest_per_key, latest_per_key, share_of_total, top_k
from comptide.plans.calendar import live_months
from comptide.sources.tables import Tables

MONEY = "decimal(25,10)"


# ----- directories ----------------------------------------------------------------------------

def current_versions(positions: DataFrame) -> DataFrame:
    """Each position's live, last version (latest valid_from when several)."""
    cur = positions.filter(is_live() & F.col("is_last"))
    return latest_per_key(cur, ["position_id"], ["valid_from"])


def position_directory(positions: DataFrame) -> DataFrame:
    """Current version of each position with its manager's current name."""
    cur = current_versions(positions)
    mgr = cur.select(F.col("position_id").alias("manager_id"), F.col("name").alias("manager_name"))
    return cur.join(mgr, "manager_id", "left").select(
        "position_id", "name", "payee_id", "title", "plan_name", "country", "manager_id", "manager_name")


def live_position_versions(positions: DataFrame, on: _dt.date) -> DataFrame:
    """Live position versions in force on a date."""
    return positions.filter(is_live() & within(F.lit(on), "valid_from", "valid_to"))


def event_type_directory(txns: DataFrame) -> DataFrame:
    return txns.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))


def with_month(txns: DataFrame, periods: DataFrame) -> DataFrame:
    """Attach the live month period holding comp_date (rows outside any month drop)."""
    months = live_months(periods).select("period_id", "start_date", "end_date")
    return assign_period(txns, "comp_date", months, keep=("period_id",))


def import_footprint(txns: DataFrame, periods: DataFrame, batch: str | None = None) -> DataFrame:
    """Transaction counts per unit, load batch and month."""
    t = txns.select("unit_id", "batch", "comp_date")
    if batch is not None:
        t = t.filter(F.col("batch") == batch)
    return with_month(t, periods).groupBy("unit_id", "batch", "period_id").agg(F.count(F.lit(1)).alias("txns"))


def runnable_backlog(txns: DataFrame, periods: DataFrame, unit_id: int, k: int = 10) -> DataFrame:
    """The k earliest months holding runnable transactions of a unit."""
    t = txns.filter((F.col("unit_id") == unit_id) & F.col("is_runnable")).select("comp_date")
    counts = with_month(t, periods).groupBy("period_id").agg(F.count(F.lit(1)).alias("txns"))
    starts = periods.select("period_id", "start_date")
    return counts.join(starts, "period_id").orderBy("start_date", "period_id").limit(k) \
                 .select("period_id", "start_date", "txns")


def pending_batches(stage: DataFrame, prefix: str = "POLICY") -> DataFrame:
    """Unprocessed staged batches with row count, policies and highest id."""
    rows = stage.filter(F.col("batch").startswith(prefix)
                        & (F.col("status").isNull() | (F.col("status") == K.STATUS_PENDING)))
    return rows.groupBy("batch").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("policy_no").alias("policies"),
                                     F.max("stage_id").alias("max_stage_id"))


def find_key_usage(tables: dict, key: int) -> DataFrame:
    """Rows equal to ``key`` in every bigint ``*_id`` column of every table.

    One scan per table computes a conditional count per column; the counts
    are then unpivoted into (table, column, rows).
    """
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.name.endswith("_id") and f.dataType.typeName() == "long"]
        if not cols:
            continue
        counts = df.agg(*[F.count(F.when(F.col(c) == F.lit(key), 1)).alias(c) for c in cols])
        parts.append(counts.unpivot([], cols, "column_name", "rows")
                           .select(F.lit(name).alias("table_name"), "column_name", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def page(df: DataFrame, order, skip: int, top: int) -> DataFrame:
    """Rows ``skip + 1 .. skip + top`` in a unique ``order``."""
    return df.orderBy(*order).offset(skip).limit(top)


# ----- lineage --------------------------------------------------------------------------------

def order_measurements(txns: DataFrame, credits: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct measurements each order feeds through non-zero contributions."""
    c = credits.filter(F.col("measurement_id").isNotNull() & F.col("contribution").isNotNull()
                       & (F.col("contribution") != 0)) \
               .select("txn_id", "measurement_id", "measurement_name", "period_id")
    rows = c.join(txns.select("txn_id", "order_no"), "txn_id") \
            .select("order_no", "measurement_id", "measurement_name", "period_id").distinct()
    names = periods.select("period_id", F.col("name").alias("period_name"))
    return rows.join(names, "period_id", "left").select(
        "order_no", "measurement_id", "measurement_name", "period_id", "period_name")


def measurement_credits(credits: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct credit names and periods behind each measurement."""
    rows = (credits.filter(F.col("measurement_id").isNotNull())
                   .groupBy("measurement_id", "name", "period_id")
                   .agg(F.sum("contribution").cast(MONEY).alias("contribution")))
    names = periods.select("period_id", F.col("name").alias("period_name"))
    return rows.join(names, "period_id", "left").select(
        "measurement_id", "name", "period_id", "period_name", "contribution")


def order_credits(credits: DataFrame) -> DataFrame:
    return credits.select("order_no", "credit_id")


def credited_orders(credits: DataFrame) -> DataFrame:
    return credits.groupBy("position_id", "period_id", "order_no").agg(F.count(F.lit(1)).alias("credits"))


def credited_invoices(credits: DataFrame, txns: DataFrame) -> DataFrame:
    """Distinct invoices credited per position and period, also as one sorted list."""
    inv = txns.filter(F.col("invoice_no").isNotNull()).select("txn_id", "invoice_no")
    rows = credits.select("txn_id", "position_id", "period_id").join(inv, "txn_id") \
                  .select("position_id", "period_id", "invoice_no").distinct()
    return rows.groupBy("position_id", "period_id").agg(
        F.count(F.lit(1)).alias("invoice_count"), sorted_distinct_list("invoice_no").alias("invoices"))


def order_invoices(txns: DataFrame) -> DataFrame:
    """Distinct invoices of each order as one sorted list."""
    rows = txns.filter(F.col("invoice_no").isNotNull()).select("order_no", "invoice_no").distinct()
    return rows.groupBy("order_no").agg(sorted_distinct_list("invoice_no").alias("invoices"))


def diagnose_invoices(txns: DataFrame, credits: DataFrame, reason_products: DataFrame,
                      invoices: DataFrame | None = None) -> DataFrame:
    """Classify invoice numbers: not found, credited, uncredited with or without a reason.

    ``invoices`` has an ``invoice_no`` column (default: every distinct
    invoice number of the transactions).  Numbers match trimmed and
    upper-cased.  A reason is the live product description of a matching
    transaction's reason code, taken from the lowest such transaction id.
    """
    if invoices is None:
        invoices = txns.filter(F.col("invoice_no").isNotNull()).select("invoice_no")
    asked = invoices.select(norm_key("invoice_no").alias("invoice_no")).distinct()
    credited = credits.select("txn_id").distinct().withColumn("_credited", F.lit(True))
    products = reason_products.filter(is_live()).select(
        F.col("product_code").alias("reason_code"), F.col("description").alias("_desc"))
    t = (txns.filter(F.col("invoice_no").isNotNull())
             .select("txn_id", norm_key("invoice_no").alias("invoice_no"), "reason_code")
             .join(credited, "txn_id", "left")
             .join(products, "reason_code", "left"))
    per_invoice = t.groupBy("invoice_no").agg(
        F.bool_or(F.coalesce(F.col("_credited"), F.lit(False))).alias("_any_credit"),
        F.min_by("_desc", F.when(F.col("_desc").isNotNull(), F.col("txn_id"))).alias("_reason"),
        F.count(F.lit(1)).alias("_n"))
    j = asked.join(per_invoice, "invoice_no", "left")
    status = (F.when(F.col("_n").isNull(), F.lit("NOT_FOUND"))
               .when(F.col("_any_credit"), F.lit("CREDITED"))
               .when(F.col("_reason").isNotNull(), F.lit("UNCREDITED_REASON"))
               .otherwise(F.lit("UNCREDITED")))
    reason = F.when(status == "UNCREDITED_REASON", F.col("_reason"))
    return j.select("invoice_no", status.alias("status"), reason.alias("reason"))


def reason_descriptions(txns: DataFrame, reason_products: DataFrame, default: str = "Unknown reason") -> DataFrame:
    """Each transaction's reason code resolved to its live product description."""
    t = txns.filter(F.col("reason_code").isNotNull()).select("txn_id", "reason_code")
    dim = reason_products.filter(is_live())
    return normalized_lookup(t, dim, "reason_code", "product_code", "description", default).select(
        "txn_id", "reason_code", "description")


# ----- payouts and incentives -----------------------------------------------------------------

def payment_totals(payouts: DataFrame) -> DataFrame:
    """Total payout per position and period, with the first payment's run date."""
    return payouts.groupBy("position_id", "period_id").agg(
        F.sum("value").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("payments"),
        F.min_by("run_date", "payment_id").alias("first_run_date"))


def payout_shares(payouts: DataFrame) -> DataFrame:
    """Each position's share of its period's total payout."""
    totals = payouts.groupBy("position_id", "period_id").agg(F.sum("value").cast(MONEY).alias("total"))
    return share_of_total(totals, ["position_id", "period_id"], "total", ["period_id"]).select(
        "position_id", "period_id", "total", "share")


def monthly_payout_pivot(payouts: DataFrame, periods: DataFrame, year: int = 2024) -> DataFrame:
    """Payout totals per position with one column per quarter of ``year``."""
    months = (live_months(periods).filter(F.year("start_date") == year)
                                  .select("period_id", F.quarter("start_date").alias("_q")))
    rows = payouts.select("position_id", "period_id", "value").join(months, "period_id")
    pv = rows.groupBy("position_id").pivot("_q", [1, 2, 3, 4]).agg(F.sum("value"))
    return pv.select("position_id", *[F.col(str(q)).cast(MONEY).alias(f"q{q}") for q in (1, 2, 3, 4)])


def top_credits_per_position(credits: DataFrame, k: int = 3) -> DataFrame:
    """The k largest credits of each position (ties by lower credit_id)."""
    ranked = top_k(credits.select("position_id", "credit_id", "value"), ["position_id"],
                   [F.col("value").desc(), F.col("credit_id").asc()], k)
    return ranked.select("position_id", F.col("rank").cast("int").alias("rank"), "credit_id", "value")


def incentives(credits: DataFrame) -> DataFrame:
    """Incentive results per position, period and credit name.

    The incentive's attainment is the contribution its credits made to
    measurements; its rate is credit value per unit of contribution.
    """
    return (credits.groupBy("position_id", "period_id", "name")
                   .agg(F.sum("contribution").alias("_attain"), F.sum("value").alias("_value"))
                   .select("position_id", "period_id", "name",
                           F.col("_attain").cast(MONEY).alias("attainment"),
                           F.try_divide(F.col("_value"), F.col("_attain")).cast("decimal(25,10)").alias("rate")))


def attainment(credits: DataFrame) -> DataFrame:
    """Upper-cased first word of each incentive name with attainment to two places."""
    return incentives(credits).select(
        "position_id", "period_id", F.upper(first_word("name")).alias("incentive"),
        F.bround("attainment", 2).cast("decimal(25,2)").alias("attainment"))


def commission_rates(credits: DataFrame) -> DataFrame:
    """Distinct incentive name (upper case), attainment to two places and rate per position and period."""
    return incentives(credits).select(
        "position_id", "period_id", F.upper("name").alias("name"),
        F.bround("attainment", 2).cast("decimal(25,2)").alias("attainment"), "rate").distinct()


# ----- jobs over a folder of tables -------------------------------------------------------------

DEFAULT_VERSION_DATE = _dt.date(2023, 6, 30)
DEFAULT_BACKLOG_UNIT = 4102
DEFAULT_KEY = 1000001


def run_position_directory(spark, base: str) -> DataFrame:
    return position_directory(Tables(spark, base)["positions"])


def run_live_position_versions(spark, base: str, on: _dt.date = DEFAULT_VERSION_DATE) -> DataFrame:
    return live_position_versions(Tables(spark, base)["positions"], on).select(
        "position_id", "name", "valid_from", "valid_to")


def run_event_type_directory(spark, base: str) -> DataFrame:
    return event_type_directory(Tables(spark, base)["txns"])


def run_import_footprint(spark, base: str, batch: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return import_footprint(t["txns"], t["periods"], batch)


def run_runnable_backlog(spark, base: str, unit_id: int = DEFAULT_BACKLOG_UNIT, k: int = 10) -> DataFrame:
    t = Tables(spark, base)
    return runnable_backlog(t["txns"], t["periods"], unit_id, k)


def run_pending_batches(spark, base: str, prefix: str = "POLICY") -> DataFrame:
    return pending_batches(Tables(spark, base)["stage_lines"], prefix)


KEY_TABLES = ("txns", "assignments", "credits", "payouts", "positions", "plan_documents", "territory_quotas",
              "periods")


def run_find_key_usage(spark, base: str, key: int = DEFAULT_KEY) -> DataFrame:
    t = Tables(spark, base)
    return find_key_usage({name: t[name] for name in KEY_TABLES}, key)


def run_page_txns(spark, base: str, skip: int = 200, top: int = 100) -> DataFrame:
    t = Tables(spark, base)
    return page(t["txns"].select("txn_id", "order_no", "policy_no", "event_type", "comp_date"),
                ["txn_id"], skip, top)


def run_order_measurements(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return order_measurements(t["txns"], t["credits"], t["periods"])


def run_measurement_credits(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return measurement_credits(t["credits"], t["periods"])


def run_order_credits(spark, base: str) -> DataFrame:
    return order_credits(Tables(spark, base)["credits"])


def run_credited_orders(spark, base: str) -> DataFrame:
    return credited_orders(Tables(spark, base)["credits"])


def run_credited_invoices(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return credited_invoices(t["credits"], t["txns"])


def run_order_invoices(spark, base: str) -> DataFrame:
    return order_invoices(Tables(spark, base)["txns"])


def run_diagnose_invoices(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return diagnose_invoices(t["txns"], t["credits"], t["reason_products"])


def run_reason_descriptions(spark, base: str, default: str = "Unknown reason") -> DataFrame:
    t = Tables(spark, base)
    return reason_descriptions(t["txns"], t["reason_products"], default)


def run_payment_totals(spark, base: str) -> DataFrame:
    return payment_totals(Tables(spark, base)["payouts"])


def run_payout_shares(spark, base: str) -> DataFrame:
    return payout_shares(Tables(spark, base)["payouts"])


def run_monthly_payout_pivot(spark, base: str, year: int = 2024) -> DataFrame:
    t = Tables(spark, base)
    return monthly_payout_pivot(t["payouts"], t["periods"], year)


def run_top_credits_per_position(spark, base: str, k: int = 3) -> DataFrame:
    return top_credits_per_position(Tables(spark, base)["credits"], k)


def run_attainment(spark, base: str) -> DataFrame:
    return attainment(Tables(spark, base)["credits"])


def run_commission_rates(spark, base: str) -> DataFrame:
    return commission_rates(Tables(spark, base)["credits"])
