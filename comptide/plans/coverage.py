"""Versions of the accounts and products that a quota run covers, and their acceptance.

A quota run sees the accounts and products linked to its program's territories when it is
made.  Accepting the plan document of a position makes the run's accounts and products for
that position active, together with its quotas; single accounts and products can be accepted
by themselves.  An accepted version ends where the next one starts.

A row is listed for each territory, position and item of a run, as the snapshots are what
the sales tools read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptide import constants as K
from comptide.functions.text import norm_key
from comptide.operators.temporal import is_live, overlaps
from comptide.operators.windows import dense_ids
from comptide.plans.quotas import activate_versions, programs, quota_chain
from comptide.plans.territories import coverage_matrix, territory_items
from comptide.session import new_work_path
from comptide.sources.sinks import write_version
from comptide.sources.tables import Tables

#: Midnight on the first of each month, January 2023 to January 2025.
JOB_TIMES = tuple(_dt.datetime(2023 + m // 12, m % 12 + 1, 1) for m in range(25))
VERSION = ["run_key", "territory_id", "position_id", "kind", "item", "half_name", "is_active", "active_start", "active_end"]


def finished_runs(quota_runs: DataFrame) -> DataFrame:
    """Runs that are done and belong to a half-year."""
    return quota_runs.filter((F.col("status") == K.STATUS_DONE) & F.col("half_name").isNotNull()).select(
        "run_key", "program_id", "half_name", "run_at")


def coverage_snapshot(quota_runs: DataFrame, territory_quotas: DataFrame, item_links: DataFrame) -> DataFrame:
    """Every account and product of each finished run, per territory and position."""
    runs = finished_runs(quota_runs).join(
        programs(territory_quotas).select("program_id", "program_start", "program_end"), "program_id")
    links = territory_quotas.filter(F.col("position_id").isNotNull()).select(
        "program_id", "territory_id", "position_id", "link_valid_from", "link_valid_to")
    positions = (runs.join(links, "program_id")
                     .filter(overlaps("program_start", "program_end", "link_valid_from", "link_valid_to"))
                     .select("run_key", "half_name", "territory_id", "position_id").distinct())
    asked = runs.join(territory_quotas.select("program_id", "territory_id").distinct(), "program_id")
    items = (asked.join(item_links.select("territory_id", "kind", "item", "valid_from", "valid_to", "created", "remove_date"),
                        "territory_id")
                  .filter((F.col("created") <= F.col("run_at")) & (F.col("remove_date") > F.col("run_at"))
                          & overlaps("program_start", "program_end", "valid_from", "valid_to"))
                  .select("run_key", "territory_id", "kind", "item").distinct())
    return positions.join(items, ["run_key", "territory_id"])


def plan_acceptances(documents: DataFrame, quota_runs: DataFrame, periods: DataFrame, rows: DataFrame,
                     final: DataFrame, times=JOB_TIMES) -> DataFrame:
    """The trace of plan documents after the job has run at each of ``times``.

    A document is traced at the first of them not before its generation, once for each
    half-year inside its window, with the newest run made by then.  An accepted document
    closes at the first of them not before its acceptance.
    """
    ticks = F.array(*(F.lit(str(t)).cast("timestamp_ntz") for t in sorted(times)))

    def first_from(time) -> F.Column:
        return F.array_min(F.filter(ticks, lambda tick: tick >= time))

    halves = periods.filter(is_live() & (F.col("period_type") == "half")).select(
        F.col("name").alias("half_name"), F.col("start_date").alias("_from"), F.col("end_date").alias("_to"))
    traced = (documents.withColumn("traced_at", first_from(F.col("generated"))).filter(F.col("traced_at").isNotNull())
              .join(F.broadcast(halves), (F.col("_from") >= F.col("start_date")) & (F.col("_to") <= F.col("end_date")))
              .select("document_id", "half_name", "position_id", "generated", "accepted", norm_key("status").alias("status"),
                      "traced_at"))
    runs = finished_runs(quota_runs).join(rows.select("program_id", "position_id").distinct(), "program_id")
    newest = (traced.join(runs, ["position_id", "half_name"]).filter(F.col("run_at") <= F.col("generated"))
              .groupBy("document_id", "half_name").agg(F.max_by(F.struct("run_key", "program_id"), "run_key").alias("run")))
    counts = final.groupBy("program_id", "position_id").agg(F.count("*").alias("_quotas"))
    accepted = (F.col("status") == "ACCEPTED") & (F.col("accepted") <= F.lit(str(max(times))).cast("timestamp_ntz"))
    closed = F.when(accepted & F.col("run_key").isNotNull(), first_from(F.greatest("traced_at", "accepted")))
    found = (traced.join(newest, ["document_id", "half_name"], "left")
             .select("*", "run.run_key", "run.program_id").withColumn("closed_at", closed)
             .join(counts, ["program_id", "position_id"], "left"))
    status = F.when((F.col("status") == "ACCEPTED") & ~F.coalesce(accepted, F.lit(False)), "PENDING").otherwise(F.col("status"))
    return found.select("document_id", "half_name", "position_id", "run_key", status.alias("status"), "traced_at", "closed_at",
                        F.when(F.col("closed_at").isNotNull(), F.coalesce("_quotas", F.lit(0))).otherwise(0).cast("long")
                        .alias("quotas"), "accepted", "program_id")


def plan_versions(snapshot: DataFrame, trace: DataFrame) -> DataFrame:
    """``snapshot`` with the time in which each run is active, from the closed rows of ``trace``."""
    accepted = trace.filter(F.col("closed_at").isNotNull()).select("position_id", "half_name", "run_key", "accepted")
    return activate_versions(snapshot, accepted, ["position_id", "half_name"])


def accept_items(snapshot: DataFrame, acceptances: DataFrame, quota_runs: DataFrame) -> DataFrame:
    """``snapshot`` after accepting single items, each for the newest run made by then."""
    scope = ["kind", "item", "territory_id", "position_id", "half_name"]
    newest = (acceptances.join(finished_runs(quota_runs).select("run_key", "half_name", "run_at"), "half_name")
              .filter(F.col("run_at") <= F.col("accepted"))
              .groupBy("acceptance_id", *scope, "accepted").agg(F.max("run_key").alias("run_key")))
    return activate_versions(snapshot, newest.drop("acceptance_id"), scope)


def coverage_changes(quota_runs: DataFrame, territory_quotas: DataFrame, item_links: DataFrame) -> DataFrame:
    """Accounts and products that each finished run adds or removes against its program's run before it.

    An item's runs are put in order once: where the run right before one is missing, the item was
    added, and where the next one is, it was removed.  Positions are the same for all runs of a
    program and are joined to the changes alone.
    """
    order = Window.partitionBy("program_id").orderBy("run_key")
    runs = quota_runs.filter(F.col("status") == K.STATUS_DONE).select(
        "run_key", "program_id", "run_at", F.lag("run_key").over(order).alias("_previous"), F.lead("run_key").over(order).alias("_next"))
    rows = territory_quotas.select("program_id", "program_start", "program_end", "territory_id", "position_id",
                                   "link_valid_from", "link_valid_to")
    positions = (rows.filter(F.col("position_id").isNotNull() & overlaps("program_start", "program_end", "link_valid_from", "link_valid_to"))
                     .select("program_id", "territory_id", "position_id").distinct())
    item = ["program_id", "territory_id", "kind", "item"]
    covered = (rows.select("program_id", "program_start", "program_end", "territory_id").distinct().join(item_links, "territory_id")
               .filter(overlaps("program_start", "program_end", "valid_from", "valid_to")).join(runs, "program_id")
               .filter((F.col("created") <= F.col("run_at")) & (F.col("remove_date") > F.col("run_at")))
               .select(*item, "run_key", "_previous", "_next").distinct())
    own = Window.partitionBy(*item).orderBy("run_key")
    new = F.col("_previous").isNotNull() & ~F.lag("run_key").over(own).eqNullSafe(F.col("_previous"))
    gone = F.col("_next").isNotNull() & ~F.lead("run_key").over(own).eqNullSafe(F.col("_next"))

    def change(run: str, previous: str, name: str) -> F.Column:
        return F.struct(F.col(run).alias("run_key"), F.col(previous).alias("previous_run_key"), F.lit(name).alias("change"))

    changes = F.array(F.when(new, change("run_key", "_previous", "ADDED")), F.when(gone, change("_next", "run_key", "REMOVED")))
    found = covered.withColumn("_changes", changes).select(*item, F.explode(F.array_compact("_changes")).alias("c"))
    return found.select(*item, "c.*").join(positions, ["program_id", "territory_id"]).select(
        "run_key", "previous_run_key", "territory_id", "position_id", "kind", "item", "change")


def tree_coverage(territory_quotas: DataFrame, item_links: DataFrame) -> DataFrame:
    """Territories, accounts and products under every node of each program's territory tree.

    A territory lies under each beginning of its path that ends before a slash, and under the whole path.
    Items are counted by territory first, which also tells those that several territories share.
    """
    parts = F.split("territory_path", "/")
    nodes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    under = territory_quotas.select("program_id", "territory_id", F.explode(nodes).alias("node")).distinct()
    items = (territory_quotas.select("program_id", "program_start", "program_end", "territory_id").distinct()
             .join(item_links.filter(is_live()), "territory_id")
             .filter(overlaps("program_start", "program_end", "valid_from", "valid_to"))
             .select("program_id", "territory_id", "kind", "item").distinct())
    held = under.join(items, ["program_id", "territory_id"]).groupBy("program_id", "node", "kind", "item").agg(F.count("*").alias("_n"))
    account = F.col("kind") == "ACCOUNT"
    counts = held.groupBy("program_id", "node").agg(
        F.count_if(account).alias("accounts"), F.count_if(F.col("kind") == "PRODUCT").alias("products"),
        F.count_if(account & (F.col("_n") > 1)).alias("shared_accounts"))
    return (under.groupBy("program_id", "node").agg(F.count("*").alias("territories"))
            .join(counts, ["program_id", "node"], "left").fillna(0, ["accounts", "products", "shared_accounts"]))


# ----- jobs over a folder of tables -------------------------------------------------------------

def _snapshot(t: Tables) -> DataFrame:
    return coverage_snapshot(t["quota_runs"], t["territory_quotas"], t["item_links"])


def _trace(t: Tables, times) -> tuple[DataFrame, DataFrame]:
    rows, _, _, final = quota_chain(t)
    return plan_acceptances(t["plan_documents"], t["quota_runs"], t["periods"], rows, final, times), final


def _write_kinds(versions: DataFrame, out: str) -> DataFrame:
    """Write the account and the product snapshot; returns both."""
    kinds = [write_version(versions.filter(F.col("kind") == kind).select(*VERSION), f"{out}/{name}")
             for kind, name in (("ACCOUNT", "account_versions"), ("PRODUCT", "product_versions"))]
    return kinds[0].unionByName(kinds[1])


def run_coverage_versions(spark, base: str, times=JOB_TIMES, out: str | None = None) -> DataFrame:
    """Accounts and products of every run, active from the acceptance of its plan document."""
    t = Tables(spark, base)
    trace, _ = _trace(t, times)
    return _write_kinds(plan_versions(_snapshot(t), trace), out or new_work_path(spark, "coverage_versions"))


def run_accept_coverage_items(spark, base: str, out: str | None = None) -> DataFrame:
    """Accounts and products of every run after the acceptance of single ones."""
    t = Tables(spark, base)
    return _write_kinds(accept_items(_snapshot(t), t["item_acceptances"], t["quota_runs"]),
                        out or new_work_path(spark, "accept_coverage_items"))


def run_apply_plan_acceptances(spark, base: str, times=JOB_TIMES, out: str | None = None) -> DataFrame:
    """Trace and accept plan documents, then write staged quotas and all versions; returns the trace.

    Staged quotas are numbered in the order of their closing, so a later run continues them.
    """
    t = Tables(spark, base)
    out = out or new_work_path(spark, "apply_plan_acceptances")
    trace, final = _trace(t, times)
    trace = write_version(trace, f"{out}/trace")
    closed = trace.filter(F.col("closed_at").isNotNull())
    staged = closed.select("document_id", "half_name", "position_id", "run_key", "program_id", "closed_at").join(
        final, ["program_id", "position_id"])
    write_version(dense_ids(staged, ["closed_at", "document_id", "half_name", "quota_name", "element", "unit"], 0, "stage_seq"),
                  f"{out}/staged_quotas")
    quotas = trace.filter(F.col("run_key").isNotNull()).select("position_id", "half_name", "run_key").distinct()
    write_version(plan_versions(quotas, trace), f"{out}/quota_versions")
    _write_kinds(plan_versions(_snapshot(t), trace), out)
    return trace.select("document_id", "half_name", "position_id", "run_key", "status", "traced_at", "closed_at", "quotas")


def run_coverage_changes(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return coverage_changes(t["quota_runs"], t["territory_quotas"], t["item_links"])


def run_tree_coverage(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return tree_coverage(t["territory_quotas"], t["item_links"])


def _runs(t: Tables) -> DataFrame:
    """Finished runs with their program's window."""
    return finished_runs(t["quota_runs"]).join(
        programs(t["territory_quotas"]).select("program_id", "program_start", "program_end"), "program_id")


def _items(t: Tables, kind: str) -> DataFrame:
    return territory_items(_runs(t), t["territory_quotas"], t["positions"], t["item_links"].filter(F.col("kind") == kind))


def run_territory_accounts(spark, base: str) -> DataFrame:
    """Accounts that each finished run gives to a territory's positions, with whether a parent territory handed them down."""
    return _items(Tables(spark, base), "ACCOUNT").withColumnsRenamed(
        {"item": "account_id", "from_parent": "added_due_to_parent"}).drop("category", "source")


def run_territory_products(spark, base: str) -> DataFrame:
    """Products that each finished run gives to a territory's positions, with their optional category."""
    return _items(Tables(spark, base), "PRODUCT").withColumnRenamed("item", "product_id").drop("from_parent")


def run_coverage_matrix(spark, base: str) -> DataFrame:
    """Accounts, products and final quotas of each finished run, territory and position."""
    t = Tables(spark, base)
    return coverage_matrix(_items(t, "ACCOUNT").withColumnRenamed("item", "account_id"),
                           _items(t, "PRODUCT").withColumnRenamed("item", "product_id"), quota_chain(t)[3], _runs(t))
