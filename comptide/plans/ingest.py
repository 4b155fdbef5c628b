"""Payment ingest and policy summaries on the staging table.

A landing batch of policy lines is staged by replacing the batch and every
re-delivered line (same natural key), filling defaults, attaching the last
payment date and numbering the new rows densely after the staged maximum.
Payments inherit the positions credited on earlier sales of their policy.
Sale lines are rolled up into redemption and standard summaries per policy
and subline, which are published back to staging with their positions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptide import constants as K
from comptide.operators.aggregates import first_by, last_by
from comptide.operators.asof import asof_nearest
from comptide.operators.changes import null_safe_on
from comptide.operators.windows import dense_ids, latest_per_key, number_within
from comptide.sources.schemas import SCHEMAS
from comptide.sources.sinks import newest_version, write_and_read, write_version
from comptide.sources.tables import Tables
from comptide.session import new_work_path

MONEY = "decimal(25,10)"
DEFAULT_BATCH = "POLICY_P00_20241231_0300"
DEFAULT_BUSINESS_UNIT = "PRIVATE"
KEY = list(K.LINE_KEY)
#: Payments and positions of one policy that are joined in one place.
CELL_PAYMENTS, CELL_POSITIONS = 2000, 1000


# ----- payments -------------------------------------------------------------------------------

def payment_lines(stage: DataFrame) -> DataFrame:
    return stage.filter(F.col("event_type") == K.PAYMENT)


def last_payment_dates(payments: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """Latest strictly earlier payment date per (policy_no, comp_date) point.

    Returns ``policy_no, comp_date, last_payment_date`` for the distinct
    points of ``probes`` (default: the payments themselves); no earlier
    payment gives null.
    """
    pts = payments.filter(F.col("policy_no").isNotNull()).select("policy_no", "comp_date")
    probe_pts = None
    if probes is not None:
        # Only the probed policies' payment history is needed.
        probe_pts = probes.filter(F.col("policy_no").isNotNull()).select("policy_no", "comp_date")
        pts = pts.join(probe_pts.select("policy_no").distinct(), "policy_no", "left_semi")
    pts = pts.distinct()
    events = pts.withColumn("paid_on", F.col("comp_date"))
    probe_pts = pts if probe_pts is None else probe_pts
    return asof_nearest(probe_pts, events, ["policy_no"], "comp_date", "paid_on",
                        direction="backward", inclusive=False, out="last_payment_date")


def with_last_payment_date(rows: DataFrame, payments: DataFrame) -> DataFrame:
    lp = last_payment_dates(payments, rows)
    return (rows.join(lp, ["policy_no", "comp_date"], "left")
                .withColumn("last_payment_date", F.coalesce(F.col("last_payment_date"), F.lit(K.NO_EARLIER_PAYMENT))))


def payment_last_date(stage: DataFrame) -> DataFrame:
    """For each payment line, the latest strictly earlier payment date of its policy."""
    pays = payment_lines(stage)
    return with_last_payment_date(pays.select("stage_id", "policy_no", "comp_date"), pays) \
        .select("stage_id", "policy_no", "comp_date", "last_payment_date")


def winning_payments(stage: DataFrame, batch: str) -> DataFrame:
    """The payment lines of one landing batch, one per natural key: the highest stage_id wins."""
    return latest_per_key(payment_lines(stage).filter(F.col("batch") == batch), KEY, ["stage_id"])


def stage_payment_batch(stage: DataFrame, batch: str) -> DataFrame:
    """The staged payment rows of one landing batch, one per natural key.

    The highest stage_id wins a repeated key; value defaults to 0 and unit to
    DKK; status resets to 0.  ``stage_seq`` numbers the rows in key order and
    ``stage_id`` keeps the winning landing row's id.
    """
    rows = (winning_payments(stage, batch)
            .withColumn("value", F.coalesce(F.col("value"), F.lit(0).cast(MONEY)).cast(MONEY))
            .withColumn("unit", F.coalesce(F.col("unit"), F.lit(K.DEFAULT_CURRENCY)))
            .withColumn("status", F.lit(K.STATUS_PENDING).cast("tinyint"))
            .withColumn("error_code", F.lit(None).cast("string")))
    rows = with_last_payment_date(rows, payment_lines(stage))
    return dense_ids(rows, KEY, 0, "stage_seq")


STAGE_PAYMENT_COLUMNS = ["order_no", "line", "subline", "event_type", "policy_no", "comp_date",
                         "accounting_date", "value", "unit", "business_unit", "last_payment_date",
                         "batch", "status", "error_code", "stage_seq"]


def staged_max_id(stage: DataFrame) -> int:
    """Largest stage_id of a table (0 when empty); a single scalar."""
    v = stage.agg(F.max("stage_id")).first()[0]
    return int(v) if v is not None else 0


def restage_changes(stage: DataFrame, batch: str, new_rows: DataFrame):
    """Change set of loading a batch: ``(inserted, superseded)``.

    ``inserted`` are the batch's new payment rows with their final ids;
    ``superseded`` holds the ``stage_id`` of every row they replace: the
    batch's own payments and those of other batches that it re-delivers.
    Sales of the batch stay.  ``new_rows`` carries ``stage_seq``; new ids
    continue after the largest stage_id that remains, so rerunning the same
    batch gives the same ids.
    """
    keys = new_rows.select(*KEY).distinct()
    own = (F.col("batch") == batch) & (F.col("event_type") == K.PAYMENT)
    others = stage.filter(~F.coalesce(own, F.lit(False)))
    again = others.join(keys, null_safe_on(others, keys, KEY), "left_semi").select("stage_id")
    superseded = stage.filter(own).select("stage_id").unionByName(again)
    remaining = others.join(keys, null_safe_on(others, keys, KEY), "left_anti")
    top = staged_max_id(remaining)
    inserted = new_rows.withColumn("stage_id", (F.lit(top) + F.col("stage_seq")).cast("long"))
    cols = stage.columns
    for c in cols:
        if c not in inserted.columns:
            inserted = inserted.withColumn(c, F.lit(None).cast(stage.schema[c].dataType))
    return inserted.select(*cols), superseded


def apply_restage(stage: DataFrame, inserted: DataFrame, superseded: DataFrame) -> DataFrame:
    """Next staging table from a change set: drop the superseded rows, then insert."""
    kept = stage.join(superseded, "stage_id", "left_anti")
    return kept.unionByName(inserted.select(*stage.columns))


def restage(stage: DataFrame, batch: str, new_rows: DataFrame) -> DataFrame:
    """Next staging table: drop the batch's payments and every row re-delivered in it, then insert."""
    return apply_restage(stage, *restage_changes(stage, batch, new_rows))


def first_sales(stage: DataFrame) -> DataFrame:
    """policy_no, position_name and the date of the position's ``first_sale`` on the policy."""
    sales = stage.filter((F.col("event_type") == K.SALE) & F.col("policy_no").isNotNull()
                         & F.col("position_name").isNotNull())
    return sales.groupBy("policy_no", "position_name").agg(F.min("comp_date").alias("first_sale"))


def inherit_payment_positions(stage: DataFrame, only_ids: DataFrame | None = None) -> DataFrame:
    """Every distinct position credited on a strictly earlier sale of the payment's policy.

    With ``only_ids`` (a ``stage_id`` column) only those payments are
    answered, and only their policies' sales are read.

    A policy with many payments and many positions gives their product in rows.  Its payments
    and its positions are dealt into a grid, whose cells are spread over all tasks.
    """
    pays = payment_lines(stage).filter(F.col("policy_no").isNotNull()).select("stage_id", "policy_no", "comp_date")
    sales = first_sales(stage)
    if only_ids is not None:
        pays = pays.join(only_ids.select("stage_id"), "stage_id", "left_semi")
        sales = sales.join(pays.select("policy_no").distinct(), "policy_no", "left_semi")
    counts = [rows.groupBy("policy_no").agg(F.ceil(F.count(F.lit(1)) / size).alias(side))
              for rows, side, size in ((pays, "_down", CELL_PAYMENTS), (sales, "_across", CELL_POSITIONS))]
    # Only policies of more than one cell, so there are fewer than the input has cells' worth of rows.
    grids = F.broadcast(counts[0].join(counts[1], "policy_no").filter("_down > 1 OR _across > 1"))

    def deal(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row goes to one place on its own side of the grid, and to all on the other."""
        cells = rows.join(grids, "policy_no", "left")
        place = F.pmod(F.xxhash64(key), F.coalesce(own, F.lit(1)))
        return cells.select(*rows.columns, place.alias(f"_at{own}"),
                            F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)).alias(f"_at{other}"))

    cell = ["policy_no", "_at_down", "_at_across"]
    # A cell's output says nothing of its size, so cells are dealt by number and not joined up into few tasks.
    # Both sides are, since Spark may broadcast either one and keep the tasks of the other.
    tasks = int(stage.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (deal(pays, "stage_id", "_down", "_across").repartition(tasks, *cell)
                .join(deal(sales, "position_name", "_across", "_down").repartition(tasks, *cell), cell)
                .filter(F.col("first_sale") < F.col("comp_date"))
                .select("stage_id", "policy_no", "position_name", "first_sale"))


def stage_payment_assignments(stage: DataFrame, staged: DataFrame, batch: str) -> DataFrame:
    """Positions of each staged payment key, numbered 1..k by name."""
    inherited = inherit_payment_positions(stage, staged.select("stage_id")).select("stage_id", "position_name")
    rows = staged.select("stage_id", *KEY).join(inherited, "stage_id").drop("stage_id").distinct()
    return (number_within(rows, KEY, ["position_name"], col="set_number")
            .withColumn("set_number", F.col("set_number").cast("int"))
            .withColumn("batch", F.lit(batch)))


def replace_assignments(earlier: DataFrame, rows: DataFrame, keys: DataFrame, batch: str) -> DataFrame:
    """Staged assignments after a batch's load: its earlier rows and those of re-delivered ``keys`` go."""
    kept = earlier.filter(~F.col("batch").eqNullSafe(batch))
    return kept.join(keys, null_safe_on(kept, keys, KEY), "left_anti").unionByName(rows)


# ----- summaries ------------------------------------------------------------------------------

def _rule_predicate(columns, rule):
    """AND of column = value pairs; pairs with a null or skip value are ignored."""
    active = [(c, v) for c, v in rule if v is not None and v != K.RULE_SKIP_VALUE]
    for c, _ in active:
        if c not in columns:
            raise ValueError(f"rule column {c!r} is not a staging column")
    pred = F.lit(True)
    for c, v in active:
        pred = pred & (F.col(c) == F.lit(v))
    return pred


def _batch_sales(stage: DataFrame, batch: str) -> DataFrame:
    return stage.filter((F.col("batch") == batch) & (F.col("event_type") == K.SALE) & F.col("policy_no").isNotNull())


GROUP = ["tenant", "batch", "policy_no", "subline"]


def redemption_summaries(stage: DataFrame, batch: str, rule=K.REDEMPTION_RULE) -> DataFrame:
    """One summary per policy and subline of the batch's sale lines matching the rule."""
    lines = _batch_sales(stage, batch).filter(_rule_predicate(stage.columns, rule))
    order = (F.col("comp_date"), F.col("stage_id"))
    last = lambda c: last_by(c, *order).alias(c)
    g = lines.groupBy(*GROUP).agg(
        last_by("replaced_premium", *order).alias("_last_replaced"),
        F.sum("new_premium").cast(MONEY).alias("new_premium"),
        F.sum("old_premium").cast(MONEY).alias("old_premium_sum"),
        last("comp_date"), last("accounting_date"), last("policy_start"), last("policy_end"),
        last("action_code"))
    return g.select(
        *GROUP, F.concat(F.col("policy_no"), F.lit(K.REDEMPTION_SUFFIX)).alias("order_no"),
        F.coalesce(F.col("_last_replaced"), F.lit(0)).cast(MONEY).alias("old_premium"),
        "new_premium", "old_premium_sum", "comp_date", "accounting_date", "policy_start", "policy_end",
        "action_code")


def standard_summaries(stage: DataFrame, batch: str, rule=K.REDEMPTION_RULE) -> DataFrame:
    """One summary per policy and subline for groups with no line matching the rule."""
    lines = _batch_sales(stage, batch)
    order = (F.col("comp_date"), F.col("stage_id"))
    last = lambda c: last_by(c, *order).alias(c)
    g = lines.groupBy(*GROUP).agg(
        F.bool_or(F.coalesce(_rule_predicate(stage.columns, rule), F.lit(False))).alias("_redeemed"),
        F.sum("old_premium").cast(MONEY).alias("old_premium"),
        F.sum("new_premium").cast(MONEY).alias("new_premium"),
        last("comp_date"), first_by("accounting_date", *order).alias("accounting_date"),
        last("policy_start"), last("policy_end"), last("cancel_date"), last("action_code"), last("channel"))
    return g.filter(~F.col("_redeemed")).select(
        *GROUP, F.concat(F.col("policy_no"), F.lit(K.STANDARD_SUFFIX)).alias("order_no"),
        "old_premium", "new_premium", F.lit(K.DEFAULT_CURRENCY).alias("unit"), "comp_date",
        "accounting_date", "policy_start", "policy_end", "cancel_date", "action_code", "channel")


PUBLISH_COLUMNS = ["stage_id", "batch", "order_no", "line", "subline", "event_type", "policy_no", "value",
                   "business_unit", "is_summary", "status", "error_code"]


def publish_summary_batch(stage: DataFrame, batch: str, business_unit: str, rule=K.REDEMPTION_RULE) -> DataFrame:
    """The staged rows of a batch after publishing its summaries.

    The batch's own lines are reset (status 0, no error); earlier summaries
    of the batch are replaced by the redemption and standard summaries, with
    dense ids after the largest id of the other staged rows.
    """
    mine = stage.filter((F.col("batch") == batch) & (F.col("event_type") != K.SUMMARY))
    top = staged_max_id(stage.filter(~((F.col("batch") == batch) & (F.col("event_type") == K.SUMMARY))))
    red = redemption_summaries(stage, batch, rule).select("batch", "order_no", "subline", "policy_no")
    std = standard_summaries(stage, batch, rule).select("batch", "order_no", "subline", "policy_no")
    summaries = dense_ids(red.unionByName(std), ["order_no", "subline"], top, "stage_id")
    summary_rows = summaries.select(
        "stage_id", "batch", "order_no", F.lit(1).alias("line"), "subline",
        F.lit(K.SUMMARY).alias("event_type"), "policy_no", F.lit(0).cast(MONEY).alias("value"),
        F.lit(business_unit).alias("business_unit"), F.lit(True).alias("is_summary"))
    lines = mine.select("stage_id", "batch", "order_no", "line", "subline", "event_type", "policy_no",
                        F.col("value").cast(MONEY).alias("value"), "business_unit",
                        F.lit(False).alias("is_summary"))
    return (lines.unionByName(summary_rows)
                 .withColumn("status", F.lit(K.STATUS_PENDING).cast("tinyint"))
                 .withColumn("error_code", F.lit(None).cast("string"))
                 .select(*PUBLISH_COLUMNS))


def summary_position_assignments(stage: DataFrame, published: DataFrame, batch: str, highest: int = 0) -> DataFrame:
    """Distinct positions of each summary's source sale lines, numbered by name after the batch's ``highest`` set.

    A summary's source lines are the batch's sale lines of its policy and
    subline.
    """
    summaries = published.filter(F.col("is_summary")).select("order_no", "subline", "policy_no")
    sales = (_batch_sales(stage, batch).filter(F.col("position_name").isNotNull())
                                        .select("policy_no", "subline", "position_name"))
    rows = summaries.join(sales, ["policy_no", "subline"]).select("order_no", "subline", "position_name").distinct()
    return (number_within(rows, ["order_no", "subline"], ["position_name"], col="set_number")
            .withColumn("set_number", (F.col("set_number") + highest).cast("int")))


def dense_stage_ids(stage: DataFrame, batch: str) -> DataFrame:
    """New dense ids for a batch's rows in key order after the largest id outside it."""
    top = staged_max_id(stage.filter(F.col("batch") != batch))
    rows = stage.filter(F.col("batch") == batch).select("stage_id", *KEY)
    return dense_ids(rows, KEY + ["stage_id"], top, "new_id").select("stage_id", "new_id")


# ----- fact transactions ----------------------------------------------------------------------

def latest_txn_versions(txns: DataFrame) -> DataFrame:
    """Latest delivered version of each line: greatest loaded_at, then txn_id."""
    return latest_per_key(txns, KEY, ["loaded_at", "txn_id"])


def policy_premium_totals(txns: DataFrame) -> DataFrame:
    """Counts, distinct orders and premium totals per policy and event type."""
    latest = latest_txn_versions(txns.select("txn_id", *KEY, "policy_no", "comp_date", "loaded_at",
                                             "old_premium", "new_premium"))
    return latest.groupBy("policy_no", "event_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_no").alias("orders"),
        F.sum("old_premium").cast(MONEY).alias("old_total"), F.sum("new_premium").cast(MONEY).alias("new_total"),
        F.min("comp_date").alias("first_date"), F.max("comp_date").alias("last_date"))


def unmatched_stage_lines(stage: DataFrame, txns: DataFrame) -> DataFrame:
    """Staged lines whose key and policy match no fact transaction (nulls equal)."""
    cols = KEY + ["policy_no"]
    t = txns.select(*cols)
    s = stage.select("stage_id", *cols)
    return s.join(t, null_safe_on(s, t, cols), "left_anti").select("stage_id")


def purge_expired(txns: DataFrame, assignments: DataFrame, credits: DataFrame, as_of: _dt.datetime, days: int):
    """Drop transactions loaded more than ``days`` before ``as_of`` with their children."""
    if days <= 0:
        raise ValueError("retention days must be positive")
    # Load times have no zone, so the limit must not depend on the session's.
    cutoff = F.lit((as_of - _dt.timedelta(days=days)).isoformat(" ")).cast("timestamp_ntz")
    expired_ids = txns.filter(F.col("loaded_at") < cutoff).select("txn_id")
    kept_txns = txns.filter(~(F.col("loaded_at") < cutoff))
    kept_asg = assignments.join(expired_ids, "txn_id", "left_anti")
    kept_cr = credits.join(expired_ids, "txn_id", "left_anti")
    return kept_txns, kept_asg, kept_cr


# ----- jobs over a folder of tables -------------------------------------------------------------

def run_payment_last_date(spark, base: str) -> DataFrame:
    return payment_last_date(Tables(spark, base)["stage_lines"])


def run_inherit_payment_positions(spark, base: str) -> DataFrame:
    return inherit_payment_positions(Tables(spark, base)["stage_lines"])


def run_stage_payment_batch(spark, base: str, batch: str = DEFAULT_BATCH, out: str | None = None) -> DataFrame:
    """Stage one landing batch of payments and write its change set.

    The landing batch is read with the declared staging schema.  Below
    ``out`` the job writes the batch's new staging rows (``inserted``, ids
    continuing after the staged maximum) and the ids of the rows that they
    replace (``superseded``), so a load costs a write of the batch's size;
    ``apply_restage`` gives the next staging table.  A second run writes new
    versions of both.  The staged batch rows are returned.
    """
    stage = Tables(spark, base)["stage_lines"]
    out = out or new_work_path(spark, "stage_payment_batch")
    staged = write_version(stage_payment_batch(stage, batch), f"{out}/staged")
    inserted, superseded = restage_changes(stage, batch, staged.drop("stage_id"))
    write_version(inserted, f"{out}/inserted")
    write_version(superseded, f"{out}/superseded")
    return staged.select(*STAGE_PAYMENT_COLUMNS)


def run_stage_payment_assignments(spark, base: str, batch: str = DEFAULT_BATCH, out: str | None = None) -> DataFrame:
    """Stage the positions of one batch's payments; returns the batch's rows.

    The table ``staged_assignments`` below ``out`` gets a new version, in which they replace
    earlier rows of the batch and of lines that it re-delivers.
    """
    stage = Tables(spark, base)["stage_lines"]
    winners = winning_payments(stage, batch)
    rows = stage_payment_assignments(stage, winners, batch).select(*KEY, "position_name", "set_number", "batch")
    path = f"{out or new_work_path(spark, 'stage_payment_assignments')}/staged_assignments"
    before = newest_version(spark, path)
    earlier = spark.read.schema(rows.schema).parquet(before) if before else rows.limit(0)
    table = write_version(replace_assignments(earlier, rows, winners.select(*KEY), batch), path)
    return table.filter(F.col("batch") == batch)


def run_redemption_summaries(spark, base: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    return redemption_summaries(Tables(spark, base)["stage_lines"], batch)


def run_standard_summaries(spark, base: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    return standard_summaries(Tables(spark, base)["stage_lines"], batch)


def run_publish_summary_batch(spark, base: str, batch: str = DEFAULT_BATCH,
                              business_unit: str = DEFAULT_BUSINESS_UNIT, out: str | None = None) -> DataFrame:
    """Publish a batch's summaries and write the staged batch to ``out``."""
    stage = Tables(spark, base)["stage_lines"]
    out = out or new_work_path(spark, "publish_summary_batch")
    return write_version(publish_summary_batch(stage, batch, business_unit), f"{out}/staged_batch")


def run_summary_position_assignments(spark, base: str, batch: str = DEFAULT_BATCH,
                                     business_unit: str = DEFAULT_BUSINESS_UNIT) -> DataFrame:
    stage = Tables(spark, base)["stage_lines"]
    return summary_position_assignments(stage, publish_summary_batch(stage, batch, business_unit), batch)


def run_dense_stage_ids(spark, base: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    return dense_stage_ids(Tables(spark, base)["stage_lines"], batch)


def run_latest_txn_versions(spark, base: str) -> DataFrame:
    return latest_txn_versions(Tables(spark, base)["txns"]).select(
        "txn_id", "order_no", "line", "subline", "event_type", "policy_no", "comp_date", "loaded_at")


def run_policy_premium_totals(spark, base: str) -> DataFrame:
    return policy_premium_totals(Tables(spark, base)["txns"])


def run_unmatched_stage_lines(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return unmatched_stage_lines(t["stage_lines"], t["txns"])


DEFAULT_PURGE_AS_OF = _dt.datetime(2025, 1, 1)
DEFAULT_RETENTION_DAYS = 365


def run_purge_expired_loads(spark, base: str, as_of: _dt.datetime = DEFAULT_PURGE_AS_OF,
                            days: int = DEFAULT_RETENTION_DAYS, out: str | None = None) -> DataFrame:
    """Write txns, assignments and credits without expired loads; report kept and dropped counts."""
    t = Tables(spark, base)
    kept = purge_expired(t["txns"], t["assignments"], t["credits"], as_of, days)
    out = out or new_work_path(spark, "purge_expired_loads")
    rows = []
    for name, df in zip(["txns", "assignments", "credits"], kept):
        stored = write_and_read(df, f"{out}/{name}")
        n_kept, n_all = stored.count(), t[name].count()
        rows.append((name, n_kept, n_all - n_kept))
    return spark.createDataFrame(rows, "table_name string, kept bigint, dropped bigint")
