"""Quota sync: territory plans to versioned sales quotas.

A run is registered per territory program.  Each run expands its program
to territory quotas and the positions linked to them, sums the original
quota per position and target, derives a minimum from a lookup by element,
country and plan cycle scaled by the number of direct reports, and keeps
the larger absolute value as the final quota.  Plan documents link
positions and half-years to runs; accepting a document activates that run's
version for the position and half-year and closes the previous one.

The calendar keeps its size and is broadcast where a join has no equality
key; everything else is joined by key.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptide import constants as K
from comptide.functions.text import html_escape, norm_key, two_places
from comptide.operators.asof import asof_nearest
from comptide.operators.changes import insert_new, null_safe_on
from comptide.operators.lookups import flatten_grid
from comptide.operators.temporal import covers_inclusive, in_force_at_end, is_live, overlaps
from comptide.operators.windows import dense_ids, latest_per_key
from comptide.session import checkpoint_root, new_work_path
from comptide.sources.sinks import newest_version, write_version
from comptide.sources.tables import Tables

MONEY = "decimal(25,10)"
DEFAULT_SCOPE = (("TERRITORY", "/DK/"),)
DEFAULT_REPORT_WINDOW = (_dt.date(2024, 1, 1), _dt.date(2024, 7, 1))
DEFAULT_COUNTRY = "AE"


def _live_versions(positions: DataFrame) -> DataFrame:
    return positions.filter(is_live())


# ----- runs and territory rows ----------------------------------------------------------------

def programs(territory_quotas: DataFrame) -> DataFrame:
    """One row per program with the attributes of its lowest tq_id row."""
    return latest_per_key(territory_quotas.select("program_id", "program_name", "program_start", "program_end",
                                                  (-F.col("tq_id")).alias("_neg_tq")),
                          ["program_id"], ["_neg_tq"]).drop("_neg_tq")


def register_quota_runs(territory_quotas: DataFrame, periods: DataFrame) -> DataFrame:
    """One pending run per program with the half-year its name points to."""
    progs = programs(territory_quotas)
    halves = periods.filter(is_live() & (F.col("period_type") == "half")).select(
        F.col("name").alias("half_name"), F.col("start_date").alias("_h_start"))
    half_prefix = (F.when(F.col("program_name").like("FY%H1%"), F.lit("HY1"))
                    .when(F.col("program_name").like("FY%H2%"), F.lit("HY2")))
    tagged = progs.withColumn("_half_prefix", half_prefix)
    j = tagged.join(F.broadcast(halves),
                    F.col("_half_prefix").isNotNull() & (F.col("_h_start") == F.col("program_start"))
                    & F.col("half_name").startswith(F.col("_half_prefix")), "left")
    runs = j.groupBy("program_id", "program_name", "program_start", "program_end").agg(
        F.min("half_name").alias("half_name"))
    numbered = dense_ids(runs, ["program_id"], 0, "run_key")
    return numbered.select("run_key", "program_id", "program_name", "program_start", "program_end", "half_name",
                           F.lit(K.STATUS_PENDING).cast("tinyint").alias("status"))


def territory_quota_rows(territory_quotas: DataFrame, positions: DataFrame) -> DataFrame:
    """Territory quotas linked to positions during their program.

    Quota and link windows must overlap the program; the position version
    is the live one in force at program end.
    """
    tq = territory_quotas.filter(
        F.col("position_id").isNotNull()
        & overlaps("program_start", "program_end", "tq_valid_from", "tq_valid_to")
        & overlaps("program_start", "program_end", "link_valid_from", "link_valid_to"))
    v = _live_versions(positions).select("position_id", F.col("name").alias("position_name"), "payee_id",
                                         "valid_from", "valid_to")
    return (tq.join(v, "position_id")
              .filter(in_force_at_end("valid_from", "valid_to", "program_end"))
              .select("tq_id", "program_id", "territory_id", "target", "position_id", "position_name",
                      "payee_id", "quota", "final_quota", "unit"))


def scope_quota_run(rows: DataFrame, territory_quotas: DataFrame, filters) -> DataFrame:
    """Rows passing a run's filters.

    No filters keep everything.  With a ``TERRITORY`` filter a row stays
    when any value is a substring of its territory path; otherwise when its
    position name equals a value.  Each row appears at most once.
    """
    filters = list(filters or [])
    if not filters:
        return rows
    spark = rows.sparkSession
    # The filter values are the run's own parameter list, so broadcasting them is bounded by it.
    values = spark.createDataFrame([(v,) for _, v in filters], "filter_value string")
    if any(c == "TERRITORY" for c, _ in filters):
        paths = rows.join(territory_quotas.select("tq_id", "territory_path"), "tq_id")
        kept = paths.join(F.broadcast(values), F.col("territory_path").contains(F.col("filter_value")), "left_semi")
        return kept.drop("territory_path")
    return rows.join(F.broadcast(values), F.col("position_name") == F.col("filter_value"), "left_semi")


def element_of(target) -> F.Column:
    """Quota element of a target: GP is reported as Profit; other targets as stored."""
    t = F.col(target) if isinstance(target, str) else target
    return F.when(t == "GP", F.lit("Profit")).otherwise(t)


def original_quotas(rows: DataFrame) -> DataFrame:
    """Summed final quota per program, position, element and unit (split not applied)."""
    g = rows.withColumn("element", element_of("target")).groupBy("program_id", "position_id", "element", "unit") \
            .agg(F.sum("final_quota").cast(MONEY).alias("value"))
    return g.select("program_id", "position_id", "element", "unit",
                    F.concat(F.lit("Q_"), F.col("element"), F.lit("_Original")).alias("quota_name"), "value")


def direct_report_counts(positions: DataFrame, a: _dt.date, b: _dt.date) -> DataFrame:
    """Live versions under each manager covering both ends of ``[a, b]``; 0 when none."""
    v = _live_versions(positions)
    counts = (v.filter(F.col("manager_id").isNotNull() & covers_inclusive("valid_from", "valid_to", F.lit(a), F.lit(b)))
               .groupBy(F.col("manager_id").alias("position_id")).agg(F.count(F.lit(1)).alias("reports")))
    ids = positions.select("position_id").distinct()
    return ids.join(counts, "position_id", "left").select(
        "position_id", F.coalesce(F.col("reports"), F.lit(0)).cast("long").alias("reports"))


def _pairs(quotas: DataFrame, progs: DataFrame) -> DataFrame:
    """The programs and positions that have a quota, with the program's window."""
    return quotas.select("program_id", "position_id").distinct().join(
        progs.select("program_id", "program_start", "program_end"), "program_id")


def program_report_counts(positions: DataFrame, progs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Direct reports over the program's window for each program and position in ``quotas``."""
    v = _live_versions(positions).select(F.col("manager_id").alias("position_id"), "valid_from", "valid_to")
    return (_pairs(quotas, progs).join(v, "position_id")
            .filter(covers_inclusive("valid_from", "valid_to", F.col("program_start"), F.col("program_end")))
            .groupBy("program_id", "position_id").agg(F.count(F.lit(1)).alias("reports")))


def lookup_cells(quota_minimums: DataFrame) -> DataFrame:
    """One value per (element, country, cycle); repeated rows are copies."""
    return quota_minimums.groupBy("element", "country", "cycle").agg(F.first("value").alias("value"))


def version_at_program_end(positions: DataFrame, progs: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each program and position in ``quotas``, the live position version in force at the program's end.

    The latest start counts when there are several.
    """
    at_end = _pairs(quotas, progs).join(_live_versions(positions), "position_id").filter(
        in_force_at_end("valid_from", "valid_to", F.col("program_end")))
    return latest_per_key(at_end.select("program_id", "position_id", "name", "plan_name", "country", "valid_from"),
                          ["program_id", "position_id"], ["valid_from"])


def minimum_quotas(original: DataFrame, territory_quotas: DataFrame, positions: DataFrame,
                   quota_minimums: DataFrame, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Minimum per position and element: lookup value times max(direct reports, 1).

    Country defaults to ``default_country``; cycle 1 for plans ending in
    ``_6``, else 2; the lookup value is truncated to an integer; a missing
    cell gives null.
    """
    progs = programs(territory_quotas)
    ver = version_at_program_end(positions, progs, original).select(
        "program_id", "position_id",
        F.coalesce(F.col("country"), F.lit(default_country)).alias("country"),
        F.when(F.col("plan_name").endswith("_6"), F.lit(1)).otherwise(F.lit(2)).alias("cycle"))
    reports = program_report_counts(positions, progs, original)
    cells = lookup_cells(quota_minimums)
    j = (original.select("program_id", "position_id", "element", "unit")
                 .join(ver, ["program_id", "position_id"], "left")
                 .join(reports, ["program_id", "position_id"], "left")
                 .join(cells, ["element", "country", "cycle"], "left"))
    factor = F.greatest(F.coalesce(F.col("reports"), F.lit(0)), F.lit(1))
    minimum = (F.col("value").cast("long") * factor).cast(MONEY)
    return j.select("program_id", "position_id", "element", "unit",
                    F.concat(F.lit("Q_"), F.col("element"), F.lit("_Minimum")).alias("quota_name"),
                    minimum.alias("minimum"))


def final_quotas(original: DataFrame, minimum: DataFrame) -> DataFrame:
    """The larger absolute value of original and minimum quota.

    ``greatest`` skips nulls, so the null cases are spelled out: a null
    minimum gives the original's absolute value, a null original gives null.
    """
    keys = ["program_id", "position_id", "element", "unit"]
    j = original.join(minimum.select(*keys, "minimum"), keys, "left")
    o, m = F.abs(F.col("value")), F.abs(F.col("minimum"))
    final = F.when(F.col("value").isNull(), F.lit(None)).when(F.col("minimum").isNull(), o) \
             .when(o >= m, o).otherwise(m)
    return j.select(*keys, F.concat(F.lit("Q_"), F.col("element"), F.lit("_Final")).alias("quota_name"),
                    final.cast(MONEY).alias("final"))


def quota_chain(t: Tables):
    """Territory rows, original, minimum and final quotas over all programs."""
    rows = territory_quota_rows(t["territory_quotas"], t["positions"])
    orig = original_quotas(rows)
    mins = minimum_quotas(orig, t["territory_quotas"], t["positions"], t["quota_minimums"])
    return rows, orig, mins, final_quotas(orig, mins)


# ----- versioned snapshot -----------------------------------------------------------------------

WINDOWS = (("quota_from", "quota_to"), ("tpos_from", "tpos_to"), ("t_valid_from", "t_valid_to"))


def versioned_quota_rows(runs: DataFrame, territory_quotas: DataFrame, positions: DataFrame) -> DataFrame:
    """Snapshot rows of every run: territory, quota and position link with their own windows.

    Territory windows span the territory's quota rows in its program; the
    territory must overlap the program and the quota and link must overlap
    the territory.  The position version is the live one in force at the
    link's end.
    """
    from comptide.plans.territories import territories
    r = runs.select("run_key", "program_id", "program_start", "program_end")
    tq = territory_quotas.filter(F.col("position_id").isNotNull()).select(
        "program_id", "territory_id", "target", F.col("tq_valid_from").alias("quota_from"),
        F.col("tq_valid_to").alias("quota_to"), "quota", "unit", "final_quota", "case_status",
        F.col("link_valid_from").alias("tpos_from"), F.col("link_valid_to").alias("tpos_to"), "split", "position_id")
    t = (r.join(territories(territory_quotas), "program_id")
          .filter(overlaps("program_start", "program_end", "t_valid_from", "t_valid_to")))
    v = _live_versions(positions).select("position_id", F.col("name").alias("position_name"), "payee_id",
                                         F.col("valid_from").alias("_p_from"), F.col("valid_to").alias("_p_to"))
    rows = (t.join(tq, ["program_id", "territory_id"])
             .filter(overlaps("t_valid_from", "t_valid_to", "quota_from", "quota_to")
                     & overlaps("t_valid_from", "t_valid_to", "tpos_from", "tpos_to"))
             .join(v, "position_id")
             .filter(in_force_at_end("_p_from", "_p_to", "tpos_to")))
    return rows.select("run_key", "territory_name", "t_valid_from", "t_valid_to", "target", "quota_from", "quota_to",
                       "quota", "unit", "final_quota", "case_status", "tpos_from", "tpos_to", "split",
                       "position_id", "position_name", "payee_id")


def close_previous_versions(snapshot: DataFrame, keys=("territory_name", "target", "position_name"),
                            run_col: str = "run_key", windows=WINDOWS) -> DataFrame:
    """End each run's rows where the next run holding the same key starts.

    For every key and run, the next higher run with rows for that key gives
    the latest start of each window.  A row's window ends are cut to those
    starts when every one of its windows still runs past them; otherwise
    the row is unchanged.  The latest run of a key stays open.
    """
    keys = list(keys)
    starts = snapshot.groupBy(*keys, run_col).agg(*[F.max(s).alias(f"_s_{s}") for s, _ in windows])
    nxt = Window.partitionBy(*keys).orderBy(run_col)
    following = starts.select(*keys, run_col, *[F.lead(f"_s_{s}").over(nxt).alias(f"_n_{s}") for s, _ in windows])
    j = snapshot.join(following, keys + [run_col], "left")
    cut = F.lit(True)
    for s, e in windows:
        cut = cut & F.coalesce(F.col(e) > F.col(f"_n_{s}"), F.lit(False))
    return j.withColumns({e: F.when(cut, F.col(f"_n_{s}")).otherwise(F.col(e)) for s, e in windows}) \
            .select(*snapshot.columns)


# ----- lookup grid ----------------------------------------------------------------------------

def minimum_lookup_grid(quota_minimums: DataFrame) -> DataFrame:
    """Every element × country × cycle of the lookup, null where the cell is missing."""
    grid = flatten_grid(quota_minimums, ["element", "country", "cycle"], "value")
    return grid.select("element", "country", F.col("cycle").cast("int"), F.col("value").cast(MONEY))


def _modified_ms(spark, path: str):
    """Latest modification time (ms) below ``path``, or None when it does not exist."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    it = fs.listFiles(p, True)
    latest = fs.getFileStatus(p).getModificationTime()
    while it.hasNext():
        latest = max(latest, it.next().getModificationTime())
    return latest


def _committed_builds(spark, cache_path: str) -> list[tuple[int, str]]:
    """(source time, path) of every completed build below ``cache_path``."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(cache_path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    builds = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("build=") \
                and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            builds.append((int(name[len("build="):].split("-", 1)[0]), st.getPath().toString()))
    return builds


def cached_minimum_grid(spark, source_path: str, cache_path: str) -> DataFrame:
    """The lookup grid, rebuilt only when the source changed after the newest cached build.

    Each build goes to its own new folder below ``cache_path``, named after
    the source's modification time, so an earlier build is never removed;
    the newest build that is at least as new as the source is read.
    """
    import uuid

    src_time = _modified_ms(spark, source_path)
    if src_time is None:
        raise FileNotFoundError(source_path)
    fresh = [b for b in _committed_builds(spark, cache_path) if b[0] >= src_time]
    if fresh:
        return spark.read.parquet(max(fresh)[1])
    from comptide.sources.schemas import SCHEMAS
    source = spark.read.schema(SCHEMAS["quota_minimums"]).parquet(source_path)
    path = f"{cache_path}/build={src_time}-{uuid.uuid4().hex[:12]}"
    minimum_lookup_grid(source).write.parquet(path)
    return spark.read.parquet(path)


# ----- plan documents and versions -------------------------------------------------------------

def _halves(periods: DataFrame) -> DataFrame:
    return periods.filter(is_live() & (F.col("period_type") == "half")).select(
        F.col("name").alias("half_name"), F.col("start_date").alias("half_start"), F.col("end_date").alias("half_end"))


def trace_plan_documents(documents: DataFrame, periods: DataFrame, runs: DataFrame, rows: DataFrame,
                         existing: DataFrame | None = None) -> DataFrame:
    """Trace rows linking each document and contained half-year to its newest run.

    The run is the highest run_key of that half whose program has a row for
    the document's position and started by the document's generation date.
    With ``existing`` trace rows, only unseen (document, half) pairs are
    added and pending rows take the document's current status.
    """
    halves = F.broadcast(_halves(periods))
    docs = documents.select("document_id", "position_id", "start_date", "end_date", "generated", "accepted",
                            norm_key("status").alias("status"))
    pairs = docs.join(halves, (F.col("half_start") >= F.col("start_date")) & (F.col("half_end") <= F.col("end_date")))
    run_pos = (rows.select("program_id", "position_id").distinct()
                   .join(runs.filter(F.col("half_name").isNotNull()).select("run_key", "program_id", "half_name",
                                                                          "program_start"), "program_id"))
    cand = (pairs.join(run_pos, ["position_id", "half_name"], "left")
                 .filter(F.col("run_key").isNull() | (F.col("program_start") <= F.to_date("generated"))))
    best = cand.groupBy("document_id", "half_name").agg(F.max("run_key").alias("run_key"))
    fresh = (pairs.select("document_id", "position_id", "half_name", "status", "accepted")
                  .join(best, ["document_id", "half_name"], "left")
                  .select("document_id", "position_id", "half_name", "run_key", "status", "accepted"))
    if existing is None:
        return fresh
    merged = insert_new(existing, fresh, ["document_id", "half_name"])
    current = docs.select("document_id", F.col("status").alias("_s"), F.col("accepted").alias("_a"))
    return (merged.join(current, "document_id", "left")
                  .withColumn("accepted", F.when(F.col("status") == "PENDING", F.col("_a")).otherwise(F.col("accepted")))
                  .withColumn("status", F.when(F.col("status") == "PENDING", F.col("_s")).otherwise(F.col("status")))
                  .select(*fresh.columns))


def stage_accepted_quotas(trace: DataFrame, final: DataFrame, runs: DataFrame, periods: DataFrame,
                          positions: DataFrame, territory_quotas: DataFrame) -> DataFrame:
    """Final quota rows of accepted documents, numbered by quota and position name."""
    accepted = trace.filter((F.col("status") == "ACCEPTED") & F.col("run_key").isNotNull())
    halves = _halves(periods)
    names = version_at_program_end(positions, programs(territory_quotas), final).select(
        "program_id", "position_id", F.col("name").alias("position_name"))
    rows = (accepted.join(runs.select("run_key", "program_id"), "run_key")
                    .join(final, ["program_id", "position_id"])
                    .join(names, ["program_id", "position_id"], "left")
                    .join(halves, "half_name"))
    staged = rows.select("document_id", "half_name", "element", "unit", "quota_name", "position_name",
                         F.col("final").alias("value"), F.col("half_start").alias("valid_from"),
                         F.col("half_end").alias("valid_to"),
                         F.lit(K.STATUS_PENDING).cast("tinyint").alias("status"))
    return dense_ids(staged, ["quota_name", "position_name", "document_id", "half_name", "element", "unit"],
                     0, "stage_seq")


def mark_trace_done(trace: DataFrame, staged: DataFrame) -> DataFrame:
    """Trace rows used by a staging run become done."""
    used = staged.select("document_id", "half_name").distinct().withColumn("_used", F.lit(True))
    return (trace.join(used, ["document_id", "half_name"], "left")
                 .withColumn("status", F.when(F.col("_used"), F.lit("DONE")).otherwise(F.col("status")))
                 .drop("_used"))


def open_end() -> Column:
    """The end of versions still active; like all times of these tables it has no zone."""
    return F.lit(str(K.OPEN_END)).cast("timestamp_ntz")


def activate_versions(snapshot: DataFrame, acceptances: DataFrame, scope, version: str = "run_key") -> DataFrame:
    """Active windows of versions after applying acceptances in time order.

    ``snapshot`` has one row per ``scope + [version]``; ``acceptances`` has
    ``scope + [version, accepted]``.  A version's earliest acceptance starts
    it; the next accepted version of the same scope ends it; the last one
    stays active until the open end.  Never-accepted versions stay inactive
    with null windows.  The same function serves quota, account and product
    snapshots.
    """
    scope = list(scope)
    first = acceptances.groupBy(*scope, version).agg(F.min("accepted").alias("active_start"))
    w = Window.partitionBy(*scope).orderBy("active_start", version)
    windows = first.withColumn("active_end", F.coalesce(F.lead("active_start").over(w), open_end()))
    out = snapshot.join(windows, scope + [version], "left")
    return out.withColumn("is_active", F.coalesce(F.col("active_end") == open_end(), F.lit(False)))


def activate_quota_versions(trace: DataFrame) -> DataFrame:
    t = trace.filter(F.col("run_key").isNotNull())
    snapshot = t.select("position_id", "half_name", "run_key").distinct()
    acc = t.filter((F.col("status") == "ACCEPTED") & F.col("accepted").isNotNull()).select(
        "position_id", "half_name", "run_key", "accepted")
    return activate_versions(snapshot, acc, ["position_id", "half_name"]).select(
        "position_id", "half_name", "run_key", "is_active", "active_start", "active_end")


def accept_quota_items(trace: DataFrame, final: DataFrame, runs: DataFrame) -> DataFrame:
    """Item-level acceptance: each accepted quota item activates the newest run's row.

    An item is a position's quota (element and unit) for a half-year.  An
    acceptance names the item through its document, whichever run that was
    made for: the newest run's row of the item opens, older active rows close.
    """
    t = trace.filter(F.col("run_key").isNotNull())
    item = ["position_id", "half_name", "element", "unit"]
    items = (runs.filter(F.col("half_name").isNotNull()).select("run_key", "program_id", "half_name")
                 .join(final.select("program_id", "position_id", "element", "unit", "quota_name"), "program_id")
                 .join(t.select("position_id", "half_name").distinct(), ["position_id", "half_name"], "left_semi")
                 .drop("program_id"))
    newest = items.groupBy(*item).agg(F.max("run_key").alias("newest"))
    accepted = (t.filter((F.col("status") == "ACCEPTED") & F.col("accepted").isNotNull())
                 .select("position_id", "half_name", "run_key", "accepted")
                 .join(items, ["position_id", "half_name", "run_key"]).drop("quota_name", "run_key"))
    acc = accepted.join(newest, null_safe_on(accepted, newest, item)).select(
        *[accepted[c] for c in item], F.col("newest").alias("run_key"), "accepted")
    return activate_versions(items, acc, item).select(
        "position_id", "half_name", "element", "unit", "quota_name", "run_key", "is_active",
        "active_start", "active_end")


def latest_quota_snapshot(trace: DataFrame, final: DataFrame, runs: DataFrame) -> DataFrame:
    """Final quotas of the newest run per position and half-year."""
    newest = (trace.filter(F.col("run_key").isNotNull())
                   .groupBy("position_id", "half_name").agg(F.max("run_key").alias("run_key")))
    return (newest.join(runs.select("run_key", "program_id"), "run_key")
                  .join(final, ["program_id", "position_id"])
                  .select("position_id", "half_name", "run_key", "element", "unit", "final"))


QUOTA = ["element", "unit", "quota_name"]


def changed_quotas(staged: DataFrame, trace: DataFrame, final: DataFrame, runs: DataFrame) -> DataFrame:
    """Staged rows whose value differs from the quota in force just before their own acceptance.

    That is the quota of the version accepted last before it for the same position and
    half-year.  Rows without such a version, or whose quota it lacks, are new and count as
    changed.
    """
    accepted = trace.filter((F.col("status") == "ACCEPTED") & F.col("run_key").isNotNull())
    before = Window.partitionBy("position_id", "half_name").orderBy("accepted", "run_key", "document_id")
    earlier = (accepted.withColumn("run_key", F.lag("run_key").over(before))
                       .select("document_id", "half_name", "position_id", "run_key")
                       .join(runs.select("run_key", "program_id"), "run_key")
                       .join(final, ["program_id", "position_id"])
                       .select("document_id", "half_name", *QUOTA, F.col("final").alias("value")))
    keys = ["document_id", "half_name", *QUOTA, "value"]
    return staged.join(earlier, null_safe_on(staged, earlier, keys), "left_anti")


# ----- reports --------------------------------------------------------------------------------

def quota_breakdown(territory_quotas: DataFrame, positions: DataFrame) -> DataFrame:
    """Program → territory → quota → position rows, keeping unmatched parts."""
    v = _live_versions(positions).select("position_id", "name", "valid_from", "valid_to")
    tq = territory_quotas.select("tq_id", "program_name", "program_start", "program_end", "territory_path",
                                 "target", "quota", "final_quota", "position_id", "split")
    cand = (tq.select("tq_id", "position_id", "program_start", "program_end").join(v, "position_id")
              .filter(overlaps("program_start", "program_end", "valid_from", "valid_to")))
    best = cand.groupBy("tq_id").agg(F.max_by("name", F.struct("valid_from", "name")).alias("position_name"))
    return tq.join(best, "tq_id", "left").select(
        "tq_id", "program_name", "territory_path", "target", "quota", "final_quota", "position_name", "split")


def document_status(documents: DataFrame, positions: DataFrame) -> DataFrame:
    """Document status with its position's name and title as of the document's end."""
    v = _live_versions(positions).select("position_id", "name", "title", "valid_from", "valid_to")
    d = documents.select("document_id", "position_id", "end_date", "status", "generated", "accepted")
    cand = (d.select("document_id", "position_id", "end_date").join(v, "position_id")
             .filter(in_force_at_end("valid_from", "valid_to", "end_date")))
    best = cand.groupBy("document_id").agg(F.max_by(F.struct("name", "title"), "valid_from").alias("_v"))
    return d.join(best, "document_id", "left").select(
        "document_id", "position_id", F.col("_v.name").alias("position_name"), F.col("_v.title").alias("title"),
        norm_key("status").alias("status"), "generated", "accepted")


def batch_time(col) -> F.Column:
    """The yyyyMMdd_HHmmss time formed by a batch name's last two '_' parts."""
    c = F.col(col) if isinstance(col, str) else col
    stamp = F.substring_index(c, "_", -2)
    return F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz")


def batch_for_document(documents: DataFrame) -> DataFrame:
    """Latest batch of the document's position whose embedded time is not after generation."""
    d = documents.select("document_id", "position_id", "generated", "batch")
    events = (d.select("position_id", batch_time("batch").alias("t"), "batch")
               .filter(F.col("t").isNotNull())
               .groupBy("position_id", "t").agg(F.max("batch").alias("batch")))
    probes = d.select("position_id", F.col("generated").alias("t"))
    near = asof_nearest(probes, events, ["position_id"], "t", "batch", direction="backward", inclusive=True,
                        out="_batch").withColumnRenamed("t", "generated")
    return (d.join(near, ["position_id", "generated"], "left")
             .select("document_id", "position_id", F.col("_batch").alias("batch")))


def _html_rows(cells) -> F.Column:
    return F.concat(F.lit("<tr>"), *[F.concat(F.lit("<td>"), c, F.lit("</td>")) for c in cells], F.lit("</tr>"))


def quota_statements(staged: DataFrame, positions: DataFrame) -> DataFrame:
    """One HTML table of accepted final quotas per live position name."""
    frag = _html_rows([html_escape("quota_name"), html_escape("position_name"),
                       html_escape(F.coalesce(two_places("value"), F.lit("")))])
    rows = staged.filter(F.col("position_name").isNotNull()).select(
        "position_name", F.struct(F.col("quota_name"), F.col("value"), frag.alias("html")).alias("r"))
    tables = rows.groupBy("position_name").agg(
        F.concat(F.lit("<table>"), F.array_join(F.transform(F.array_sort(F.collect_list("r")), lambda x: x["html"]), ""),
                 F.lit("</table>")).alias("html"))
    names = _live_versions(positions).select(F.col("name").alias("position_name")).distinct()
    return names.join(tables, "position_name", "left").select(
        "position_name", F.coalesce(F.col("html"), F.lit("No accepted quota found")).alias("html"))


def lookup_statements(grid: DataFrame) -> DataFrame:
    """One HTML table of the lookup per element: countries by cycle, values to two places."""
    frag = _html_rows([F.col("country"), F.col("cycle").cast("string"),
                       F.coalesce(two_places("value"), F.lit(""))])
    rows = grid.select("element", F.struct("country", "cycle", frag.alias("html")).alias("r"))
    return rows.groupBy("element").agg(
        F.concat(F.lit("<table>"), F.array_join(F.transform(F.array_sort(F.collect_list("r")), lambda x: x["html"]), ""),
                 F.lit("</table>")).alias("html"))


# ----- whole job ------------------------------------------------------------------------------

def _quota_snapshot(t: Tables, runs: DataFrame) -> DataFrame:
    """Final quotas and minimums of each run in ``runs``."""
    asked = t["territory_quotas"].join(runs.select("program_id").distinct(), "program_id", "left_semi")
    orig = original_quotas(territory_quota_rows(asked, t["positions"]))
    mins = minimum_quotas(orig, asked, t["positions"], t["quota_minimums"])
    keys = ["program_id", "position_id", "element", "unit"]
    return (final_quotas(orig, mins).join(runs.select("run_key", "program_id"), "program_id")
            .join(mins.select(*keys, "minimum"), keys, "left"))


def sync_quotas(t: Tables, out: str) -> DataFrame:
    """Run every pending run: expand, compute original, minimum and final quotas, snapshot, record status.

    All runs are computed together.  Only if that fails, each is computed by itself, and
    those that fail again are marked so, with the first line of the error.  Quotas without
    a minimum in the lookup are normal; the message counts them.  Below ``out`` the job also
    writes the trace of plan documents, the accepted quotas, those of them that changed, and
    the activated versions.  Returns the run table.
    """
    spark = t.spark
    runs = quota_runs(t)
    pending = runs.filter(F.col("status") == K.STATUS_PENDING)
    failed: list[tuple[int, str]] = []
    try:
        snap = write_version(_quota_snapshot(t, pending), f"{out}/quota_snapshot")
    except PySparkException:
        parts = []
        for run in pending.select("run_key").orderBy("run_key").toLocalIterator():
            try:
                parts.append(write_version(_quota_snapshot(t, pending.filter(F.col("run_key") == run.run_key)),
                                           f"{out}/quota_snapshot_by_run"))
            except PySparkException as error:
                failed.append((run.run_key, str(error).splitlines()[0]))
        snap = reduce(DataFrame.unionByName, parts) if parts else _quota_snapshot(t, pending.limit(0))
    errors = spark.createDataFrame(failed, "run_key long, error string")
    done = t.with_table("territory_quotas", t["territory_quotas"].join(
        runs.join(errors, "run_key").select("program_id"), "program_id", "left_anti")) if failed else t
    trace, final, staged = _staged(done)
    trace = write_version(trace, f"{out}/trace")
    staged = write_version(staged, f"{out}/staged_quotas")
    write_version(changed_quotas(staged, trace, final, quota_runs(t)), f"{out}/changed_quotas")
    write_version(activate_quota_versions(trace), f"{out}/quota_versions")
    per_run = snap.groupBy("run_key").agg(F.count(F.lit(1)).alias("quota_rows"),
                                          F.count_if(F.col("minimum").isNull()).alias("_missing"))
    missing = F.when(F.col("_missing") > 0, F.format_string("%d quota rows without a minimum lookup cell", F.col("_missing")))
    result = (runs.join(per_run, "run_key", "left").join(errors, "run_key", "left").select(
        "run_key", "program_id", "program_name", "program_start", "program_end", "half_name",
        F.when(F.col("error").isNotNull(), K.STATUS_FAILED).otherwise(K.STATUS_DONE).cast("tinyint").alias("status"),
        F.coalesce("error", missing).alias("message"), F.coalesce(F.col("quota_rows"), F.lit(0)).alias("quota_rows")))
    return write_version(result, f"{out}/runs")


# ----- jobs over a folder of tables -------------------------------------------------------------

def quota_runs(t: Tables) -> DataFrame:
    """The numbered quota runs of these tables, built once and shared by the steps of a job."""
    return t.derived("quota_runs", lambda x: register_quota_runs(x["territory_quotas"], x["periods"]))


def _trace(t: Tables, rows: DataFrame | None = None) -> DataFrame:
    rows = rows if rows is not None else territory_quota_rows(t["territory_quotas"], t["positions"])
    return trace_plan_documents(t["plan_documents"], t["periods"], quota_runs(t), rows)


def run_register_quota_runs(spark, base: str) -> DataFrame:
    return quota_runs(Tables(spark, base))


def run_territory_quota_rows(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return territory_quota_rows(t["territory_quotas"], t["positions"])


def run_scope_quota_run(spark, base: str, filters=DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, base)
    rows = territory_quota_rows(t["territory_quotas"], t["positions"])
    return scope_quota_run(rows, t["territory_quotas"], filters).select("tq_id")


def run_original_quotas(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return original_quotas(territory_quota_rows(t["territory_quotas"], t["positions"]))


def run_direct_report_counts(spark, base: str, window=DEFAULT_REPORT_WINDOW) -> DataFrame:
    return direct_report_counts(Tables(spark, base)["positions"], *window)


def run_minimum_quotas(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quota_chain(t)[2]


def run_final_quotas(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quota_chain(t)[3]


def run_minimum_lookup_grid(spark, base: str, cache: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    import hashlib
    key = hashlib.sha1(t.path("quota_minimums").encode()).hexdigest()[:16]
    cache = cache or f"{checkpoint_root(spark)}/comptide/cache/minimum_lookup_grid/{key}"
    return cached_minimum_grid(spark, t.path("quota_minimums"), cache)


def run_trace_plan_documents(spark, base: str, out: str | None = None) -> DataFrame:
    """Trace all plan documents; the table ``trace`` below ``out`` gets a new version.

    A later run into the same ``out`` adds unseen documents and half-years and refreshes
    pending rows.
    """
    t = Tables(spark, base)
    path = f"{out or new_work_path(spark, 'trace_plan_documents')}/trace"
    before = newest_version(spark, path)
    rows = territory_quota_rows(t["territory_quotas"], t["positions"])
    return write_version(trace_plan_documents(t["plan_documents"], t["periods"], quota_runs(t), rows,
                                              spark.read.parquet(before) if before else None), path)


def _staged(t: Tables):
    rows, orig, mins, final = quota_chain(t)
    trace = _trace(t, rows)
    return trace, final, stage_accepted_quotas(trace, final, quota_runs(t), t["periods"], t["positions"],
                                               t["territory_quotas"])


def run_stage_accepted_quotas(spark, base: str, out: str | None = None) -> DataFrame:
    """Stage accepted quotas and write the trace with the used rows marked done."""
    t = Tables(spark, base)
    trace, final, staged = _staged(t)
    out = out or new_work_path(spark, "stage_accepted_quotas")
    staged = write_version(staged, f"{out}/stage_quotas")
    write_version(mark_trace_done(trace, staged), f"{out}/trace")
    return staged


def run_activate_quota_versions(spark, base: str, out: str | None = None) -> DataFrame:
    """Activate accepted versions and write the new quota snapshot table."""
    t = Tables(spark, base)
    out = out or new_work_path(spark, "activate_quota_versions")
    return write_version(activate_quota_versions(_trace(t)), f"{out}/quota_versions")


def run_accept_quota_items(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    rows, orig, mins, final = quota_chain(t)
    return accept_quota_items(_trace(t, rows), final, quota_runs(t))


def run_latest_quota_snapshot(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    rows, orig, mins, final = quota_chain(t)
    return latest_quota_snapshot(_trace(t, rows), final, quota_runs(t))


def run_changed_quotas(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    trace, final, staged = _staged(t)
    return changed_quotas(staged, trace, final, quota_runs(t))


def run_close_previous_quota_versions(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return close_previous_versions(versioned_quota_rows(quota_runs(t), t["territory_quotas"], t["positions"]))


def run_quota_breakdown(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quota_breakdown(t["territory_quotas"], t["positions"])


def run_document_status(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return document_status(t["plan_documents"], t["positions"])


def run_batch_for_document(spark, base: str) -> DataFrame:
    return batch_for_document(Tables(spark, base)["plan_documents"])


def run_quota_statements(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quota_statements(_staged(t)[2], t["positions"])


def run_lookup_statements(spark, base: str) -> DataFrame:
    return lookup_statements(minimum_lookup_grid(Tables(spark, base)["quota_minimums"]))


def run_sync_quotas(spark, base: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return sync_quotas(t, out or new_work_path(spark, "sync_quotas"))
