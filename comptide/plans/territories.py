"""Territory coverage: the accounts and products each quota run hands to a position.

A quota run covers a program's territories.  Every territory carries
accounts and products through link tables with their own validity windows,
and positions through position links.  Each hop keeps only rows whose
half-open windows overlap the previous hop:

    run (program window) -> territory -> account or product link
                         -> position link -> position version

Territory windows span the territory's quota rows within its program.  The
territory-to-position side is small (a few positions per territory), so
it is broadcast behind a row-count check; account and product links are the
large side and stay partitioned.  Coverage is reported as counts per run,
territory and position (with the number of product-account pairs) rather
than by listing every pair, which would grow quadratically within one
territory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptide.operators.temporal import is_live, overlaps


def territories(territory_quotas: DataFrame) -> DataFrame:
    """One row per program and territory; its window spans the territory's quota rows."""
    return territory_quotas.groupBy("program_id", "territory_id").agg(
        F.min("territory_name").alias("territory_name"),
        F.min("territory_path").alias("territory_path"),
        F.min("tq_valid_from").alias("t_valid_from"),
        F.max("tq_valid_to").alias("t_valid_to"))


def territory_position_links(territory_quotas: DataFrame) -> DataFrame:
    """Distinct position links of each program's territories with their windows."""
    return (territory_quotas.filter(F.col("position_id").isNotNull())
                            .select("program_id", "territory_id", "position_id",
                                    F.col("link_valid_from").alias("tpos_valid_from"),
                                    F.col("link_valid_to").alias("tpos_valid_to"))
                            .distinct())


def run_territory_positions(runs: DataFrame, territory_quotas: DataFrame, positions: DataFrame) -> DataFrame:
    """Run -> territory -> position link -> live position version, every hop by overlap."""
    r = runs.select("run_key", "program_id", "half_name", "program_start", "program_end")
    t = (r.join(territories(territory_quotas), "program_id")
          .filter(overlaps("program_start", "program_end", "t_valid_from", "t_valid_to")))
    tp = (t.join(territory_position_links(territory_quotas), ["program_id", "territory_id"])
           .filter(overlaps("t_valid_from", "t_valid_to", "tpos_valid_from", "tpos_valid_to")))
    v = positions.filter(is_live()).select("position_id", F.col("name").alias("position_name"),
                                           F.col("valid_from").alias("pos_valid_from"),
                                           F.col("valid_to").alias("pos_valid_to"))
    return (tp.join(v, "position_id")
              .filter(overlaps("tpos_valid_from", "tpos_valid_to", "pos_valid_from", "pos_valid_to"))
              .select("run_key", "half_name", "territory_id", "territory_name", "t_valid_from", "t_valid_to",
                      "position_id", "position_name", "pos_valid_from", "pos_valid_to"))


def territory_items(runs: DataFrame, territory_quotas: DataFrame, positions: DataFrame, item_links: DataFrame) -> DataFrame:
    """Accounts or products per run, territory and position, from the links that existed when the run was made.

    A link counts when its window overlaps the territory's.  Which links a run sees is settled per
    territory, before positions multiply the rows.
    """
    asked = runs.select("run_key", "program_id", "run_at").join(
        territory_quotas.select("program_id", "territory_id").distinct(), "program_id")
    links = (item_links.join(asked, "territory_id")
             .filter((F.col("created") <= F.col("run_at")) & (F.col("remove_date") > F.col("run_at")))
             .select("run_key", "territory_id", F.col("valid_from").alias("link_valid_from"),
                     F.col("valid_to").alias("link_valid_to"), "item", "from_parent", "category", "source"))
    tpos = run_territory_positions(runs, territory_quotas, positions)
    return (links.join(tpos, ["run_key", "territory_id"])
                 .filter(overlaps("t_valid_from", "t_valid_to", "link_valid_from", "link_valid_to"))
                 .select(*tpos.columns, "link_valid_from", "link_valid_to", "item", "from_parent", "category", "source"))


def coverage_matrix(accounts: DataFrame, products: DataFrame, final_quotas: DataFrame | None = None,
                    runs: DataFrame | None = None, per_position: bool = True) -> DataFrame:
    """Product by account coverage per run and territory (and position).

    Each group reports its distinct products, distinct accounts and the
    number of product-account pairs they span.  With ``per_position`` and
    final quotas (plus the runs that map a run to its program), each
    position's group also carries its final quota names and values as a
    sorted list.
    """
    keys = ["run_key", "territory_id"] + (["position_id"] if per_position else [])
    a = accounts.groupBy(*keys).agg(F.count_distinct("account_id").alias("accounts"))
    p = products.groupBy(*keys).agg(F.count_distinct("product_id").alias("products"))
    out = (a.join(p, keys, "full")
            .fillna(0, ["accounts", "products"])
            .withColumn("pairs", F.col("accounts") * F.col("products")))
    if per_position and final_quotas is not None and runs is not None:
        q = (final_quotas.join(runs.select("run_key", "program_id"), "program_id")
                         .groupBy("run_key", "position_id")
                         .agg(F.array_sort(F.collect_list(F.struct("quota_name", "unit", "final"))).alias("quotas")))
        out = out.join(q, ["run_key", "position_id"], "left")
    return out


def current_quotas(quotas: DataFrame, variables: DataFrame, assignments: DataFrame, fixed_values: DataFrame,
                   positions: DataFrame, periods: DataFrame) -> DataFrame:
    """Quota values in force per position and period.

    A quota names variables; a variable is assigned to a position version
    (the assignment starts with the version); an assignment holds fixed
    values per period type.  Each hop overlaps the previous one.  The
    position version must start before the fixed value ends and last at
    least as long; the value is reported for every live period of its
    period type and the quota's calendar that overlaps the value's window.

    Inputs: quotas (quota_id, quota_name, unit, calendar, valid_from,
    valid_to, remove_date); variables (variable_id, quota_id, valid_from,
    valid_to, remove_date); assignments (assignment_id, variable_id,
    position_id, valid_from, valid_to, remove_date); fixed_values
    (assignment_id, period_type, value, valid_from, valid_to, remove_date).
    """
    q = quotas.filter(is_live()).select("quota_id", "quota_name", "unit", "calendar",
                                        F.col("valid_from").alias("q_from"), F.col("valid_to").alias("q_to"))
    v = variables.filter(is_live()).select("variable_id", "quota_id", F.col("valid_from").alias("v_from"),
                                           F.col("valid_to").alias("v_to"))
    a = assignments.filter(is_live()).select("assignment_id", "variable_id", "position_id",
                                             F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to"))
    fv = fixed_values.filter(is_live()).select("assignment_id", "period_type", "value",
                                               F.col("valid_from").alias("f_from"), F.col("valid_to").alias("f_to"))
    pos = positions.filter(is_live()).select("position_id", F.col("name").alias("position_name"),
                                             F.col("valid_from").alias("p_from"), F.col("valid_to").alias("p_to"))
    per = periods.filter(is_live()).select(F.col("name").alias("period_name"), "period_type", "calendar",
                                           "start_date", "end_date")
    chain = (fv.join(a, "assignment_id").filter(overlaps("f_from", "f_to", "a_from", "a_to"))
               .join(v, "variable_id").filter(overlaps("a_from", "a_to", "v_from", "v_to"))
               .join(q, "quota_id")
               .filter(overlaps("v_from", "v_to", "q_from", "q_to"))
               .join(pos, "position_id")
               .filter((F.col("a_from") == F.col("p_from"))
                       & (F.col("p_from") < F.col("f_to")) & (F.col("p_to") >= F.col("f_to"))))
    with_period = (chain.join(per, ["period_type", "calendar"])
                        .filter(overlaps("f_from", "f_to", "start_date", "end_date")))
    return with_period.select("position_id", "position_name", "quota_name", "unit", "period_type", "period_name",
                              "start_date", "end_date", "value")
