"""Territory coverage and quotas through variables, on hand-built rows (all keys and names are made up)."""

from pyspark.sql import functions as F

from comptide.plans import coverage, coverage_sql
from comptide.plans import territories as tr
from tests.builders import D, T, make
from tests.oracle import assert_same

OPEN = D(2200, 1, 1)
GONE = D(2020, 1, 1)


def _runs(spark):
    return spark.createDataFrame(
        [(1, 10, "HY1 2024", D(2024, 1, 1), D(2024, 7, 1))],
        "run_key long, program_id long, half_name string, program_start date, program_end date")


def _tq(spark):
    base = dict(program_id=10, program_name="FY2024 H1 X", program_start=D(2024, 1, 1), program_end=D(2024, 7, 1),
                territory_name="T-1", territory_path="R/DK/T1", target="Revenue", quota=1, final_quota=1,
                unit="EUR", split=1)
    rows = [
        dict(base, tq_id=1, territory_id=100, tq_valid_from=D(2024, 1, 1), tq_valid_to=D(2024, 4, 1),
             position_id=7, link_valid_from=D(2024, 1, 1), link_valid_to=OPEN),
        dict(base, tq_id=2, territory_id=100, tq_valid_from=D(2024, 2, 1), tq_valid_to=D(2024, 7, 1),
             position_id=8, link_valid_from=D(2023, 1, 1), link_valid_to=D(2023, 12, 31)),   # link ends before
        dict(base, tq_id=3, territory_id=100, tq_valid_from=D(2024, 1, 1), tq_valid_to=D(2024, 7, 1),
             position_id=None, link_valid_from=D(2024, 1, 1), link_valid_to=OPEN),           # no position
        dict(base, tq_id=4, territory_id=200, territory_name="T-2", tq_valid_from=D(2024, 7, 1),
             tq_valid_to=D(2024, 12, 1), position_id=7, link_valid_from=D(2024, 1, 1), link_valid_to=OPEN),
    ]
    return make(spark, "territory_quotas", rows)


def _positions(spark):
    base = dict(payee_id=1, title="Seller", plan_name="P_6", unit_id=1, is_last=True)
    return make(spark, "positions", [
        dict(base, position_id=7, name="SP-7", valid_from=D(2023, 1, 1), valid_to=OPEN, remove_date=OPEN),
        dict(base, position_id=7, name="SP-7-old", valid_from=D(2022, 1, 1), valid_to=D(2023, 1, 1),
             remove_date=OPEN),
        dict(base, position_id=8, name="SP-8", valid_from=D(2023, 1, 1), valid_to=OPEN, remove_date=OPEN),
        dict(base, position_id=7, name="SP-7-removed", valid_from=D(2023, 1, 1), valid_to=OPEN, remove_date=GONE),
    ])


def test_territory_window_spans_its_quota_rows(spark):
    t = {(r.program_id, r.territory_id): (r.t_valid_from, r.t_valid_to)
         for r in tr.territories(_tq(spark)).collect()}
    assert t == {(10, 100): (D(2024, 1, 1), D(2024, 7, 1)), (10, 200): (D(2024, 7, 1), D(2024, 12, 1))}


def test_every_hop_must_overlap(spark):
    rows = tr.run_territory_positions(_runs(spark), _tq(spark), _positions(spark)).collect()
    # Territory 200 starts when the program ends; position 8's link ended before the territory;
    # the removed version and the version that ended in 2023 do not overlap or are not live.
    assert sorted((r.territory_id, r.position_id, r.position_name) for r in rows) == [(100, 7, "SP-7")]


LINKS = ("territory_id long, kind string, item string, valid_from date, valid_to date, created timestamp_ntz, "
         "remove_date timestamp_ntz, from_parent boolean, category string, source string")


def _links(spark, rows):
    """Links that were there all the time unless a row says otherwise."""
    return spark.createDataFrame([(t, "ACCOUNT", item, a, b, *(seen or (T(2020, 1, 1), T(2200, 1, 1))), *rest)
                                  for t, item, a, b, seen, *rest in rows], LINKS)


def test_items_need_overlapping_links_that_the_run_saw(spark):
    links = _links(spark, [
        (100, "A-1", D(2023, 1, 1), D(2024, 1, 1), None, False, None, None),    # ends when the territory starts
        (100, "A-2", D(2023, 1, 1), D(2024, 1, 2), None, False, "C1", "S"),     # one day of overlap
        (100, "A-3", D(2024, 6, 30), OPEN, None, True, None, None),
        (300, "A-4", D(2024, 1, 1), OPEN, None, False, None, None),             # territory not in any run
        (100, "A-5", D(2024, 1, 1), OPEN, (T(2024, 2, 1), T(2200, 1, 1)), False, None, None),  # created with the run
        (100, "A-6", D(2024, 1, 1), OPEN, (T(2024, 2, 2), T(2200, 1, 1)), False, None, None),  # created after it
        (100, "A-7", D(2024, 1, 1), OPEN, (T(2020, 1, 1), T(2024, 2, 1)), False, None, None),  # removed with the run
    ])
    runs = _runs(spark).withColumn("run_at", F.lit(T(2024, 2, 1)).cast("timestamp_ntz"))
    got = tr.territory_items(runs, _tq(spark), _positions(spark), links).collect()
    assert sorted((r["item"], r.position_name, r.from_parent, r.category) for r in got) == [
        ("A-2", "SP-7", False, "C1"), ("A-3", "SP-7", True, None), ("A-5", "SP-7", False, None)]


def test_coverage_counts_pairs_and_keeps_one_sided_groups(spark):
    acc = spark.createDataFrame([(1, 100, 7, "A-1"), (1, 100, 7, "A-2"), (1, 100, 7, "A-2"), (1, 200, 7, "A-9")],
                                "run_key long, territory_id long, position_id long, account_id string")
    prd = spark.createDataFrame([(1, 100, 7, "P1"), (1, 100, 7, "P2"), (1, 100, 7, "P3")],
                                "run_key long, territory_id long, position_id long, product_id string")
    got = {(r.territory_id, r.position_id): (r.accounts, r.products, r.pairs)
           for r in tr.coverage_matrix(acc, prd).collect()}
    assert got == {(100, 7): (2, 3, 6), (200, 7): (1, 0, 0)}
    per_territory = tr.coverage_matrix(acc, prd, per_position=False)
    assert "position_id" not in per_territory.columns


def test_current_quotas_follow_variables_assignments_and_versions(spark):
    quotas = spark.createDataFrame([(1, "Q_Revenue_Final", "EUR", "Cal", D(2000, 1, 1), OPEN, OPEN)],
                                   "quota_id long, quota_name string, unit string, calendar string, "
                                   "valid_from date, valid_to date, remove_date date")
    variables = spark.createDataFrame([(11, 1, D(2000, 1, 1), OPEN, OPEN)],
                                      "variable_id long, quota_id long, valid_from date, valid_to date, "
                                      "remove_date date")
    assignments = spark.createDataFrame(
        [(21, 11, 7, D(2023, 1, 1), OPEN, OPEN),
         (22, 11, 7, D(2022, 6, 1), OPEN, OPEN)],   # starts on no version's start
        "assignment_id long, variable_id long, position_id long, valid_from date, valid_to date, remove_date date")
    fixed = spark.createDataFrame(
        [(21, "half", 100.0, D(2024, 1, 1), D(2024, 7, 1), OPEN),
         (21, "half", 200.0, D(2024, 1, 1), D(2024, 7, 1), GONE),     # removed value
         (22, "half", 300.0, D(2024, 1, 1), D(2024, 7, 1), OPEN)],
        "assignment_id long, period_type string, value double, valid_from date, valid_to date, remove_date date")
    periods = make(spark, "periods", [
        dict(period_id=1, name="HY1 2024", calendar="Cal", period_type="half", start_date=D(2024, 1, 1),
             end_date=D(2024, 7, 1), remove_date=OPEN),
        dict(period_id=2, name="HY2 2024", calendar="Cal", period_type="half", start_date=D(2024, 7, 1),
             end_date=D(2025, 1, 1), remove_date=OPEN),
        dict(period_id=3, name="Q1 2024", calendar="Cal", period_type="quarter", start_date=D(2024, 1, 1),
             end_date=D(2024, 4, 1), remove_date=OPEN),
        dict(period_id=4, name="HY1 2024", calendar="Other", period_type="half", start_date=D(2024, 1, 1),
             end_date=D(2024, 7, 1), remove_date=OPEN)])
    got = tr.current_quotas(quotas, variables, assignments, fixed, _positions(spark), periods) \
            .select("position_name", "quota_name", "period_name", F.col("value").cast("double").alias("v")).collect()
    assert [tuple(r) for r in got] == [("SP-7", "Q_Revenue_Final", "HY1 2024", 100.0)]


def test_changes_and_tree_match_reference_sql(spark, sf001):
    assert assert_same(coverage.run_coverage_changes(spark, sf001), sf001, coverage_sql.COVERAGE_CHANGES_SQL)
    assert assert_same(coverage.run_tree_coverage(spark, sf001), sf001, coverage_sql.TREE_COVERAGE_SQL)


def test_tree_of_three_levels_counts_shared_accounts_once(spark):
    base = dict(program_id=1, program_name="P", program_start=D(2024, 1, 1), program_end=D(2024, 7, 1), territory_name="T",
                target="Revenue", quota=1, unit="EUR", split=1)
    paths = {1: "R/DK/T1", 2: "R/DK/T2", 3: "R/SE/T3", 4: "R"}
    tq = make(spark, "territory_quotas", [dict(base, tq_id=10 * i + k, territory_id=i, territory_path=path)
                                          for i, path in paths.items() for k in range(2)])
    links = _links(spark, [(i, item, D(2024, 1, 1), OPEN, None, False, None, None)
                           for i, item in ((1, "A"), (1, "A"), (2, "A"), (2, "B"), (3, "B"))])
    got = {r.node: (r.territories, r.accounts, r.products, r.shared_accounts) for r in coverage.tree_coverage(tq, links).collect()}
    assert got == {"R": (4, 2, 0, 2), "R/DK": (2, 2, 0, 1), "R/SE": (1, 1, 0, 0), "R/DK/T1": (1, 1, 0, 0),
                   "R/DK/T2": (1, 2, 0, 0), "R/SE/T3": (1, 1, 0, 0)}
