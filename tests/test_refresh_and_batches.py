"""Refreshed totals, landing summaries and quota timelines; all hand-built rows are made up for the tests."""

import datetime as dt

import pytest

from comptide.plans import landing_summaries, premium_refresh, quota_timeline, refresh_sql
from comptide.plans.ingest import policy_premium_totals
from comptide.sources.batches import read_batches
from comptide.sources.sinks import newest_version
from comptide.sources.tables import Tables
from tests.builders import D, T, make, money
from tests.oracle import assert_same, rows_of


@pytest.mark.parametrize("job, sql", [
    (premium_refresh.run_refresh_premium_totals, refresh_sql.REFRESH_PREMIUM_TOTALS_SQL),
    (landing_summaries.run_summarise_landing_batches, refresh_sql.SUMMARISE_LANDING_BATCHES_SQL),
    (quota_timeline.run_quota_timeline, refresh_sql.QUOTA_TIMELINE_SQL),
])
def test_job_agrees_with_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql)


def _sorted(df):
    return sorted(map(str, rows_of(df)))


def test_refreshes_one_by_one_equal_one_run_and_a_full_build(spark, sf0001, tmp_path):
    txns = Tables(spark, sf0001)["txns"]
    times = premium_refresh.monthly_refreshes(txns)
    at_once = premium_refresh.refresh(txns, str(tmp_path / "a"), times)
    for part in (times[:-3], times[-3:-2], times[-2:], times[-1:], [times[-1] + dt.timedelta(9)]):
        stepwise = premium_refresh.refresh(txns, str(tmp_path / "b"), part)
    assert _sorted(stepwise) == _sorted(at_once)
    assert _sorted(at_once.drop("changed_at")) == _sorted(policy_premium_totals(txns).select(at_once.columns[:-1]))


def test_a_line_moves_to_another_policy_and_back(spark, tmp_path):
    line = dict(order_no="o", line=1, subline=1, event_type="e", comp_date=D(2024, 1, 1), new_premium=1)
    txns = make(spark, "txns", [dict(line, txn_id=i, policy_no=p, loaded_at=T(2024, i, 5)) for i, p in ((1, "A"), (2, None), (3, "A"))]
                + [dict(line, txn_id=9, order_no="p", policy_no="B", loaded_at=T(2024, 1, 5))])
    times = [T(2024, m, 1) for m in (2, 3, 4, 5)]
    changed = []
    for time in times:
        totals = premium_refresh.refresh(txns, str(tmp_path), [time])
        changed.append(sorted((r.policy_no or "-", r.rows, r.changed_at.month) for r in totals.collect()))
    assert changed == [[("A", 1, 2), ("B", 1, 2)], [("-", 1, 3), ("B", 1, 2)], [("A", 1, 4), ("B", 1, 2)], [("A", 1, 4), ("B", 1, 2)]]


def test_lines_of_a_large_policy_are_summed_first(spark):
    rows = [("P", "e", f"o{i % 50}", T(2024, 1 + i % 3, 1), None if i % 2 else T(2024, 2 + i % 3, 1), money(1), money(2), D(2024, 1, 1 + i % 9))
            for i in range(600)]
    held = spark.createDataFrame(rows, "policy_no string, event_type string, order_no string, start timestamp, until timestamp, "
                                       "old_premium decimal(25,10), new_premium decimal(25,10), comp_date date")
    parts = premium_refresh.summed_lines(held).collect()
    assert len(parts) <= 6 + 3 and sum(p.rows for p in parts) == 600
    for month in (1, 2, 3, 4):
        at = T(2024, month, 1)
        orders = {r[2] for r in rows if r[3] <= at and (r[4] is None or at < r[4])}
        assert sum(p.orders for p in parts if p.start <= at and (p.until is None or at < p.until)) == len(orders)


def test_orders_count_once_while_any_of_their_lines_holds(spark):
    at = lambda month: month and T(2024, month, 1)
    rows = [("P", "e", order, at(start), at(until), money(1), None, D(2024, 1, start)) for order, start, until in (
        ("o", 1, 3), ("o", 1, 3), ("o", 1, 4), ("o", 2, 3), ("o", 6, None), ("o", 7, None), (None, 2, 5), (None, 3, None))]
    held = spark.createDataFrame(rows, "policy_no string, event_type string, order_no string, start timestamp, until timestamp, "
                                       "old_premium decimal(25,10), new_premium decimal(25,10), comp_date date")
    parts = premium_refresh.summed_lines(held).collect()
    counts = [tuple(sum(p[c] for p in parts if p.start <= at(m) and (p.until is None or at(m) < p.until)) for c in ("rows", "orders"))
              for m in range(1, 8)]
    assert counts == [(3, 1), (5, 2), (3, 2), (2, 1), (1, 1), (2, 2), (3, 2)]


def test_lines_of_an_order_are_exchanged_once(spark, sf0001):
    txns = Tables(spark, sf0001)["txns"]
    totals = premium_refresh.reworked_totals(txns, premium_refresh.monthly_refreshes(txns))
    # By line, by order, and by total before and after its sums.
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4


def test_reloading_a_batch_leaves_others_alone(spark, sf0001, tmp_path):
    out = str(tmp_path)
    first = _sorted(landing_summaries.run_summarise_landing_batches(spark, sf0001, out=out))
    batch = spark.read.parquet(f"{sf0001}/stage_lines.parquet").filter(
        "event_type = 'SC-DK-001-001' AND policy_no IS NOT NULL AND position_name IS NOT NULL").first().batch
    none = spark.createDataFrame([("X", [("no_such_column", "1")])], landing_summaries.RULES)
    again = landing_summaries.run_summarise_landing_batches(spark, sf0001, [batch, batch], none, out)
    assert {r.kind for r in again.collect()} == {"STANDARD"} and {r.batch for r in again.collect()} == {batch}
    assert spark.read.parquet(newest_version(spark, f"{out}/unknown_columns")).first().unknown == ["no_such_column"]
    versions = sorted((tmp_path / "summaries" / "rows").glob("version=*"))
    assert {r.batch for r in spark.read.parquet(str(versions[-1])).collect()} == {batch}
    back = landing_summaries.run_summarise_landing_batches(spark, sf0001, [batch], out=out)
    assert set(_sorted(back)) <= set(first)
    everything = read_batches(back, "batch", f"{out}/summaries")
    assert _sorted(everything) == first


def test_rules_as_rows(spark):
    lines = make(spark, "stage_lines", [dict(stage_id=i, business_unit=b, action_code=a, line=n) for i, b, a, n in (
        (1, "P", "X", 1), (2, "Q", "X", 1), (3, None, "X", 2), (4, "P", None, 2), (5, "P", "Y", 3))])
    find = lambda *rules: sorted(r.stage_id for r in landing_summaries.matches_any(
        lines, spark.createDataFrame(list(rules), landing_summaries.RULES), "hit").filter("hit").collect())
    assert find(("P", [("action_code", "X")])) == [1]
    assert find((None, [("action_code", "X"), ("line", "1")]), ("P", [("action_code", "Y")])) == [1, 2, 5]
    assert find((None, [("action_code", None), ("no_such", "ÆNDR"), ("line", "2")])) == [3, 4]
    assert find((None, [("no_such", "1")]), (None, [("line", "two")])) == []
    assert find(("P", None)) == [1, 4, 5]
    assert find((None, [])) == [1, 2, 3, 4, 5]
    assert find((None, [("line", "1"), ("line", "2")])) == []


def test_timeline_merges_overlaps_and_shows_gaps(spark):
    rows = spark.createDataFrame([(1, D(2024, 1, a), D(2024, 1, b), money(v)) for a, b, v in (
        (1, 5, 2), (3, 8, 3), (5, 8, 2), (10, 12, None), (12, 14, 0), (20, 20, 9))], "k int, a date, b date, v decimal(25,10)")
    found = quota_timeline.merged_timeline(rows, ["k"], "a", "b", "v").orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to.day, r.value) for r in found] == [(1, 3, 2), (3, 8, 5), (8, 12, None), (12, 14, 0)]
