import pytest

from comptide.plans import ingest as ig
from comptide.plans import ingest_sql as sql
from tests.builders import D, make
from tests.oracle import assert_same

CASES = [
    ("payment_last_date", ig.run_payment_last_date, sql.PAYMENT_LAST_DATE_SQL),
    ("inherit_payment_positions", ig.run_inherit_payment_positions, sql.INHERIT_PAYMENT_POSITIONS_SQL),
    ("stage_payment_batch", ig.run_stage_payment_batch, sql.STAGE_PAYMENT_BATCH_SQL),
    ("stage_payment_assignments", ig.run_stage_payment_assignments, sql.STAGE_PAYMENT_ASSIGNMENTS_SQL),
    ("redemption_summaries", ig.run_redemption_summaries, sql.REDEMPTION_SUMMARIES_SQL),
    ("standard_summaries", ig.run_standard_summaries, sql.STANDARD_SUMMARIES_SQL),
    ("publish_summary_batch", ig.run_publish_summary_batch, sql.PUBLISH_SUMMARY_BATCH_SQL),
    ("summary_position_assignments", ig.run_summary_position_assignments, sql.SUMMARY_POSITION_ASSIGNMENTS_SQL),
    ("dense_stage_ids", ig.run_dense_stage_ids, sql.DENSE_STAGE_IDS_SQL),
    ("latest_txn_versions", ig.run_latest_txn_versions, sql.LATEST_TXN_VERSIONS_SQL),
    ("policy_premium_totals", ig.run_policy_premium_totals, sql.POLICY_PREMIUM_TOTALS_SQL),
    ("unmatched_stage_lines", ig.run_unmatched_stage_lines, sql.UNMATCHED_STAGE_LINES_SQL),
    ("purge_expired_loads", ig.run_purge_expired_loads, sql.PURGE_EXPIRED_LOADS_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, query):
    assert assert_same(job(spark, sf001), sf001, query) > 0


def test_positions_of_one_large_policy_are_spread(spark, monkeypatch):
    monkeypatch.setattr(ig, "CELL_PAYMENTS", 10)
    monkeypatch.setattr(ig, "CELL_POSITIONS", 5)
    rows = [dict(stage_id=i, policy_no="P", event_type=ig.K.PAYMENT, comp_date=D(2024, 2, 1 + i % 20)) for i in range(60)]
    rows += [dict(stage_id=100 + i, policy_no="P", event_type=ig.K.SALE, position_name=f"n{i % 30}", comp_date=D(2024, 2, 1 + i % 28))
             for i in range(50)]
    found = ig.inherit_payment_positions(make(spark, "stage_lines", rows))
    first = {}
    for r in rows[60:]:
        first[r["position_name"]] = min(r["comp_date"], first.get(r["position_name"], r["comp_date"]))
    want = sorted((p["stage_id"], "P", n, d) for p in rows[:60] for n, d in first.items() if d < p["comp_date"])
    assert sorted(map(tuple, found.collect())) == want
    assert max(found.rdd.glom().map(len).collect()) < len(want) / 2


def test_positions_are_spread_beside_few_payments(spark, monkeypatch):
    """Few payments are sent to all tasks; the positions must not be joined up into one for that."""
    monkeypatch.setattr(ig, "CELL_POSITIONS", 100)
    rows = [dict(stage_id=i, policy_no="P", event_type=ig.K.PAYMENT, comp_date=D(2024, 2, 2)) for i in range(3)]
    rows += [dict(stage_id=10 + i, policy_no="P", event_type=ig.K.SALE, position_name=f"{i:0200}", comp_date=D(2024, 2, 1)) for i in range(2000)]
    limit = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "20000")
    try:
        found = ig.inherit_payment_positions(make(spark, "stage_lines", rows)).rdd.glom().map(len).collect()
    finally:
        spark.conf.unset(limit)
    assert sum(found) == 6000 and max(found) < 3000
