import pytest

from comptide.plans import payments as pm
from comptide.plans import payments_sql as sql
from tests.oracle import assert_same

CASES = [
    ("remap_successor_positions", pm.run_remap_successor_positions, sql.REMAP_SUCCESSOR_POSITIONS_SQL),
    ("payment_worklist", pm.run_payment_worklist, sql.PAYMENT_WORKLIST_SQL),
    ("payee_position_history", pm.run_payee_position_history, sql.PAYEE_POSITION_HISTORY_SQL),
    ("credit_since_last_payment", pm.run_credit_since_last_payment, sql.CREDIT_SINCE_LAST_PAYMENT_SQL),
    ("apply_payment_credit", pm.run_apply_payment_credit, sql.APPLY_PAYMENT_CREDIT_SQL),
    ("flag_departures", pm.run_flag_departures, sql.FLAG_DEPARTURES_SQL),
    ("tier_bonus", pm.run_tier_bonus, sql.TIER_BONUS_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, query):
    assert assert_same(job(spark, sf001), sf001, query) > 0
