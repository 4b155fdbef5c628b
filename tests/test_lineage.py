import pytest

from comptide.plans import lineage as ln
from comptide.plans import lineage_sql as sql
from tests.oracle import assert_same

CASES = [
    ("position_directory", ln.run_position_directory, sql.POSITION_DIRECTORY_SQL),
    ("live_position_versions", ln.run_live_position_versions, sql.LIVE_POSITION_VERSIONS_SQL),
    ("event_type_directory", ln.run_event_type_directory, sql.EVENT_TYPE_DIRECTORY_SQL),
    ("import_footprint", ln.run_import_footprint, sql.IMPORT_FOOTPRINT_SQL),
    ("runnable_backlog", ln.run_runnable_backlog, sql.RUNNABLE_BACKLOG_SQL),
    ("pending_batches", ln.run_pending_batches, sql.PENDING_BATCHES_SQL),
    ("find_key_usage", ln.run_find_key_usage, sql.FIND_KEY_USAGE_SQL),
    ("page_txns", ln.run_page_txns, sql.PAGE_TXNS_SQL),
    ("order_measurements", ln.run_order_measurements, sql.ORDER_MEASUREMENTS_SQL),
    ("measurement_credits", ln.run_measurement_credits, sql.MEASUREMENT_CREDITS_SQL),
    ("order_credits", ln.run_order_credits, sql.ORDER_CREDITS_SQL),
    ("credited_orders", ln.run_credited_orders, sql.CREDITED_ORDERS_SQL),
    ("credited_invoices", ln.run_credited_invoices, sql.CREDITED_INVOICES_SQL),
    ("order_invoices", ln.run_order_invoices, sql.ORDER_INVOICES_SQL),
    ("diagnose_invoices", ln.run_diagnose_invoices, sql.DIAGNOSE_INVOICES_SQL),
    ("reason_descriptions", ln.run_reason_descriptions, sql.REASON_DESCRIPTIONS_SQL),
    ("payment_totals", ln.run_payment_totals, sql.PAYMENT_TOTALS_SQL),
    ("payout_shares", ln.run_payout_shares, sql.PAYOUT_SHARES_SQL),
    ("monthly_payout_pivot", ln.run_monthly_payout_pivot, sql.MONTHLY_PAYOUT_PIVOT_SQL),
    ("top_credits_per_position", ln.run_top_credits_per_position, sql.TOP_CREDITS_PER_POSITION_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, query):
    assert assert_same(job(spark, sf001), sf001, query) > 0
