import pytest

from comptide.plans import quotas as qt
from comptide.plans import quotas_sql as sql
from tests.oracle import assert_same

CASES = [
    ("register_quota_runs", qt.run_register_quota_runs, sql.REGISTER_QUOTA_RUNS_SQL),
    ("territory_quota_rows", qt.run_territory_quota_rows, sql.TERRITORY_QUOTA_ROWS_SQL),
    ("scope_quota_run", qt.run_scope_quota_run, sql.SCOPE_QUOTA_RUN_SQL),
    ("original_quotas", qt.run_original_quotas, sql.ORIGINAL_QUOTAS_SQL),
    ("direct_report_counts", qt.run_direct_report_counts, sql.DIRECT_REPORT_COUNTS_SQL),
    ("minimum_quotas", qt.run_minimum_quotas, sql.MINIMUM_QUOTAS_SQL),
    ("final_quotas", qt.run_final_quotas, sql.FINAL_QUOTAS_SQL),
    ("minimum_lookup_grid", qt.run_minimum_lookup_grid, sql.MINIMUM_LOOKUP_GRID_SQL),
    ("lookup_statements", qt.run_lookup_statements, sql.LOOKUP_STATEMENTS_SQL),
    ("trace_plan_documents", qt.run_trace_plan_documents, sql.TRACE_PLAN_DOCUMENTS_SQL),
    ("stage_accepted_quotas", qt.run_stage_accepted_quotas, sql.STAGE_ACCEPTED_QUOTAS_SQL),
    ("activate_quota_versions", qt.run_activate_quota_versions, sql.ACTIVATE_QUOTA_VERSIONS_SQL),
    ("latest_quota_snapshot", qt.run_latest_quota_snapshot, sql.LATEST_QUOTA_SNAPSHOT_SQL),
    ("quota_breakdown", qt.run_quota_breakdown, sql.QUOTA_BREAKDOWN_SQL),
    ("document_status", qt.run_document_status, sql.DOCUMENT_STATUS_SQL),
    ("batch_for_document", qt.run_batch_for_document, sql.BATCH_FOR_DOCUMENT_SQL),
    ("quota_statements", qt.run_quota_statements, sql.QUOTA_STATEMENTS_SQL),
    ("close_previous_quota_versions", qt.run_close_previous_quota_versions, sql.CLOSE_PREVIOUS_QUOTA_VERSIONS_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, query):
    assert assert_same(job(spark, sf001), sf001, query) > 0
