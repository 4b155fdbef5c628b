import datetime as dt

import pytest

from comptide.plans import payees, payees_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (payees.run_payee_month_statements, payees_sql.PAYEE_MONTH_STATEMENTS_SQL),
    (payees.run_manager_team_payouts, payees_sql.MANAGER_TEAM_PAYOUTS_SQL),
])
def test_job_agrees_with_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql)


def test_teams_span_levels_and_cycles(spark):
    """Positions 1 to 4 report upwards in a row; 5 and 6 report to each other."""
    lines = [(2, 1), (3, 2), (4, 3), (5, 6), (6, 5)]
    positions = spark.createDataFrame([(a, b, True, dt.datetime(2200, 1, 1)) for a, b in lines],
                                      "position_id long, manager_id long, is_last boolean, remove_date timestamp_ntz")
    found = sorted((r.manager_id, r.position_id) for r in payees.team_members(positions).collect())
    assert found == [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (5, 6), (6, 5)]
