"""The results of ``payees`` stated in DuckDB SQL, for tests."""

PAYEE_MONTH_STATEMENTS_SQL = """
WITH m AS (SELECT period_id, start_date, end_date FROM periods WHERE period_type = 'month' AND remove_date = '2200-01-01'),
s AS (SELECT position_id, period_id, sum(c) AS credit, sum(p) AS payout
      FROM (SELECT position_id, period_id, coalesce(value, 0) AS c, 0 AS p FROM credits
            UNION ALL SELECT position_id, period_id, 0, coalesce(value, 0) FROM payouts) GROUP BY 1, 2),
h AS (SELECT s.*, m.start_date,
             (SELECT payee_id FROM positions v WHERE v.position_id = s.position_id AND v.remove_date = '2200-01-01'
              ORDER BY v.valid_from < m.end_date DESC, CASE WHEN v.valid_from < m.end_date THEN v.valid_from END DESC,
                       v.valid_from, v.payee_id DESC NULLS LAST LIMIT 1) AS payee_id
      FROM s JOIN m USING (period_id)),
r AS (SELECT payee_id, period_id, start_date, count(*) AS positions, sum(credit) AS credit, sum(payout) AS payout
      FROM h GROUP BY 1, 2, 3)
SELECT payee_id, period_id, positions, credit::DECIMAL(25,10) AS credit, payout::DECIMAL(25,10) AS payout,
       (sum(payout) OVER (PARTITION BY payee_id, year(start_date) ORDER BY start_date))::DECIMAL(25,10) AS payout_to_date
FROM r
"""

MANAGER_TEAM_PAYOUTS_SQL = """
WITH RECURSIVE lines AS (
  SELECT DISTINCT position_id, manager_id FROM positions
  WHERE remove_date = '2200-01-01' AND is_last AND manager_id IS NOT NULL),
team AS (SELECT position_id, manager_id FROM lines
         UNION SELECT t.position_id, l.manager_id FROM team t JOIN lines l ON l.position_id = t.manager_id)
SELECT manager_id, period_id, sum(coalesce(value, 0))::DECIMAL(25,10) AS payout,
       count(DISTINCT position_id) AS paid_positions
FROM team JOIN payouts USING (position_id) WHERE position_id <> manager_id GROUP BY 1, 2
"""
