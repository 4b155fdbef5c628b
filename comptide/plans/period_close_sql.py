"""Reference SQL (DuckDB dialect) for the period-close queries.

Each statement restates a query's result with correlated subqueries over the
raw tables, independently of the Spark plan, for the default month
(September 2023; November 2024 for cancellations) and unit (4102).  Tests run both and compare.
"""

_PERIOD = """p AS (SELECT start_date AS s, end_date AS e FROM periods
        WHERE name = 'September 2023' AND period_type = 'month' AND remove_date = DATE '2200-01-01')"""

_FLAGS = """summ AS (SELECT t.* FROM txns t, p
        WHERE t.event_type = 'SC-DK-001-001-SUMMARY' AND t.comp_date >= p.s AND t.comp_date < p.e),
cand AS (SELECT * FROM summ WHERE offset_flag IS NULL AND old_premium > new_premium AND cancel_date IS NULL),
flags AS (
  SELECT c.txn_id, c.policy_no,
    CASE
      WHEN EXISTS (SELECT 1 FROM credits cr WHERE cr.policy_no = c.policy_no
                   AND cr.comp_date >= c.policy_start AND cr.comp_date < c.policy_start + INTERVAL 12 MONTH) THEN NULL
      WHEN EXISTS (SELECT 1 FROM summ i WHERE i.new_premium > i.old_premium AND i.cancel_date IS NULL
                   AND i.policy_no = c.policy_no
                   AND i.policy_start IS NOT DISTINCT FROM c.policy_start
                   AND i.policy_end IS NOT DISTINCT FROM c.policy_end) THEN 'DECR'
      WHEN EXISTS (SELECT 1 FROM summ i WHERE i.new_premium > i.old_premium AND i.cancel_date IS NOT NULL
                   AND i.policy_no = c.policy_no
                   AND i.policy_start IS NOT DISTINCT FROM c.policy_start
                   AND i.policy_end IS NOT DISTINCT FROM c.policy_end) THEN 'CANC'
    END AS new_flag
  FROM cand c)"""

OFFSET_FLAGS_SQL = f"""
WITH {_PERIOD},
{_FLAGS}
SELECT txn_id, policy_no, new_flag FROM flags
"""

_PAIRS = "pairs AS (SELECT DISTINCT txn_id, position_id FROM assignments)"

_PRIOR = """(SELECT h.new_premium FROM txns h JOIN pairs ha ON ha.txn_id = h.txn_id, p
        WHERE h.event_type = 'SC-DK-001-001-SUMMARY' AND h.cancel_date IS NULL AND h.comp_date < p.s
          AND h.policy_no = c.policy_no
          AND ha.position_id IN (SELECT c2.position_id FROM {cands} c2 WHERE c2.policy_no = c.policy_no)
        ORDER BY h.comp_date DESC, h.subline DESC, h.txn_id DESC LIMIT 1)"""

PRIOR_PREMIUM_SQL = f"""
WITH {_PERIOD}, {_PAIRS},
cp AS (SELECT t.txn_id, t.policy_no, a.position_id FROM txns t JOIN pairs a ON a.txn_id = t.txn_id, p
       WHERE t.event_type = 'SC-DK-001-001-SUMMARY' AND t.comp_date >= p.s AND t.comp_date < p.e
         AND t.old_premium > t.new_premium AND t.cancel_date IS NULL AND t.offset_flag IS NULL)
SELECT c.txn_id, c.position_id, CAST({_PRIOR.format(cands="cp")} AS DECIMAL(25,10)) AS prior_premium
FROM cp c
"""

DECREASE_CLAWBACK_BASE_SQL = f"""
WITH {_PERIOD}, {_PAIRS},
{_FLAGS},
ft AS (SELECT t.* REPLACE (COALESCE(t.offset_flag, f.new_flag) AS offset_flag)
       FROM txns t LEFT JOIN flags f ON f.txn_id = t.txn_id),
dp AS (SELECT d.txn_id, a.position_id, d.policy_no, d.policy_start
       FROM ft d JOIN pairs a ON a.txn_id = d.txn_id, p
       WHERE d.event_type = 'SC-DK-001-001-SUMMARY' AND d.comp_date >= p.s AND d.comp_date < p.e
         AND d.unit_id = 4102 AND d.old_premium > d.new_premium AND d.cancel_date IS NULL
         AND d.offset_flag IS NULL),
x AS (
  SELECT c.txn_id, c.position_id, c.policy_no,
    (SELECT count(*) FROM ft q JOIN pairs qa ON qa.txn_id = q.txn_id
      WHERE q.event_type = 'SC-DK-001-001-SUMMARY' AND q.cancel_date IS NULL AND q.offset_flag IS NULL
        AND q.comp_date >= q.policy_start AND q.comp_date < q.policy_start + INTERVAL 12 MONTH
        AND q.policy_no IS NOT DISTINCT FROM c.policy_no AND q.policy_start IS NOT DISTINCT FROM c.policy_start
        AND qa.position_id = c.position_id) AS nq,
    (SELECT sum(cr.value) FROM credits cr
      WHERE cr.policy_no IS NOT DISTINCT FROM c.policy_no AND cr.policy_start IS NOT DISTINCT FROM c.policy_start
        AND cr.comp_date >= cr.policy_start AND cr.comp_date < cr.policy_start + INTERVAL 12 MONTH) AS cs,
    CAST({_PRIOR.format(cands="dp")} AS DECIMAL(25,10)) AS prior_premium
  FROM dp c)
SELECT txn_id, position_id,
       CAST(CASE WHEN nq = 0 THEN NULL ELSE COALESCE(cs, 0) * nq END AS DECIMAL(25,10)) AS clawback_base,
       prior_premium
FROM x
"""

CANCELLATION_CLAWBACK_BASE_SQL = f"""
WITH {_PERIOD.replace("September 2023", "November 2024")}, {_PAIRS},
cp AS (SELECT t.txn_id, a.position_id, t.policy_no, t.policy_start
       FROM txns t JOIN pairs a ON a.txn_id = t.txn_id, p
       WHERE t.event_type = 'SC-DK-001-001-SUMMARY' AND t.comp_date >= p.s AND t.comp_date < p.e
         AND t.unit_id = 4102 AND t.old_premium > t.new_premium AND t.cancel_date IS NOT NULL
         AND t.action_code = 'AFGA' AND t.policy_start >= t.cancel_date - INTERVAL 12 MONTH),
x AS (
  SELECT c.txn_id, c.position_id, c.policy_no,
    (SELECT sum(cr.value) FROM credits cr, p
      WHERE cr.policy_no IS NOT DISTINCT FROM c.policy_no AND cr.policy_start IS NOT DISTINCT FROM c.policy_start
        AND cr.comp_date < p.e) AS cs
  FROM cp c),
kept AS (SELECT * FROM x WHERE cs IS NOT NULL)
SELECT c.txn_id, c.position_id, CAST(c.cs AS DECIMAL(25,10)) AS clawback_base,
       CAST({_PRIOR.format(cands="kept")} AS DECIMAL(25,10)) AS prior_premium
FROM kept c
"""

TRAILING_CREDIT_BASE_SQL = f"""
WITH {_PERIOD}
SELECT t.policy_no, c.position_id, t.policy_start, t.policy_end, CAST(sum(c.value) AS DECIMAL(25,10)) AS base
FROM txns t JOIN credits c ON c.txn_id = t.txn_id, p
WHERE t.cancel_date IS NULL AND t.comp_date >= p.s - INTERVAL 12 MONTH AND t.comp_date < p.s
GROUP BY t.policy_no, c.position_id, t.policy_start, t.policy_end
"""

CREDIT_OVERLAP_FIRST_YEAR_SQL = """
SELECT c.credit_id, c.txn_id, t.policy_start, c.comp_date
FROM credits c JOIN txns t ON t.txn_id = c.txn_id
WHERE t.policy_start IS NOT NULL AND c.comp_date >= t.policy_start
  AND c.comp_date < t.policy_start + INTERVAL 12 MONTH
"""

UNASSIGNED_TXNS_SQL = """
SELECT t.txn_id, t.event_type, t.policy_no FROM txns t
WHERE t.event_type <> 'SC-DK-002-004'
  AND NOT EXISTS (SELECT 1 FROM assignments a WHERE a.txn_id = t.txn_id)
"""


def _month_rows(month: str) -> str:
    """Decrease clawback rows of one month, with the month's id and start."""
    body = DECREASE_CLAWBACK_BASE_SQL.replace("September 2023", month)
    return f"""SELECT r.*, m.period_id, m.start_date FROM ({body}) r,
        (SELECT period_id, start_date FROM periods WHERE name = '{month}' AND period_type = 'month'
           AND remove_date = DATE '2200-01-01') m"""


CLAWBACK_EXPOSURE_BY_MANAGER_SQL = f"""
WITH r AS ({_month_rows("July 2023")} UNION ALL {_month_rows("August 2023")} UNION ALL {_month_rows("September 2023")})
SELECT v.manager_id, r.period_id, CAST(sum(r.clawback_base) AS DECIMAL(25,10)) AS base,
       count(DISTINCT r.txn_id) AS decreases
FROM r JOIN positions v ON v.position_id = r.position_id AND v.remove_date = DATE '2200-01-01'
     AND v.valid_from <= r.start_date AND r.start_date < v.valid_to
WHERE v.manager_id IS NOT NULL
GROUP BY v.manager_id, r.period_id
"""


TRAILING_CREDIT_BASE_BY_TERM_END_SQL = """
WITH months AS (SELECT period_id, start_date AS s, end_date AS e FROM periods
                WHERE period_type = 'month' AND remove_date = DATE '2200-01-01'),
totals AS (SELECT m.period_id, t.policy_no, c.position_id, t.policy_start, t.policy_end, sum(c.value) AS base
           FROM txns t JOIN credits c ON c.txn_id = t.txn_id
           JOIN months m ON t.comp_date >= m.s - INTERVAL 12 MONTH AND t.comp_date < m.s
           WHERE t.cancel_date IS NULL AND t.policy_no IS NOT NULL GROUP BY ALL),
decreases AS (SELECT DISTINCT t.txn_id, a.position_id, m.period_id, t.policy_no, t.policy_start, t.policy_end
              FROM txns t JOIN assignments a ON a.txn_id = t.txn_id JOIN months m ON t.comp_date >= m.s AND t.comp_date < m.e
              WHERE t.event_type = 'SC-DK-001-001-SUMMARY' AND t.old_premium > t.new_premium AND t.cancel_date IS NULL),
matched AS (SELECT d.*, b.period_id IS NOT NULL AS hit, b.policy_end AS matched_end, b.base,
                   row_number() OVER (PARTITION BY d.txn_id, d.position_id ORDER BY
                       d.policy_end IS NOT DISTINCT FROM b.policy_end DESC, b.policy_end DESC NULLS LAST) AS nth
            FROM decreases d LEFT JOIN totals b ON b.period_id = d.period_id AND b.policy_no = d.policy_no
             AND b.position_id = d.position_id AND b.policy_start IS NOT DISTINCT FROM d.policy_start)
SELECT m.txn_id, m.position_id, m.policy_end, (SELECT count(*) FROM matched o WHERE o.txn_id = m.txn_id
       AND o.position_id = m.position_id AND o.hit) AS matches, m.matched_end, CAST(m.base AS DECIMAL(25,10)) AS base
FROM matched m WHERE m.nth = 1
"""
