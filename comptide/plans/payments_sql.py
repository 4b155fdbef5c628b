"""Reference SQL (DuckDB dialect) for the payment-credit queries.

Correlated subqueries over the raw tables for the default month
(September 2023) and the 2023-01-01 successor cutover.
"""

_P = """p AS (SELECT period_id AS pid, start_date AS s, end_date AS e FROM periods
        WHERE name = 'September 2023' AND remove_date = DATE '2200-01-01')"""
_V = "v AS (SELECT * FROM positions WHERE remove_date = DATE '2200-01-01')"

_SUCC = """(SELECT sv.position_id FROM v ov JOIN v sv ON sv.payee_id = ov.payee_id AND sv.name <> ov.name
            WHERE ov.position_id = {pos} AND ov.valid_from < {me} AND ov.valid_to > {ms}
              AND sv.valid_from >= DATE '2023-01-01' AND sv.valid_from < {me} AND sv.valid_to > {ms}
            ORDER BY sv.valid_from DESC, sv.name DESC LIMIT 1)"""

REMAP_SUCCESSOR_POSITIONS_SQL = f"""
WITH {_V},
m AS (SELECT start_date AS ms, end_date AS me FROM periods WHERE period_type = 'month' AND remove_date = DATE '2200-01-01'),
a AS (SELECT a.txn_id, a.position_id, a.set_number, m.ms, m.me FROM assignments a
      JOIN txns t ON t.txn_id = a.txn_id AND t.event_type = 'SC-DK-001-002'
      JOIN m ON t.comp_date >= m.ms AND t.comp_date < m.me)
SELECT a.txn_id, a.position_id, a.set_number,
       COALESCE({_SUCC.format(pos="a.position_id", ms="a.ms", me="a.me")}, a.position_id) AS new_position_id
FROM a
"""

_WL = f"""r AS (SELECT DISTINCT t.txn_id, a.position_id, t.order_no, t.policy_no, t.comp_date, t.last_payment_date
      FROM txns t JOIN assignments a ON a.txn_id = t.txn_id, p
      WHERE t.event_type = 'SC-DK-001-002' AND t.comp_date >= p.s AND t.comp_date < p.e
        AND EXISTS (SELECT 1 FROM v WHERE v.position_id = a.position_id AND v.valid_from <= p.s AND v.valid_to > p.s)),
wl AS (SELECT DISTINCT r.txn_id, COALESCE({_SUCC.format(pos="r.position_id", ms="p.s", me="p.e")}, r.position_id) AS position_id,
              r.order_no, r.policy_no, r.comp_date, r.last_payment_date, p.pid AS period_id
       FROM r, p)"""

PAYMENT_WORKLIST_SQL = f"""
WITH {_P}, {_V},
{_WL}
SELECT * FROM wl
"""

PAYEE_POSITION_HISTORY_SQL = f"""
WITH {_P}, {_V}
SELECT DISTINCT a.position_id, h.position_id AS held_position_id
FROM v a JOIN v h ON h.payee_id = a.payee_id, p
WHERE a.valid_from < p.e AND a.valid_to > p.s
"""

_CREDIT = """cr AS (
  SELECT w.txn_id, w.position_id,
    CAST((SELECT sum(c.value) FROM credits c
          JOIN txns ct ON ct.txn_id = c.txn_id AND ct.event_type IN ('SC-DK-001-001', 'SC-DK-001-001-SUMMARY')
          WHERE ct.policy_no = w.policy_no AND c.comp_date >= w.last_payment_date AND c.comp_date < w.comp_date
            AND EXISTS (SELECT 1 FROM v a JOIN v h ON h.payee_id = a.payee_id
                        JOIN periods cp ON cp.period_id = c.period_id
                        WHERE a.position_id = w.position_id AND a.valid_from < cp.end_date
                          AND a.valid_to > cp.start_date AND h.position_id = c.position_id)) AS DECIMAL(25,10)) AS credit
  FROM wl w)"""

CREDIT_SINCE_LAST_PAYMENT_SQL = f"""
WITH {_P}, {_V},
{_WL},
{_CREDIT}
SELECT * FROM cr
"""

APPLY_PAYMENT_CREDIT_SQL = f"""
WITH {_P}, {_V},
{_WL},
{_CREDIT},
lp AS (SELECT t.txn_id FROM txns t, p WHERE t.event_type = 'SC-DK-001-002' AND t.comp_date >= p.s AND t.comp_date < p.e)
SELECT a.txn_id, a.position_id, a.set_number,
  CAST(CASE WHEN a.txn_id IN (SELECT txn_id FROM lp)
            THEN (SELECT cr.credit FROM cr WHERE cr.txn_id = a.txn_id AND cr.position_id = a.position_id)
            ELSE a.payable_credit END AS DECIMAL(25,10)) AS payable_credit,
  CASE WHEN a.txn_id IN (SELECT txn_id FROM lp)
        AND EXISTS (SELECT 1 FROM cr WHERE cr.txn_id = a.txn_id AND cr.position_id = a.position_id) THEN 'DKK' END AS unit,
  CASE WHEN a.txn_id IN (SELECT txn_id FROM lp) THEN true ELSE a.is_processed END AS is_processed
FROM assignments a
"""

FLAG_DEPARTURES_SQL = """
WITH mv AS (SELECT * FROM txns WHERE event_type = 'SC-DK-002-004'),
r AS (SELECT policy_no, max(comp_date) AS lr FROM mv WHERE movement_code IN ('AG+', 'AG-') AND policy_no IS NOT NULL GROUP BY 1),
d AS (SELECT mv.txn_id, mv.policy_no, mv.comp_date, r.lr,
        (year(mv.comp_date) - year(r.lr)) * 12 + month(mv.comp_date) - month(r.lr) AS mm
      FROM mv LEFT JOIN r ON r.policy_no = mv.policy_no WHERE mv.movement_code IN ('TA', 'TA-'))
SELECT txn_id, policy_no, lr AS last_relocation,
  COALESCE((mm - CASE WHEN mm > 0 AND day(comp_date) < day(lr) THEN 1
                      WHEN mm < 0 AND day(comp_date) > day(lr) THEN -1 ELSE 0 END) <= 3, false) AS flagged
FROM d
"""

TIER_BONUS_SQL = """
WITH t AS (SELECT position_id, period_id, CAST(sum(COALESCE(value, 0)) AS DECIMAL(25,10)) AS total
           FROM payouts GROUP BY ALL)
SELECT position_id, period_id, total,
  CAST(CASE WHEN total >= 50000 THEN 1500 WHEN total >= 25000 THEN 500 ELSE 0 END AS DECIMAL(25,10)) AS bonus
FROM t
"""
