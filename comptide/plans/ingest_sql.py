"""Reference SQL (DuckDB dialect) for the ingest and summary queries.

Written with correlated subqueries over the raw tables for the default batch
(POLICY_P00_20241231_0300) and business unit (PRIVATE).
"""

_B = "'POLICY_P00_20241231_0300'"

PAYMENT_LAST_DATE_SQL = """
SELECT s.stage_id, s.policy_no, s.comp_date,
  COALESCE((SELECT max(o.comp_date) FROM stage_lines o WHERE o.event_type = 'SC-DK-001-002'
            AND o.policy_no = s.policy_no AND o.comp_date < s.comp_date), DATE '2000-01-01') AS last_payment_date
FROM stage_lines s WHERE s.event_type = 'SC-DK-001-002'
"""

INHERIT_PAYMENT_POSITIONS_SQL = """
WITH fs AS (SELECT policy_no, position_name, min(comp_date) AS first_sale FROM stage_lines
            WHERE event_type = 'SC-DK-001-001' AND policy_no IS NOT NULL AND position_name IS NOT NULL
            GROUP BY ALL)
SELECT p.stage_id, p.policy_no, fs.position_name, fs.first_sale
FROM stage_lines p JOIN fs ON fs.policy_no = p.policy_no
WHERE p.event_type = 'SC-DK-001-002' AND fs.first_sale < p.comp_date
"""

_STAGED = f"""b AS (SELECT * FROM stage_lines WHERE batch = {_B} AND event_type = 'SC-DK-001-002'),
w AS (SELECT * FROM b WHERE stage_id = (SELECT max(b2.stage_id) FROM b b2 WHERE b2.order_no = b.order_no
       AND b2.line = b.line AND b2.subline = b.subline AND b2.event_type = b.event_type))"""

STAGE_PAYMENT_BATCH_SQL = f"""
WITH {_STAGED}
SELECT order_no, line, subline, event_type, policy_no, comp_date, accounting_date,
  CAST(COALESCE(value, 0) AS DECIMAL(25,10)) AS value, COALESCE(unit, 'DKK') AS unit, business_unit,
  COALESCE((SELECT max(o.comp_date) FROM stage_lines o WHERE o.event_type = 'SC-DK-001-002'
            AND o.policy_no = w.policy_no AND o.comp_date < w.comp_date), DATE '2000-01-01') AS last_payment_date,
  batch, CAST(0 AS TINYINT) AS status, CAST(NULL AS VARCHAR) AS error_code,
  row_number() OVER (ORDER BY order_no, line, subline, event_type) AS stage_seq
FROM w
"""

STAGE_PAYMENT_ASSIGNMENTS_SQL = f"""
WITH {_STAGED},
pos AS (SELECT DISTINCT w.order_no, w.line, w.subline, w.event_type, s.position_name
        FROM w JOIN stage_lines s ON s.event_type = 'SC-DK-001-001' AND s.policy_no = w.policy_no
        WHERE s.position_name IS NOT NULL
          AND (SELECT min(s2.comp_date) FROM stage_lines s2 WHERE s2.event_type = 'SC-DK-001-001'
               AND s2.policy_no = w.policy_no AND s2.position_name = s.position_name) < w.comp_date)
SELECT order_no, line, subline, event_type, position_name,
  CAST(row_number() OVER (PARTITION BY order_no, line, subline, event_type ORDER BY position_name) AS INTEGER) AS set_number,
  {_B} AS batch
FROM pos
"""

_SALES = f"sales AS (SELECT * FROM stage_lines WHERE batch = {_B} AND event_type = 'SC-DK-001-001' AND policy_no IS NOT NULL)"

REDEMPTION_SUMMARIES_SQL = f"""
WITH {_SALES},
r AS (SELECT * FROM sales WHERE action_code = 'OMTG'),
g AS (SELECT tenant, batch, policy_no, subline, sum(new_premium) AS np, sum(old_premium) AS op FROM r GROUP BY ALL),
l AS (SELECT r.* FROM r WHERE NOT EXISTS (SELECT 1 FROM r r2 WHERE r2.tenant = r.tenant AND r2.batch = r.batch
       AND r2.policy_no = r.policy_no AND r2.subline = r.subline
       AND (r2.comp_date > r.comp_date OR (r2.comp_date = r.comp_date AND r2.stage_id > r.stage_id))))
SELECT g.tenant, g.batch, g.policy_no, g.subline, g.policy_no || '-Omtegning Summary' AS order_no,
  CAST(COALESCE(l.replaced_premium, 0) AS DECIMAL(25,10)) AS old_premium,
  CAST(g.np AS DECIMAL(25,10)) AS new_premium, CAST(g.op AS DECIMAL(25,10)) AS old_premium_sum,
  l.comp_date, l.accounting_date, l.policy_start, l.policy_end, l.action_code
FROM g JOIN l ON l.tenant = g.tenant AND l.batch = g.batch AND l.policy_no = g.policy_no AND l.subline = g.subline
"""

STANDARD_SUMMARIES_SQL = f"""
WITH {_SALES},
g AS (SELECT tenant, batch, policy_no, subline, sum(old_premium) AS op, sum(new_premium) AS np FROM sales
      GROUP BY ALL HAVING NOT bool_or(COALESCE(action_code = 'OMTG', false))),
ranked AS (SELECT s.*, row_number() OVER (PARTITION BY tenant, batch, policy_no, subline ORDER BY comp_date DESC, stage_id DESC) AS rl,
                  row_number() OVER (PARTITION BY tenant, batch, policy_no, subline ORDER BY comp_date, stage_id) AS rf
           FROM sales s)
SELECT g.tenant, g.batch, g.policy_no, g.subline, g.policy_no || '-SUM' AS order_no,
  CAST(g.op AS DECIMAL(25,10)) AS old_premium, CAST(g.np AS DECIMAL(25,10)) AS new_premium, 'DKK' AS unit,
  l.comp_date, f.accounting_date, l.policy_start, l.policy_end, l.cancel_date, l.action_code, l.channel
FROM g
JOIN ranked l ON l.rl = 1 AND l.tenant = g.tenant AND l.batch = g.batch AND l.policy_no = g.policy_no AND l.subline = g.subline
JOIN ranked f ON f.rf = 1 AND f.tenant = g.tenant AND f.batch = g.batch AND f.policy_no = g.policy_no AND f.subline = g.subline
"""

_SUMMARIES = f"""{_SALES},
grp AS (SELECT batch, policy_no, subline, bool_or(COALESCE(action_code = 'OMTG', false)) AS red
        FROM sales GROUP BY ALL),
summ AS (SELECT DISTINCT batch, policy_no || '-Omtegning Summary' AS order_no, subline, policy_no FROM sales WHERE action_code = 'OMTG'
         UNION ALL
         SELECT DISTINCT s.batch, s.policy_no || '-SUM', s.subline, s.policy_no FROM sales s
         WHERE NOT EXISTS (SELECT 1 FROM sales x WHERE x.tenant = s.tenant AND x.policy_no = s.policy_no
                           AND x.subline = s.subline AND x.action_code = 'OMTG'))"""

PUBLISH_SUMMARY_BATCH_SQL = f"""
WITH {_SUMMARIES},
top AS (SELECT COALESCE(max(stage_id), 0) AS m FROM stage_lines
        WHERE NOT (batch = {_B} AND event_type = 'SC-DK-001-001-SUMMARY'))
SELECT stage_id, batch, order_no, line, subline, event_type, policy_no, CAST(value AS DECIMAL(25,10)) AS value,
       business_unit, false AS is_summary, CAST(0 AS TINYINT) AS status, CAST(NULL AS VARCHAR) AS error_code
FROM stage_lines WHERE batch = {_B} AND event_type <> 'SC-DK-001-001-SUMMARY'
UNION ALL
SELECT top.m + row_number() OVER (ORDER BY order_no, subline), batch, order_no, 1, subline,
       'SC-DK-001-001-SUMMARY', policy_no, CAST(0 AS DECIMAL(25,10)), 'PRIVATE', true, CAST(0 AS TINYINT),
       CAST(NULL AS VARCHAR)
FROM summ, top
"""

SUMMARY_POSITION_ASSIGNMENTS_SQL = f"""
WITH {_SUMMARIES},
pos AS (SELECT DISTINCT m.order_no, m.subline, s.position_name FROM summ m
        JOIN sales s ON s.policy_no = m.policy_no AND s.subline = m.subline WHERE s.position_name IS NOT NULL)
SELECT order_no, subline, position_name,
  CAST(row_number() OVER (PARTITION BY order_no, subline ORDER BY position_name) AS INTEGER) AS set_number
FROM pos
"""

DENSE_STAGE_IDS_SQL = f"""
SELECT stage_id,
  (SELECT COALESCE(max(stage_id), 0) FROM stage_lines WHERE batch <> {_B})
    + row_number() OVER (ORDER BY order_no, line, subline, event_type, stage_id) AS new_id
FROM stage_lines WHERE batch = {_B}
"""

LATEST_TXN_VERSIONS_SQL = """
SELECT txn_id, order_no, line, subline, event_type, policy_no, comp_date, loaded_at FROM txns t
WHERE NOT EXISTS (SELECT 1 FROM txns o WHERE o.order_no = t.order_no AND o.line = t.line AND o.subline = t.subline
  AND o.event_type = t.event_type AND (o.loaded_at > t.loaded_at OR (o.loaded_at = t.loaded_at AND o.txn_id > t.txn_id)))
"""

POLICY_PREMIUM_TOTALS_SQL = """
WITH l AS (SELECT * FROM txns t
  WHERE NOT EXISTS (SELECT 1 FROM txns o WHERE o.order_no = t.order_no AND o.line = t.line AND o.subline = t.subline
    AND o.event_type = t.event_type AND (o.loaded_at > t.loaded_at OR (o.loaded_at = t.loaded_at AND o.txn_id > t.txn_id))))
SELECT policy_no, event_type, count(*) AS rows, count(DISTINCT order_no) AS orders,
  CAST(sum(old_premium) AS DECIMAL(25,10)) AS old_total, CAST(sum(new_premium) AS DECIMAL(25,10)) AS new_total,
  min(comp_date) AS first_date, max(comp_date) AS last_date
FROM l GROUP BY policy_no, event_type
"""

UNMATCHED_STAGE_LINES_SQL = """
SELECT s.stage_id FROM stage_lines s WHERE NOT EXISTS (SELECT 1 FROM txns t
  WHERE t.order_no IS NOT DISTINCT FROM s.order_no AND t.line IS NOT DISTINCT FROM s.line
    AND t.subline IS NOT DISTINCT FROM s.subline AND t.event_type IS NOT DISTINCT FROM s.event_type
    AND t.policy_no IS NOT DISTINCT FROM s.policy_no)
"""

PURGE_EXPIRED_LOADS_SQL = """
WITH x AS (SELECT txn_id FROM txns WHERE loaded_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 365 DAY)
SELECT 'txns' AS table_name, count(*) FILTER (WHERE txn_id NOT IN (SELECT txn_id FROM x)) AS kept,
       count(*) FILTER (WHERE txn_id IN (SELECT txn_id FROM x)) AS dropped FROM txns
UNION ALL
SELECT 'assignments', count(*) FILTER (WHERE txn_id NOT IN (SELECT txn_id FROM x)),
       count(*) FILTER (WHERE txn_id IN (SELECT txn_id FROM x)) FROM assignments
UNION ALL
SELECT 'credits', count(*) FILTER (WHERE txn_id NOT IN (SELECT txn_id FROM x)),
       count(*) FILTER (WHERE txn_id IN (SELECT txn_id FROM x)) FROM credits
"""
