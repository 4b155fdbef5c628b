"""Reference SQL (DuckDB dialect) for the lineage, directory and payout queries."""

POSITION_DIRECTORY_SQL = """
WITH cur AS (SELECT * FROM positions p WHERE remove_date = DATE '2200-01-01' AND is_last
             AND NOT EXISTS (SELECT 1 FROM positions q WHERE q.position_id = p.position_id
                             AND q.remove_date = DATE '2200-01-01' AND q.is_last AND q.valid_from > p.valid_from))
SELECT c.position_id, c.name, c.payee_id, c.title, c.plan_name, c.country, c.manager_id,
       (SELECT min(m.name) FROM cur m WHERE m.position_id = c.manager_id) AS manager_name
FROM cur c
"""

LIVE_POSITION_VERSIONS_SQL = """
SELECT position_id, name, valid_from, valid_to FROM positions
WHERE remove_date = DATE '2200-01-01' AND valid_from <= DATE '2023-06-30' AND valid_to > DATE '2023-06-30'
"""

EVENT_TYPE_DIRECTORY_SQL = "SELECT event_type, count(*) AS rows FROM txns GROUP BY event_type"

_MONTH = """(SELECT m.period_id FROM periods m WHERE m.period_type = 'month' AND m.remove_date = DATE '2200-01-01'
             AND t.comp_date >= m.start_date AND t.comp_date < m.end_date)"""

IMPORT_FOOTPRINT_SQL = f"""
WITH x AS (SELECT t.unit_id, t.batch, {_MONTH} AS period_id FROM txns t)
SELECT unit_id, batch, period_id, count(*) AS txns FROM x WHERE period_id IS NOT NULL GROUP BY ALL
"""

RUNNABLE_BACKLOG_SQL = f"""
WITH x AS (SELECT {_MONTH} AS period_id FROM txns t WHERE t.unit_id = 4102 AND t.is_runnable),
c AS (SELECT x.period_id, p.start_date, count(*) AS txns FROM x JOIN periods p USING (period_id) GROUP BY ALL)
SELECT period_id, start_date, txns FROM c ORDER BY start_date, period_id LIMIT 10
"""

PENDING_BATCHES_SQL = """
SELECT batch, count(*) AS rows, count(DISTINCT policy_no) AS policies, max(stage_id) AS max_stage_id
FROM stage_lines WHERE starts_with(batch, 'POLICY') AND (status IS NULL OR status = 0) GROUP BY batch
"""

_KEY_COLS = {
    "txns": ["txn_id", "unit_id"],
    "assignments": ["txn_id", "position_id"],
    "credits": ["credit_id", "txn_id", "position_id", "period_id", "measurement_id"],
    "payouts": ["payment_id", "position_id", "period_id"],
    "positions": ["position_id", "payee_id", "manager_id", "unit_id"],
    "plan_documents": ["document_id", "position_id"],
    "territory_quotas": ["tq_id", "program_id", "territory_id", "position_id"],
    "periods": ["period_id", "parent_id"],
}

FIND_KEY_USAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} = 1000001) AS rows FROM {t}"
    for t, cols in _KEY_COLS.items() for c in cols)

PAGE_TXNS_SQL = """
SELECT txn_id, order_no, policy_no, event_type, comp_date FROM txns ORDER BY txn_id LIMIT 100 OFFSET 200
"""

ORDER_MEASUREMENTS_SQL = """
SELECT DISTINCT t.order_no, c.measurement_id, c.measurement_name, c.period_id,
       (SELECT p.name FROM periods p WHERE p.period_id = c.period_id) AS period_name
FROM credits c JOIN txns t ON t.txn_id = c.txn_id
WHERE c.measurement_id IS NOT NULL AND c.contribution IS NOT NULL AND c.contribution <> 0
"""

MEASUREMENT_CREDITS_SQL = """
SELECT c.measurement_id, c.name, c.period_id, (SELECT p.name FROM periods p WHERE p.period_id = c.period_id) AS period_name,
       CAST(sum(c.contribution) AS DECIMAL(25,10)) AS contribution
FROM credits c WHERE c.measurement_id IS NOT NULL GROUP BY c.measurement_id, c.name, c.period_id
"""

ORDER_CREDITS_SQL = "SELECT order_no, credit_id FROM credits"

CREDITED_ORDERS_SQL = "SELECT position_id, period_id, order_no, count(*) AS credits FROM credits GROUP BY ALL"

CREDITED_INVOICES_SQL = """
WITH x AS (SELECT DISTINCT c.position_id, c.period_id, t.invoice_no FROM credits c JOIN txns t ON t.txn_id = c.txn_id
           WHERE t.invoice_no IS NOT NULL)
SELECT position_id, period_id, count(*) AS invoice_count,
       string_agg(invoice_no, ', ' ORDER BY invoice_no COLLATE "C") AS invoices
FROM x GROUP BY ALL
"""

ORDER_INVOICES_SQL = """
WITH x AS (SELECT DISTINCT order_no, invoice_no FROM txns WHERE invoice_no IS NOT NULL)
SELECT order_no, string_agg(invoice_no, ', ' ORDER BY invoice_no COLLATE "C") AS invoices FROM x GROUP BY order_no
"""

DIAGNOSE_INVOICES_SQL = """
WITH asked AS (SELECT DISTINCT upper(trim(invoice_no)) AS invoice_no FROM txns WHERE invoice_no IS NOT NULL),
m AS (SELECT a.invoice_no, t.txn_id, t.reason_code FROM asked a
      JOIN txns t ON upper(trim(t.invoice_no)) = a.invoice_no),
r AS (SELECT a.invoice_no,
        EXISTS (SELECT 1 FROM m WHERE m.invoice_no = a.invoice_no) AS found,
        EXISTS (SELECT 1 FROM m JOIN credits c ON c.txn_id = m.txn_id WHERE m.invoice_no = a.invoice_no) AS credited,
        (SELECT rp.description FROM m JOIN reason_products rp ON rp.product_code = m.reason_code
          AND rp.remove_date = DATE '2200-01-01'
         WHERE m.invoice_no = a.invoice_no ORDER BY m.txn_id LIMIT 1) AS reason
      FROM asked a)
SELECT invoice_no,
  CASE WHEN NOT found THEN 'NOT_FOUND' WHEN credited THEN 'CREDITED'
       WHEN reason IS NOT NULL THEN 'UNCREDITED_REASON' ELSE 'UNCREDITED' END AS status,
  CASE WHEN found AND NOT credited THEN reason END AS reason
FROM r
"""

REASON_DESCRIPTIONS_SQL = """
SELECT t.txn_id, t.reason_code,
  COALESCE((SELECT min(rp.description) FROM reason_products rp WHERE rp.remove_date = DATE '2200-01-01'
            AND upper(trim(rp.product_code)) = upper(trim(t.reason_code))), 'Unknown reason') AS description
FROM txns t WHERE t.reason_code IS NOT NULL
"""

PAYMENT_TOTALS_SQL = """
SELECT position_id, period_id, CAST(sum(value) AS DECIMAL(25,10)) AS total, count(*) AS payments,
       arg_min(run_date, payment_id) AS first_run_date
FROM payouts GROUP BY ALL
"""

PAYOUT_SHARES_SQL = """
WITH t AS (SELECT position_id, period_id, CAST(sum(value) AS DECIMAL(25,10)) AS total FROM payouts GROUP BY ALL),
p AS (SELECT period_id, sum(total) AS pt FROM t GROUP BY ALL)
SELECT t.position_id, t.period_id, t.total,
       CASE WHEN p.pt IS NULL OR p.pt = 0 THEN NULL ELSE CAST(t.total AS DOUBLE) / CAST(p.pt AS DOUBLE) END AS share
FROM t JOIN p USING (period_id)
"""

MONTHLY_PAYOUT_PIVOT_SQL = """
WITH x AS (SELECT o.position_id, quarter(m.start_date) AS q, o.value FROM payouts o
           JOIN periods m ON m.period_id = o.period_id AND m.period_type = 'month'
            AND m.remove_date = DATE '2200-01-01' AND year(m.start_date) = 2024)
SELECT position_id,
  CAST(sum(value) FILTER (WHERE q = 1) AS DECIMAL(25,10)) AS q1, CAST(sum(value) FILTER (WHERE q = 2) AS DECIMAL(25,10)) AS q2,
  CAST(sum(value) FILTER (WHERE q = 3) AS DECIMAL(25,10)) AS q3, CAST(sum(value) FILTER (WHERE q = 4) AS DECIMAL(25,10)) AS q4
FROM x GROUP BY position_id
"""

TOP_CREDITS_PER_POSITION_SQL = """
SELECT c.position_id,
  CAST((SELECT count(*) FROM credits d WHERE d.position_id = c.position_id
        AND (d.value > c.value OR (d.value = c.value AND d.credit_id < c.credit_id))) + 1 AS INTEGER) AS rank,
  c.credit_id, c.value
FROM credits c
WHERE (SELECT count(*) FROM credits d WHERE d.position_id = c.position_id
       AND (d.value > c.value OR (d.value = c.value AND d.credit_id < c.credit_id))) < 3
"""
