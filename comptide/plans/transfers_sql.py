"""The results of ``transfers`` stated in DuckDB SQL, for tests."""

LOAD_PAYMENT_BATCHES_SQL = """
WITH p AS (
  SELECT order_no, line, subline, event_type, batch, stage_id, policy_no, comp_date,
         coalesce(value, 0)::DECIMAL(25,10) AS value, coalesce(unit, 'DKK') AS unit
  FROM stage_lines WHERE event_type = 'SC-DK-001-002'
  QUALIFY row_number() OVER (PARTITION BY order_no, line, subline, event_type
                             ORDER BY right(batch, 13) DESC, batch DESC, stage_id DESC) = 1),
a AS (
  SELECT DISTINCT p.stage_id, s.position_name
  FROM p JOIN stage_lines s ON s.policy_no = p.policy_no AND s.comp_date < p.comp_date
  WHERE s.event_type = 'SC-DK-001-001' AND s.position_name IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY stage_id ORDER BY position_name)::INT AS set_number FROM a)
SELECT p.order_no, p.line, p.subline, p.event_type, n.position_name, n.set_number, p.batch, p.stage_id, p.policy_no,
       p.comp_date, p.value, p.unit
FROM p LEFT JOIN n USING (stage_id)
"""

TRANSFER_STAGED_LINES_SQL = """
WITH pending AS (
  SELECT *, EXISTS (SELECT 1 FROM positions q WHERE q.remove_date = '2200-01-01' AND q.name = s.position_name
                    AND q.valid_from <= s.comp_date AND s.comp_date < q.valid_to) AS placed
  FROM stage_lines s WHERE coalesce(status, 0) = 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY placed, order_no, line, subline, event_type
                               ORDER BY right(batch, 13) DESC, batch DESC, stage_id DESC) AS nth
  FROM pending)
SELECT stage_id,
       CASE WHEN NOT placed THEN 'E_NOPOS' WHEN nth > 1 THEN 'E_DUP'
            WHEN EXISTS (SELECT 1 FROM txns t WHERE t.order_no = r.order_no AND t.line = r.line AND t.subline = r.subline
                         AND t.event_type = r.event_type) THEN 'REPLACED' ELSE 'ADDED' END AS outcome
FROM ranked r
"""
