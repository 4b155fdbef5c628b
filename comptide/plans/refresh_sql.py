"""Plain SQL of the refreshed totals, landing summaries and quota timelines."""

REFRESH_PREMIUM_TOTALS_SQL = """
WITH span AS (SELECT date_trunc('month', min(loaded_at)) AS a, date_trunc('month', max(loaded_at)) AS b FROM txns),
times AS (SELECT unnest(generate_series(CAST(a AS TIMESTAMP) + INTERVAL 1 MONTH, CAST(b AS TIMESTAMP) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS t
          FROM span),
latest AS (SELECT t, x.* FROM times JOIN txns x ON x.loaded_at < t
  QUALIFY row_number() OVER (PARTITION BY t, order_no, line, subline, event_type ORDER BY loaded_at DESC, txn_id DESC) = 1),
totals AS (SELECT t, policy_no, event_type, count(*) AS rows, count(DISTINCT order_no) AS orders,
    CAST(sum(old_premium) AS DECIMAL(25,10)) AS old_total, CAST(sum(new_premium) AS DECIMAL(25,10)) AS new_total,
    min(comp_date) AS first_date, max(comp_date) AS last_date
  FROM latest GROUP BY t, policy_no, event_type),
changed AS (SELECT a.*, NOT EXISTS (SELECT 1 FROM totals b WHERE b.t = a.t - INTERVAL 1 MONTH
    AND b.policy_no IS NOT DISTINCT FROM a.policy_no AND b.event_type = a.event_type AND b.rows = a.rows AND b.orders = a.orders
    AND b.old_total IS NOT DISTINCT FROM a.old_total AND b.new_total IS NOT DISTINCT FROM a.new_total
    AND b.first_date = a.first_date AND b.last_date = a.last_date) AS is_new FROM totals a)
SELECT policy_no, event_type, arg_max(rows, t) AS rows, arg_max(orders, t) AS orders, arg_max_null(old_total, t) AS old_total,
  arg_max_null(new_total, t) AS new_total, arg_max(first_date, t) AS first_date, arg_max(last_date, t) AS last_date,
  max(t) FILTER (WHERE is_new) AS changed_at
FROM changed GROUP BY policy_no, event_type HAVING max(t) = (SELECT max(t) FROM times)
"""

SUMMARISE_LANDING_BATCHES_SQL = """
WITH sales AS (SELECT *, COALESCE(action_code = 'OMTG', false)
    OR COALESCE(business_unit = 'PRIVATE' AND action_code = 'FORN' AND channel = 'AGENT', false)
    OR COALESCE(business_unit = 'COMMERCIAL' AND action_code = 'NYTG' AND channel = 'BROKER' AND unit = 'DKK', false) AS hit
  FROM stage_lines WHERE event_type = 'SC-DK-001-001' AND policy_no IS NOT NULL),
marked AS (SELECT *, bool_or(hit) OVER g AS red, count(*) FILTER (WHERE hit) OVER g AS hits,
    row_number() OVER (PARTITION BY tenant, batch, policy_no, subline, hit ORDER BY comp_date DESC, stage_id DESC) AS place
  FROM sales WINDOW g AS (PARTITION BY tenant, batch, policy_no, subline))
SELECT tenant, batch, policy_no, subline, CASE WHEN red THEN 'REDEMPTION' ELSE 'STANDARD' END AS kind,
  policy_no || CASE WHEN red THEN '-Omtegning Summary' ELSE '-SUM' END AS order_no,
  CAST(CASE WHEN red THEN COALESCE(max(replaced_premium) FILTER (WHERE hit AND place = 1), 0) ELSE sum(old_premium) END
    AS DECIMAL(25,10)) AS old_premium,
  CAST(sum(new_premium) FILTER (WHERE hit OR NOT red) AS DECIMAL(25,10)) AS new_premium,
  count(*) FILTER (WHERE hit OR NOT red) AS lines, count(DISTINCT position_name) AS positions
FROM marked GROUP BY tenant, batch, policy_no, subline, red
"""

#: Day by day: every day of a timeline gets its value, and equal neighbours are then numbered as one run.
QUOTA_TIMELINE_SQL = """
WITH held AS (SELECT position_id, target, unit, final_quota, greatest(program_start, tq_valid_from, link_valid_from) AS a,
    least(program_end, tq_valid_to, link_valid_to) AS b FROM territory_quotas WHERE position_id IS NOT NULL),
summed AS (SELECT position_id, target, unit, CAST(d AS DATE) AS day, sum(final_quota) AS value
  FROM (SELECT *, unnest(generate_series(CAST(a AS TIMESTAMP), b - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d FROM held WHERE a < b)
  GROUP BY ALL),
days AS (SELECT position_id, target, unit, CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM summed GROUP BY position_id, target, unit),
valued AS (SELECT d.*, s.value FROM days d LEFT JOIN summed s USING (position_id, target, unit, day)),
runs AS (SELECT *, row_number() OVER (PARTITION BY position_id, target, unit ORDER BY day)
    - row_number() OVER (PARTITION BY position_id, target, unit, value ORDER BY day) AS run FROM valued)
SELECT position_id, target, unit, min(day) AS valid_from, CAST(max(day) + INTERVAL 1 DAY AS DATE) AS valid_to,
  CAST(value AS DECIMAL(25,10)) AS value
FROM runs GROUP BY position_id, target, unit, value, run
"""
