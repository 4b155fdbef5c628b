"""Reference SQL (DuckDB dialect) for the quota-sync queries.

Independent restatements with correlated subqueries; defaults: territory
scope '/DK/', report window [2024-01-01, 2024-07-01].
"""

_LIVE = "DATE '2200-01-01'"

_RUNS = f"""prog AS (SELECT * FROM territory_quotas t
        WHERE tq_id = (SELECT min(t2.tq_id) FROM territory_quotas t2 WHERE t2.program_id = t.program_id)),
runs AS (SELECT CAST(row_number() OVER (ORDER BY program_id) AS BIGINT) AS run_key, program_id, program_name,
        program_start, program_end,
        CASE WHEN program_name LIKE 'FY%H1%' THEN (SELECT min(h.name) FROM periods h WHERE h.period_type = 'half'
                  AND h.remove_date = {_LIVE} AND h.start_date = prog.program_start AND h.name LIKE 'HY1%')
             WHEN program_name LIKE 'FY%H2%' THEN (SELECT min(h.name) FROM periods h WHERE h.period_type = 'half'
                  AND h.remove_date = {_LIVE} AND h.start_date = prog.program_start AND h.name LIKE 'HY2%')
        END AS half_name,
        CAST(0 AS TINYINT) AS status
      FROM prog)"""

_ROWS = f"""r AS (SELECT t.tq_id, t.program_id, t.territory_id, t.target, t.position_id, v.name AS position_name,
        v.payee_id, t.quota, t.final_quota, t.unit
      FROM territory_quotas t JOIN positions v ON v.position_id = t.position_id AND v.remove_date = {_LIVE}
        AND v.valid_from < t.program_end AND t.program_end <= v.valid_to
      WHERE t.position_id IS NOT NULL AND t.tq_valid_from < t.program_end AND t.tq_valid_to > t.program_start
        AND t.link_valid_from < t.program_end AND t.link_valid_to > t.program_start)"""

_ORIG = """o AS (SELECT program_id, position_id, element, unit, 'Q_' || element || '_Original' AS quota_name,
        CAST(sum(final_quota) AS DECIMAL(25,10)) AS value
      FROM (SELECT *, CASE WHEN target = 'GP' THEN 'Profit' ELSE target END AS element FROM r) x
      GROUP BY program_id, position_id, element, unit)"""

_MIN = f"""ver AS (SELECT prog.program_id, p.position_id, p.name, p.country, p.plan_name,
        row_number() OVER (PARTITION BY prog.program_id, p.position_id ORDER BY p.valid_from DESC) AS rn
      FROM prog JOIN positions p ON p.remove_date = {_LIVE} AND p.valid_from < prog.program_end
        AND prog.program_end <= p.valid_to),
m AS (SELECT o.program_id, o.position_id, o.element, o.unit, 'Q_' || o.element || '_Minimum' AS quota_name,
        CAST(trunc((SELECT min(q.value) FROM quota_minimums q WHERE q.element = o.element
                    AND q.country = COALESCE(v.country, 'AE')
                    AND q.cycle = CASE WHEN ends_with(v.plan_name, '_6') THEN 1 ELSE 2 END))
             * greatest((SELECT count(*) FROM positions d WHERE d.manager_id = o.position_id
                         AND d.remove_date = {_LIVE} AND d.valid_from <= pg.program_start
                         AND d.valid_to >= pg.program_end), 1) AS DECIMAL(25,10)) AS minimum
      FROM o JOIN prog pg ON pg.program_id = o.program_id
      LEFT JOIN ver v ON v.program_id = o.program_id AND v.position_id = o.position_id AND v.rn = 1)"""

_FINAL = """f AS (SELECT o.program_id, o.position_id, o.element, o.unit, 'Q_' || o.element || '_Final' AS quota_name,
        CAST(CASE WHEN o.value IS NULL THEN NULL WHEN m.minimum IS NULL THEN abs(o.value)
                  ELSE greatest(abs(o.value), abs(m.minimum)) END AS DECIMAL(25,10)) AS final
      FROM o LEFT JOIN m ON m.program_id = o.program_id AND m.position_id = o.position_id
        AND m.element = o.element AND m.unit = o.unit)"""

_TRACE = f"""h AS (SELECT name, start_date AS hs, end_date AS he FROM periods WHERE period_type = 'half' AND remove_date = {_LIVE}),
trace AS (SELECT d.document_id, d.position_id, h.name AS half_name,
        (SELECT max(ru.run_key) FROM runs ru WHERE ru.half_name = h.name
          AND ru.program_start <= CAST(d.generated AS DATE)
          AND EXISTS (SELECT 1 FROM r WHERE r.program_id = ru.program_id AND r.position_id = d.position_id)) AS run_key,
        upper(trim(d.status)) AS status, d.accepted
      FROM plan_documents d JOIN h ON h.hs >= d.start_date AND h.he <= d.end_date)"""

_STAGED = """staged AS (SELECT tr.document_id, tr.half_name, f.element, f.unit, f.quota_name, v.name AS position_name,
        f.final AS value, h.hs AS valid_from, h.he AS valid_to, CAST(0 AS TINYINT) AS status
      FROM trace tr JOIN runs ru ON ru.run_key = tr.run_key
      JOIN f ON f.program_id = ru.program_id AND f.position_id = tr.position_id
      LEFT JOIN ver v ON v.program_id = ru.program_id AND v.position_id = tr.position_id AND v.rn = 1
      JOIN h ON h.name = tr.half_name
      WHERE tr.status = 'ACCEPTED' AND tr.run_key IS NOT NULL)"""

REGISTER_QUOTA_RUNS_SQL = f"""
WITH {_RUNS}
SELECT * FROM runs
"""

TERRITORY_QUOTA_ROWS_SQL = f"""
WITH {_ROWS}
SELECT * FROM r
"""

SCOPE_QUOTA_RUN_SQL = f"""
WITH {_ROWS}
SELECT r.tq_id FROM r WHERE EXISTS (SELECT 1 FROM territory_quotas q WHERE q.tq_id = r.tq_id
  AND contains(q.territory_path, '/DK/'))
"""

ORIGINAL_QUOTAS_SQL = f"""
WITH {_ROWS}, {_ORIG}
SELECT * FROM o
"""

DIRECT_REPORT_COUNTS_SQL = f"""
SELECT p.position_id,
  (SELECT count(*) FROM positions d WHERE d.manager_id = p.position_id AND d.remove_date = {_LIVE}
    AND d.valid_from <= DATE '2024-01-01' AND d.valid_to >= DATE '2024-07-01') AS reports
FROM (SELECT DISTINCT position_id FROM positions) p
"""

MINIMUM_QUOTAS_SQL = f"""
WITH {_RUNS}, {_ROWS}, {_ORIG}, {_MIN}
SELECT * FROM m
"""

FINAL_QUOTAS_SQL = f"""
WITH {_RUNS}, {_ROWS}, {_ORIG}, {_MIN}, {_FINAL}
SELECT * FROM f
"""

MINIMUM_LOOKUP_GRID_SQL = """
SELECT e.element, c.country, y.cycle,
  CAST((SELECT min(q.value) FROM quota_minimums q WHERE q.element = e.element AND q.country = c.country
        AND q.cycle = y.cycle) AS DECIMAL(25,10)) AS value
FROM (SELECT DISTINCT element FROM quota_minimums WHERE element IS NOT NULL) e,
     (SELECT DISTINCT country FROM quota_minimums WHERE country IS NOT NULL) c,
     (SELECT DISTINCT cycle FROM quota_minimums WHERE cycle IS NOT NULL) y
"""

LOOKUP_STATEMENTS_SQL = f"""
WITH g AS ({MINIMUM_LOOKUP_GRID_SQL})
SELECT element, '<table>' || string_agg('<tr><td>' || country || '</td><td>' || CAST(cycle AS VARCHAR) || '</td><td>'
   || COALESCE(CAST(CAST(value AS DECIMAL(38,2)) AS VARCHAR), '') || '</td></tr>', '' ORDER BY country, cycle)
   || '</table>' AS html
FROM g GROUP BY element
"""

TRACE_PLAN_DOCUMENTS_SQL = f"""
WITH {_RUNS}, {_ROWS}, {_TRACE}
SELECT * FROM trace
"""

STAGE_ACCEPTED_QUOTAS_SQL = f"""
WITH {_RUNS}, {_ROWS}, {_ORIG}, {_MIN}, {_FINAL}, {_TRACE}, {_STAGED}
SELECT *, row_number() OVER (ORDER BY quota_name, position_name NULLS FIRST, document_id, half_name, element,
                             unit) AS stage_seq
FROM staged
"""

ACTIVATE_QUOTA_VERSIONS_SQL = f"""
WITH {_RUNS}, {_ROWS}, {_TRACE},
s AS (SELECT DISTINCT position_id, half_name, run_key FROM trace WHERE run_key IS NOT NULL),
a AS (SELECT position_id, half_name, run_key, min(accepted) AS st FROM trace
      WHERE run_key IS NOT NULL AND status = 'ACCEPTED' AND accepted IS NOT NULL GROUP BY ALL),
w AS (SELECT a.*, COALESCE((SELECT min(b.st) FROM a b WHERE b.position_id = a.position_id AND b.half_name = a.half_name
        AND (b.st > a.st OR (b.st = a.st AND b.run_key > a.run_key))), TIMESTAMP '2200-01-01 00:00:00') AS en FROM a)
SELECT s.position_id, s.half_name, s.run_key, COALESCE(w.en = TIMESTAMP '2200-01-01 00:00:00', false) AS is_active,
       w.st AS active_start, w.en AS active_end
FROM s LEFT JOIN w ON w.position_id = s.position_id AND w.half_name = s.half_name AND w.run_key = s.run_key
"""

LATEST_QUOTA_SNAPSHOT_SQL = f"""
WITH {_RUNS}, {_ROWS}, {_ORIG}, {_MIN}, {_FINAL}, {_TRACE},
n AS (SELECT position_id, half_name, max(run_key) AS run_key FROM trace WHERE run_key IS NOT NULL GROUP BY ALL)
SELECT n.position_id, n.half_name, n.run_key, f.element, f.unit, f.final
FROM n JOIN runs ru ON ru.run_key = n.run_key JOIN f ON f.program_id = ru.program_id AND f.position_id = n.position_id
"""

QUOTA_BREAKDOWN_SQL = f"""
SELECT t.tq_id, t.program_name, t.territory_path, t.target, t.quota, t.final_quota,
  (SELECT p.name FROM positions p WHERE p.position_id = t.position_id AND p.remove_date = {_LIVE}
     AND p.valid_from < t.program_end AND p.valid_to > t.program_start
   ORDER BY p.valid_from DESC, p.name DESC LIMIT 1) AS position_name,
  t.split
FROM territory_quotas t
"""

DOCUMENT_STATUS_SQL = f"""
WITH x AS (SELECT d.*, (SELECT {{'name': p.name, 'title': p.title}} FROM positions p WHERE p.position_id = d.position_id
             AND p.remove_date = {_LIVE} AND p.valid_from < d.end_date AND d.end_date <= p.valid_to
           ORDER BY p.valid_from DESC LIMIT 1) AS v FROM plan_documents d)
SELECT document_id, position_id, v.name AS position_name, v.title AS title, upper(trim(status)) AS status,
       generated, accepted
FROM x
"""

BATCH_FOR_DOCUMENT_SQL = """
WITH b AS (SELECT position_id, batch,
             try_strptime(regexp_extract(batch, '([^_]*_[^_]*)$', 1), '%Y%m%d_%H%M%S') AS bt FROM plan_documents)
SELECT d.document_id, d.position_id,
  (SELECT max(b.batch) FROM b WHERE b.position_id = d.position_id AND b.bt = (SELECT max(b2.bt) FROM b b2
     WHERE b2.position_id = d.position_id AND b2.bt <= d.generated)) AS batch
FROM plan_documents d
"""

_ESC = "replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;')"

QUOTA_STATEMENTS_SQL = f"""
WITH {_RUNS}, {_ROWS}, {_ORIG}, {_MIN}, {_FINAL}, {_TRACE}, {_STAGED},
names AS (SELECT DISTINCT name AS position_name FROM positions WHERE remove_date = {_LIVE}),
t AS (SELECT position_name, '<table>' || string_agg('<tr><td>' || {_ESC.format(x="quota_name")} || '</td><td>'
        || {_ESC.format(x="position_name")} || '</td><td>'
        || {_ESC.format(x="COALESCE(CAST(CAST(value AS DECIMAL(38,2)) AS VARCHAR), '')")} || '</td></tr>', ''
        ORDER BY quota_name, value NULLS FIRST, document_id) || '</table>' AS html
      FROM staged WHERE position_name IS NOT NULL GROUP BY position_name)
SELECT n.position_name, COALESCE(t.html, 'No accepted quota found') AS html
FROM names n LEFT JOIN t ON t.position_name = n.position_name
"""


CLOSE_PREVIOUS_QUOTA_VERSIONS_SQL = f"""
WITH {_RUNS},
terr AS (SELECT program_id, territory_id, min(territory_name) AS territory_name,
                min(tq_valid_from) AS t_valid_from, max(tq_valid_to) AS t_valid_to
         FROM territory_quotas GROUP BY program_id, territory_id),
snap AS (SELECT r.run_key, t.territory_name, t.t_valid_from, t.t_valid_to, q.target,
                q.tq_valid_from AS quota_from, q.tq_valid_to AS quota_to, q.quota, q.unit, q.final_quota,
                q.case_status, q.link_valid_from AS tpos_from, q.link_valid_to AS tpos_to, q.split,
                q.position_id, p.name AS position_name, p.payee_id
         FROM runs r
         JOIN terr t ON t.program_id = r.program_id AND t.t_valid_from < r.program_end
              AND t.t_valid_to > r.program_start
         JOIN territory_quotas q ON q.program_id = t.program_id AND q.territory_id = t.territory_id
              AND q.position_id IS NOT NULL
              AND q.tq_valid_from < t.t_valid_to AND q.tq_valid_to > t.t_valid_from
              AND q.link_valid_from < t.t_valid_to AND q.link_valid_to > t.t_valid_from
         JOIN positions p ON p.position_id = q.position_id AND p.remove_date = {_LIVE}
              AND p.valid_from < q.link_valid_to AND q.link_valid_to <= p.valid_to),
nxt AS (SELECT s.*, (SELECT min(s2.run_key) FROM snap s2 WHERE s2.territory_name = s.territory_name
                       AND s2.target = s.target AND s2.position_name = s.position_name
                       AND s2.run_key > s.run_key) AS next_run
        FROM snap s),
st AS (SELECT territory_name, target, position_name, run_key, max(quota_from) AS qf, max(tpos_from) AS pf,
              max(t_valid_from) AS tf
       FROM snap GROUP BY territory_name, target, position_name, run_key),
j AS (SELECT n.*, st.qf, st.pf, st.tf,
             COALESCE(n.quota_to > st.qf AND n.tpos_to > st.pf AND n.t_valid_to > st.tf, false) AS cut
      FROM nxt n LEFT JOIN st ON st.territory_name = n.territory_name AND st.target = n.target
           AND st.position_name = n.position_name AND st.run_key = n.next_run)
SELECT run_key, territory_name, t_valid_from, CASE WHEN cut THEN tf ELSE t_valid_to END AS t_valid_to, target,
       quota_from, CASE WHEN cut THEN qf ELSE quota_to END AS quota_to, quota, unit, final_quota, case_status,
       tpos_from, CASE WHEN cut THEN pf ELSE tpos_to END AS tpos_to, split, position_id, position_name, payee_id
FROM j
"""
