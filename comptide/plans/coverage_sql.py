"""Reference SQL (DuckDB dialect) for changes in coverage and coverage by territory tree."""

COVERAGE_CHANGES_SQL = """
WITH runs AS (SELECT *, lag(run_key) OVER (PARTITION BY program_id ORDER BY run_key) AS before FROM quota_runs WHERE status = 3),
covered AS (SELECT DISTINCT r.run_key, q.territory_id, q.position_id, l.kind, l.item
            FROM runs r JOIN territory_quotas q ON q.program_id = r.program_id AND q.position_id IS NOT NULL
             AND q.link_valid_from < q.program_end AND q.link_valid_to > q.program_start
            JOIN item_links l ON l.territory_id = q.territory_id AND l.created <= r.run_at AND l.remove_date > r.run_at
             AND l.valid_from < q.program_end AND l.valid_to > q.program_start),
pairs AS (SELECT run_key, before FROM runs WHERE before IS NOT NULL)
SELECT p.run_key, p.before AS previous_run_key, c.territory_id, c.position_id, c.kind, c.item, 'ADDED' AS change
FROM pairs p JOIN covered c ON c.run_key = p.run_key
WHERE (p.before, c.territory_id, c.position_id, c.kind, c.item) NOT IN (SELECT * FROM covered)
UNION ALL
SELECT p.run_key, p.before, c.territory_id, c.position_id, c.kind, c.item, 'REMOVED'
FROM pairs p JOIN covered c ON c.run_key = p.before
WHERE (p.run_key, c.territory_id, c.position_id, c.kind, c.item) NOT IN (SELECT * FROM covered)
"""

TREE_COVERAGE_SQL = """
WITH nodes AS (SELECT q.*, unnest(list_transform(range(1, len(string_split(territory_path, '/')) + 1),
                   lambda n: array_to_string(string_split(territory_path, '/')[1:n], '/'))) AS node FROM territory_quotas q),
items AS (SELECT DISTINCT n.program_id, n.node, n.territory_id, l.kind, l.item
          FROM nodes n JOIN item_links l ON l.territory_id = n.territory_id AND l.remove_date = DATE '2200-01-01'
           AND l.valid_from < n.program_end AND l.valid_to > n.program_start),
counts AS (SELECT program_id, node, kind, item, count(*) AS n FROM items GROUP BY ALL)
SELECT n.program_id, n.node, count(DISTINCT n.territory_id) AS territories,
       (SELECT count(*) FROM counts c WHERE c.program_id = n.program_id AND c.node = n.node AND c.kind = 'ACCOUNT') AS accounts,
       (SELECT count(*) FROM counts c WHERE c.program_id = n.program_id AND c.node = n.node AND c.kind = 'PRODUCT') AS products,
       (SELECT count(*) FROM counts c WHERE c.program_id = n.program_id AND c.node = n.node AND c.kind = 'ACCOUNT' AND c.n > 1)
           AS shared_accounts
FROM nodes n GROUP BY n.program_id, n.node
"""
