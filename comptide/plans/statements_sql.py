"""Reference SQL (DuckDB dialect) for the quote-table queries."""

_ROUTED = """q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY quote_id, item_order) AS _dup FROM quote_lines)
       WHERE _dup = 1),
own AS (SELECT q.*, CASE WHEN upper(trim(category_l2)) = 'AIR RECEIVER' OR upper(trim(category_l1)) = 'JASA'
                          OR COALESCE(starts_with(part_no, 'LOC-'), false) THEN 'LOCAL' ELSE 'IMPORT' END AS own_route
        FROM q),
routed AS (SELECT o.*, CASE WHEN o.is_main THEN o.own_route ELSE COALESCE(
             (SELECT m.own_route FROM own m WHERE m.quote_id = o.quote_id AND m.is_main AND m.item_order <= o.item_order
              ORDER BY m.item_order DESC LIMIT 1), o.own_route) END AS route
           FROM own o)"""

ROUTE_QUOTE_ITEMS_SQL = f"""
WITH {_ROUTED}
SELECT quote_id, item_order, route FROM routed
"""

PRICE_SUMMARY_SQL = f"""
WITH {_ROUTED},
k AS (SELECT * FROM routed WHERE NOT (NOT is_main AND product_name = 'DUMMY ARTICLE CHILD')),
n AS (SELECT k.*,
        (SELECT count(*) FROM k m WHERE m.quote_id = k.quote_id AND m.route = k.route AND m.is_main
           AND m.item_order <= k.item_order) AS main_no FROM k),
s AS (SELECT n.*, (SELECT count(*) FROM n c WHERE c.quote_id = n.quote_id AND c.route = n.route
           AND c.main_no = n.main_no AND NOT c.is_main AND c.item_order <= n.item_order) AS sub_no FROM n),
l AS (SELECT quote_id, route,
        CASE WHEN is_main THEN CAST(main_no AS VARCHAR) ELSE CAST(main_no AS VARCHAR) || '.' || CAST(sub_no AS VARCHAR) END AS number,
        CASE WHEN is_main AND product_name = 'DUMMY ARTICLE GENERAL' THEN description
             WHEN is_main THEN COALESCE(customer_description, description, product_name)
             ELSE product_name END AS label,
        CAST(quantity * unit_price AS DECIMAL(38,10)) AS amount
      FROM s)
SELECT * FROM l
UNION ALL
SELECT quote_id, route, 'TOTAL', NULL, CAST(sum(amount) AS DECIMAL(38,10)) FROM l GROUP BY quote_id, route
"""

QUOTE_ATTRIBUTE_ROWS_SQL = """
WITH q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY quote_id, item_order) AS _dup FROM quote_lines)
           WHERE _dup = 1),
a AS (SELECT quote_id, item_order, CAST(ap AS INTEGER) AS attr_pos, attributes[ap] AS attr
      FROM q, range(1, len(attributes) + 1) t(ap))
SELECT quote_id, item_order, attr_pos, attr.name AS name, CAST(vp AS INTEGER) AS value_pos, attr."values"[vp] AS value
FROM a, range(1, len(attr."values") + 1) t(vp)
"""

EXPORT_STATEMENTS_JSON_SQL = """
SELECT position_id, period_id, CAST(sum(value) AS DECIMAL(25,10)) AS total, arg_min(run_date, payment_id) AS first_run_date
FROM payouts GROUP BY ALL
"""
