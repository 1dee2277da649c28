"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a complete query over the landing tables registered as views
under their own names (`order_log`, `activity_log`, `research_log`,
`price_list`, `landed_files`, `customer_dim`, `city_dim`, `item_dim`). Tests run
them next to the Spark jobs and compare the results as multisets. The shared
derivations (gate report, staged lines) are written once as CTE prefixes.
"""

# Gate report: one row per business day of the landing listing.
GATE_CTES = """
WITH days AS (
    SELECT CAST(unnest(generate_series(min(ds)::TIMESTAMP, max(ds)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS ds
    FROM landed_files WHERE ds IS NOT NULL
),
matching AS (
    SELECT * FROM landed_files
    WHERE feed IN ('user_order_log', 'user_activity_log', 'customer_research', 'price_log')
      AND ds IS NOT NULL AND file_name = strftime(ds, '%Y-%m-%d') || '_' || feed || '_inc.csv'
),
present AS (SELECT ds, count(DISTINCT feed) AS feeds FROM matching WHERE size_bytes > 0 GROUP BY ds),
oc AS (SELECT ds, count(DISTINCT customer_id) AS n FROM order_log GROUP BY ds),
ac AS (SELECT ds, count(DISTINCT customer_id) AS n FROM activity_log GROUP BY ds),
gate AS (
    SELECT d.ds, coalesce(p.feeds, 0) = 4 AS complete,
           CAST(coalesce(oc.n, 0) AS BIGINT) AS order_customers,
           CAST(coalesce(ac.n, 0) AS BIGINT) AS activity_customers
    FROM days d LEFT JOIN present p ON p.ds = d.ds LEFT JOIN oc ON oc.ds = d.ds LEFT JOIN ac ON ac.ds = d.ds
),
accepted AS (SELECT ds FROM gate WHERE complete AND order_customers > 3 AND activity_customers > 3)
"""

# Staged order lines (with row_label), the order quarantine, staged activity and research.
STAGED_CTES = GATE_CTES + """,
hdr AS (SELECT ds, arg_max(header, landed_at) AS header FROM matching WHERE feed = 'user_order_log' GROUP BY ds),
ranked AS (
    SELECT o.* EXCLUDE (status),
           CASE WHEN NOT list_contains(h.header, 'status') THEN 'shipped'
                WHEN o.status = '' THEN NULL ELSE o.status END AS status,
           row_number() OVER (PARTITION BY o.uniq_id ORDER BY o.ds, o.row_label) AS rn,
           lag(o.ds) OVER (PARTITION BY o.uniq_id ORDER BY o.ds, o.row_label) AS prev_ds
    FROM order_log o JOIN accepted a ON a.ds = o.ds LEFT JOIN hdr h ON h.ds = o.ds
),
staged AS (
    SELECT uniq_id, ds, date_time, city_id, city_name, customer_id, first_name, last_name, item_id,
           item_name, quantity, TRY_CAST(payment_amount AS DECIMAL(10,2)) AS payment_amount, status, row_label,
           CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS signed
    FROM ranked WHERE rn = 1 AND (payment_amount IS NULL OR abs(payment_amount) < 100000000)
),
quarantine AS (
    SELECT uniq_id, ds, row_label, CASE WHEN rn = 1 THEN 'amount_overflow' ELSE 'earlier_day' END AS reason
    FROM ranked
    WHERE (rn = 1 AND abs(payment_amount) >= 100000000) OR (rn > 1 AND prev_ds <> ds)
),
act AS (
    SELECT a.uniq_id, a.ds, a.date_time, a.action_id, a.customer_id, a.quantity
    FROM (SELECT x.*, row_number() OVER (PARTITION BY x.uniq_id ORDER BY x.ds, x.row_label) AS rn
          FROM activity_log x JOIN accepted USING (ds)) a
    WHERE rn = 1
),
research AS (SELECT r.* FROM research_log r JOIN accepted USING (ds)),
calendar AS (SELECT ds AS date_actual, CAST(strftime(ds, '%Y%m%d') AS INTEGER) AS date_id FROM days),
fact AS (
    SELECT c.date_id, s.item_id, s.customer_id, s.city_id, s.quantity,
           CAST(s.signed AS DECIMAL(10,2)) AS payment_amount
    FROM staged s LEFT JOIN calendar c ON c.date_actual = CAST(s.date_time AS DATE)
)
"""

DAILY_GATE_REPORT_SQL = GATE_CTES + """
SELECT ds, complete, order_customers, activity_customers,
       complete AND order_customers > 3 AND activity_customers > 3 AS accepted
FROM gate
"""

INCREMENT_COMPLETENESS_SQL = GATE_CTES + """,
feeds AS (SELECT unnest(['user_order_log', 'user_activity_log', 'customer_research', 'price_log']) AS feed)
SELECT d.ds, f.feed, coalesce(bool_or(m.size_bytes > 0), false) AS present,
       CAST(count(m.file_name) AS BIGINT) AS landings, max(m.landed_at) AS last_landed_at
FROM days d CROSS JOIN feeds f LEFT JOIN matching m ON m.ds = d.ds AND m.feed = f.feed
GROUP BY d.ds, f.feed
"""

ORDER_GATE_SQL = """
SELECT DATE '2024-06-19' AS ds, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers,
       count(DISTINCT customer_id) > 3 AS passed
FROM order_log WHERE ds = DATE '2024-06-19'
"""

ACTIVITY_GATE_SQL = ORDER_GATE_SQL.replace("order_log", "activity_log")

FILTER_EXACT_TIMESTAMP_GATE_SQL = """
SELECT DATE '2024-06-19' AS ds, CAST(count(DISTINCT customer_id) AS BIGINT) AS midnight_customers,
       count(DISTINCT customer_id) > 3 AS passed
FROM order_log WHERE ds = DATE '2024-06-19' AND date_time = TIMESTAMP '2024-06-19 00:00:00'
"""

DEDUP_KEEP_FIRST_SQL = """
SELECT ds, uniq_id, row_label, date_time, city_id, city_name, customer_id, first_name, last_name, item_id,
       item_name, quantity, payment_amount, status
FROM (SELECT *, row_number() OVER (PARTITION BY ds, uniq_id ORDER BY row_label) AS rn FROM order_log)
WHERE rn = 1
"""

STAGE_ORDERS_SQL = STAGED_CTES + """
SELECT uniq_id, ds, date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
       quantity, payment_amount, status
FROM staged
"""

ORDER_QUARANTINE_SQL = STAGED_CTES + "SELECT uniq_id, ds, row_label, reason FROM quarantine"

STAGE_ACTIVITY_SQL = STAGED_CTES + "SELECT * FROM act"

STAGE_RESEARCH_SQL = STAGED_CTES + \
    "SELECT ds, date_id, category_id, geo_id, sales_qty, sales_amt FROM research"

STAGE_PRICES_SQL = GATE_CTES + """
SELECT DISTINCT product_name, price FROM price_list
WHERE ds = (SELECT max(p.ds) FROM price_list p JOIN accepted a ON a.ds = p.ds)
"""

LATEST_CITY_SQL = STAGED_CTES + """
SELECT customer_id, max(date_time) AS latest_at, arg_max(city_id, (date_time, city_id)) AS city_id,
       CAST(count(*) AS BIGINT) AS lines
FROM staged GROUP BY customer_id
"""

UNSEEN_KEYS_SQL = STAGED_CTES + """
SELECT 'city' AS dimension, city_id AS key_id, CAST(count(*) AS BIGINT) AS lines FROM staged
WHERE city_id NOT IN (SELECT city_id FROM city_dim WHERE city_id IS NOT NULL) GROUP BY city_id
UNION ALL
SELECT 'item', item_id, CAST(count(*) AS BIGINT) FROM staged
WHERE item_id NOT IN (SELECT item_id FROM item_dim) GROUP BY item_id
UNION ALL
SELECT 'customer', customer_id, CAST(count(*) AS BIGINT) FROM staged
WHERE customer_id NOT IN (SELECT customer_id FROM customer_dim) GROUP BY customer_id
"""

# New keys of a one-name dimension with ids after the prior maximum in (first_ds, key) order.
_NEW_NAMED = """
new_{k} AS (
    SELECT {k}_id, arg_min_null({k}_name, (ds, row_label)) AS {k}_name, min(ds) AS first_ds
    FROM staged WHERE {k}_id NOT IN (SELECT {k}_id FROM {k}_dim WHERE {k}_id IS NOT NULL)
    GROUP BY {k}_id
)"""

CITY_DIMENSION_SQL = STAGED_CTES + "," + _NEW_NAMED.format(k="city") + """
SELECT id, city_id, city_name FROM city_dim
UNION ALL
SELECT (SELECT max(id) FROM city_dim) + row_number() OVER (ORDER BY first_ds, city_id), city_id, city_name
FROM new_city WHERE city_name IS NULL OR length(city_name) <= 50
"""

ITEM_DIMENSION_SQL = STAGED_CTES + "," + _NEW_NAMED.format(k="item") + """
SELECT id, item_id, item_name FROM item_dim
UNION ALL
SELECT (SELECT max(id) FROM item_dim) + row_number() OVER (ORDER BY first_ds, item_id), item_id, item_name
FROM new_item WHERE item_name IS NULL OR length(item_name) <= 50
"""

_NEW_CUSTOMERS = """,
new_customer AS (
    SELECT customer_id, arg_min_null(first_name, (ds, row_label)) AS first_name,
           arg_min_null(last_name, (ds, row_label)) AS last_name, min(ds) AS first_ds,
           arg_max(city_id, (date_time, city_id)) AS city_id
    FROM staged WHERE customer_id NOT IN (SELECT customer_id FROM customer_dim) GROUP BY customer_id
),
accepted_customer AS (
    SELECT * FROM new_customer
    WHERE coalesce(length(first_name), 0) <= 15 AND coalesce(length(last_name), 0) <= 15
),
keyed_customer AS (
    SELECT (SELECT max(id) FROM customer_dim) + row_number() OVER (ORDER BY first_ds, customer_id) AS id, *
    FROM accepted_customer
),
latest AS (SELECT customer_id, arg_max(city_id, (date_time, city_id)) AS city_id FROM staged GROUP BY customer_id)
"""

CUSTOMER_DIMENSION_INSERT_SQL = STAGED_CTES + _NEW_CUSTOMERS + \
    "SELECT id, customer_id, first_name, last_name, city_id FROM keyed_customer"

SURROGATE_KEYS_SQL = STAGED_CTES + _NEW_CUSTOMERS + "SELECT customer_id, first_ds, id FROM keyed_customer"

CUSTOMER_DIMENSION_UPDATE_SQL = STAGED_CTES + _NEW_CUSTOMERS + """
SELECT d.id, d.customer_id, d.first_name, d.last_name,
       CASE WHEN l.customer_id IS NOT NULL THEN l.city_id ELSE d.city_id END AS city_id
FROM customer_dim d LEFT JOIN latest l ON l.customer_id = d.customer_id
"""

BACKFILL_FULL_SQL = CUSTOMER_DIMENSION_UPDATE_SQL + \
    "UNION ALL SELECT id, customer_id, first_name, last_name, city_id FROM keyed_customer"

DIMENSION_QUARANTINE_SQL = STAGED_CTES + "," + _NEW_NAMED.format(k="city") + "," + \
    _NEW_NAMED.format(k="item") + _NEW_CUSTOMERS + """
SELECT 'city' AS dimension, city_id AS key_id, city_name AS name, 50 AS limit_chars,
       CAST(length(city_name) AS INTEGER) AS max_length FROM new_city WHERE length(city_name) > 50
UNION ALL
SELECT 'item', item_id, item_name, 50, CAST(length(item_name) AS INTEGER) FROM new_item WHERE length(item_name) > 50
UNION ALL
SELECT 'customer', customer_id, concat_ws(' ', first_name, last_name), 15,
       CAST(greatest(coalesce(length(first_name), 0), coalesce(length(last_name), 0)) AS INTEGER)
FROM new_customer WHERE coalesce(length(first_name), 0) > 15 OR coalesce(length(last_name), 0) > 15
"""

# Weekly retention: step 1 per (period, customer, item), step 2 per (period, item).
_RETENTION = """,
step1 AS (
    SELECT {period} AS period_id, customer_id, item_id, count(*) AS n,
           count(*) FILTER (WHERE status = 'refunded') AS r, sum(signed) AS a
    FROM staged GROUP BY ALL
)
SELECT CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS new_customers_count,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS returning_customers_count,
       CAST(count(*) FILTER (WHERE r > 0) AS BIGINT) AS refunded_customer_count,
       '{name}' AS period_name, CAST(period_id AS INTEGER) AS period_id, item_id,
       CAST(sum(CASE WHEN n = 1 THEN a ELSE 0 END) AS DECIMAL(30,2)) AS new_customers_revenue,
       CAST(sum(CASE WHEN n > 1 THEN a ELSE 0 END) AS DECIMAL(30,2)) AS returning_customers_revenue,
       CAST(sum(r) AS BIGINT) AS customers_refunded
FROM step1 GROUP BY period_id, item_id
"""

CUSTOMER_RETENTION_SQL = STAGED_CTES + _RETENTION.format(period="weekofyear(date_time)", name="weekly")

RETENTION_MONTHLY_SQL = STAGED_CTES + _RETENTION.format(
    period="year(date_time) * 100 + month(date_time)", name="monthly")

RETENTION_BY_ISO_YEAR_SQL = STAGED_CTES + """,
step1 AS (
    SELECT CAST(isoyear(date_time) AS INTEGER) AS period_year, weekofyear(date_time) AS period_id,
           customer_id, item_id, count(*) AS n, count(*) FILTER (WHERE status = 'refunded') AS r, sum(signed) AS a
    FROM staged GROUP BY ALL
)
SELECT period_year, CAST(period_id AS INTEGER) AS period_id, item_id,
       CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS new_customers_count,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS returning_customers_count,
       CAST(count(*) FILTER (WHERE r > 0) AS BIGINT) AS refunded_customer_count,
       'weekly' AS period_name,
       CAST(sum(CASE WHEN n = 1 THEN a ELSE 0 END) AS DECIMAL(30,2)) AS new_customers_revenue,
       CAST(sum(CASE WHEN n > 1 THEN a ELSE 0 END) AS DECIMAL(30,2)) AS returning_customers_revenue,
       CAST(sum(r) AS BIGINT) AS customers_refunded
FROM step1 GROUP BY period_year, period_id, item_id
"""

CUSTOMER_WEEK_ORDERS_SQL = STAGED_CTES + """
SELECT CAST(weekofyear(date_time) AS INTEGER) AS period_id, customer_id, item_id,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunded_orders,
       CAST(sum(signed) AS DECIMAL(20,2)) AS payment_amount,
       CASE WHEN count(*) > 1 THEN 'returning' ELSE 'new' END AS client_type
FROM staged GROUP BY ALL
"""

TOTAL_REVENUE_SQL = STAGED_CTES + """
SELECT item_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(payment_amount) AS DECIMAL(20,2)) AS net_revenue
FROM fact GROUP BY item_id
"""

DAILY_SALES_SUMMARY_SQL = STAGED_CTES + """
SELECT date_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(payment_amount) AS DECIMAL(20,2)) AS net_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM fact GROUP BY date_id
"""

NULL_VIOLATIONS_SQL = STAGED_CTES + """
SELECT 'staged_orders' AS table_name, c AS column_name, CAST(n AS BIGINT) AS null_count FROM (
    SELECT unnest(['uniq_id', 'date_time', 'city_id', 'customer_id', 'item_id']) AS c,
           unnest([count(*) FILTER (WHERE uniq_id IS NULL), count(*) FILTER (WHERE date_time IS NULL),
                   count(*) FILTER (WHERE city_id IS NULL), count(*) FILTER (WHERE customer_id IS NULL),
                   count(*) FILTER (WHERE item_id IS NULL)]) AS n FROM staged)
UNION ALL
SELECT 'f_sales', c, CAST(n AS BIGINT) FROM (
    SELECT unnest(['date_id', 'item_id', 'customer_id', 'city_id']) AS c,
           unnest([count(*) FILTER (WHERE date_id IS NULL), count(*) FILTER (WHERE item_id IS NULL),
                   count(*) FILTER (WHERE customer_id IS NULL), count(*) FILTER (WHERE city_id IS NULL)]) AS n
    FROM fact)
"""

UNIQUE_VIOLATIONS_SQL = """
SELECT 'order_log' AS table_name, uniq_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT ds) AS BIGINT) AS day_count,
       CAST(count(DISTINCT (ds, date_time, city_id, city_name, customer_id, first_name, last_name, item_id,
                            item_name, quantity, payment_amount, status)) AS BIGINT) AS variants
FROM order_log GROUP BY uniq_id HAVING count(*) > 1
UNION ALL
SELECT 'activity_log', uniq_id, CAST(count(*) AS BIGINT), CAST(count(DISTINCT ds) AS BIGINT),
       CAST(count(DISTINCT (ds, date_time, action_id, customer_id, quantity)) AS BIGINT)
FROM activity_log GROUP BY uniq_id HAVING count(*) > 1
"""

DOMAIN_VIOLATIONS_SQL = """
WITH l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uniq_id ORDER BY ds, row_label) AS rn FROM order_log)
    WHERE rn = 1
)
SELECT unnest(['payment_amount', 'city_name', 'item_name', 'first_name', 'last_name', 'city_name', 'item_name',
               'first_name', 'last_name']) AS column_name,
       unnest(['decimal(10,2)', '100', '100', '100', '100', '50', '50', '15', '15']) AS limit_text,
       unnest([count(*) FILTER (WHERE abs(payment_amount) >= 100000000),
               count(*) FILTER (WHERE length(city_name) > 100), count(*) FILTER (WHERE length(item_name) > 100),
               count(*) FILTER (WHERE length(first_name) > 100), count(*) FILTER (WHERE length(last_name) > 100),
               count(*) FILTER (WHERE length(city_name) > 50), count(*) FILTER (WHERE length(item_name) > 50),
               count(*) FILTER (WHERE length(first_name) > 15), count(*) FILTER (WHERE length(last_name) > 15)]
       )::BIGINT AS violations
FROM l
"""

CROSS_DAY_KEY_CONFLICTS_SQL = """
SELECT uniq_id, min(ds) AS first_ds, max(ds) AS last_ds, CAST(count(DISTINCT ds) AS BIGINT) AS day_count
FROM order_log GROUP BY uniq_id HAVING count(DISTINCT ds) > 1
"""

OFF_DAY_LINES_SQL = """
WITH l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ds, uniq_id ORDER BY row_label) AS rn FROM order_log)
    WHERE rn = 1
)
SELECT ds, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE CAST(date_time AS DATE) < ds) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE CAST(date_time AS DATE) > ds) AS BIGINT) AS ahead_lines,
       CAST(coalesce(max(date_diff('day', CAST(date_time AS DATE), ds))
                     FILTER (WHERE CAST(date_time AS DATE) < ds), 0) AS INTEGER) AS max_days_late
FROM l GROUP BY ds
"""

STATUS_VALUES_AUDIT_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT ds) AS BIGINT) AS day_count,
       coalesce(status = 'refunded', false) AS negates
FROM order_log GROUP BY status
"""

LATE_FILE_ARRIVALS_SQL = """
WITH f AS (
    SELECT file_name, arg_min(ds, landed_at) AS ds, arg_min(feed, landed_at) AS feed,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, CAST(count(*) AS BIGINT) AS landings
    FROM landed_files WHERE ds IS NOT NULL GROUP BY file_name
)
SELECT *, CAST(greatest(date_diff('day', ds + 1, CAST(first_landed_at AS DATE)), 0) AS INTEGER) AS days_late
FROM f WHERE CAST(first_landed_at AS DATE) > ds + 1 OR landings > 1
"""

DISTINCT_CUSTOMER_COUNT_SQL = """
SELECT ds, CAST(count(*) AS BIGINT) AS file_rows, CAST(count(DISTINCT uniq_id) AS BIGINT) AS distinct_lines,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers
FROM order_log GROUP BY ds
"""

FILE_SCHEMA_CHECK_SQL = """
WITH f AS (
    SELECT file_name, landed_at, feed, header[2:] AS body,
           CASE WHEN feed = 'user_order_log'
                THEN ['uniq_id', 'date_time', 'city_id', 'city_name', 'customer_id', 'first_name', 'last_name',
                      'item_id', 'item_name', 'quantity', 'payment_amount', 'status']
                ELSE ['uniq_id', 'date_time', 'action_id', 'customer_id', 'quantity'] END AS target
    FROM landed_files WHERE feed IN ('user_order_log', 'user_activity_log') AND size_bytes > 0
), c AS (
    SELECT file_name, landed_at, feed,
           list_filter(target, lambda x: NOT list_contains(body, x)) AS missing,
           list_filter(body, lambda x: NOT list_contains(target, x)) AS unknown,
           list_filter(body, lambda x: list_contains(target, x)) <> list_filter(target, lambda x: list_contains(body, x))
               AS reordered
    FROM f
)
SELECT *, len(unknown) = 0 AND (len(missing) = 0 OR (feed = 'user_order_log' AND missing = ['status'])) AS loadable
FROM c
"""

FIRST_DAY_NAME_CONFLICTS_SQL = STAGED_CTES + """,
named AS (
    SELECT 'city' AS dimension, city_id AS key_id, ds, city_name AS name FROM staged
    WHERE city_id NOT IN (SELECT city_id FROM city_dim WHERE city_id IS NOT NULL)
    UNION ALL
    SELECT 'item', item_id, ds, item_name FROM staged WHERE item_id NOT IN (SELECT item_id FROM item_dim)
    UNION ALL
    SELECT 'customer', customer_id, ds, first_name || ' ' || last_name FROM staged
    WHERE customer_id NOT IN (SELECT customer_id FROM customer_dim)
), firsts AS (SELECT dimension, key_id, min(ds) AS first_ds FROM named GROUP BY ALL)
SELECT f.dimension, f.key_id, f.first_ds, list_sort(list(DISTINCT n.name) FILTER (WHERE n.name IS NOT NULL)) AS names
FROM firsts f JOIN named n ON n.dimension = f.dimension AND n.key_id = f.key_id AND n.ds = f.first_ds
GROUP BY ALL HAVING count(DISTINCT n.name) > 1
"""

ITEM_REFUND_RATE_SQL = STAGED_CTES + "," + _NEW_NAMED.format(k="item") + """,
d_item AS (
    SELECT item_id, item_name FROM item_dim
    UNION ALL SELECT item_id, item_name FROM new_item WHERE item_name IS NULL OR length(item_name) <= 50
), per_item AS (
    SELECT item_id, CAST(count(*) AS BIGINT) AS lines,
           CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refund_lines,
           CAST(sum(payment_amount) FILTER (WHERE status = 'refunded') AS DECIMAL(20,2)) AS refunded_amount
    FROM staged GROUP BY item_id
)
SELECT p.item_id, d.item_name, p.lines, p.refund_lines, CAST(p.refund_lines AS DOUBLE) / p.lines AS refund_rate,
       p.refunded_amount
FROM per_item p LEFT JOIN d_item d USING (item_id)
"""

IGNORED_ITEM_RENAMES_SQL = STAGED_CTES + "," + _NEW_NAMED.format(k="item") + """,
d_item AS (
    SELECT item_id, item_name FROM item_dim
    UNION ALL SELECT item_id, item_name FROM new_item WHERE item_name IS NULL OR length(item_name) <= 50
)
SELECT s.item_id, s.item_name AS feed_name, d.item_name AS kept_name, min(s.ds) AS first_ds,
       CAST(count(*) AS BIGINT) AS lines
FROM staged s JOIN d_item d USING (item_id)
WHERE s.item_name IS NOT NULL AND s.item_name IS DISTINCT FROM d.item_name
GROUP BY ALL
"""

IGNORED_CUSTOMER_RENAMES_SQL = STAGED_CTES + """
SELECT s.customer_id, s.first_name AS feed_first_name, s.last_name AS feed_last_name,
       d.first_name AS kept_first_name, d.last_name AS kept_last_name, min(s.ds) AS first_ds,
       CAST(count(*) AS BIGINT) AS lines
FROM staged s JOIN customer_dim d USING (customer_id)
WHERE (s.first_name IS NOT NULL OR s.last_name IS NOT NULL)
  AND (s.first_name IS DISTINCT FROM d.first_name OR s.last_name IS DISTINCT FROM d.last_name)
GROUP BY ALL
"""

WEEKLY_NET_REVENUE_BY_CITY_SQL = STAGED_CTES + """
SELECT CAST(isoyear(date_time) AS INTEGER) AS iso_year, CAST(weekofyear(date_time) AS INTEGER) AS iso_week, city_id,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(signed) AS DECIMAL(20,2)) AS net_revenue
FROM staged GROUP BY ALL
"""

CUSTOMER_ORDER_SUMMARY_SQL = STAGED_CTES + """
SELECT customer_id, min(date_time) AS first_order_at, max(date_time) AS last_order_at,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT item_id) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refund_lines,
       CAST(sum(signed) AS DECIMAL(20,2)) AS net_revenue
FROM staged GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = STAGED_CTES + """,
w AS (
    SELECT CAST(isoyear(date_time) AS INTEGER) AS iso_year, CAST(weekofyear(date_time) AS INTEGER) AS iso_week,
           customer_id, CAST(sum(signed) AS DECIMAL(20,2)) AS net_revenue
    FROM staged GROUP BY ALL HAVING sum(signed) IS NOT NULL
)
SELECT iso_year, iso_week, CAST(rk AS INTEGER) AS rank, customer_id, net_revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY iso_year, iso_week ORDER BY net_revenue DESC, customer_id) AS rk FROM w)
WHERE rk <= 10
"""

CUSTOMER_CITY_HISTORY_SQL = STAGED_CTES + """,
o AS (
    SELECT customer_id, date_time, city_id,
           lag(city_id) OVER (PARTITION BY customer_id ORDER BY date_time, city_id) AS prev_city
    FROM staged
), s AS (SELECT customer_id, date_time AS valid_from, city_id FROM o WHERE prev_city IS NULL OR prev_city <> city_id)
SELECT customer_id, valid_from, city_id,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, city_id) AS valid_to
FROM s
"""

PRICE_SNAPSHOT_CHANGES_SQL = """
WITH d AS (SELECT product_name, ds, min(price) AS price FROM price_list GROUP BY ALL),
l AS (
    SELECT *, lag(ds) OVER (PARTITION BY product_name ORDER BY ds) AS previous_ds,
           lag(price) OVER (PARTITION BY product_name ORDER BY ds) AS previous_price
    FROM d
)
SELECT product_name, ds, previous_ds, previous_price, price FROM l
WHERE previous_ds IS NOT NULL AND price <> previous_price
"""

ACTIVITY_ACTION_DAILY_SQL = STAGED_CTES + """
SELECT ds, action_id, CAST(count(*) AS BIGINT) AS actions, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM act GROUP BY ALL
"""

REFUNDS_WITHOUT_PURCHASE_SQL = STAGED_CTES + """
SELECT r.uniq_id, r.ds, r.date_time, r.customer_id, r.item_id, r.quantity, r.payment_amount
FROM staged r
WHERE r.status = 'refunded' AND NOT EXISTS (
    SELECT 1 FROM staged p
    WHERE p.status IS DISTINCT FROM 'refunded' AND p.customer_id = r.customer_id AND p.item_id = r.item_id
      AND p.quantity = r.quantity AND p.payment_amount = abs(r.payment_amount) AND p.date_time <= r.date_time)
"""

PURCHASE_ACTIVITY_RECONCILIATION_SQL = STAGED_CTES + """,
a AS (
    SELECT CAST(date_time AS DATE) AS day, customer_id, count(*) AS purchase_actions, sum(quantity) AS activity_qty
    FROM act WHERE action_id = 3 GROUP BY ALL
), o AS (
    SELECT CAST(date_time AS DATE) AS day, customer_id, count(*) AS order_lines, sum(quantity) AS order_qty
    FROM staged WHERE status IS DISTINCT FROM 'refunded' GROUP BY ALL
)
SELECT day, customer_id, CAST(coalesce(purchase_actions, 0) AS BIGINT) AS purchase_actions,
       CAST(activity_qty AS BIGINT) AS activity_qty, CAST(coalesce(order_lines, 0) AS BIGINT) AS order_lines,
       CAST(order_qty AS BIGINT) AS order_qty
FROM a FULL JOIN o USING (day, customer_id)
"""

RESEARCH_CATEGORY_WEEKLY_SQL = STAGED_CTES + """
SELECT CAST(isoyear(date_id) AS INTEGER) AS iso_year, CAST(weekofyear(date_id) AS INTEGER) AS iso_week,
       category_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT geo_id) AS BIGINT) AS geos,
       CAST(sum(sales_qty) AS BIGINT) AS sales_qty, CAST(sum(sales_amt) AS DECIMAL(24,2)) AS sales_amt
FROM research WHERE date_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL
"""

RESEARCH_RECONCILIATION_SQL = STAGED_CTES + """,
r AS (
    SELECT CAST(date_id AS DATE) AS day, geo_id, sum(sales_qty) AS research_qty, sum(sales_amt) AS research_amt
    FROM research WHERE date_id IS NOT NULL AND geo_id IS NOT NULL GROUP BY ALL
), o AS (
    SELECT CAST(date_time AS DATE) AS day, city_id AS geo_id, sum(quantity) AS order_qty, sum(signed) AS order_amt
    FROM staged GROUP BY ALL
)
SELECT day, geo_id, CAST(research_qty AS BIGINT) AS research_qty, CAST(research_amt AS DECIMAL(24,2)) AS research_amt,
       CAST(order_qty AS BIGINT) AS order_qty, CAST(order_amt AS DECIMAL(20,2)) AS order_amt
FROM r FULL JOIN o USING (day, geo_id)
"""

UNIT_PRICE_VS_LIST_SQL = STAGED_CTES + """,
o AS (
    SELECT ds, item_name, count(*) AS lines, sum(payment_amount) AS paid, sum(quantity) AS qty FROM staged
    WHERE status IS DISTINCT FROM 'refunded' AND item_name IS NOT NULL AND payment_amount IS NOT NULL AND quantity > 0
    GROUP BY ALL
), l AS (SELECT ds, product_name AS item_name, min(price) AS list_min, max(price) AS list_max FROM price_list GROUP BY ALL)
SELECT ds, item_name, CAST(lines AS BIGINT) AS lines, CAST(paid AS DOUBLE) / CAST(qty AS DOUBLE) AS paid_unit_price,
       list_min, list_max
FROM o JOIN l USING (ds, item_name)
"""

DAILY_NEW_CUSTOMERS_SQL = STAGED_CTES + """,
cd AS (SELECT DISTINCT ds, customer_id FROM staged),
f AS (SELECT customer_id, min(ds) AS first_ds FROM cd GROUP BY customer_id)
SELECT cd.ds, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE f.first_ds = cd.ds) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE f.first_ds = cd.ds AND cd.customer_id IN (SELECT customer_id FROM customer_dim))
            AS BIGINT) AS new_in_prior_dim,
       CAST(count(*) - count(*) FILTER (WHERE f.first_ds = cd.ds) AS BIGINT) AS returning_customers
FROM cd JOIN f USING (customer_id) GROUP BY cd.ds
"""

WEEKLY_REPEAT_BUYERS_SQL = STAGED_CTES + """,
b AS (SELECT DISTINCT date_trunc('week', CAST(date_time AS DATE))::DATE AS week_start, customer_id FROM staged
      WHERE status IS DISTINCT FROM 'refunded')
SELECT b.week_start, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(p.customer_id) AS BIGINT) AS repeat_buyers
FROM b LEFT JOIN b p ON p.customer_id = b.customer_id AND p.week_start = b.week_start - 7
GROUP BY b.week_start
"""

CSV_INCREMENT_SCAN_SQL = """
WITH hdr AS (
    SELECT ds, arg_max(header, landed_at) AS header FROM landed_files
    WHERE feed = 'user_order_log' AND file_name = strftime(ds, '%Y-%m-%d') || '_user_order_log_inc.csv'
    GROUP BY ds
)
SELECT o.ds, o.row_label, o.uniq_id, o.date_time, o.city_id, o.city_name, o.customer_id, o.first_name, o.last_name,
       o.item_id, o.item_name, o.quantity, o.payment_amount,
       CASE WHEN NOT coalesce(list_contains(h.header, 'status'), true) OR o.status = '' THEN NULL
            ELSE o.status END AS status
FROM order_log o LEFT JOIN hdr h USING (ds)
"""

HEADERLESS_PRICE_SCAN_SQL = "SELECT ds, product_name, price FROM price_list"

# Loads from an empty warehouse. A backfill accepts only the seven days ending at the latest accepted day.
_ACCEPTED = "accepted AS (SELECT ds FROM gate WHERE complete AND order_customers > 3 AND activity_customers > 3)"
_ACCEPTED_LAST_WEEK = (
    "accepted_all AS (SELECT ds FROM gate WHERE complete AND order_customers > 3 AND activity_customers > 3),\n"
    "accepted AS (SELECT ds FROM accepted_all WHERE ds > (SELECT max(ds) FROM accepted_all) - 7)")

BACKFILL_SQL = BACKFILL_FULL_SQL.replace(_ACCEPTED, _ACCEPTED_LAST_WEEK)

FULL_REBUILD_SQL = STAGED_CTES + "," + _NEW_NAMED.format(k="city") + "," + \
    _NEW_NAMED.format(k="item") + _NEW_CUSTOMERS + """,
prices AS (
    SELECT DISTINCT product_name, price FROM price_list
    WHERE ds = (SELECT max(p.ds) FROM price_list p JOIN accepted a ON a.ds = p.ds)
)
SELECT 'staged_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM staged
UNION ALL SELECT 'order_quarantine', count(*) FROM quarantine
UNION ALL SELECT 'staged_activity', count(*) FROM act
UNION ALL SELECT 'staged_research', count(*) FROM research
UNION ALL SELECT 'f_sales', count(*) FROM staged
UNION ALL SELECT 'staged_prices', count(*) FROM prices
UNION ALL SELECT 'd_calendar', count(*) FROM days
UNION ALL SELECT 'd_city', (SELECT count(*) FROM city_dim) + count(*) FROM new_city
    WHERE city_name IS NULL OR length(city_name) <= 50
UNION ALL SELECT 'd_item', (SELECT count(*) FROM item_dim) + count(*) FROM new_item
    WHERE item_name IS NULL OR length(item_name) <= 50
UNION ALL SELECT 'd_customer', (SELECT count(*) FROM customer_dim) + count(*) FROM keyed_customer
UNION ALL SELECT 'dimension_quarantine',
    (SELECT count(*) FROM new_city WHERE length(city_name) > 50)
    + (SELECT count(*) FROM new_item WHERE length(item_name) > 50)
    + count(*) FROM new_customer WHERE coalesce(length(first_name), 0) > 15 OR coalesce(length(last_name), 0) > 15
"""

# The order feed after a round trip through daily CSV files: blanks read as NULL, and status is
# NULL on days whose file header lacks the column (a day with no listed header uses all columns).
CSV_INCREMENT_SCAN_SQL = """
SELECT o.ds, row_label, uniq_id, date_time, city_id, nullif(city_name, '') AS city_name, customer_id,
       nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, item_id,
       nullif(item_name, '') AS item_name, quantity, payment_amount,
       CASE WHEN h.header IS NULL OR list_contains(h.header, 'status') THEN nullif(status, '') END AS status
FROM order_log o LEFT JOIN (SELECT ds, arg_max(header, landed_at) AS header FROM landed_files
     WHERE feed = 'user_order_log' AND len(header) > 0 GROUP BY ds) h ON h.ds = o.ds
"""

HEADERLESS_PRICE_SCAN_SQL = "SELECT ds, product_name, price FROM price_list"
