"""Reference SQL (DuckDB dialect) for the jobs on customers and items."""

from dailymart.plans.reference_sql import STAGED_CTES

_BOUGHT = STAGED_CTES + ", bought AS (SELECT * FROM staged WHERE status IS DISTINCT FROM 'refunded')"

COHORT_RETENTION_SQL = _BOUGHT + """,
months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', date_time) AS DATE) AS month FROM bought),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, any_value(cohort_size) AS cohort_size,
       count(*) AS customers, count(*) / any_value(cohort_size) AS retention_rate
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
"""

CUSTOMER_SEGMENTS_SQL = STAGED_CTES + """,
summary AS (
    SELECT customer_id, max(date_time) AS r, count(*) FILTER (status IS DISTINCT FROM 'refunded') AS f, coalesce(sum(signed), 0) AS m
    FROM staged GROUP BY 1)
SELECT customer_id,
       1 + 5 * (rank() OVER (ORDER BY r) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY f) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY m) - 1) // count(*) OVER () AS monetary_score
FROM summary
"""

ALSO_BOUGHT_ITEMS_SQL = _BOUGHT + """,
b AS (SELECT DISTINCT customer_id, item_id FROM bought),
pairs AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS common_customers
          FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.item_id <> y.item_id GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY common_customers DESC, other_item_id) AS position FROM pairs)
SELECT item_id, position, other_item_id, common_customers,
       common_customers / (SELECT count(*) FROM b WHERE b.item_id = best.item_id) AS share
FROM best WHERE position <= 10
"""

PURCHASE_PATHS_SQL = _BOUGHT + """,
p AS (SELECT customer_id, CAST(date_time AS DATE) AS purchase_day, count(*) AS order_lines FROM bought GROUP BY 1, 2),
a AS (SELECT act.*, CAST(date_time AS DATE) AS day,
             (SELECT min(purchase_day) FROM p WHERE p.customer_id = act.customer_id AND purchase_day >= CAST(act.date_time AS DATE)) AS purchase_day
      FROM act),
sums AS (SELECT customer_id, purchase_day, count(*) AS actions, count(*) FILTER (action_id = 5) AS views,
                count(*) FILTER (action_id = 1) AS clicks, count(*) FILTER (action_id = 2) AS errors, min(day) AS first_action_day
         FROM a GROUP BY 1, 2)
SELECT coalesce(p.customer_id, s.customer_id) AS customer_id, coalesce(p.purchase_day, s.purchase_day) AS purchase_day,
       coalesce(order_lines, 0) AS order_lines, coalesce(actions, 0) AS actions, coalesce(views, 0) AS views,
       coalesce(clicks, 0) AS clicks, coalesce(errors, 0) AS errors, first_action_day
FROM p FULL JOIN sums s ON p.customer_id = s.customer_id AND p.purchase_day = s.purchase_day
"""

CUSTOMER_CITY_PERIODS_SQL = STAGED_CTES + """,
d AS (SELECT customer_id, CAST(date_time AS DATE) AS day, arg_max(city_id, (date_time, city_id)) AS city_id FROM staged GROUP BY 1, 2),
moves AS (SELECT *, lag(city_id) OVER (PARTITION BY customer_id ORDER BY day) AS before FROM d)
SELECT customer_id, day AS valid_from, city_id, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to
FROM moves WHERE before IS DISTINCT FROM city_id
"""

REVENUE_AT_CLOSE_SQL = """
WITH closes AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(landed_at)) + INTERVAL 1 MONTH,
                                       date_trunc('month', max(landed_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS closed_on
    FROM landed_files),
known AS (
    SELECT closed_on, f.* FROM closes JOIN landed_files f ON f.landed_at < closed_on
    WHERE feed IN ('user_order_log', 'user_activity_log', 'customer_research', 'price_log')
      AND file_name = strftime(ds, '%Y-%m-%d') || '_' || feed || '_inc.csv'),
days AS (
    SELECT closed_on, ds, list_contains(arg_max(header, landed_at) FILTER (feed = 'user_order_log'), 'status') AS has_status FROM known
    GROUP BY 1, 2 HAVING count(DISTINCT feed) FILTER (size_bytes > 0) = 4),
real AS (SELECT ds FROM order_log GROUP BY 1 HAVING count(DISTINCT customer_id) > 3
         INTERSECT SELECT ds FROM activity_log GROUP BY 1 HAVING count(DISTINCT customer_id) > 3),
ranked AS (
    SELECT closed_on, date_time, payment_amount, CASE WHEN has_status THEN status ELSE 'shipped' END AS status,
           row_number() OVER (PARTITION BY closed_on, uniq_id ORDER BY ds, row_label) AS rn
    FROM order_log JOIN days USING (ds) JOIN real USING (ds))
SELECT closed_on, CAST(date_trunc('month', date_time) AS DATE) AS order_month, count(*) AS lines,
       CAST(sum(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END) AS DECIMAL(20, 2)) AS net_revenue
FROM ranked WHERE rn = 1 AND (payment_amount IS NULL OR abs(payment_amount) < 100000000) GROUP BY 1, 2
"""
