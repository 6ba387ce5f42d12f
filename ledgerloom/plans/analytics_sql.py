"""Reference SQL (DuckDB dialect) for versions, rejects and customer analytics."""

from __future__ import annotations

from ledgerloom.plans.model_sql import MODEL_CTES, over_models

LATEST_ORDER_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM raw_orders)
WHERE rn = 1"""

CUSTOMER_TIE_ORDER_DESC = (
    "updated_at DESC NULLS LAST, created_at DESC NULLS LAST, email DESC NULLS LAST, "
    "first_name DESC NULLS LAST, last_name DESC NULLS LAST, phone DESC NULLS LAST, "
    "status DESC NULLS LAST, registration_date DESC NULLS LAST"
)
CUSTOMER_TIE_ORDER_ASC = (
    "updated_at NULLS FIRST, created_at NULLS FIRST, email NULLS FIRST, first_name NULLS FIRST, "
    "last_name NULLS FIRST, phone NULLS FIRST, status NULLS FIRST, registration_date NULLS FIRST"
)

LATEST_CUSTOMER_VERSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {CUSTOMER_TIE_ORDER_DESC}) AS rn
  FROM raw_customers)
WHERE rn = 1"""

CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM raw_customers WHERE updated_at IS NOT NULL),
o AS (
  SELECT *, row_number() OVER w AS rn,
         lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2, lag(email) OVER w AS p3,
         lag(phone) OVER w AS p4, lag(registration_date) OVER w AS p5, lag(status) OVER w AS p6
  FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY {CUSTOMER_TIE_ORDER_ASC})),
k AS (
  SELECT * FROM o
  WHERE rn = 1 OR first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2
     OR email IS DISTINCT FROM p3 OR phone IS DISTINCT FROM p4
     OR registration_date IS DISTINCT FROM p5 OR status IS DISTINCT FROM p6)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY {CUSTOMER_TIE_ORDER_ASC}) AS INTEGER) AS version_no,
       first_name, last_name, email, phone, registration_date, status,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY {CUSTOMER_TIE_ORDER_ASC}) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY {CUSTOMER_TIE_ORDER_ASC}) IS NULL AS is_current
FROM k"""

STAGING_ORDER_REJECTS_SQL = """
SELECT order_id, updated_at,
       CASE WHEN order_date IS NULL OR order_date < TIMESTAMP '2020-01-01 00:00:00' THEN 'order_date'
            WHEN customer_id IS NULL THEN 'customer_id'
            WHEN total_amount IS NULL OR total_amount < 0 THEN 'total_amount' END AS reason
FROM raw_orders
WHERE order_date IS NULL OR order_date < TIMESTAMP '2020-01-01 00:00:00' OR customer_id IS NULL
   OR total_amount IS NULL OR total_amount < 0"""

STAGING_CUSTOMER_REJECTS_SQL = """
SELECT customer_id, updated_at,
       CASE WHEN registration_date IS NULL OR registration_date < DATE '2020-01-01' THEN 'registration_date'
            WHEN email IS NULL THEN 'email_missing'
            WHEN NOT (email LIKE '%@%.%') THEN 'email_pattern' END AS reason
FROM raw_customers
WHERE registration_date IS NULL OR registration_date < DATE '2020-01-01' OR email IS NULL
   OR NOT (email LIKE '%@%.%')"""

RAW_DUPLICATE_ROWS_SQL = """
SELECT order_id, updated_at, CAST(count(*) AS BIGINT) AS copies
FROM raw_orders GROUP BY order_id, updated_at HAVING count(*) > 1"""

ORPHAN_ORDERS_REPORT_SQL = over_models("""
SELECT CASE WHEN o.customer_id IN (SELECT customer_id FROM raw_customers) THEN 'customer_filtered'
            ELSE 'customer_unknown' END AS reason,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS order_rows,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS customers
FROM stg_orders o
WHERE o.customer_id NOT IN (SELECT customer_id FROM stg_customers)
GROUP BY 1""")

SHARED_EMAIL_CUSTOMERS_SQL = over_models("""
SELECT email, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, min(customer_id) AS first_customer_id
FROM stg_customers GROUP BY email HAVING count(DISTINCT customer_id) >= 2""")

LATE_ARRIVALS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT CASE WHEN epoch_us(updated_at) - epoch_us(order_date) >= 30 * 86400000000
                                THEN order_id END) AS BIGINT) AS late_orders,
       CAST(max(floor((epoch_us(updated_at) - epoch_us(order_date)) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM raw_orders WHERE order_date IS NOT NULL
GROUP BY 1"""

FRESHNESS_MISSING_RUNS_SQL = """
WITH r AS (SELECT TRY_CAST(pipeline_run_id AS DATE) AS run_date, last_updated_at
           FROM freshness_log WHERE table_name = 'fct_orders' AND TRY_CAST(pipeline_run_id AS DATE) IS NOT NULL),
span AS (SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date FROM r),
d AS (SELECT run_date, count(*) AS entries, max(last_updated_at) AS last_logged_at FROM r GROUP BY run_date)
SELECT span.run_date, CAST(coalesce(d.entries, 0) AS BIGINT) AS entries, d.last_logged_at
FROM span LEFT JOIN d ON span.run_date = d.run_date
WHERE coalesce(d.entries, 0) <> 1"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {MODEL_CTES},
a AS (
  SELECT CAST(date_trunc('month', customer_registration_date) AS DATE) AS cohort_month,
         CAST(date_diff('month', date_trunc('month', customer_registration_date), date_trunc('month', order_date)) AS INTEGER) AS months_since,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
  FROM fct_orders WHERE order_status = 'COMPLETED' GROUP BY 1, 2),
s AS (SELECT CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month,
             count(DISTINCT customer_id) AS cohort_size FROM stg_customers GROUP BY 1)
SELECT a.cohort_month, a.months_since, a.active_customers, CAST(coalesce(s.cohort_size, 0) AS BIGINT) AS cohort_size
FROM a LEFT JOIN s ON a.cohort_month = s.cohort_month"""

SEGMENT_MIGRATION_SQL = """
SELECT b.customer_segment AS segment_before, a.customer_segment AS segment_after,
       CAST(count(*) AS BIGINT) AS customers
FROM before_dim_customers b JOIN dim_customers a
  ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.first_name IS NOT DISTINCT FROM b.first_name
 AND a.last_name IS NOT DISTINCT FROM b.last_name AND a.email IS NOT DISTINCT FROM b.email
 AND a.registration_date IS NOT DISTINCT FROM b.registration_date
 AND a.customer_status IS NOT DISTINCT FROM b.customer_status
GROUP BY 1, 2"""

CUSTOMER_RFM_SCORES_SQL = f"""WITH {MODEL_CTES},
c AS (
  SELECT customer_id, CAST(date_diff('day', max(order_date), DATE '2025-08-01') AS INTEGER) AS recency_days,
         CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(sum(revenue) AS DECIMAL(28,2)) AS monetary
  FROM fct_orders WHERE order_status = 'COMPLETED' GROUP BY customer_id),
r AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency) AS fr,
         rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
FROM r"""

CUSTOMER_RUNNING_REVENUE_SQL = f"""WITH {MODEL_CTES},
t AS (SELECT DISTINCT customer_id, order_id, order_date, revenue FROM fct_orders WHERE order_status = 'COMPLETED')
SELECT customer_id, order_id, order_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY customer_id ORDER BY order_date, order_id, revenue
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_revenue
FROM t"""

ORDER_INTERPURCHASE_GAPS_SQL = f"""WITH {MODEL_CTES},
d AS (SELECT DISTINCT customer_id, order_date FROM fct_orders WHERE order_status = 'COMPLETED'),
g AS (SELECT customer_id, date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap FROM d)
SELECT customer_id, CAST(count(*) AS BIGINT) AS gaps, CAST(avg(gap) AS DOUBLE) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY customer_id"""

STAGE_LOAD_BACKLOG_SQL = """
WITH f AS (SELECT DISTINCT file_name, entity, batch_date FROM stage_files),
a AS (
  SELECT file_name,
         bool_or(status = 'LOADED') AS loaded,
         sum(CASE WHEN status = 'LOAD_FAILED' THEN 1 ELSE 0 END) AS failures,
         arg_max(error_message, attempted_at) FILTER (WHERE status = 'LOAD_FAILED') AS last_error,
         max(attempted_at) FILTER (WHERE status = 'LOAD_FAILED') AS last_failed_at
  FROM load_history GROUP BY file_name)
SELECT f.entity, f.batch_date, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(CASE WHEN coalesce(a.loaded, false) THEN 1 ELSE 0 END) AS BIGINT) AS loaded_files,
       CAST(sum(CASE WHEN coalesce(a.loaded, false) THEN 0 ELSE 1 END) AS BIGINT) AS pending_files,
       CAST(coalesce(sum(a.failures), 0) AS BIGINT) AS failed_attempts,
       arg_max(a.last_error, a.last_failed_at) AS last_error
FROM f LEFT JOIN a ON f.file_name = a.file_name
GROUP BY f.entity, f.batch_date"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE keys AS (
  SELECT customer_id, 'e:' || lower(trim(email, ' ')) AS k FROM raw_customers
  WHERE email IS NOT NULL AND contains(lower(trim(email, ' ')), '@')
  UNION
  SELECT customer_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM raw_customers
  WHERE phone IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7),
edges AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM keys a JOIN keys b ON a.k = b.k),
reach(node, other) AS (
  SELECT DISTINCT customer_id, customer_id FROM raw_customers
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a),
clusters AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT node AS customer_id, cluster_id,
       CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM clusters"""

FACT_COUNT_DRIFT_SQL = """
WITH r AS (
  SELECT TRY_CAST(pipeline_run_id AS DATE) AS run_date, record_count,
         row_number() OVER (PARTITION BY TRY_CAST(pipeline_run_id AS DATE)
                            ORDER BY last_updated_at DESC NULLS LAST, record_count DESC) AS rn
  FROM freshness_log WHERE table_name = 'fct_orders' AND TRY_CAST(pipeline_run_id AS DATE) IS NOT NULL),
d AS (SELECT run_date, record_count, lag(record_count) OVER (ORDER BY run_date) AS previous_count FROM r WHERE rn = 1)
SELECT run_date, record_count, previous_count, record_count - previous_count AS change,
       CASE WHEN previous_count <> 0 THEN (record_count - previous_count) / previous_count END AS change_pct,
       record_count < previous_count AS dropped
FROM d"""

ORDER_STATUS_SPELLINGS_SQL = """
SELECT order_status AS raw_status, upper(trim(order_status, ' ')) AS cleaned_status,
       CAST(count(*) AS BIGINT) AS order_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       coalesce(upper(trim(order_status, ' ')) IN ('COMPLETED', 'CANCELLED', 'PENDING', 'SHIPPED', 'REFUNDED'), false) AS known
FROM raw_orders GROUP BY order_status"""

CUSTOMER_ATTRIBUTES_AS_OF_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SCD2_SQL})
SELECT customer_id, first_name, last_name, email, phone, registration_date, status, valid_from, valid_to
FROM h
WHERE valid_from <= TIMESTAMP '2025-08-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-08-01 00:00:00')"""
