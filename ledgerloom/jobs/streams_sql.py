"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from ledgerloom.plans.analytics_sql import LATEST_ORDER_VERSIONS_SQL

STREAM_DEDUP_ORDERS_SQL = "SELECT DISTINCT * FROM raw_orders"

_NEWEST_KEPT = f"""
WITH latest AS ({LATEST_ORDER_VERSIONS_SQL}),
kept AS (
  SELECT customer_id, CAST(order_date AS DATE) AS order_date,
         upper(trim(order_status, ' ')) AS order_status,
         CAST(total_amount AS DECIMAL(18,2)) AS amount
  FROM latest
  WHERE order_date >= TIMESTAMP '2020-01-01 00:00:00' AND customer_id IS NOT NULL
    AND total_amount IS NOT NULL AND total_amount >= 0)"""

STREAM_DAILY_REVENUE_SQL = _NEWEST_KEPT + """
SELECT order_date, CAST(count(*) AS BIGINT) AS completed_orders, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM kept WHERE order_status = 'COMPLETED' GROUP BY order_date"""

STREAM_CUSTOMER_METRICS_SQL = _NEWEST_KEPT + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(CASE WHEN order_status = 'COMPLETED' THEN 1 ELSE 0 END) AS BIGINT) AS completed_orders,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_spent, max(order_date) AS last_order_date
FROM kept GROUP BY customer_id"""
