"""Reference SQL (DuckDB dialect) for the reports, built over the model statements."""

from __future__ import annotations

from ledgerloom.plans.model_sql import exact_avg, over_models

SEGMENT_MONTHLY_REVENUE_SQL = over_models(f"""
SELECT d.customer_segment, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS total_orders,
       CAST(sum(f.revenue) AS DECIMAL(28,2)) AS monthly_revenue,
       {exact_avg('f.revenue')} AS avg_order_value
FROM fct_orders f JOIN dim_customers d ON f.customer_id = d.customer_id
WHERE f.order_date >= DATE '2024-01-01' AND f.order_status = 'COMPLETED'
GROUP BY 1, 2
ORDER BY 2 DESC, 1""")

DAILY_REVENUE_SQL = over_models(f"""
SELECT order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS daily_revenue,
       {exact_avg('revenue')} AS avg_order_value,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM fct_orders WHERE order_status = 'COMPLETED'
GROUP BY order_date""")

TRAILING_CUSTOMER_REVENUE_SQL = over_models("""
SELECT customer_id, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM fct_orders
WHERE order_status = 'COMPLETED' AND order_date >= DATE '2025-08-01' - INTERVAL 30 DAY
GROUP BY customer_id""")

FRESHNESS_METRICS_SQL = over_models("""
SELECT 'fct_orders' AS table_name, max(loaded_at) AS last_updated_at,
       CAST(count(*) AS BIGINT) AS record_count, '2025-08-01' AS pipeline_run_id
FROM fct_orders""")

CURRENCY_MONTHLY_REVENUE_SQL = over_models("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, currency,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM fct_orders WHERE order_status = 'COMPLETED'
GROUP BY 1, 2""")

MONTHLY_REVENUE_ROLLUP_SQL = over_models("""
SELECT order_year, order_quarter, order_month,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM fct_orders WHERE order_status = 'COMPLETED'
GROUP BY ROLLUP (order_year, order_quarter, order_month)""")

TOP_CUSTOMERS_BY_REVENUE_SQL = over_models("""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS revenue_rank,
       customer_id, total_revenue
FROM (SELECT customer_id, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue
      FROM fct_orders WHERE order_status = 'COMPLETED' GROUP BY customer_id) t
ORDER BY total_revenue DESC, customer_id
LIMIT 100""")

CANCELLATION_RATE_BY_SEGMENT_SQL = over_models("""
SELECT customer_segment, completed_orders, cancelled_orders,
       CASE WHEN completed_orders + cancelled_orders > 0
            THEN cancelled_orders / (completed_orders + cancelled_orders) END AS cancel_rate
FROM (
  SELECT d.customer_segment,
         CAST(count(DISTINCT CASE WHEN f.order_status = 'COMPLETED' THEN f.order_id END) AS BIGINT) AS completed_orders,
         CAST(count(DISTINCT CASE WHEN f.order_status = 'CANCELLED' THEN f.order_id END) AS BIGINT) AS cancelled_orders
  FROM fct_orders f JOIN dim_customers d ON f.customer_id = d.customer_id
  GROUP BY d.customer_segment) t""")
