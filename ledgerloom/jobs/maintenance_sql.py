"""Reference SQL (DuckDB dialect) for the publishing, layout and freshness-log jobs."""

from ledgerloom.plans.model_sql import MODEL_CTES, over_models
from ledgerloom.plans.report_sql import DAILY_REVENUE_SQL, TRAILING_CUSTOMER_REVENUE_SQL

PUBLISH_MARTS_SQL = f"""WITH {MODEL_CTES},
checks AS (
  SELECT (SELECT count(*) FROM (SELECT order_id FROM fct_orders WHERE order_id IS NOT NULL
                                GROUP BY order_id HAVING count(*) > 1))
       + (SELECT count(*) FROM fct_orders WHERE order_id IS NULL)
       + (SELECT count(*) FROM fct_orders WHERE revenue IS NULL)
       + (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL
                                GROUP BY customer_id HAVING count(*) > 1))
       + (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL) AS failures)
SELECT 'fct_orders' AS table_name, CAST((SELECT count(*) FROM fct_orders) AS BIGINT) AS row_count,
       (SELECT failures = 0 FROM checks) AS published
UNION ALL
SELECT 'dim_customers', CAST((SELECT count(*) FROM dim_customers) AS BIGINT), (SELECT failures = 0 FROM checks)"""

REFRESH_DAILY_REVENUE_TABLE_SQL = DAILY_REVENUE_SQL
TRAILING_REVENUE_PARTITIONED_SQL = TRAILING_CUSTOMER_REVENUE_SQL
WRITE_CLUSTERED_FACT_SQL = over_models("SELECT * FROM fct_orders")
WRITE_FACT_FOR_LOOKUP_SQL = over_models("SELECT * FROM fct_orders")

APPEND_FRESHNESS_LOG_SQL = over_models("""
SELECT table_name, CAST(last_updated_at AS TIMESTAMP) AS last_updated_at, record_count, pipeline_run_id FROM freshness_log
UNION ALL
SELECT 'fct_orders', max(loaded_at), CAST(count(*) AS BIGINT), '2025-08-01' FROM fct_orders""")
