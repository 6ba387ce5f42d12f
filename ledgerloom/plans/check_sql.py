"""Reference SQL (DuckDB dialect) for the declared checks and the check report."""

from __future__ import annotations

from ledgerloom.plans.model_sql import over_models

CHECK_UNIQUE_SQL = over_models("""
SELECT order_id, CAST(count(*) AS BIGINT) AS row_count
FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1""")

CHECK_NOT_NULL_SQL = "SELECT order_id, order_date, updated_at FROM raw_orders WHERE customer_id IS NULL"

CHECK_RELATIONSHIP_SQL = over_models("""
SELECT o.order_id, o.customer_id FROM stg_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id)""")

CHECK_RANGE_SQL = over_models("""
SELECT order_id, total_amount FROM stg_orders WHERE total_amount < 0 OR total_amount > 1000000""")

CHECK_VALID_EMAIL_SQL = """
SELECT customer_id, email FROM raw_customers WHERE email IS NULL OR NOT (email LIKE '%@%.%')"""

CHECK_NON_NEGATIVE_AMOUNT_SQL = "SELECT order_id, total_amount FROM raw_orders WHERE total_amount < 0"


def _unique(pos: int, model: str, column: str) -> str:
    return (
        f"SELECT {pos} AS pos, '{model}' AS model, '{column}' AS column_name, 'unique' AS check_name, "
        f"(SELECT count(*) FROM (SELECT {column} FROM {model} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} HAVING count(*) > 1)) AS failures"
    )


def _rows(pos: int, model: str, column: str, check: str, condition: str) -> str:
    return (
        f"SELECT {pos} AS pos, '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name, "
        f"(SELECT count(*) FROM {model} WHERE {condition}) AS failures"
    )


STAGING_CHECK_ROWS = [
    _unique(0, "stg_customers", "customer_id"),
    _rows(1, "stg_customers", "customer_id", "not_null", "customer_id IS NULL"),
    _rows(2, "stg_customers", "email", "not_null", "email IS NULL"),
    _unique(3, "stg_customers", "email"),
    _rows(4, "stg_customers", "email", "valid_email", "email IS NULL OR NOT (email LIKE '%@%.%')"),
    _rows(5, "stg_customers", "registration_date", "not_null", "registration_date IS NULL"),
    _unique(6, "stg_orders", "order_id"),
    _rows(7, "stg_orders", "order_id", "not_null", "order_id IS NULL"),
    _rows(8, "stg_orders", "customer_id", "not_null", "customer_id IS NULL"),
    _rows(9, "stg_orders", "customer_id", "relationships",
          "customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stg_customers)"),
    _rows(10, "stg_orders", "total_amount", "not_null", "total_amount IS NULL"),
    _rows(11, "stg_orders", "total_amount", "range", "total_amount < 0 OR total_amount > 1000000"),
    _rows(12, "stg_orders", "total_amount", "non_negative", "total_amount < 0"),
]
MART_CHECK_ROWS = [
    _unique(13, "fct_orders", "order_id"),
    _rows(14, "fct_orders", "order_id", "not_null", "order_id IS NULL"),
    _rows(15, "fct_orders", "revenue", "not_null", "revenue IS NULL"),
    _unique(16, "dim_customers", "customer_id"),
    _rows(17, "dim_customers", "customer_id", "not_null", "customer_id IS NULL"),
]


def _report(rows: list[str]) -> str:
    union = "\nUNION ALL\n".join(rows)
    return over_models(
        f"SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed "
        f"FROM ({union}) ORDER BY pos"
    )


STAGING_QUALITY_CHECKS_SQL = _report(STAGING_CHECK_ROWS)
MART_QUALITY_CHECKS_SQL = _report(MART_CHECK_ROWS)
QUALITY_REPORT_SQL = _report(STAGING_CHECK_ROWS + MART_CHECK_ROWS)
