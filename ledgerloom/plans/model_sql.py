"""Reference SQL (DuckDB dialect) for the staging models.

These statements restate each model over views named like the raw tables.  Tests run them in DuckDB and compare
with the Spark models row for row.  Dialect notes: DuckDB's ``trim`` needs the
space named to leave tabs alone, ``upper`` lacks the full mapping of 'ß',
``regexp_replace`` needs the 'g' flag, and ``avg`` of decimals is a double,
so the exact half-up mean is spelled out.
"""

from __future__ import annotations

# Run parameters pinned in the statements: start date, load stamp.
START_DATE = "2020-01-01"
LOADED_AT = "2025-08-01 00:00:00"


def exact_avg(x: str) -> str:
    """Mean of a non-negative decimal(18,2) column rounded half-up to 6 places."""
    return (
        f"CASE WHEN count({x}) = 0 THEN NULL ELSE CAST(CAST((CAST(sum({x}) * 100 AS HUGEINT) * 20000 + count({x}))"
        f" // (2 * count({x})) AS DECIMAL(38,0)) / 1000000 AS DECIMAL(22,6)) END"
    )


def upper_full(x: str) -> str:
    """DuckDB expression: trim spaces and upper-case with the full mapping of 'ß'."""
    return f"upper(replace(trim({x}, ' '), 'ß', 'SS'))"


STG_CUSTOMERS_CTE = f"""
stg_customers AS (
  SELECT customer_id,
         {upper_full('first_name')} AS first_name,
         {upper_full('last_name')} AS last_name,
         lower(trim(email, ' ')) AS email,
         regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
         registration_date, status, created_at, updated_at,
         TIMESTAMP '{LOADED_AT}' AS loaded_at
  FROM raw_customers
  WHERE registration_date >= DATE '{START_DATE}' AND email IS NOT NULL AND email LIKE '%@%.%'
)"""

STG_ORDERS_CTE = f"""
stg_orders AS (
  SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
         {upper_full('order_status')} AS order_status,
         CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
         {upper_full('currency')} AS currency,
         payment_method, shipping_address, created_at, updated_at,
         TIMESTAMP '{LOADED_AT}' AS loaded_at
  FROM raw_orders
  WHERE order_date >= TIMESTAMP '{START_DATE} 00:00:00' AND customer_id IS NOT NULL
    AND total_amount IS NOT NULL AND total_amount >= 0
)"""

MODEL_CTES = f"{STG_CUSTOMERS_CTE},{STG_ORDERS_CTE}"


def over_models(select: str) -> str:
    """A statement that can read the staging models by name; the later models must exist as tables."""
    return f"WITH {MODEL_CTES}\n{select}"


STG_CUSTOMERS_SQL = over_models("SELECT * FROM stg_customers")
STG_ORDERS_SQL = over_models("SELECT * FROM stg_orders")
