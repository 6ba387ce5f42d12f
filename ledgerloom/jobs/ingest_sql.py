"""Reference SQL (DuckDB dialect) for the extract jobs: the rows the CSV round trip must return."""

EXTRACT_CHANGED_CUSTOMERS_SQL = """
SELECT * FROM raw_customers WHERE updated_at >= TIMESTAMP '2025-07-31 00:00:00'"""

EXTRACT_CHANGED_ORDERS_SQL = """
SELECT * FROM raw_orders WHERE updated_at >= TIMESTAMP '2025-07-31 00:00:00'"""

BACKFILL_FULL_EXTRACT_SQL = "SELECT * FROM raw_orders"
