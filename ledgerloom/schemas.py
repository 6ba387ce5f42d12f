"""Explicit schemas of the raw tables and the stage CSV layout.

Column order matters: staged CSV records map their fields to these columns by
position.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("total_amount", T.DecimalType(20, 5)),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("shipping_address", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

STAGE_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("staged_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

LOAD_HISTORY = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("attempted_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)

FRESHNESS_LOG = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("last_updated_at", T.TimestampType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("pipeline_run_id", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "stage_files": STAGE_FILES,
    "load_history": LOAD_HISTORY,
    "freshness_log": FRESHNESS_LOG,
}

# The raw schema for each staged entity, keyed by the entity name in the stage.
ENTITY_SCHEMAS = {"customers": RAW_CUSTOMERS, "orders": RAW_ORDERS}
