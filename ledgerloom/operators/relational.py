"""Filters, aggregates and the report sort that the models and reports share.

Filters compare bare columns with typed literals so that Catalyst pushes them
into the Parquet scan.  Aggregates are plain expressions so several of them
share one pass.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import date_lit
from ledgerloom.params import COMPLETED


def filter_status(df: DataFrame, status: str = COMPLETED, column: str = "order_status") -> DataFrame:
    """Exact equality on the cleaned order status."""
    return df.where(F.col(column) == status)


def filter_trailing_days(df: DataFrame, column: str, as_of: date, days: int = 30) -> DataFrame:
    """Keeps dates from ``as_of - days`` on, future dates included."""
    return df.where(F.col(column) >= F.date_sub(date_lit(as_of), days))


def distinct_orders(column: str = "order_id") -> Column:
    """Exact distinct order count; 0 for an empty group."""
    return F.count_distinct(F.col(column))


def status_count(status: str, column: str = "order_status") -> Column:
    """Rows whose status equals ``status`` exactly; never NULL."""
    return F.count_if(F.col(column) == status)


def sort_report(df: DataFrame) -> DataFrame:
    """Month descending, then segment ascending."""
    return df.orderBy(F.col("order_month").desc(), F.col("customer_segment").asc())
