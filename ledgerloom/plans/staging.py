"""Staging models: filter raw rows, then clean the kept ones.

Filters see raw values, so an amount of -0.004 is dropped even though it
rounds to 0.00.  Nothing is deduplicated: every kept row, repeat or version,
gives one staged row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import date_lit, timestamp_lit, ts_ntz_lit
from ledgerloom.functions.cleaning import (
    cast_date,
    cast_money,
    digits_only,
    has_email_shape,
    normalize_email,
    normalize_upper,
)
from ledgerloom.params import LOADED_AT, START_DATE

STG_CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "registration_date",
    "status", "created_at", "updated_at", "loaded_at",
]
STG_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_status", "total_amount", "currency",
    "payment_method", "shipping_address", "created_at", "updated_at", "loaded_at",
]


def customer_keep_condition(start_date: date = START_DATE):
    """Registered on or after ``start_date`` with a plausible raw email."""
    return (
        (F.col("registration_date") >= date_lit(start_date))
        & F.col("email").isNotNull()
        & has_email_shape("email")
    )


def order_keep_condition(start_date: date = START_DATE):
    """Dated on or after ``start_date``, with a customer and a raw amount of at least 0."""
    return (
        (F.col("order_date") >= ts_ntz_lit(start_date))
        & F.col("customer_id").isNotNull()
        & F.col("total_amount").isNotNull()
        & (F.col("total_amount") >= 0)
    )


def stg_customers(raw: DataFrame, start_date: date = START_DATE, loaded_at: datetime = LOADED_AT) -> DataFrame:
    """Customers registered since ``start_date`` with a plausible email; names, email and phone cleaned."""
    return raw.where(customer_keep_condition(start_date)).select(
        "customer_id",
        normalize_upper("first_name").alias("first_name"),
        normalize_upper("last_name").alias("last_name"),
        normalize_email("email").alias("email"),
        digits_only("phone").alias("phone"),
        "registration_date",
        "status",
        "created_at",
        "updated_at",
        timestamp_lit(loaded_at).alias("loaded_at"),
    )


def stg_orders(raw: DataFrame, start_date: date = START_DATE, loaded_at: datetime = LOADED_AT) -> DataFrame:
    """Orders since ``start_date`` with a customer and a non-negative amount; date and money cast."""
    return raw.where(order_keep_condition(start_date)).select(
        "order_id",
        "customer_id",
        cast_date("order_date").alias("order_date"),
        normalize_upper("order_status").alias("order_status"),
        cast_money("total_amount").alias("total_amount"),
        normalize_upper("currency").alias("currency"),
        "payment_method",
        "shipping_address",
        "created_at",
        "updated_at",
        timestamp_lit(loaded_at).alias("loaded_at"),
    )


def customer_rejects(raw: DataFrame, start_date: date = START_DATE) -> DataFrame:
    """Raw customer rows that staging drops, each with the first rule it breaks.

    Rules in order: ``registration_date`` (NULL or before the start date),
    ``email_missing`` (NULL), ``email_pattern`` (no '@' followed by a '.').
    """
    reason = (
        F.when(F.col("registration_date").isNull() | (F.col("registration_date") < date_lit(start_date)), "registration_date")
        .when(F.col("email").isNull(), "email_missing")
        .when(~has_email_shape("email"), "email_pattern")
    )
    return raw.select("customer_id", "updated_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def order_rejects(raw: DataFrame, start_date: date = START_DATE) -> DataFrame:
    """Raw order rows that staging drops, each with the first rule it breaks.

    Rules in order: ``order_date`` (NULL or before the start date),
    ``customer_id`` (NULL), ``total_amount`` (NULL or below 0 on the raw value).
    """
    reason = (
        F.when(F.col("order_date").isNull() | (F.col("order_date") < ts_ntz_lit(start_date)), "order_date")
        .when(F.col("customer_id").isNull(), "customer_id")
        .when(F.col("total_amount").isNull() | (F.col("total_amount") < 0), "total_amount")
    )
    return raw.select("order_id", "updated_at", reason.alias("reason")).where(F.col("reason").isNotNull())
