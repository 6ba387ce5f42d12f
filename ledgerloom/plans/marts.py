"""Intermediate and mart models: lifetime metrics, the customer dimension, the order fact.

``int_customer_orders`` pairs every staged customer row with every staged
order row of the same customer and groups by six customer columns.  Instead
of materialising those pairs (a hot customer would put a large share of all
orders into one task), orders are aggregated per customer first and the
customer side is counted per group; the group's pair metrics follow exactly:
a group of ``m`` equal customer rows sees every order ``m`` times, so counts
and sums scale by ``m`` while distinct counts, means, minima and maxima do not.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import status_amounts
from ledgerloom.functions.calendar import calendar_parts, date_lit, timestamp_lit
from ledgerloom.functions.segments import frequency_segment, spend_segment, tenure_segment
from ledgerloom.operators.relational import distinct_orders, status_count
from ledgerloom.operators.skew import hot_key_values, salted_join
from ledgerloom.params import CANCELLED, COMPLETED, LOADED_AT, START_DATE

CUSTOMER_GROUP = ["customer_id", "first_name", "last_name", "email", "registration_date", "status"]

INT_CUSTOMER_ORDER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "registration_date", "customer_status",
    "total_orders", "completed_orders", "cancelled_orders", "total_spent", "avg_order_value",
    "first_order_date", "last_order_date", "customer_lifetime_days", "days_to_first_order",
]
DIM_CUSTOMER_COLUMNS = INT_CUSTOMER_ORDER_COLUMNS + [
    "customer_segment", "order_frequency_segment", "customer_tenure_segment",
]
FCT_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_status", "total_amount", "currency",
    "payment_method", "first_name", "last_name", "email", "customer_registration_date",
    "customer_status", "order_year", "order_quarter", "order_month", "order_day_of_week",
    "revenue", "cancelled_amount", "created_at", "updated_at", "loaded_at",
]


def customer_order_totals(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, rows, status counts, amount sum and mean, date span.

    Partial aggregation collapses a hot customer's rows inside each map task;
    the distinct count is planned on (customer, order) first, which spreads a
    hot customer across tasks.
    """
    return orders.groupBy("customer_id").agg(
        distinct_orders().alias("n_distinct_orders"),
        status_count(COMPLETED).alias("n_completed"),
        status_count(CANCELLED).alias("n_cancelled"),
        F.sum("total_amount").alias("amount_sum"),
        F.avg("total_amount").alias("amount_avg"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def int_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Nine lifetime order metrics per group of equal staged customer rows."""
    groups = customers.groupBy(*CUSTOMER_GROUP).agg(F.count(F.lit(1)).alias("_copies"))
    totals = customer_order_totals(orders)
    m = F.col("_copies")
    joined = groups.join(totals, "customer_id", "left")
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "registration_date",
        F.col("status").alias("customer_status"),
        F.coalesce(F.col("n_distinct_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("n_completed") * m, F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce(F.col("n_cancelled") * m, F.lit(0)).cast("bigint").alias("cancelled_orders"),
        (F.col("amount_sum") * m).cast("decimal(28,2)").alias("total_spent"),
        F.col("amount_avg").cast("decimal(22,6)").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("customer_lifetime_days"),
        F.datediff("first_order_date", "registration_date").alias("days_to_first_order"),
    )


def dim_customers(metrics: DataFrame) -> DataFrame:
    """Lifetime metrics plus spend, order-frequency and tenure segment labels."""
    return metrics.select(
        *INT_CUSTOMER_ORDER_COLUMNS,
        spend_segment("total_spent").alias("customer_segment"),
        frequency_segment("total_orders").alias("order_frequency_segment"),
        tenure_segment("customer_lifetime_days").alias("customer_tenure_segment"),
    )


def fct_orders(
    orders: DataFrame,
    customers: DataFrame,
    start_date: date = START_DATE,
    loaded_at: datetime = LOADED_AT,
    hot_keys: dict | Sequence | None = None,
) -> DataFrame:
    """Staged orders of staged customers with customer attributes, calendar parts and status amounts.

    ``hot_keys`` maps customer ids to their number of salts in the join; by
    default they are found with a frequent-items summary of the orders and
    an exact count of the candidates.  Pass ``()`` to join without salting.
    """
    orders = orders.where(F.col("order_date") >= date_lit(start_date))
    if hot_keys is None:
        hot_keys = hot_key_values(orders, "customer_id")
    customer_side = customers.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        F.col("registration_date").alias("customer_registration_date"),
        F.col("status").alias("customer_status"),
    )
    order_side = orders.select(
        "order_id", "customer_id", "order_date", "order_status", "total_amount", "currency",
        "payment_method", "created_at", "updated_at",
    )
    joined = salted_join(order_side, customer_side, "customer_id", hot_keys, salt_by=("order_id", "updated_at"))
    joined = status_amounts(calendar_parts(joined, "order_date"))
    return joined.select(
        *[c for c in FCT_ORDER_COLUMNS if c != "loaded_at"],
        timestamp_lit(loaded_at).alias("loaded_at"),
    )
