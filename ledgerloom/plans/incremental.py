"""Incremental refresh of the stored daily revenue summary.

New raw order rows can only change the days of their own order dates, since
the fact pairs each order row with customer rows independently of other
orders.  Those days are recomputed from the full order history restricted to
them; every other day keeps its stored row.  The set of affected days is
bounded by the calendar, so it is broadcast to restrict the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.params import DEFAULT_PARAMS, RunParams
from ledgerloom.plans import marts, reports, staging
from ledgerloom.sources.publish import TableStore

SUMMARY = "daily_revenue"


def affected_days(new_orders: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct order dates of new rows that pass the staging filters."""
    kept = new_orders.where(staging.order_keep_condition(params.start_date))
    return kept.select(F.col("order_date").cast("date").alias("order_date")).distinct()


def refresh_daily_revenue_incrementally(
    store: TableStore,
    raw_customers: DataFrame,
    all_orders: DataFrame,
    new_orders: DataFrame,
    params: RunParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Rewrites only the affected days of the stored summary and releases the new version."""
    days = F.broadcast(affected_days(new_orders, params))
    old = store.read(SUMMARY)
    customers = staging.stg_customers(raw_customers, params.start_date, params.loaded_at)
    orders = staging.stg_orders(all_orders, params.start_date, params.loaded_at).join(days, "order_date", "left_semi")
    recomputed = reports.daily_revenue(marts.fct_orders(orders, customers, params.start_date, params.loaded_at))
    kept = old.join(days, "order_date", "left_anti")
    refreshed = kept.unionByName(recomputed)
    store.publish({SUMMARY: refreshed})
    return store.read(SUMMARY)
