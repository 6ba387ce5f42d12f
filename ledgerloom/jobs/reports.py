"""Jobs that answer the revenue and freshness reports from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.models import staged
from ledgerloom.operators.skew import hot_key_values
from ledgerloom.params import DEFAULT_PARAMS
from ledgerloom.plans import marts, reports


def _fact_and_dim(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list]:
    """The fact, the dimension and the hot customer ids, found once on the staged orders."""
    customers, orders = staged(spark, data_dir)
    hot = hot_key_values(orders, "customer_id")
    fact = marts.fct_orders(orders, customers, hot_keys=hot)
    dim = marts.dim_customers(marts.int_customer_orders(customers, orders))
    return fact, dim, hot


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, orders = staged(spark, data_dir)
    return marts.fct_orders(orders, customers)


def segment_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: completed orders, revenue and mean order value per segment and month since 2024."""
    fact, dim, hot = _fact_and_dim(spark, data_dir)
    return reports.segment_monthly_revenue(fact, dim, hot_keys=hot)


def daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, revenue, mean order value and distinct customers per day."""
    return reports.daily_revenue(_fact(spark, data_dir))


def trailing_customer_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per customer over the 30 days before the run date."""
    return reports.trailing_customer_revenue(_fact(spark, data_dir), DEFAULT_PARAMS.as_of)


def freshness_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One freshness row of the fact: latest load stamp, row count and run id."""
    return reports.freshness_metrics(_fact(spark, data_dir), run_id=DEFAULT_PARAMS.run_id)


def currency_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per month and cleaned currency code."""
    return reports.currency_monthly_revenue(_fact(spark, data_dir))


def monthly_revenue_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue and orders per month with quarter, year and total subtotals."""
    return reports.monthly_revenue_rollup(_fact(spark, data_dir))


def top_customers_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customers with the most completed revenue."""
    return reports.top_customers_by_revenue(_fact(spark, data_dir))


def cancellation_rate_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cancelled among completed and cancelled orders per spend segment."""
    fact, dim, hot = _fact_and_dim(spark, data_dir)
    return reports.cancellation_rate_by_segment(fact, dim, hot_keys=hot)


def approx_order_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue per segment."""
    fact, dim, hot = _fact_and_dim(spark, data_dir)
    return reports.approx_order_value_quantiles(fact, dim, hot_keys=hot)


def approx_daily_unique_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers with completed orders per day."""
    return reports.approx_daily_unique_customers(_fact(spark, data_dir))
