"""Jobs that run the data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.models import build_models, staged
from ledgerloom.operators import quality as q
from ledgerloom.params import AMOUNT_MAX, AMOUNT_MIN
from ledgerloom.plans import checks
from ledgerloom.sources.tables import read_table


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order ids on more than one row."""
    return q.check_unique(staged(spark, data_dir)[1], "order_id")


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders without a customer id."""
    raw = read_table(spark, data_dir, "raw_orders")
    return q.check_not_null(raw, "customer_id").select("order_id", "order_date", "updated_at")


def check_relationship_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders whose customer has no staged row."""
    customers, orders = staged(spark, data_dir)
    return q.check_relationship(orders, "customer_id", customers, "customer_id").select("order_id", "customer_id")


def check_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order amounts outside 0 to 1,000,000."""
    return q.check_range(staged(spark, data_dir)[1], "total_amount", AMOUNT_MIN, AMOUNT_MAX).select("order_id", "total_amount")


def check_valid_email_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customers whose email is missing or has no '@' followed by '.'."""
    raw = read_table(spark, data_dir, "raw_customers")
    return q.check_valid_email(raw).select("customer_id", "email")


def check_non_negative_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders with a negative amount."""
    raw = read_table(spark, data_dir, "raw_orders")
    return q.check_non_negative(raw, "total_amount").select("order_id", "total_amount")


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    m = build_models(spark, data_dir)
    return {
        "stg_customers": m.stg_customers,
        "stg_orders": m.stg_orders,
        "fct_orders": m.fct_orders,
        "dim_customers": m.dim_customers,
    }


def staging_quality_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen declared checks on the staging models, one row per check."""
    return checks.quality_report(_tables(spark, data_dir), layer="staging")


def mart_quality_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five declared checks on the fact and dimension, one row per check."""
    return checks.quality_report(_tables(spark, data_dir), layer="marts")


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eighteen declared checks; ``checks.assert_passed`` turns a failure into an error."""
    return checks.quality_report(_tables(spark, data_dir))
