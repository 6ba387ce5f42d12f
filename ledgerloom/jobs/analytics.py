"""Jobs for versions, rejects and customer analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.models import models_from, staged
from ledgerloom.operators import versions
from ledgerloom.operators.skew import heavy_keys
from ledgerloom.params import DEFAULT_PARAMS
from ledgerloom.plans import analytics, learning, marts, staging
from ledgerloom.session import new_run_dir
from ledgerloom.sources.tables import read_table


def latest_order_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each order in the raw order table."""
    return versions.latest_order_versions(read_table(spark, data_dir, "raw_orders"))


def latest_customer_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each customer in the raw customer table."""
    return versions.latest_customer_versions(read_table(spark, data_dir, "raw_customers"))


def customer_history_scd2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer versions with validity intervals, so attributes can be read as of any time."""
    return versions.customer_history(read_table(spark, data_dir, "raw_customers"))


def fct_orders_latest_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact built from the newest version of each order and customer."""
    customers = versions.latest_customer_versions(read_table(spark, data_dir, "raw_customers"))
    orders = versions.latest_order_versions(read_table(spark, data_dir, "raw_orders"))
    return models_from(customers, orders).fct_orders


def _quarantine(spark: SparkSession, rejects: DataFrame, name: str) -> DataFrame:
    path = f"{new_run_dir(spark, name)}/quarantine"
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def staging_order_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders that staging drops, with the first rule broken, written to a quarantine table."""
    return _quarantine(spark, staging.order_rejects(read_table(spark, data_dir, "raw_orders")), "order-rejects")


def staging_customer_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customers that staging drops, with the first rule broken, written to a quarantine table."""
    return _quarantine(spark, staging.customer_rejects(read_table(spark, data_dir, "raw_customers")), "customer-rejects")


def raw_duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order versions stored more than once, with their number of copies."""
    return analytics.raw_duplicate_rows(read_table(spark, data_dir, "raw_orders"))


def orphan_orders_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders missing from the fact, by whether their customer is unknown or filtered."""
    customers, orders = staged(spark, data_dir)
    return analytics.orphan_orders_report(orders, customers, read_table(spark, data_dir, "raw_customers"))


def shared_email_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails held by more than one staged customer."""
    return analytics.shared_email_customers(staged(spark, data_dir)[0])


def late_arrivals_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per month with a version 30 or more days after the order date."""
    return analytics.late_arrivals_by_month(read_table(spark, data_dir, "raw_orders"))


def freshness_missing_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run days of the freshness log with no row or with repeated rows."""
    return analytics.freshness_missing_runs(read_table(spark, data_dir, "freshness_log"))


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per registration cohort and months since the cohort month."""
    customers, orders = staged(spark, data_dir)
    return analytics.customer_cohort_retention(marts.fct_orders(orders, customers), customers)


def segment_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between spend segments from the end of 2024 to the run date."""
    customers, orders = staged(spark, data_dir)
    return analytics.segment_migration(customers, orders)


def customer_rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 of customers with completed orders."""
    customers, orders = staged(spark, data_dir)
    return analytics.customer_rfm_scores(marts.fct_orders(orders, customers))


def customer_running_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running completed revenue per customer in order-date order."""
    customers, orders = staged(spark, data_dir)
    return analytics.customer_running_revenue(marts.fct_orders(orders, customers))


def order_interpurchase_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and longest gap between a customer's completed-order dates."""
    customers, orders = staged(spark, data_dir)
    return analytics.order_interpurchase_gaps(marts.fct_orders(orders, customers))


def approx_heavy_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 1% of the raw order rows, from one Misra-Gries pass."""
    raw = read_table(spark, data_dir, "raw_orders")
    return heavy_keys(raw, "customer_id", min_share=0.01).select("customer_id", "estimated_rows")


def customer_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer accounts grouped by shared emails and phones, transitively."""
    return analytics.customer_identity_clusters(read_table(spark, data_dir, "raw_customers"))


def cancellation_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out orders from 2025 on with their predicted chance of ending cancelled."""
    customers = versions.latest_customer_versions(read_table(spark, data_dir, "raw_customers"))
    orders = versions.latest_order_versions(read_table(spark, data_dir, "raw_orders"))
    return learning.cancellation_model(staging.stg_orders(orders), staging.stg_customers(customers))


def customer_value_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer groups found by k-means on spend, orders, recency and tenure."""
    return learning.customer_value_clusters(fct_orders_latest_only_job(spark, data_dir))


def churn_propensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance of no completed order in the 90 days after the run date."""
    return learning.churn_propensity(fct_orders_latest_only_job(spark, data_dir))


def stage_load_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files per batch still waiting for a successful load, with failures so far."""
    return analytics.stage_load_backlog(read_table(spark, data_dir, "stage_files"), read_table(spark, data_dir, "load_history"))


def fact_count_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of the fact's row count from the freshness log."""
    return analytics.fact_count_drift(read_table(spark, data_dir, "freshness_log"))


def order_status_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order status spellings with their cleaned form, counts and whether they are known."""
    return analytics.order_status_spellings(read_table(spark, data_dir, "raw_orders"))


def customer_attributes_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's attributes as valid at midnight of the run date, from the customer history."""
    history = versions.customer_history(read_table(spark, data_dir, "raw_customers"))
    return versions.attributes_as_of(history, f"{DEFAULT_PARAMS.as_of} 00:00:00")
