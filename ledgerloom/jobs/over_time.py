"""Jobs over the history of orders and customers, and daily runs for several dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import date_lit
from ledgerloom.jobs.analytics import fct_orders_latest_only_job
from ledgerloom.operators import versions
from ledgerloom.params import AS_OF, START_DATE
from ledgerloom.plans import analytics, over_time
from ledgerloom.plans.catch_up import catch_up
from ledgerloom.session import ensure_checkpoint_dir, new_run_dir
from ledgerloom.sources.layout import write_for_lookup
from ledgerloom.sources.tables import read_table


def orders_with_customer_at_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the customer attributes that held when it was placed."""
    history = versions.customer_history(read_table(spark, data_dir, "raw_customers"))
    return over_time.orders_with_customer(versions.latest_order_versions(read_table(spark, data_dir, "raw_orders")), history)


def revenue_as_reported_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue of every order month as it was known at each later month end."""
    return over_time.revenue_as_reported(read_table(spark, data_dir, "raw_orders"))


def monthly_revenue_usd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per month in US dollars; the converted orders are stored for other reports."""
    converted = over_time.convert_orders(fct_orders_latest_only_job(spark, data_dir), read_table(spark, data_dir, "fx_rates"))
    folder = f"{new_run_dir(spark, 'revenue-usd')}/converted_orders"
    converted.write.parquet(folder)
    return over_time.monthly_revenue_usd(spark.read.parquet(folder))


def order_status_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders move between statuses and how long they wait in each."""
    return over_time.order_status_flow(read_table(spark, data_dir, "raw_orders"))


def dimension_count_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the customer dimension's row count from run to run, with drops marked."""
    return analytics.dimension_count_drift(read_table(spark, data_dir, "dimension_log"))


def pending_order_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders still pending on the run date, read from a fact sorted by status so that other statuses are skipped."""
    folder = f"{new_run_dir(spark, 'pending-orders')}/fct_orders"
    fact = write_for_lookup(fct_orders_latest_only_job(spark, data_dir), folder, ["order_status", "order_date", "order_id"])
    age = F.date_diff(date_lit(AS_OF), F.col("order_date")).alias("age_days")
    pending = fact.where(F.col("order_status") == "PENDING")
    return pending.select("order_id", "customer_id", "email", "order_date", "total_amount", "currency", age).orderBy("order_date", "order_id")


def catch_up_daily_runs_job(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = tuple(AS_OF - timedelta(days=back) for back in (2, 1, 0)),
    start_date: date = START_DATE,
    root: str | None = None,
    on_failure: str = "report",
) -> DataFrame:
    """The whole daily run, extraction included, for each missed date in turn.

    The tables of ``data_dir`` stand for the source system.  With ``root`` the runs go on from the tables there.
    """
    ensure_checkpoint_dir(spark)
    customers, orders = (read_table(spark, data_dir, f"raw_{entity}") for entity in ("customers", "orders"))
    return catch_up(spark, customers, orders, root or new_run_dir(spark, "daily-runs"), run_dates, start_date, on_failure)
