"""Jobs that publish, lay out and log the marts, and the daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.models import build_models
from ledgerloom.operators.quality import QualityCheckFailed
from ledgerloom.params import DEFAULT_PARAMS
from ledgerloom.plans import checks, reports
from ledgerloom.plans.erasure import ErasableTables, erase_closed_customers
from ledgerloom.plans.pipeline import run_daily
from ledgerloom.session import ensure_checkpoint_dir, new_run_dir
from ledgerloom.sources import layout
from ledgerloom.sources.publish import TableStore, append_rows
from ledgerloom.sources.tables import read_table, table_path


def publish_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes new fact and dimension versions, checks them, and releases both only if all checks pass."""
    m = build_models(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "publish-marts"))
    paths = {"fct_orders": store.write_version(m.fct_orders, "fct_orders"),
             "dim_customers": store.write_version(m.dim_customers, "dim_customers")}
    written = {name: spark.read.parquet(p) for name, p in paths.items()}
    try:
        checks.assert_passed(checks.quality_report(written, layer="marts"))
        store.release(paths)
        published = True
    except QualityCheckFailed:
        published = False
    counts = [(name, written[name].count(), published) for name in ("fct_orders", "dim_customers")]
    return spark.createDataFrame(counts, "table_name string, row_count bigint, published boolean")


def refresh_daily_revenue_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the daily revenue summary as a table, replaced atomically on each refresh."""
    store = TableStore(spark, new_run_dir(spark, "daily-revenue-table"))
    return reports.refresh_daily_revenue(store, build_models(spark, data_dir).fct_orders)


def trailing_revenue_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing customer revenue read from month partitions that can hold recent dates only."""
    path = f"{new_run_dir(spark, 'fact-by-month')}/fct_orders"
    layout.write_partitioned_by_month(build_models(spark, data_dir).fct_orders, path)
    recent = layout.scan_recent_partitions(spark, path, DEFAULT_PARAMS.as_of, 30)
    return reports.trailing_customer_revenue(recent, DEFAULT_PARAMS.as_of, 30)


def write_clustered_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rewritten in files of disjoint (order_date, customer_id) ranges."""
    path = f"{new_run_dir(spark, 'fact-clustered')}/fct_orders"
    return layout.write_clustered(build_models(spark, data_dir).fct_orders, path)


def write_fact_for_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact sorted by date and customer with bloom filters; dimension sorted by id with bloom on email."""
    m = build_models(spark, data_dir)
    run = new_run_dir(spark, "fact-lookup")
    fact = layout.write_for_lookup(m.fct_orders, f"{run}/fct_orders", ["order_status", "order_date", "customer_id"], ["customer_id"])
    dim = layout.write_for_lookup(m.dim_customers, f"{run}/dim_customers", ["customer_id"], ["customer_id", "email"])
    # customer_id is declared unique on the dimension: reported, not enforced
    checks.quality_report({"dim_customers": dim}, model="dim_customers", check_name="unique").write.mode(
        "errorifexists"
    ).parquet(f"{run}/dim_customers_uniqueness")
    return fact


def append_freshness_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends this run's freshness row to a copy of the log and returns the log."""
    run = new_run_dir(spark, "freshness-log")
    log_path = f"{run}/freshness_log"
    append_rows(read_table(spark, data_dir, "freshness_log"), log_path)
    row = reports.freshness_metrics(build_models(spark, data_dir).fct_orders, "fct_orders", DEFAULT_PARAMS.run_id)
    append_rows(row, log_path, ["table_name", "last_updated_at", "record_count", "pipeline_run_id"])
    return spark.read.parquet(log_path)


def daily_etl_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run for the pinned run day over the given tables; one row per step."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "daily-run")
    log_path = f"{run}/freshness_log"
    append_rows(read_table(spark, data_dir, "freshness_log"), log_path)
    return run_daily(
        spark,
        [table_path(data_dir, "raw_customers"), f"{run}/raw_customers_loaded"],
        [table_path(data_dir, "raw_orders"), f"{run}/raw_orders_loaded"],
        read_table(spark, data_dir, "stage_files"),
        read_table(spark, data_dir, "load_history"),
        log_path,
        run,
    )


def erase_closed_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw customers after erasing the personal data of closed accounts from stored copies of both raw tables."""
    tables = ErasableTables(spark, new_run_dir(spark, "erasure"))
    tables.publish({name: read_table(spark, data_dir, name) for name in ("raw_customers", "raw_orders")})
    erase_closed_customers(tables)
    return tables.read("raw_customers")
