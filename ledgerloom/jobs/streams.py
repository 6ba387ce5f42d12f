"""Jobs that run the streaming queries over the stored tables until caught up.

Each job streams the table's files through a fresh checkpoint and sink in
the shared folder with an available-now trigger, then returns the result
table.  The streaming functions in ``ledgerloom.streaming.jobs`` take the
source, sink and checkpoint as arguments; pointed at a landing folder and
called on a schedule with the same checkpoint, each call processes only the
files that arrived since the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_run_dir
from ledgerloom.sources.tables import stream_glob, table_path
from ledgerloom.streaming import jobs


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    return f"{run}/result", f"{run}/checkpoint"


def stream_load_stage_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order files streamed into a raw table, each file name once."""
    target, ck = _paths(spark, "stream-stage")
    return jobs.stream_load_stage_files(spark, stream_glob(table_path(data_dir, "stage_files")), target, ck)


def stream_dedup_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order feed streamed without exact repeats."""
    target, ck = _paths(spark, "stream-dedup")
    return jobs.stream_dedup_orders(spark, stream_glob(table_path(data_dir, "raw_orders")), target, ck)


def stream_daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily completed revenue kept current from each order's newest streamed version."""
    target, ck = _paths(spark, "stream-daily-revenue")
    return jobs.stream_daily_revenue(spark, stream_glob(table_path(data_dir, "raw_orders")), target, ck)


def stream_customer_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer order counts and spend kept current from newest streamed versions."""
    target, ck = _paths(spark, "stream-customer-metrics")
    return jobs.stream_customer_metrics(spark, stream_glob(table_path(data_dir, "raw_orders")), target, ck)
