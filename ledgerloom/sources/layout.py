"""Physical layouts of the fact for large scans: clustering, lookup-friendly files, partitions.

Rows never change; only their placement does.  Range partitioning on the
clustering keys gives files with non-overlapping key ranges, and sorting
inside each file lets Parquet row-group statistics skip data for date and
customer filters.  Bloom filters stand in for index declarations on point
lookup columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(df: DataFrame, num_files: int | None) -> int:
    if num_files:
        return num_files
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_clustered(df: DataFrame, path: str, keys: Sequence[str] = ("order_date", "customer_id"), num_files: int | None = None) -> DataFrame:
    """Writes ``df`` range-partitioned and sorted by ``keys``; returns the written table."""
    (
        df.repartitionByRange(_files(df, num_files), *keys)
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def write_for_lookup(
    df: DataFrame,
    path: str,
    sort_keys: Sequence[str],
    bloom_columns: Sequence[str] = (),
    num_files: int | None = None,
    bloom_values: int = 500_000,
) -> DataFrame:
    """Writes ``df`` sorted by ``sort_keys`` with Parquet bloom filters on ``bloom_columns``.

    Parquet writes no bloom filter for a column that a dictionary encodes in full,
    so these columns have none.  ``bloom_values`` is the expected number of
    different values in a row group.
    """
    writer = df.repartitionByRange(_files(df, num_files), *sort_keys).sortWithinPartitions(*sort_keys).write
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
        writer = writer.option(f"parquet.bloom.filter.expected.ndv#{c}", str(bloom_values))
        writer = writer.option(f"parquet.enable.dictionary#{c}", "false")
    writer.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned_by_month(df: DataFrame, path: str) -> None:
    """Writes the fact partitioned by ``order_year`` and ``order_month`` folders; large months go to several tasks."""
    df.hint("rebalance", "order_year", "order_month").write.mode("errorifexists").partitionBy("order_year", "order_month").parquet(path)


def scan_recent_partitions(spark: SparkSession, path: str, as_of: date, days: int) -> DataFrame:
    """Reads only the month folders that can hold dates from ``as_of - days`` on.

    The explicit predicate on the partition columns prunes folders; the date
    filter itself is applied by the caller.
    """
    start = as_of - timedelta(days=days)
    y, m = start.year, start.month
    df = spark.read.parquet(path)
    return df.where((F.col("order_year") > y) | ((F.col("order_year") == y) & (F.col("order_month") >= m)))
