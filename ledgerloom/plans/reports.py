"""Revenue and freshness reports over the star schema.

Reports read the fact (and the dimension where they need segments), filter
completed orders early so the filter reaches the scan, and aggregate with
built-in expressions.  Joins with the dimension salt hot customers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import date_lit, month_start
from ledgerloom.operators.relational import (
    distinct_orders,
    filter_status,
    filter_trailing_days,
    sort_report,
)
from ledgerloom.operators.skew import hot_key_values, salted_join
from ledgerloom.params import AS_OF, COMPLETED, REPORT_SINCE, RUN_ID, TRAILING_DAYS


def completed(fact: DataFrame) -> DataFrame:
    """Fact rows whose cleaned status is exactly COMPLETED."""
    return filter_status(fact, COMPLETED)


def with_segment(fact: DataFrame, dim: DataFrame, hot_keys: dict | Sequence | None = None) -> DataFrame:
    """Pairs each fact row with every dimension row of its customer, adding the segment."""
    if hot_keys is None:
        hot_keys = hot_key_values(fact, "customer_id")
    salt_by = ("order_id",) if "order_id" in fact.columns else None
    return salted_join(fact, dim.select("customer_id", "customer_segment"), "customer_id", hot_keys, salt_by=salt_by)


def segment_monthly_revenue(fact: DataFrame, dim: DataFrame, since: date = REPORT_SINCE, hot_keys: dict | Sequence | None = None) -> DataFrame:
    """Completed orders, revenue and mean order value per spend segment and calendar month.

    Months are first days of the month, so equal months of different years
    stay apart.  Sorted by month descending, then segment ascending.
    """
    rows = completed(fact).where(F.col("order_date") >= date_lit(since)).select("customer_id", "order_id", "order_date", "revenue")
    paired = with_segment(rows, dim, hot_keys)
    report = paired.groupBy("customer_segment", month_start("order_date").alias("order_month")).agg(
        distinct_orders().alias("total_orders"),
        F.sum("revenue").alias("monthly_revenue"),
        F.avg("revenue").alias("avg_order_value"),
    )
    return sort_report(report)


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Per day with completed orders: orders, revenue, mean order value and distinct customers."""
    return (
        completed(fact)
        .groupBy("order_date")
        .agg(
            distinct_orders().alias("total_orders"),
            F.sum("revenue").alias("daily_revenue"),
            F.avg("revenue").alias("avg_order_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


def trailing_customer_revenue(fact: DataFrame, as_of: date = AS_OF, days: int = TRAILING_DAYS) -> DataFrame:
    """Completed revenue per customer from ``as_of - days`` on, future dates included."""
    rows = filter_trailing_days(completed(fact), "order_date", as_of, days)
    return rows.groupBy("customer_id").agg(F.sum("revenue").alias("total_revenue"))


def freshness_metrics(fact: DataFrame, table_name: str = "fct_orders", run_id: str = RUN_ID) -> DataFrame:
    """One row: table name, latest load stamp, row count and run id (one row even when empty)."""
    return fact.agg(
        F.max("loaded_at").alias("last_updated_at"),
        F.count(F.lit(1)).alias("record_count"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "last_updated_at",
        "record_count",
        F.lit(run_id).alias("pipeline_run_id"),
    )


def currency_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Completed revenue per month and cleaned currency code; NULL currency is its own group."""
    return (
        completed(fact)
        .groupBy(month_start("order_date").alias("order_month"), "currency")
        .agg(distinct_orders().alias("orders"), F.sum("revenue").alias("revenue"))
    )


def monthly_revenue_rollup(fact: DataFrame) -> DataFrame:
    """Completed revenue and orders per month, with quarter, year and grand-total subtotals."""
    return (
        completed(fact)
        .rollup("order_year", "order_quarter", "order_month")
        .agg(F.sum("revenue").alias("revenue"), distinct_orders().alias("orders"))
    )


def top_customers_by_revenue(fact: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the most completed revenue, ties by customer id.

    The global order is a distributed top-k: each task keeps its best ``n``
    rows and only those reach the final merge.
    """
    totals = completed(fact).groupBy("customer_id").agg(F.sum("revenue").alias("total_revenue"))
    top = totals.orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc()).limit(n)
    # the ranking window runs over at most n rows
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("revenue_rank"), "customer_id", "total_revenue")


def cancellation_rate_by_segment(fact: DataFrame, dim: DataFrame, hot_keys: dict | Sequence | None = None) -> DataFrame:
    """Share of cancelled among completed and cancelled distinct orders per spend segment."""
    rows = fact.select("customer_id", "order_id", "order_status")
    paired = with_segment(rows, dim, hot_keys)
    counts = paired.groupBy("customer_segment").agg(
        F.count_distinct(F.when(F.col("order_status") == COMPLETED, F.col("order_id"))).alias("completed_orders"),
        F.count_distinct(F.when(F.col("order_status") == "CANCELLED", F.col("order_id"))).alias("cancelled_orders"),
    )
    both = F.col("completed_orders") + F.col("cancelled_orders")
    return counts.withColumn(
        "cancel_rate", F.when(both > 0, F.col("cancelled_orders").cast("double") / both.cast("double"))
    )


def approx_order_value_quantiles(
    fact: DataFrame, dim: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000, hot_keys: dict | Sequence | None = None
) -> DataFrame:
    """Approximate percentiles of completed order revenue per spend segment.

    ``percentile_approx`` keeps a mergeable quantile summary per group with rank
    error at most ``1 / accuracy`` of the group size.
    """
    rows = completed(fact).select("customer_id", "revenue")
    paired = with_segment(rows, dim, hot_keys)
    q = F.percentile_approx(F.col("revenue").cast("double"), list(quantiles), accuracy)
    out = paired.groupBy("customer_segment").agg(q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("customer_segment", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_daily_unique_customers(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct customers with completed orders per day.

    The DataSketches HLL keeps small groups in an exact list of hashed
    coupons and switches to registers only when a group grows; with
    ``2^14`` registers the relative standard error is about 0.8%, so a 5%
    error is six deviations away.  Sketches merge across partitions.
    """
    return completed(fact).groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double").alias("unique_customers_est")
    )


def refresh_daily_revenue(store, fact: DataFrame, name: str = "mv_daily_revenue") -> DataFrame:
    """Stores the daily revenue summary of ``fact`` as a new version and releases it atomically."""
    store.publish({name: daily_revenue(fact)})
    return store.read(name)
