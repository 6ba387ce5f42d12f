"""Global ranks without a single-partition window.

A window with no partition key sends every row to one task.  Instead the
values are first counted per distinct value, the distinct values are cut into
buckets at approximate quantiles (a bounded list of cut points), each bucket is
ranked by its own window, and the bucket totals before it give the offset.
Bucket boundaries only need to be monotone for the ranks to be exact, so the
approximation affects balance, never results.  A value held by many rows is a
single histogram row, so no bucket is skewed by repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(df: DataFrame, column: str, ascending: bool = True, buckets: int = 64) -> DataFrame:
    """``(column, rank)`` for each distinct non-NULL value: 1 + rows strictly before it."""
    hist = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    as_double = F.col(column).cast("double")
    cuts = hist.select(as_double.alias("_d")).approxQuantile("_d", probs, 0.01)
    cuts = sorted(set(c for c in cuts if c is not None))
    bucket = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda x: x < as_double)) if cuts else F.lit(0)
    if not ascending:
        bucket = F.lit(len(cuts)) - bucket
    hist = hist.withColumn("_b", bucket)
    totals = hist.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    # at most len(cuts) + 1 bucket rows, so this window is tiny
    offsets = totals.select(
        "_b", (F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    order = F.col(column).asc() if ascending else F.col(column).desc()
    inner = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("_before", F.coalesce(F.sum("_n").over(inner), F.lit(0)))
    return ranked.join(F.broadcast(offsets), "_b").select(
        column, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_before") + 1).alias("rank")
    )


def with_rank(df: DataFrame, column: str, rank_name: str, ascending: bool = True) -> DataFrame:
    """Adds the global rank of ``column`` (ties share the lowest rank)."""
    ranks = value_ranks(df, column, ascending).withColumnRenamed("rank", rank_name)
    return df.join(ranks, column, "left")
