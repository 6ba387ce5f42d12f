"""Version handling for append-only tables: newest version per key, validity history, merges.

The newest version of a key is a grouped maximum over a struct whose leading
fields are the ordering columns, so ties resolve by the later fields and
exact repeats collapse.  Partial aggregation runs before the shuffle, so a
key with many versions is reduced inside each map task.  NULL fields sort
lowest in struct comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tie rule of customer versions: newest updated_at, then created_at, then the
# greatest email, first_name, last_name, phone, status and registration_date.
CUSTOMER_VERSION_ORDER = (
    "updated_at", "created_at", "email", "first_name", "last_name", "phone", "status", "registration_date",
)
ORDER_VERSION_ORDER = ("updated_at",)


def latest_versions(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest row by ``order``, then by the remaining columns."""
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    best = df.groupBy(key).agg(F.max(packed).alias("_v"))
    return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)


def latest_order_versions(raw_orders: DataFrame) -> DataFrame:
    """The newest row per order id."""
    return latest_versions(raw_orders, "order_id", ORDER_VERSION_ORDER)


def latest_customer_versions(raw_customers: DataFrame) -> DataFrame:
    """The newest row per customer id, ties broken by the customer tie rule."""
    return latest_versions(raw_customers, "customer_id", CUSTOMER_VERSION_ORDER)


HISTORY_ATTRIBUTES = ["first_name", "last_name", "email", "phone", "registration_date", "status"]


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Validity intervals of customer versions (slowly changing dimension, type 2).

    Versions with a NULL ``updated_at`` are left out and exact repeats count
    once.  Per customer the versions are ordered by the version tie rule;
    a version equal to the one before it in the six attributes is merged into
    it.  ``valid_to`` is the next kept version's ``valid_from``, and
    ``version_no`` counts a customer's kept versions from 1.

    Neighbours are found in two levels so that no task holds all versions of
    one customer: windows over (customer, day of ``updated_at``) give the
    neighbours inside a day, and a window over one summary row per customer
    and day (bounded by the calendar) gives the last version of the previous
    day and the first kept version of the next day.
    """
    attrs = HISTORY_ATTRIBUTES
    order_cols = list(CUSTOMER_VERSION_ORDER)
    versions = (
        raw_customers.where(F.col("updated_at").isNotNull())
        .dropDuplicates()
        .withColumn("_day", F.to_date("updated_at"))
    )
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    in_day = Window.partitionBy("customer_id", "_day").orderBy(*order)
    by_day = Window.partitionBy("customer_id").orderBy("_day")

    # previous version: inside the day by window, else the last version of the previous day
    last_of_day = versions.groupBy("customer_id", "_day").agg(
        F.max(F.struct(*order_cols, *[F.col(a).alias(f"a_{a}") for a in attrs])).alias("_last")
    )
    last_attrs = F.struct(*[F.col(f"_last.a_{a}").alias(f"a_{a}") for a in attrs])
    previous_day = last_of_day.select("customer_id", "_day", F.lag(last_attrs).over(by_day).alias("_prev_day"))
    prev_in_day = F.struct(*[F.lag(a).over(in_day).alias(f"a_{a}") for a in attrs])
    with_prev = versions.withColumn("_first_in_day", F.row_number().over(in_day) == 1).withColumn("_prev_in_day", prev_in_day)
    with_prev = with_prev.join(previous_day, ["customer_id", "_day"])
    previous = F.when(F.col("_first_in_day"), F.col("_prev_day")).otherwise(F.col("_prev_in_day"))
    with_prev = with_prev.withColumn("_prev", previous)
    no_previous = F.col("_first_in_day") & F.col("_prev_day").isNull()
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"_prev.a_{a}"))
    kept = with_prev.where(no_previous | changed).select("customer_id", "_day", *attrs, *[c for c in order_cols if c not in attrs])

    # next kept version: inside the day by window, else the first kept version of the next day
    first_kept = kept.groupBy("customer_id", "_day").agg(F.min(F.struct(*order_cols)).alias("_first"), F.count(F.lit(1)).alias("_n"))
    next_day = first_kept.select(
        "customer_id",
        "_day",
        F.lead(F.col("_first.updated_at")).over(by_day).alias("_next_day_from"),
        (F.sum("_n").over(by_day) - F.col("_n")).alias("_earlier"),
    )
    next_in_day = F.lead("updated_at").over(in_day)
    return (
        kept.withColumn("_next_in_day", next_in_day)
        .withColumn("_no_in_day", F.row_number().over(in_day))
        .join(next_day, ["customer_id", "_day"])
        .select(
            "customer_id",
            (F.col("_earlier") + F.col("_no_in_day")).cast("int").alias("version_no"),
            *attrs,
            F.col("updated_at").alias("valid_from"),
            F.coalesce("_next_in_day", "_next_day_from").alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def upsert_latest(current: DataFrame, incoming: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Merges ``incoming`` rows into a current-state table, newest version winning.

    ``incoming`` must carry ``_file`` (the staged file name) and ``_record``
    (the record number in it).  On equal ordering values an incoming row beats
    a current row, and among incoming rows the greatest file name, then the
    last record, wins.  Nothing is deleted.
    """
    cols = current.columns
    cur = current.select(*cols, F.lit(0).alias("_src"), F.lit(None).cast("string").alias("_file"), F.lit(None).cast("bigint").alias("_record"))
    inc = incoming.select(*cols, F.lit(1).alias("_src"), "_file", "_record")
    rest = [c for c in cols if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, "_src", "_file", "_record", *rest)])
    best = cur.unionByName(inc).groupBy(key).agg(F.max(packed).alias("_v"))
    return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols if c != key]).select(*cols)


def attributes_as_of(history: DataFrame, instant) -> DataFrame:
    """The customer version valid at ``instant``: valid_from <= instant < valid_to (open end).

    Reads the history built by ``customer_history``; customers whose first
    version came later than ``instant`` have no row.
    """
    at = F.lit(str(instant)).cast("timestamp_ntz")
    return history.where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    ).select("customer_id", *HISTORY_ATTRIBUTES, "valid_from", "valid_to")
