"""Data-quality checks.

A check returns its violating rows and passes when there are none.  The
report form counts failures per check; all row-level checks of one table share
a single aggregation pass, and each uniqueness or relationship check adds one
grouped or anti-join pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import has_email_shape


class QualityCheckFailed(RuntimeError):
    """Raised when a check report holds a failed check."""


def check_unique(df: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    """One row per non-NULL value on more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows outside ``[lo, hi]``; NULL passes."""
    return df.where(~F.col(column).between(lo, hi))


def check_valid_email(df: DataFrame, column: str = "email") -> DataFrame:
    """Rows whose email is NULL or lacks an '@' followed later by a '.'."""
    return df.where(~F.coalesce(has_email_shape(column), F.lit(False)))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows below 0; zero and NULL pass."""
    return df.where(F.col(column) < 0)


# ------------------------------------------------------- failure-count forms


def not_null_failures(column: str) -> Column:
    """Rows where ``column`` is NULL."""
    return F.count_if(F.col(column).isNull())


def valid_email_failures(column: str = "email") -> Column:
    """Rows whose email is NULL or lacks an '@' followed by a '.'."""
    return F.count_if(~F.coalesce(has_email_shape(column), F.lit(False)))


def range_failures(column: str, lo, hi) -> Column:
    """Rows outside ``[lo, hi]``; NULL passes."""
    return F.count_if(~F.col(column).between(lo, hi))


def non_negative_failures(column: str) -> Column:
    """Rows below 0."""
    return F.count_if(F.col(column) < 0)


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of distinct non-NULL values on more than one row."""
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row: child rows whose non-NULL key has no parent."""
    return check_relationship(child, column, parent, field).agg(F.count(F.lit(1)).alias("failures"))
