"""Amounts that count only for one exact order status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.params import CANCELLED, COMPLETED


def status_amount(status: str, status_col: str = "order_status", amount_col: str = "total_amount") -> Column:
    """The amount when the status equals ``status`` exactly, else 0 (NULL status gives 0)."""
    return F.when(F.col(status_col) == status, F.col(amount_col)).otherwise(F.lit(0))


def status_amounts(df: DataFrame) -> DataFrame:
    """Adds ``revenue`` (completed amount) and ``cancelled_amount`` (cancelled amount)."""
    return df.withColumns(
        {
            "revenue": status_amount(COMPLETED),
            "cancelled_amount": status_amount(CANCELLED),
        }
    )
