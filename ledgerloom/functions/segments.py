"""Customer segment labels: thresholds checked from the top, first match wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spend bands on total_spent: at least 10000 VIP, 5000 Premium, 1000 Standard, else New.
SPEND_BANDS = ((10000, "VIP"), (5000, "Premium"), (1000, "Standard"))
SPEND_DEFAULT = "New"

# Frequency bands on total_orders: at least 20, 10 and 1 orders, else No Orders.
FREQUENCY_BANDS = ((20, "High Frequency"), (10, "Medium Frequency"), (1, "Low Frequency"))
FREQUENCY_DEFAULT = "No Orders"

# Tenure bands on customer_lifetime_days: at least 365, 180 and 30 days, else New.
TENURE_BANDS = ((365, "Long-term"), (180, "Medium-term"), (30, "Short-term"))
TENURE_DEFAULT = "New"

SEGMENT_LABELS = [label for _, label in SPEND_BANDS] + [SPEND_DEFAULT]


def band(c: Column | str, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first band whose lower bound ``c`` reaches; NULL gets ``default``."""
    value = F.col(c) if isinstance(c, str) else c
    (first_bound, first_label), *rest = bands
    expr = F.when(value >= first_bound, first_label)
    for bound, label in rest:
        expr = expr.when(value >= bound, label)
    return expr.otherwise(default)


def spend_segment(c: Column | str = "total_spent") -> Column:
    """VIP, Premium, Standard or New from total spend."""
    return band(c, SPEND_BANDS, SPEND_DEFAULT)


def frequency_segment(c: Column | str = "total_orders") -> Column:
    """High, Medium or Low Frequency, or No Orders, from the distinct order count."""
    return band(c, FREQUENCY_BANDS, FREQUENCY_DEFAULT)


def tenure_segment(c: Column | str = "customer_lifetime_days") -> Column:
    """Long-term, Medium-term, Short-term or New from the days between first and last order."""
    return band(c, TENURE_BANDS, TENURE_DEFAULT)
