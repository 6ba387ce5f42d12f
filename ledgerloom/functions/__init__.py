"""Column expressions: cleaning, calendar parts, segment bands and amounts.

Each function takes and returns a ``Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.  NULL in gives NULL
out unless stated.
"""

from ledgerloom.functions.calendar import (
    calendar_parts,
    date_lit,
    day_of_week,
    days_before,
    days_between,
    month_start,
    stamp_load_time,
    timestamp_lit,
    ts_ntz_lit,
)
from ledgerloom.functions.cleaning import (
    cast_date,
    cast_money,
    digits_only,
    has_email_shape,
    normalize_email,
    normalize_upper,
    trim_spaces,
)
from ledgerloom.functions.segments import (
    frequency_segment,
    spend_segment,
    tenure_segment,
)
from ledgerloom.functions.amounts import status_amount, status_amounts

__all__ = [
    "calendar_parts",
    "cast_date",
    "cast_money",
    "date_lit",
    "day_of_week",
    "days_before",
    "days_between",
    "digits_only",
    "frequency_segment",
    "has_email_shape",
    "month_start",
    "normalize_email",
    "normalize_upper",
    "spend_segment",
    "stamp_load_time",
    "status_amount",
    "status_amounts",
    "tenure_segment",
    "timestamp_lit",
    "trim_spaces",
    "ts_ntz_lit",
]
