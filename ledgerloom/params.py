"""Run parameters and their defaults.

The pipeline is parameterised by a start date for history, the run ("as of")
date, the load stamp written into every model row, and the run id logged with
freshness rows.  Nothing reads a clock implicitly: callers pass these values,
so a rerun of a given day gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

# Defaults of the daily run: history starts 2020-01-01; the run day is
# 2025-08-01, stamped at midnight UTC, with run id '2025-08-01'.
START_DATE = date(2020, 1, 1)
AS_OF = date(2025, 8, 1)
LOADED_AT = datetime(2025, 8, 1, 0, 0, 0, tzinfo=timezone.utc)
RUN_ID = "2025-08-01"

# Report defaults: the flagship report starts 2024-01-01 and trailing revenue
# looks back 30 days; extraction looks back one day from midnight.
REPORT_SINCE = date(2024, 1, 1)
TRAILING_DAYS = 30
LOOKBACK_DAYS = 1

# Status spellings that count as completed or cancelled (exact, after cleaning).
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"

# Allowed order amount range of the declared range check, both ends inclusive.
AMOUNT_MIN = 0
AMOUNT_MAX = 1_000_000


@dataclass(frozen=True)
class RunParams:
    """The four values that pin a daily run."""

    start_date: date = START_DATE
    as_of: date = AS_OF
    loaded_at: datetime = field(default=LOADED_AT)
    run_id: str = RUN_ID


DEFAULT_PARAMS = RunParams()
