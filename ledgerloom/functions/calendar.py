"""Calendar parts, day arithmetic and typed date literals."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: date | str) -> Column:
    """A DATE literal; compares with date columns without a cast."""
    return F.lit(str(value)).cast("date")


def ts_ntz_lit(value: date | datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal at the given wall-clock time (midnight for a date)."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    if len(text) == 10:
        text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def timestamp_lit(value: datetime) -> Column:
    """A TIMESTAMP (instant) literal, independent of the session time zone.

    A naive ``value`` is read as UTC.
    """
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = (value - _EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def day_of_week(c: Column | str) -> Column:
    """Sunday = 0 to Saturday = 6."""
    return F.dayofweek(_col(c)) - 1


def month_start(c: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_col(c), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed calendar days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def days_before(n: int, c: Column | None = None) -> Column:
    """The date ``n`` days before ``c`` (today when omitted)."""
    return F.date_sub(F.current_date() if c is None else c, n)


def calendar_parts(df: DataFrame, column: str, prefix: str = "order") -> DataFrame:
    """Adds ``<prefix>_year``, ``_quarter`` (1-4), ``_month`` (1-12) and ``_day_of_week``."""
    c = F.col(column)
    return df.withColumns(
        {
            f"{prefix}_year": F.year(c),
            f"{prefix}_quarter": F.quarter(c),
            f"{prefix}_month": F.month(c),
            f"{prefix}_day_of_week": day_of_week(c),
        }
    )


def stamp_load_time(df: DataFrame, loaded_at: datetime | None = None, column: str = "loaded_at") -> DataFrame:
    """Adds the load stamp: ``loaded_at`` when given, else the query's current time."""
    stamp = F.current_timestamp() if loaded_at is None else timestamp_lit(loaded_at)
    return df.withColumn(column, stamp)


def ntz_micros(column: str) -> Column:
    """Microseconds from 1970 to a timestamp without a zone, whatever the session's time zone."""
    c = F.col(column)
    days = F.date_diff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (days * 24 + F.hour(c)) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
