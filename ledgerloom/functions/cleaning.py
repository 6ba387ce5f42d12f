"""Cleaning rules of the staging models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# LIKE pattern of a plausible email: an '@' followed somewhere later by a '.'.
# Deliberately loose: '@.' passes and 'a.b@c' fails.
EMAIL_LIKE = "%@%.%"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Removes leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(_col(c))


def normalize_upper(c: Column | str) -> Column:
    """Trims spaces, then upper-cases with full case mapping (ß becomes SS)."""
    return F.upper(trim_spaces(c))


def normalize_email(c: Column | str) -> Column:
    """Trims spaces, then lower-cases."""
    return F.lower(trim_spaces(c))


def digits_only(c: Column | str) -> Column:
    """Keeps ASCII digits only; no digits gives '' and NULL stays NULL."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def has_email_shape(c: Column | str) -> Column:
    """True when the raw value holds an '@' with a '.' somewhere after it.

    NULL input gives NULL, which a ``where`` treats as false.
    """
    return _col(c).like(EMAIL_LIKE)


def cast_date(c: Column | str) -> Column:
    """Drops the time of day."""
    return _col(c).cast("date")


def cast_money(c: Column | str) -> Column:
    """Rounds to cents, halves away from zero."""
    return _col(c).cast("decimal(18,2)")
