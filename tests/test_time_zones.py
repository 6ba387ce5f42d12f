"""Timestamps without a zone do not depend on the session's zone, also where its clocks change."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import ntz_micros
from ledgerloom.plans.analytics import late_arrivals_by_month
from ledgerloom.schemas import RAW_ORDERS
from ledgerloom.sources import extract


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


# clocks went from 02:00 to 03:00 on this day
TIMES = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 30, 0, 120), datetime(1969, 12, 31, 23, 59, 59, 999_999)]


def test_micros(new_york):
    df = new_york.createDataFrame([(t,) for t in TIMES], "t timestamp_ntz")
    got = [r[0] for r in df.select(ntz_micros("t")).collect()]
    assert got == [round((t - datetime(1970, 1, 1)).total_seconds() * 1_000_000) for t in TIMES]


def test_csv_round_trip(new_york, tmp_path):
    rows = [(i, 1, t, "PENDING", None, "USD", None, "a", t, t) for i, t in enumerate(TIMES)]
    orders = new_york.createDataFrame(rows, RAW_ORDERS)
    back = extract.round_trip(new_york, orders, f"{tmp_path}/csv", "orders", date(2025, 8, 1))
    assert sorted(map(tuple, back.collect())) == rows


def test_lateness_counts_elapsed_clock_time(new_york):
    placed, late = datetime(2025, 2, 7, 2, 30), datetime(2025, 3, 9, 2, 30)
    orders = new_york.createDataFrame([(1, placed, late)], "order_id long, order_date timestamp_ntz, updated_at timestamp_ntz")
    assert late_arrivals_by_month(orders).select("late_orders", F.col("max_delay_days")).first() == (1, 30)
