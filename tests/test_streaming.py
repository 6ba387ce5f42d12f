"""Streaming jobs resume after a stop and end equal to the batch definition."""

import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from ledgerloom.jobs import streams_sql
from ledgerloom.schemas import RAW_ORDERS, STAGE_FILES
from ledgerloom.streaming import jobs
from tests.oracle import norm_rows


def order(oid, cid, day, status, amount, updated):
    when = datetime(2025, 7, day, 12, 0)
    return (oid, cid, when, status, None if amount is None else Decimal(amount), "usd", "card", "x", when, updated)


# Made up for the test: versions that arrive in three drops, with a copy and a late older version.
DROPS = [
    [order(1, 10, 1, "COMPLETED", "10.005", datetime(2025, 7, 1, 13)),
     order(2, 10, 2, " completed ", "5", datetime(2025, 7, 2, 13)),
     order(4, None, 3, "COMPLETED", "7", datetime(2025, 7, 3, 13))],
    [order(1, 10, 1, "CANCELLED", "10.005", datetime(2025, 7, 5, 13)),
     order(2, 10, 2, " completed ", "5", datetime(2025, 7, 2, 13)),
     order(3, 11, 4, "COMPLETED", "-0.004", datetime(2025, 7, 4, 13))],
    [order(1, 10, 1, "COMPLETED", "10.005", datetime(2025, 7, 3, 13)),
     order(3, 11, 4, "COMPLETED", "2.50", datetime(2025, 7, 6, 13)),
     order(5, 12, 6, "Completed", "1", datetime(2025, 7, 6, 14))],
]


def landing(spark):
    root = tempfile.mkdtemp(prefix="ledgerloom-stream-", dir="/tmp")
    return root, f"{root}/landing"


def drop(spark, folder, i, rows, schema=RAW_ORDERS):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/drop={i}")


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW raw_orders AS SELECT * EXCLUDE (drop) FROM read_parquet('{folder}/*/*.parquet', hive_partitioning=true)")
    return con.execute(sql).fetchall()


def run_in_drops(spark, fn, sql, **options):
    root, folder = landing(spark)
    result = None
    for i, rows in enumerate(DROPS):
        drop(spark, folder, i, rows)
        # each call is a restart from the same checkpoint, reading only new files
        result = fn(spark, f"{folder}/*", f"{root}/result", f"{root}/checkpoint", max_files_per_trigger=1, **options)
    assert norm_rows([tuple(r) for r in result.collect()]) == norm_rows(duck(folder, sql))
    return result


@pytest.mark.parametrize("buckets", [2, 1024])
def test_daily_revenue_revises_days(spark, buckets):
    result = run_in_drops(spark, jobs.stream_daily_revenue, streams_sql.STREAM_DAILY_REVENUE_SQL, state_buckets=buckets)
    got = {r["order_date"]: (r["completed_orders"], r["revenue"]) for r in result.collect()}
    # order 1 was cancelled by its newest version; the late older version does not bring it back
    assert date(2025, 7, 1) not in got
    assert got[date(2025, 7, 2)] == (1, Decimal("5.00"))
    assert got[date(2025, 7, 4)] == (1, Decimal("2.50"))


@pytest.mark.parametrize("buckets", [1, 1024])
def test_customer_metrics(spark, buckets):
    result = run_in_drops(spark, jobs.stream_customer_metrics, streams_sql.STREAM_CUSTOMER_METRICS_SQL, state_buckets=buckets)
    got = {r["customer_id"]: tuple(r)[1:] for r in result.collect()}
    assert got[10] == (2, 1, Decimal("15.01"), date(2025, 7, 2))


def test_dedup_keeps_late_versions(spark):
    result = run_in_drops(spark, jobs.stream_dedup_orders, streams_sql.STREAM_DEDUP_ORDERS_SQL)
    assert result.count() == 8


def test_stage_files_once_each(spark):
    root, folder = landing(spark)
    good = '1,2,2025-07-01 10:00:00,"COMPLETED",1.5,"usd","card","a",2025-07-01 10:00:00,2025-07-01 10:00:00\n'
    bad = '9,x,2025-07-01 10:00:00,"COMPLETED",1.5,"usd","card","a",2025-07-01 10:00:00,2025-07-01 10:00:00\n'
    b = date(2025, 7, 2)
    arrivals = [
        [("orders/1.csv", "orders", b, None, good + good)],
        [("orders/1.csv", "orders", b, None, good + good), ("orders/2.csv", "orders", b, None, good + bad)],
        [("orders/3.csv", "orders", b, None, good), ("customers/1.csv", "customers", b, None, "x")],
    ]
    result = None
    for i, rows in enumerate(arrivals):
        drop(spark, folder, i, rows, STAGE_FILES)
        result = jobs.stream_load_stage_files(spark, f"{folder}/*", f"{root}/result", f"{root}/checkpoint", 1)
    # file 1 twice but taken once (2 records), file 2 has a bad record, file 3 adds one
    assert result.count() == 3
    assert Counter(r["order_id"] for r in result.collect()) == Counter({1: 3})
    assert os.path.isdir(f"{root}/checkpoint")


def test_random_versions_match_batch_definition(spark):
    import random

    rng = random.Random(7)
    statuses = ["COMPLETED", " completed ", "CANCELLED", "PENDING", None]
    rows = []
    for n in range(240):
        oid = rng.randrange(40)
        day = rng.randrange(1, 28)
        amount = rng.choice(["1.005", "2.5", "-1", None, "0", "99.999"])
        cust = rng.choice([1, 2, 3, None])
        stamp = datetime(2025, 7, 1) + (datetime(2025, 7, 2) - datetime(2025, 7, 1)) * rng.randrange(50)
        rows.append(order(oid, cust, day, rng.choice(statuses), amount, stamp))
    # rows equal in order_id and updated_at must be equal in every column
    canonical = {}
    rows = [canonical.setdefault((r[0], r[9]), r) for r in rows]
    root, folder = landing(spark)
    for part in range(4):
        drop(spark, folder, part, rows[part::4])
    for fn, sql in ((jobs.stream_daily_revenue, streams_sql.STREAM_DAILY_REVENUE_SQL),
                    (jobs.stream_customer_metrics, streams_sql.STREAM_CUSTOMER_METRICS_SQL)):
        sub = f"{root}/{fn.__name__}"
        result = fn(spark, f"{folder}/*", f"{sub}/result", f"{sub}/checkpoint", max_files_per_trigger=1, state_buckets=3)
        assert norm_rows([tuple(r) for r in result.collect()]) == norm_rows(duck(folder, sql))


def test_retried_batch_is_read_once(spark):
    root, _ = landing(spark)
    sink = jobs._changelog_sink(f"{root}/log")
    first = spark.createDataFrame([(date(2025, 7, 1), 2, 100), (date(2025, 7, 2), 1, 5)], "order_date date, n long, c long")
    sink(first, 0)
    sink(first, 0)  # the same batch written again by a retry
    sink(spark.createDataFrame([(date(2025, 7, 1), 3, 150)], "order_date date, n long, c long"), 1)
    got = sorted(tuple(r) for r in jobs.read_changelog(spark, f"{root}/log", ["order_date"]).collect())
    assert got == [(date(2025, 7, 1), 3, 150), (date(2025, 7, 2), 1, 5)]
