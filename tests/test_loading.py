"""Loading once, merging newest versions, incremental refresh and publishing."""

import tempfile
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.jobs.models import models_from
from ledgerloom.operators import versions
from ledgerloom.schemas import LOAD_HISTORY, RAW_ORDERS
from ledgerloom.sources.loader import load_pending
from ledgerloom.sources.publish import TableStore
from ledgerloom.sources.tables import read_table
from tests.csv_reference import ORDER_TYPES, parse_record, split_records


def scratch():
    return tempfile.mkdtemp(prefix="ledgerloom-", dir="/tmp")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_load_new_files_once(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    stage = read_table(spark, data_dir, "stage_files")
    history = read_table(spark, data_dir, "load_history")
    loaded_names = {r["file_name"] for r in history.where("status = 'LOADED'").collect()}
    files = {}
    for r in stage.where("entity = 'orders'").collect():
        if r["file_name"] not in loaded_names:
            files.setdefault(r["file_name"], r)
    bad_batches = set()
    expected = Counter()
    parsed = {}
    for name, r in files.items():
        recs = [parse_record(x, ORDER_TYPES) for x in split_records(r["content"])]
        parsed[name] = recs
        if any(reason for _, reason in recs):
            bad_batches.add(r["batch_date"])
    for name, recs in parsed.items():
        if files[name]["batch_date"] not in bad_batches:
            expected.update((name, *values) for values, _ in recs)
    root = scratch()
    result = load_pending(spark, stage, history, "orders", f"{root}/raw", f"{root}/history",
                          datetime(2025, 8, 1), f"{root}/run1")
    assert Counter(tuple(r) for r in result.rows.collect()) == expected
    attempts = spark.read.parquet(f"{root}/history")
    assert attempts.count() == len(files)
    assert spark.read.schema(RAW_ORDERS).parquet(f"{root}/raw").count() == sum(expected.values())
    # a rerun on the updated history loads no file twice
    again = load_pending(spark, stage, history.unionByName(attempts.select(*LOAD_HISTORY.fieldNames())), "orders",
                         f"{root}/raw", f"{root}/history", datetime(2025, 8, 2), f"{root}/run2")
    assert again.rows.where(F.col("file_name").isin(list({k[0] for k in expected}))).count() == 0
    assert spark.read.schema(RAW_ORDERS).parquet(f"{root}/raw").count() == sum(expected.values())


def test_upsert_newest_wins(spark):
    # made up for the test: current and staged versions of three orders
    ts = datetime(2025, 7, 1)
    later = datetime(2025, 7, 2)
    current = spark.createDataFrame(
        [(1, 10, ts, "PENDING", None, None, None, None, ts, ts),
         (2, 20, ts, "PENDING", None, None, None, None, ts, later)], RAW_ORDERS)
    incoming_rows = [
        (1, 10, ts, "COMPLETED", None, None, None, None, ts, ts, "b.csv", 1),   # same stamp: staged row wins
        (1, 10, ts, "CANCELLED", None, None, None, None, ts, ts, "a.csv", 5),   # lower file name loses
        (2, 20, ts, "COMPLETED", None, None, None, None, ts, ts, "c.csv", 1),   # older than current: loses
        (3, 30, ts, "FIRST", None, None, None, None, ts, ts, "c.csv", 1),
        (3, 30, ts, "SECOND", None, None, None, None, ts, ts, "c.csv", 2),      # last record of the file wins
    ]
    staged_schema = T.StructType(
        RAW_ORDERS.fields + [T.StructField("_file", T.StringType()), T.StructField("_record", T.LongType())]
    )
    incoming = spark.createDataFrame(incoming_rows, staged_schema)
    merged = {r["order_id"]: r["order_status"] for r in versions.upsert_latest(current, incoming, "order_id", ("updated_at",)).collect()}
    assert merged == {1: "COMPLETED", 2: "PENDING", 3: "SECOND"}
    again = versions.upsert_latest(versions.upsert_latest(current, incoming, "order_id", ("updated_at",)), incoming, "order_id", ("updated_at",))
    assert {r["order_id"]: r["order_status"] for r in again.collect()} == merged


def test_release_switches_together_and_failed_write_keeps_old(spark):
    store = TableStore(spark, scratch())
    first = store.publish({"a": spark.range(3), "b": spark.range(5)})
    assert store.read("a").count() == 3 and store.read("b").count() == 5
    with pytest.raises(Exception):
        store.write_version(spark.range(2).select(F.raise_error(F.lit("boom"))), "a")
    assert store.current_paths() == first
    store.publish({"a": spark.range(7), "b": spark.range(9)})
    assert store.read("a").count() == 7 and store.read("b").count() == 9


def test_history_validity_intervals(spark):
    from ledgerloom.schemas import RAW_CUSTOMERS

    # made up for the test: versions of two customers, with repeats and a change back
    t = [datetime(2025, 1, d) for d in range(1, 6)]
    rows = [
        (1, "A", "L", "a@x.io", None, date(2021, 1, 1), "Active", t[0], t[0]),
        (1, "A", "L", "a@x.io", None, date(2021, 1, 1), "Active", t[0], t[0]),  # exact repeat
        (1, "A", "L", "a@x.io", None, date(2021, 1, 1), "Active", t[0], t[1]),  # unchanged: merged
        (1, "B", "L", "a@x.io", None, date(2021, 1, 1), "Active", t[0], t[2]),
        (1, "A", "L", "a@x.io", None, date(2021, 1, 1), "Active", t[0], t[3]),  # back to A: new interval
        (1, "Z", "L", "a@x.io", None, date(2021, 1, 1), "Active", t[0], None),  # no stamp: left out
        (2, "C", "M", None, None, None, None, t[0], t[4]),
    ]
    hist = versions.customer_history(spark.createDataFrame(rows, RAW_CUSTOMERS)).orderBy("customer_id", "valid_from")
    got = [(r["customer_id"], r["first_name"], r["valid_from"], r["valid_to"], r["is_current"]) for r in hist.collect()]
    assert got == [
        (1, "A", t[0], t[2], False),
        (1, "B", t[2], t[3], False),
        (1, "A", t[3], None, True),
        (2, "C", t[4], None, True),
    ]


def test_strict_folder_read_and_stream_load(spark, data_root):
    from ledgerloom.sources import extract
    from ledgerloom.streaming.jobs import load_raw

    raw = read_table(spark, f"{data_root}/odd", "raw_orders")
    root = scratch()
    extract.unload_csv(raw, f"{root}/stage/a", max_records_per_file=3000)
    got = extract.read_csv_strict(spark, f"{root}/stage/a", "orders", date(2025, 8, 1))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in raw.collect())
    # made up for the test: one corrupt record in an otherwise good folder
    with open(f"{root}/stage/a/zz-bad.txt", "w") as fh:
        fh.write('1,not-a-number,2025-01-01 00:00:00,"x",1,"usd","card","a",2025-01-01 00:00:00,2025-01-01 00:00:00\n')
    with pytest.raises(extract.StrictLoadAborted):
        extract.read_csv_strict(spark, f"{root}/stage/a", "orders", date(2025, 8, 1))
    loaded = load_raw(spark, f"{root}/stage/a", f"{root}/raw", f"{root}/ck")
    assert loaded.count() == raw.count()
    again = load_raw(spark, f"{root}/stage/a", f"{root}/raw", f"{root}/ck")
    assert again.count() == raw.count()


def test_publish_table_and_load_stamp(spark):
    from datetime import timezone

    from ledgerloom.functions.calendar import stamp_load_time
    from ledgerloom.sources.publish import publish_table

    root = scratch()
    path = publish_table(spark, spark.range(4), root, "t", namespace="ledgerloom_test")
    assert spark.read.parquet(path).count() == 4 and TableStore(spark, root).read("t").count() == 4
    stamped = stamp_load_time(spark.range(1), datetime(2025, 8, 1, tzinfo=timezone.utc)).first()["loaded_at"]
    assert stamped.replace(tzinfo=None) == datetime(2025, 8, 1)


def test_rerun_after_stop_between_writes_adds_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    stage = read_table(spark, data_dir, "stage_files")
    history = read_table(spark, data_dir, "load_history")
    root = scratch()
    first = load_pending(spark, stage, history, "orders", f"{root}/raw", f"{root}/history-lost",
                         datetime(2025, 8, 1), f"{root}/run1")
    n = first.rows.count()
    assert n > 0
    # the attempts of the first run were lost: the rerun must not append the same files again
    second = load_pending(spark, stage, history, "orders", f"{root}/raw", f"{root}/history",
                          datetime(2025, 8, 1), f"{root}/run2")
    assert spark.read.schema(RAW_ORDERS).parquet(f"{root}/raw").count() == n
    assert second.attempts.where("status = 'LOADED'").count() == first.attempts.where("status = 'LOADED'").count()
    assert RAW_ORDERS.fieldNames() == spark.read.schema(RAW_ORDERS).parquet(f"{root}/raw").columns


def test_freshness_rows_append_on_every_run(spark, data_root):
    from ledgerloom.plans.reports import freshness_metrics
    from ledgerloom.sources.publish import append_rows

    data_dir = f"{data_root}/sf0.01"
    log = read_table(spark, data_dir, "freshness_log")
    path = f"{scratch()}/freshness_log"
    append_rows(log, path)
    fact = models_from(read_table(spark, data_dir, "raw_customers"), read_table(spark, data_dir, "raw_orders")).fct_orders
    row = freshness_metrics(fact, "fct_orders", "2025-08-01")
    columns = ["table_name", "last_updated_at", "record_count", "pipeline_run_id"]
    append_rows(row, path, columns)
    append_rows(row, path, columns)
    stored = spark.read.parquet(path)
    assert stored.count() == log.count() + 2
    assert stored.where("pipeline_run_id = '2025-08-01'").count() == 2


def test_history_within_and_across_days(spark):
    from ledgerloom.schemas import RAW_CUSTOMERS

    # made up for the test: one customer's versions, three on one day and two on the next
    d1 = [datetime(2025, 3, 1, h) for h in (1, 2, 3)]
    d2 = [datetime(2025, 3, 2, h) for h in (1, 2)]
    def v(first, stamp):
        return (9, first, "L", "x@y.io", None, date(2021, 1, 1), "Active", d1[0], stamp)
    rows = [v("A", d1[0]), v("A", d1[1]), v("B", d1[2]), v("B", d2[0]), v("C", d2[1])]
    hist = versions.customer_history(spark.createDataFrame(rows, RAW_CUSTOMERS)).orderBy("valid_from").collect()
    assert [(r["first_name"], r["valid_from"], r["valid_to"]) for r in hist] == [
        ("A", d1[0], d1[2]),
        ("B", d1[2], d2[1]),  # the next day's first version repeats B and is merged
        ("C", d2[1], None),
    ]
