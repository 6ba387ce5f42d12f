"""The daily run stops at the first failing step; plans push filters and stay in the JVM."""

import contextlib
import io
import tempfile

from pyspark.sql import functions as F

from ledgerloom.jobs.models import models_from
from ledgerloom.plans import reports
from ledgerloom.plans.pipeline import run_daily
from ledgerloom.schemas import LOAD_HISTORY, STAGE_FILES
from ledgerloom.sources import layout
from ledgerloom.sources.tables import read_table, table_path
from tests.golden import frames


def _run(spark, customers, orders, layers=None, root=None, **options):
    root = root or tempfile.mkdtemp(prefix="ledgerloom-run-", dir="/tmp")
    customers.write.mode("ignore").parquet(f"{root}/in/raw_customers")
    orders.write.mode("ignore").parquet(f"{root}/in/raw_orders")
    stage = spark.createDataFrame([], STAGE_FILES)
    history = spark.createDataFrame([], LOAD_HISTORY)
    report = run_daily(
        spark, [f"{root}/in/raw_customers", f"{root}/loaded_customers"], [f"{root}/in/raw_orders", f"{root}/loaded_orders"],
        stage, history, f"{root}/freshness_log", f"{root}/run", layers=layers, **options,
    )
    return {r["step"]: r["status"] for r in report.collect()}, root


def test_dirty_run_stops_after_staging_checks(spark):
    c, o = frames(spark)
    statuses, _ = _run(spark, c, o)
    assert statuses == {
        "load": "succeeded", "staging": "succeeded", "test_staging": "failed",
        "intermediate": "skipped", "marts": "skipped", "test_marts": "skipped", "freshness": "skipped",
    }


def test_clean_run_logs_freshness_and_layers_run_alone(spark):
    c, o = frames(spark, drop_orders=(106,))
    statuses, root = _run(spark, c, o)
    assert set(statuses.values()) == {"succeeded"}
    log = spark.read.parquet(f"{root}/freshness_log").collect()
    assert [(r["table_name"], r["record_count"], r["pipeline_run_id"]) for r in log] == [("fct_orders", 5, "2025-08-01")]
    only, _ = _run(spark, c, o, layers=["staging"])
    assert only == {"staging": "succeeded", "test_staging": "succeeded"}


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_staging_filters_reach_the_scan(spark, sf001):
    m = models_from(read_table(spark, sf001, "raw_customers"), read_table(spark, sf001, "raw_orders"))
    plan = _plan(m.stg_orders)
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("GreaterThanOrEqual(order_date,2020-01-01T00:00)", "IsNotNull(customer_id)", "GreaterThanOrEqual(total_amount,0"):
        assert f in pushed
    report = _plan(reports.daily_revenue(m.fct_orders))
    assert "ReadSchema: struct<customer_id:bigint,email:string,registration_date:date>" in report
    order_scan = [line for line in report.splitlines() if line.startswith("ReadSchema") and "order_id" in line][0]
    for unused in ("shipping_address", "payment_method", "currency", "created_at"):
        assert unused not in order_scan
    for df in (m.fct_orders, m.dim_customers, reports.segment_monthly_revenue(m.fct_orders, m.dim_customers)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_partition_pruning(spark, sf001):
    m = models_from(read_table(spark, sf001, "raw_customers"), read_table(spark, sf001, "raw_orders"))
    path = f"{tempfile.mkdtemp(prefix='ledgerloom-', dir='/tmp')}/fct"
    layout.write_partitioned_by_month(m.fct_orders, path)
    from datetime import date

    recent = layout.scan_recent_partitions(spark, path, date(2025, 8, 1), 30)
    plan = _plan(recent)
    assert "PartitionFilters: [" in plan and "order_year" in plan
    files = recent.select(F.col("_metadata.file_path")).distinct().collect()
    assert all("order_year=2025" in f[0] for f in files)
    assert table_path(sf001, "x").endswith("x.parquet")


def test_clustered_files_have_disjoint_ranges(spark, sf001):
    import glob

    import pyarrow.parquet as pq

    m = models_from(read_table(spark, sf001, "raw_customers"), read_table(spark, sf001, "raw_orders"))
    path = f"{tempfile.mkdtemp(prefix='ledgerloom-', dir='/tmp')}/fct"
    written = layout.write_clustered(m.fct_orders, path, num_files=6)
    assert written.count() == m.fct_orders.count()
    ranges = []
    for f in glob.glob(f"{path}/*.parquet"):
        t = pq.read_table(f, columns=["order_date", "customer_id"])
        if t.num_rows == 0:
            continue
        keys = list(zip(t.column("order_date").to_pylist(), t.column("customer_id").to_pylist()))
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    lookup = layout.write_for_lookup(m.fct_orders, f"{path}-lookup", ["order_date", "customer_id"], ["customer_id"], num_files=4)
    assert lookup.count() == m.fct_orders.count()
    pruned = _plan(lookup.where("order_date = DATE'2025-07-15' AND customer_id = 1000"))
    assert "PushedFilters: [IsNotNull(order_date), IsNotNull(customer_id), EqualTo(order_date" in pruned


def test_later_layers_run_alone_after_staging(spark):
    c, o = frames(spark, drop_orders=(106,))
    first, root = _run(spark, c, o, layers=["staging"])
    assert first == {"staging": "succeeded", "test_staging": "succeeded"}
    later, _ = _run(spark, c, o, layers=["intermediate", "marts", "freshness"], root=root)
    assert later == {"intermediate": "succeeded", "marts": "succeeded", "test_marts": "succeeded", "freshness": "succeeded"}
    assert spark.read.parquet(f"{root}/freshness_log").count() == 1



def test_report_mode_runs_on_after_failed_checks(spark):
    c, o = frames(spark)
    statuses, root = _run(spark, c, o, on_failure="report")
    assert statuses["test_staging"] == "failed"
    assert [statuses[s] for s in ("intermediate", "marts", "test_marts", "freshness")] == ["succeeded"] * 4
    assert spark.read.parquet(f"{root}/freshness_log").count() == 1


def test_latest_only_stages_newest_versions(spark):
    from datetime import datetime

    from tests.golden import orders_rows

    # made up for the test: order 104 arrives again, one day later
    later = [r[:9] + (datetime(2024, 1, 2),) for r in orders_rows() if r[0] == 104]
    c, o = frames(spark, drop_orders=(106,), extra_orders=later)
    default, _ = _run(spark, c, o, layers=["staging"])
    assert default["test_staging"] == "failed"
    newest, _ = _run(spark, c, o, layers=["staging"], latest_only=True)
    assert newest["test_staging"] == "succeeded"


def test_lookup_layout_writes_bloom_filters(spark, sf001):
    import glob
    import os

    m = models_from(read_table(spark, sf001, "raw_customers"), read_table(spark, sf001, "raw_orders"))
    root = tempfile.mkdtemp(prefix="ledgerloom-", dir="/tmp")
    layout.write_for_lookup(m.fct_orders, f"{root}/with", ["order_date", "customer_id"], ["customer_id"], num_files=2)
    layout.write_for_lookup(m.fct_orders, f"{root}/without", ["order_date", "customer_id"], [], num_files=2)

    def size(folder):
        return sum(os.path.getsize(f) for f in glob.glob(f"{folder}/*.parquet"))

    # a bloom filter adds a bitset per column chunk, so the files grow
    assert size(f"{root}/with") > size(f"{root}/without") + 1024


def test_load_step_takes_good_files_of_both_entities(spark):
    from datetime import date, datetime

    c, o = frames(spark, drop_orders=(106,))
    root = tempfile.mkdtemp(prefix="ledgerloom-run-", dir="/tmp")
    c.write.parquet(f"{root}/raw_customers")
    o.write.parquet(f"{root}/raw_orders")
    # made-up stage files: the customer record has text in a number field
    bad = "not a number," + ",".join(["\\N"] * 8) + "\n"
    good = "900,1,2025-07-01 00:00:00.000000," + '"PENDING",5,"USD","card","a",' + ",".join(["2025-07-01 00:00:00.000000"] * 2) + "\n"
    files = [(f"{e}/2025-08-01/a.csv", e, date(2025, 8, 1), datetime(2025, 8, 1), text) for e, text in (("customers", bad), ("orders", good))]
    report = run_daily(
        spark, [f"{root}/raw_customers", f"{root}/new_customers"], [f"{root}/raw_orders", f"{root}/new_orders"],
        spark.createDataFrame(files, STAGE_FILES), spark.createDataFrame([], LOAD_HISTORY), f"{root}/log", f"{root}/run",
    )
    assert {r.step: r.status for r in report.collect()}["load"] == "failed"
    assert [r.order_id for r in spark.read.parquet(f"{root}/new_orders").collect()] == [900]
    attempts = spark.read.parquet(f"{root}/run/load_history").orderBy("load_id").collect()
    assert [(r.load_id, r.entity, r.status) for r in attempts] == [(1, "customers", "LOAD_FAILED"), (2, "orders", "LOADED")]
