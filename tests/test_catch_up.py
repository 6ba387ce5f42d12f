"""Several daily runs in turn against plain Python, and stopped at every step."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ledgerloom.jobs.over_time import catch_up_daily_runs_job
from ledgerloom.operators.quality import QualityCheckFailed
from ledgerloom.params import START_DATE
from ledgerloom.plans import catch_up, staging
from ledgerloom.session import new_run_dir
from tests.model_reference import models, shout

DAYS = [date(2025, 7, 30), date(2025, 7, 31), date(2025, 8, 1)]
STEPS = ["extract", "load", "build", "check", "publish", "freshness"]


def expected_runs(data_dir):
    raw, rows = {"customers": [], "orders": []}, []
    for day in DAYS:
        end, since = datetime.combine(day + timedelta(days=1), datetime.min.time()), datetime.combine(day - timedelta(days=1), datetime.min.time())
        extracted = {}
        for entity, held in raw.items():
            seen = [r for r in pq.read_table(f"{data_dir}/raw_{entity}.parquet").to_pylist() if r["updated_at"] is None or r["updated_at"] < end]
            extracted[entity] = seen if day == DAYS[0] else [r for r in seen if r["updated_at"] and r["updated_at"] >= since]
        for entity, new in extracted.items():
            raw[entity] += new
        fact = models(raw["customers"], raw["orders"])[1]
        rows.append((day, len(extracted["customers"]), len(extracted["orders"]), len(raw["customers"]), len(raw["orders"]), len(fact)))
    return rows


def without_checks(report):
    return sorted((r.run_date, r.customers_extracted, r.orders_extracted, r.customer_rows, r.order_rows, r.fact_rows) for r in report)


def test_runs_in_turn(spark, sf001):
    root = new_run_dir(spark, "runs-in-turn")
    report = catch_up_daily_runs_job(spark, sf001, root=root).collect()
    assert without_checks(report) == expected_runs(sf001)
    assert all(0 < r.failed_checks <= 18 for r in report)
    runs = catch_up.DailyRuns(spark, root)
    assert sorted(r.pipeline_run_id for r in runs.freshness_log().collect()) == [str(day) for day in DAYS]
    history = runs.load_history().collect()
    assert len({r.file_name for r in history}) == len({r.load_id for r in history}) == len(history)
    assert sum(r.rows_loaded for r in history) == report[-1].customer_rows + report[-1].order_rows
    statuses = {shout(r.order_status) for r in runs.marts.read("fct_orders").select("order_status").distinct().collect()}
    assert "COMPLETED" in statuses
    # each load is staged once, and again only for another start date
    folders = [folder for done in runs.journal.values() for name, folder in done.folders.items() if name.startswith("stg_orders")]
    assert spark.read.parquet(*folders).count() == staging.stg_orders(runs.raw_table("orders")).count()
    for start in (START_DATE, date(2025, 1, 1)):
        done = catch_up.Done()
        staged = catch_up.DailyRuns(spark, root, start)._staged("orders", DAYS[-1], done)
        expected = staging.stg_orders(runs.raw_table("orders"), start, datetime(2025, 8, 1))
        assert staged.schema == expected.schema and staged.exceptAll(expected).isEmpty() and expected.exceptAll(staged).isEmpty()
        assert len(done.folders) == (0 if start == START_DATE else len(DAYS))


def test_stops_change_nothing(spark, odd_dir, monkeypatch):
    """Every step stops twice: before its journal row, when its output is there, and right after it."""
    record, stops = catch_up.DailyRuns._record, {(step, when) for step in STEPS for when in ("before", "after")}

    def stop(step, when):
        if (step, when) in stops:
            stops.remove((step, when))
            raise KeyboardInterrupt

    def stopping(self, day, step, done):
        stop(step, "before")
        record(self, day, step, done)
        stop(step, "after")

    monkeypatch.setattr(catch_up.DailyRuns, "_record", stopping)
    root = new_run_dir(spark, "stopped-runs")
    for _ in range(2 * len(STEPS)):
        with pytest.raises(KeyboardInterrupt):
            catch_up_daily_runs_job(spark, odd_dir, root=root)
    report = catch_up_daily_runs_job(spark, odd_dir, root=root).collect()
    assert without_checks(report) == expected_runs(odd_dir)
    assert catch_up.DailyRuns(spark, root).freshness_log().count() == len(DAYS)


def test_failed_checks_stop_the_run_before_readers_see_it(spark, odd_dir):
    root = new_run_dir(spark, "failing-run")
    with pytest.raises(QualityCheckFailed):
        catch_up_daily_runs_job(spark, odd_dir, run_dates=DAYS[:1], root=root, on_failure="stop")
    assert catch_up.DailyRuns(spark, root).marts.current_paths() == {}
