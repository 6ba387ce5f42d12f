"""Reports over time against plain Python over whole tables."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from ledgerloom.jobs import over_time as jobs
from ledgerloom.plans import over_time
from tests.model_reference import CENT, SINCE, shout, staged_customers, staged_orders
from tests.oracle import norm_rows

TIE = ("updated_at", "created_at", "email", "first_name", "last_name", "phone", "status", "registration_date")
ATTRIBUTES = ("first_name", "last_name", "email", "phone", "registration_date", "status")


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def rows_of(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def nulls_first(row, columns):
    return tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in columns)


def newest_orders(rows):
    newest = {}
    for r in rows:
        if r["order_id"] not in newest or r["updated_at"] > newest[r["order_id"]]["updated_at"]:
            newest[r["order_id"]] = r
    return list(newest.values())


def newest_customers(rows):
    newest = {}
    for r in rows:
        if r["customer_id"] not in newest or nulls_first(r, TIE) > nulls_first(newest[r["customer_id"]], TIE):
            newest[r["customer_id"]] = r
    return list(newest.values())


def latest_fact(data_dir):
    known = {c[0]: c for c in staged_customers(newest_customers(rows_of(data_dir, "raw_customers")))}
    return [(o, known[o["customer_id"]]) for o in staged_orders(newest_orders(rows_of(data_dir, "raw_orders"))) if o["customer_id"] in known]


def test_orders_with_customer(spark, data_dir):
    versions = defaultdict(list)
    for r in sorted((r for r in rows_of(data_dir, "raw_customers") if r["updated_at"]), key=lambda r: nulls_first(r, TIE)):
        kept = versions[r["customer_id"]]
        if not kept or any(kept[-1][a] != r[a] for a in ATTRIBUTES):
            kept.append(r)
    expected = []
    for o in newest_orders(rows_of(data_dir, "raw_orders")):
        kept, match, person = versions.get(o["customer_id"], []), "none", None
        ends = [r["updated_at"] for r in kept[1:]] + [datetime.max]
        held = [(r["updated_at"], end, r) for r, end in zip(kept, ends) if end > r["updated_at"]]
        if held and o["order_date"] and o["customer_id"] is not None:
            match, person = "earliest", held[0][2]
            for start, end, r in held:
                if start <= o["order_date"] < end:
                    match, person = "valid", r
        attributes = [person and person[a] for a in ("first_name", "last_name", "email", "registration_date", "status")]
        expected.append((*(o[c] for c in ("order_id", "customer_id", "order_date", "order_status", "total_amount")), *attributes, match))
    assert norm_rows(jobs.orders_with_customer_at_purchase_job(spark, data_dir).collect()) == norm_rows(expected)


def month_starts(first, last):
    while first <= last:
        yield first
        first = (first + timedelta(days=32)).replace(day=1)


def test_revenue_as_reported(spark, data_dir):
    versions = defaultdict(dict)
    for r in rows_of(data_dir, "raw_orders"):
        versions[r["order_id"]][r["updated_at"]] = r
    expected = defaultdict(lambda: [0, Decimal(0)])
    for known_at in month_starts(date(2020, 2, 1), date(2025, 8, 1)):
        for held in versions.values():
            before = [at for at in held if at < datetime(known_at.year, known_at.month, 1)]
            r = held[max(before)] if before else None
            if not r or not r["order_date"] or r["order_date"].date() < SINCE or r["customer_id"] is None:
                continue
            if r["total_amount"] is None or r["total_amount"] < 0 or shout(r["order_status"]) != "COMPLETED":
                continue
            month = r["order_date"].date().replace(day=1)
            if month < known_at:
                expected[month, known_at][0] += 1
                expected[month, known_at][1] += r["total_amount"].quantize(CENT, ROUND_HALF_UP)
    got = over_time.revenue_as_reported(spark.read.parquet(f"{data_dir}/raw_orders.parquet")).collect()
    assert norm_rows(got) == norm_rows((*key, *value) for key, value in expected.items())


def test_monthly_revenue_usd(spark, data_dir):
    rates = defaultdict(dict)
    for r in sorted(rows_of(data_dir, "fx_rates"), key=lambda r: r["published_at"]):
        rates[r["currency"]][r["rate_date"]] = r["usd_rate"]
    expected = defaultdict(lambda: [0, Decimal(0), 0])
    for o, _ in latest_fact(data_dir):
        if o["order_status"] != "COMPLETED":
            continue
        days = [d for d in rates.get(o["currency"], ()) if d <= o["order_date"]]
        rate = 1 if o["currency"] == "USD" else rates[o["currency"]][max(days)] if days else None
        month = expected[o["order_date"].replace(day=1)]
        if rate is None:
            month[2] += 1
        else:
            month[0] += 1
            month[1] += (o["total_amount"] * rate).quantize(CENT, ROUND_HALF_UP)
    assert norm_rows(jobs.monthly_revenue_usd_job(spark, data_dir).collect()) == norm_rows((m, *v) for m, v in expected.items())


def test_orders_after_the_last_rate_use_it_and_no_rates_convert_dollars_only(spark):
    fact = spark.sql(
        "SELECT * FROM VALUES (DATE'2025-01-05', 'COMPLETED', 'EUR', CAST(10 AS decimal(18,2))), (DATE'2025-03-01', 'COMPLETED', 'EUR', 10.00),"
        " (DATE'2024-12-31', 'COMPLETED', 'EUR', 10.00), (DATE'2025-01-05', 'COMPLETED', 'USD', 10.00), (DATE'2025-01-05', 'PENDING', 'USD', 10.00)"
        " AS t(order_date, order_status, currency, revenue)"
    )
    rates = spark.sql("SELECT 'EUR' currency, DATE'2025-01-02' rate_date, CAST(1.5 AS decimal(12,6)) usd_rate, TIMESTAMP_NTZ'2025-01-02 10:00:00' published_at")
    dollars = lambda table: sorted((r.revenue_usd for r in over_time.convert_orders(fact, table).collect()), key=str)
    assert dollars(rates) == [10, 15, 15, None]
    assert dollars(rates.limit(0)) == [10, None, None, None]


def test_order_status_flow(spark, data_dir):
    versions = defaultdict(dict)
    for r in rows_of(data_dir, "raw_orders"):
        versions[r["order_id"]][r["updated_at"]] = shout(r["order_status"])
    moves = defaultdict(list)
    for order, held in versions.items():
        (entered, status), *rest = sorted(held.items(), key=lambda v: v[0])
        for at, now in rest:
            if now != status:
                moves[status, now].append((order, (at - entered) / timedelta(hours=1)))
                entered, status = at, now
    expected = [(*key, len(m), len({o for o, _ in m}), sum(w for _, w in m) / len(m), max(w for _, w in m)) for key, m in moves.items()]
    assert norm_rows(jobs.order_status_flow_job(spark, data_dir).collect()) == norm_rows(expected)


def test_pending_order_backlog(spark, data_dir):
    expected = [
        (o["order_id"], o["customer_id"], c[3], o["order_date"], o["total_amount"], o["currency"], (date(2025, 8, 1) - o["order_date"]).days)
        for o, c in latest_fact(data_dir)
        if o["order_status"] == "PENDING"
    ]
    got = jobs.pending_order_backlog_job(spark, data_dir).collect()
    assert norm_rows(got) == norm_rows(expected)
    assert [(r.order_date, r.order_id) for r in got] == sorted((e[3], e[0]) for e in expected)


def test_dimension_count_drift(spark, data_dir):
    last = {}
    for r in sorted((r for r in rows_of(data_dir, "dimension_log") if r["table_name"] == "dim_customers"), key=lambda r: r["logged_at"]):
        last[date.fromisoformat(r["pipeline_run_id"])] = r["record_count"]
    days, expected = sorted(last), []
    for before, day in zip([None, *days], days):
        if before is None:
            expected.append((day, last[day], None, None, None, None, False))
        else:
            change = last[day] - last[before]
            expected.append((day, last[day], before, last[before], change, change / last[before] if last[before] else None, change < 0))
    assert norm_rows(jobs.dimension_count_drift_job(spark, data_dir).collect()) == norm_rows(expected)
