"""The hand-worked case: staging, dimension, fact, reports and checks."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.functions.segments import frequency_segment, spend_segment, tenure_segment
from ledgerloom.jobs.models import models_from
from ledgerloom.operators import quality as q
from ledgerloom.plans import checks, reports
from tests.golden import customers_rows, frames, orders_rows


@pytest.fixture
def models(spark):
    c, o = frames(spark)
    return models_from(c, o)


def test_staging_cleans_and_filters(models):
    rows = {r["customer_id"]: r for r in models.stg_customers.collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1]["first_name"], rows[1]["email"], rows[1]["phone"]) == ("ANN", "ann@example.com", "12025550101")
    assert rows[2]["phone"] == ""
    assert rows[3]["phone"] is None
    staged = {r["order_id"]: r for r in models.stg_orders.collect()}
    assert set(staged) == {101, 102, 103, 104, 105, 106}
    assert staged[102]["total_amount"] == Decimal("900.00")


def test_dimension(models):
    dim = {r["customer_id"]: r for r in models.dim_customers.collect()}
    one, two, three = dim[1], dim[2], dim[3]
    assert (one["total_orders"], one["completed_orders"], one["cancelled_orders"]) == (3, 2, 1)
    assert one["total_spent"] == Decimal("10000.00") and one["avg_order_value"] == Decimal("3333.333333")
    assert (one["first_order_date"], one["last_order_date"]) == (date(2023, 1, 7), date(2024, 1, 7))
    assert (one["customer_lifetime_days"], one["days_to_first_order"]) == (365, 1102)
    assert (one["customer_segment"], one["order_frequency_segment"], one["customer_tenure_segment"]) == (
        "VIP", "Low Frequency", "Long-term")
    assert (two["total_orders"], two["completed_orders"], two["cancelled_orders"]) == (2, 1, 0)
    assert two["total_spent"] == Decimal("1000.00") and two["avg_order_value"] == Decimal("500.000000")
    assert (two["customer_lifetime_days"], two["days_to_first_order"]) == (30, -34)
    assert (two["customer_segment"], two["order_frequency_segment"], two["customer_tenure_segment"]) == (
        "Standard", "Low Frequency", "Short-term")
    assert (three["total_orders"], three["completed_orders"], three["cancelled_orders"]) == (0, 0, 0)
    assert three["total_spent"] is None and three["avg_order_value"] is None and three["first_order_date"] is None
    assert (three["customer_segment"], three["order_frequency_segment"], three["customer_tenure_segment"]) == (
        "New", "No Orders", "New")


def test_fact(models):
    fact = {r["order_id"]: r for r in models.fct_orders.collect()}
    assert set(fact) == {101, 102, 103, 104, 105}
    assert fact[101]["revenue"] == Decimal("9000.00") and fact[101]["order_day_of_week"] == 6
    assert fact[102]["cancelled_amount"] == Decimal("900.00") and fact[102]["order_day_of_week"] == 0
    assert fact[105]["revenue"] == Decimal("0.00") and fact[105]["cancelled_amount"] == Decimal("0.00")
    assert fact[105]["order_day_of_week"] == 2


def test_reports(models):
    r1 = [tuple(r) for r in reports.segment_monthly_revenue(models.fct_orders, models.dim_customers).collect()]
    assert r1 == [
        ("Standard", date(2024, 1, 1), 1, Decimal("1000.00"), Decimal("1000.000000")),
        ("VIP", date(2024, 1, 1), 1, Decimal("100.00"), Decimal("100.000000")),
    ]
    r2 = sorted(tuple(r) for r in reports.daily_revenue(models.fct_orders).collect())
    assert r2 == [
        (date(2023, 1, 7), 1, Decimal("9000.00"), Decimal("9000.000000"), 1),
        (date(2024, 1, 7), 2, Decimal("1100.00"), Decimal("550.000000"), 2),
    ]
    r3 = sorted(tuple(r) for r in reports.trailing_customer_revenue(models.fct_orders, date(2024, 2, 6), 30).collect())
    assert r3 == [(1, Decimal("100.00")), (2, Decimal("1000.00"))]
    assert reports.trailing_customer_revenue(models.fct_orders, date(2024, 2, 7), 30).count() == 0
    assert reports.freshness_metrics(models.fct_orders).first()["record_count"] == 5


def test_same_month_of_two_years_stays_apart(models):
    rows = reports.segment_monthly_revenue(models.fct_orders, models.dim_customers, since=date(2023, 1, 1)).collect()
    vip = [r["order_month"] for r in rows if r["customer_segment"] == "VIP"]
    assert vip == [date(2024, 1, 1), date(2023, 1, 1)]


def test_empty_fact_freshness(spark, models):
    row = reports.freshness_metrics(models.fct_orders.limit(0)).collect()
    assert len(row) == 1 and row[0]["last_updated_at"] is None and row[0]["record_count"] == 0


def test_quality_report_flags_the_orphan(spark, models):
    tables = {"stg_customers": models.stg_customers, "stg_orders": models.stg_orders,
              "fct_orders": models.fct_orders, "dim_customers": models.dim_customers}
    rows = checks.quality_report(tables).collect()
    assert len(rows) == 18
    failed = [(r["model"], r["check_name"], r["failures"]) for r in rows if not r["passed"]]
    assert failed == [("stg_orders", "relationships", 1)]
    with pytest.raises(q.QualityCheckFailed):
        checks.assert_passed(checks.quality_report(tables, layer="staging"))
    c, o = frames(spark, drop_orders=(106,))
    m = models_from(c, o)
    clean = {"stg_customers": m.stg_customers, "stg_orders": m.stg_orders,
             "fct_orders": m.fct_orders, "dim_customers": m.dim_customers}
    assert len(checks.assert_passed(checks.quality_report(clean))) == 18
    only = checks.quality_report(clean, model="stg_orders", check_name="unique").collect()
    assert [(r["model"], r["column_name"], r["check_name"]) for r in only] == [("stg_orders", "order_id", "unique")]


def test_repeated_order_and_customer(spark):
    repeat_103 = [r for r in orders_rows() if r[0] == 103]
    c, o = frames(spark, extra_orders=repeat_103)
    dim = {r["customer_id"]: r for r in models_from(c, o).dim_customers.collect()}
    assert (dim[1]["total_orders"], dim[1]["completed_orders"], dim[1]["total_spent"]) == (3, 3, Decimal("10100.00"))
    repeat_2 = [r for r in customers_rows() if r[0] == 2]
    c, o = frames(spark, extra_customers=repeat_2)
    m = models_from(c, o)
    dim = [r for r in m.dim_customers.collect() if r["customer_id"] == 2]
    assert len(dim) == 1 and dim[0]["total_orders"] == 2 and dim[0]["total_spent"] == Decimal("2000.00")
    assert m.fct_orders.count() == 7


def test_band_edges(spark):
    df = spark.createDataFrame([(Decimal(x) if x else None,) for x in
                                ["999.99", "1000", "4999.99", "5000", "9999.99", "10000", None]], "v decimal(28,2)")
    assert [r[0] for r in df.select(spend_segment("v")).collect()] == [
        "New", "Standard", "Standard", "Premium", "Premium", "VIP", "New"]
    f = spark.createDataFrame([(x,) for x in [0, 1, 9, 10, 19, 20]], "v bigint")
    assert [r[0] for r in f.select(frequency_segment("v")).collect()] == [
        "No Orders", "Low Frequency", "Low Frequency", "Medium Frequency", "Medium Frequency", "High Frequency"]
    t = spark.createDataFrame([(x,) for x in [29, 30, 179, 180, 364, 365, None]], "v int")
    assert [r[0] for r in t.select(tenure_segment("v")).collect()] == [
        "New", "Short-term", "Short-term", "Medium-term", "Medium-term", "Long-term", "New"]


def test_range_and_unique_email_edges(spark):
    df = spark.createDataFrame([(Decimal(x) if x else None,) for x in ["-0.01", "0", "1000000", "1000000.01", None]],
                               "total_amount decimal(18,2)")
    bad = [r[0] for r in q.check_range(df, "total_amount", 0, 1000000).collect()]
    assert bad == [Decimal("-0.01"), Decimal("1000000.01")]
    # made up for the test: two customers whose emails differ only in case and padding
    c, o = frames(spark, extra_customers=[(7, "Gi", "Lee", "A@x.io", None, date(2022, 1, 1), "Active", None, None),
                                           (8, "Ha", "Lee", " a@x.io", None, date(2022, 1, 1), "Active", None, None)])
    dup = q.check_unique(models_from(c, o).stg_customers, "email").collect()
    assert [(r["email"], r["row_count"]) for r in dup] == [("a@x.io", 2)]
