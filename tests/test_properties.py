"""Properties: cleaning is idempotent, reports add up, and results ignore partitioning."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import digits_only, normalize_email, normalize_upper
from ledgerloom.jobs.models import models_from
from ledgerloom.plans import reports
from ledgerloom.schemas import RAW_CUSTOMERS, RAW_ORDERS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

text = st.one_of(st.none(), st.text(alphabet=" \tabcXYZß@.-()+0123456789é", max_size=12))


@SETTINGS
@given(st.lists(text, min_size=1, max_size=8))
def test_cleaning_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for fn in (normalize_upper, normalize_email, digits_only):
        once = df.select(fn("v").alias("v"))
        twice = once.select(fn("v").alias("v"))
        assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


order_rows = st.lists(
    st.tuples(
        st.integers(1, 30),                       # order id
        st.one_of(st.none(), st.integers(1, 6)),  # customer id
        st.integers(0, 900),                      # day offset
        st.sampled_from(["COMPLETED", " completed", "CANCELLED", "pending", None]),
        st.one_of(st.none(), st.decimals(min_value=Decimal("-1"), max_value=Decimal("5000"), places=3)),
    ),
    min_size=1,
    max_size=40,
)


def _frames(spark, rows):
    # made up for the test: six customers (one with a bad email, one with two versions)
    customers = [
        (c, "a", "b", f"c{c}@x.io" if c != 5 else "bad", None, date(2020, 1, 1) + timedelta(days=c * 40), "Active", None, None)
        for c in range(1, 7)
    ] + [(2, "a", "b", "c2@x.io", None, date(2020, 3, 11), "Active", None, None)]
    orders = []
    for oid, cust, off, status, amount in rows:
        when = datetime(2019, 10, 1) + timedelta(days=off)
        orders.append((oid, cust, when, status, amount, "usd", "card", "x", when, when + timedelta(hours=oid)))
    return spark.createDataFrame(customers, RAW_CUSTOMERS), spark.createDataFrame(orders, RAW_ORDERS)


@SETTINGS
@given(order_rows)
def test_daily_revenue_adds_up_to_fact_revenue(spark, rows):
    c, o = _frames(spark, rows)
    fact = models_from(c, o, hot_keys=()).fct_orders
    total = fact.where("order_status = 'COMPLETED'").agg(F.sum("revenue")).first()[0]
    daily = reports.daily_revenue(fact).agg(F.sum("daily_revenue")).first()[0]
    assert total == daily


@SETTINGS
@given(order_rows, st.integers(2, 9))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    c, o = _frames(spark, rows)
    one = models_from(c.coalesce(1), o.coalesce(1))
    many = models_from(c.repartition(parts), o.repartition(parts))
    for a, b in ((one.dim_customers, many.dim_customers), (one.fct_orders, many.fct_orders)):
        assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())
