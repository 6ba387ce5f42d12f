"""Learned models recover signal planted in made-up histories (held-out checks)."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerloom.jobs.models import models_from
from ledgerloom.plans import learning
from ledgerloom.schemas import RAW_CUSTOMERS, RAW_ORDERS
from ledgerloom.sources.tables import read_table


def _customers(n):
    return [(c, "A", "B", f"c{c}@x.io", None, date(2021, 1, 1), "Active", datetime(2021, 1, 1), datetime(2021, 1, 1))
            for c in range(1, n + 1)]


def test_cancellation_model_finds_the_planted_rule(spark):
    # made up for the test: wire payments are cancelled nine times in ten, other payments rarely
    rng = random.Random(3)
    rows = []
    for oid in range(1, 1601):
        when = datetime(2024, 1, 1) + timedelta(days=rng.randrange(700))
        method = rng.choice(["wire", "card", "cash"])
        p = 0.9 if method == "wire" else 0.05
        status = "CANCELLED" if rng.random() < p else "COMPLETED"
        rows.append((oid, rng.randrange(1, 41), when, status, Decimal(rng.randrange(100, 9000)) / 100, "usd",
                     method, "x", when, when))
    c, o = spark.createDataFrame(_customers(40), RAW_CUSTOMERS), spark.createDataFrame(rows, RAW_ORDERS)
    m = models_from(c, o)
    scored = learning.cancellation_model(m.stg_orders, m.stg_customers)
    assert scored.where(F.col("order_date") < F.lit("2025-01-01").cast("date")).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="y").evaluate(
        scored.withColumn("y", F.col("cancelled").cast("double")))
    assert auc > 0.85


def test_history_holds_only_what_was_known_when_an_order_was_placed(spark):
    # made up for the test: (order_id, ordered, recorded, status) of one customer
    days = [(1, 1, 2, "CANCELLED"), (2, 3, 9, "CANCELLED"), (3, 5, 5, "COMPLETED"), (4, 9, 9, "COMPLETED"), (5, 10, None, "CANCELLED"), (6, 12, 12, "COMPLETED")]
    stamp = lambda day: day and datetime(2025, 3, day, 12)
    rows = [(o, 7, date(2025, 3, placed), status, stamp(recorded)) for o, placed, recorded, status in days]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, order_status string, updated_at timestamp")
    got = {r.order_date.day: (r.prior_orders, r.prior_cancellations) for r in learning.prior_history(orders).collect()}
    assert got == {1: (0, 0), 2: (1, 0), 3: (1, 1), 5: (2, 1), 9: (3, 1), 10: (4, 2), 12: (5, 2)}


def _fact_for(spark, rows, n_customers):
    c, o = spark.createDataFrame(_customers(n_customers), RAW_CUSTOMERS), spark.createDataFrame(rows, RAW_ORDERS)
    return models_from(c, o).fct_orders


def test_value_clusters_separate_distinct_groups(spark):
    # made up for the test: customers 1-20 buy often and big, 21-40 once and small, long ago
    rows, oid = [], 0
    for cust in range(1, 41):
        big = cust <= 20
        for k in range(30 if big else 1):
            oid += 1
            when = datetime(2025, 7, 1) - timedelta(days=k * 5 if big else 600)
            rows.append((oid, cust, when, "COMPLETED", Decimal(5000 if big else 10), "usd", "card", "x", when, when))
    clusters = {r["customer_id"]: r["cluster"] for r in learning.customer_value_clusters(_fact_for(spark, rows, 40), k=2).collect()}
    assert len({clusters[c] for c in range(1, 21)}) == 1
    assert len({clusters[c] for c in range(21, 41)}) == 1
    assert clusters[1] != clusters[21]


def test_churn_scores_lapsed_customers_higher(spark):
    # made up for the test: customers 1-30 order every week; 31-60 stopped at a random point
    rng = random.Random(5)
    rows, oid = [], 0
    for cust in range(1, 61):
        stop = date(2025, 8, 1) if cust <= 30 else date(2024, 6, 1) + timedelta(days=rng.randrange(300))
        day = date(2023, 1, 1) + timedelta(days=rng.randrange(7))
        while day < stop:
            oid += 1
            when = datetime(day.year, day.month, day.day, 12)
            rows.append((oid, cust, when, "COMPLETED", Decimal(50), "usd", "card", "x", when, when))
            day += timedelta(days=7)
    scores = {r["customer_id"]: r["churn_probability"] for r in learning.churn_propensity(_fact_for(spark, rows, 60)).collect()}
    active = sum(scores[c] for c in range(1, 31)) / 30
    lapsed = sum(scores[c] for c in range(31, 61) if c in scores) / len([c for c in range(31, 61) if c in scores])
    assert lapsed > active + 0.3
    assert all(0.0 <= p <= 1.0 for p in scores.values())


def test_models_cover_every_row_of_odd_tables(spark, odd_dir):
    from ledgerloom.jobs import analytics

    fact = analytics.fct_orders_latest_only_job(spark, odd_dir)
    customers = fact.where("order_status = 'COMPLETED'").select("customer_id").distinct().count()
    clusters = analytics.customer_value_clusters_job(spark, odd_dir)
    assert clusters.count() == customers
    churn = analytics.churn_propensity_job(spark, odd_dir)
    assert churn.count() == customers
    assert churn.where(F.isnan("churn_probability") | F.col("churn_probability").isNull()).count() == 0
    scored = analytics.cancellation_model_job(spark, odd_dir)
    assert scored.count() > 0
    assert scored.where(F.isnan("p_cancel") | F.col("p_cancel").isNull()).count() == 0


def test_churn_scores_ignore_orders_after_the_run_date(spark, sf001):
    fact = models_from(read_table(spark, sf001, "raw_customers"), read_table(spark, sf001, "raw_orders")).fct_orders
    scores = learning.churn_propensity(fact, date(2025, 3, 1)).where("orders > 0")
    earlier = learning.churn_propensity(fact.where("order_date < '2025-03-01'"), date(2025, 3, 1))
    assert {r[0]: round(r[3], 6) for r in scores.collect()} == {r[0]: round(r[3], 6) for r in earlier.collect()}
