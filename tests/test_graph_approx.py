"""Identity clusters against union-find; approximate answers within their stated error."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs.models import models_from
from ledgerloom.operators import graph
from ledgerloom.operators.ranking import value_ranks
from ledgerloom.operators.skew import heavy_keys, hot_key_values, salted_join
from ledgerloom.plans import analytics, reports
from ledgerloom.schemas import RAW_CUSTOMERS
from ledgerloom.sources.tables import read_table


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for cid, email, phone in rows:
        parent.setdefault(cid, cid)
        keys = []
        if email is not None:
            e = email.strip(" ").lower()
            if "@" in e:
                keys.append("e" + e)
        if phone is not None:
            p = re.sub(r"[^0-9]", "", phone)
            if len(p) >= 7:
                keys.append("p" + p)
        for k in keys:
            if k in owner:
                union(owner[k], cid)
            else:
                owner[k] = cid
    members = Counter(find(c) for c in parent)
    return {c: (find(c), members[find(c)]) for c in parent}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, folder):
    raw = read_table(spark, f"{data_root}/{folder}", "raw_customers")
    expected = union_find_clusters([(r[0], r[1], r[2]) for r in raw.select("customer_id", "email", "phone").collect()])
    got = {r[0]: (r[1], r[2]) for r in analytics.customer_identity_clusters(raw).collect()}
    assert got == expected


def test_identity_chain(spark):
    # made up for the test: 1-2 share an email, 2-3 a phone, 4 shares only a too-short phone
    rows = [
        (1, "a", "b", " X@y.io", "555", None, None, None, None),
        (2, "a", "b", "x@Y.IO ", "+1 (202) 555-0101", None, None, None, None),
        (3, "a", "b", "no-at-sign", "1.202.555.0101 ", None, None, None, None),
        (4, "a", "b", None, "555", None, None, None, None),
        (3, "a", "b", None, None, None, None, None, None),
    ]
    got = {r[0]: (r[1], r[2]) for r in analytics.customer_identity_clusters(spark.createDataFrame(rows, RAW_CUSTOMERS)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


@pytest.fixture(scope="module")
def fact_dim(spark, data_root):
    d = f"{data_root}/sf0.01"
    m = models_from(read_table(spark, d, "raw_customers"), read_table(spark, d, "raw_orders"))
    fact, dim = m.fct_orders.cache(), m.dim_customers.cache()
    yield fact, dim
    fact.unpersist()
    dim.unpersist()


def test_approx_daily_unique_customers(fact_dim):
    fact, _ = fact_dim
    exact = {r[0]: r[1] for r in reports.daily_revenue(fact).select("order_date", "unique_customers").collect()}
    est = {r[0]: r[1] for r in reports.approx_daily_unique_customers(fact).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())


def test_approx_quantiles_within_rank_error(fact_dim):
    fact, dim = fact_dim
    got = {r[0]: r for r in reports.approx_order_value_quantiles(fact, dim).collect()}
    pairs = fact.where("order_status = 'COMPLETED'").join(dim.select("customer_id", "customer_segment"), "customer_id")
    values = {}
    for seg, rev in pairs.select("customer_segment", F.col("revenue").cast("double")).collect():
        values.setdefault(seg, []).append(rev)
    assert set(got) == set(values)
    for seg, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vals[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = vals[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= got[seg][name] <= hi, (seg, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_customers(spark, data_root, folder):
    raw = read_table(spark, f"{data_root}/{folder}", "raw_orders")
    counts = Counter(r[0] for r in raw.select("customer_id").collect())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in heavy_keys(raw, "customer_id", 0.01).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * n
    assert 1000 in hot_key_values(raw, "customer_id", 0.01)


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(k % 3 if k % 4 else 7, k) for k in range(400)], "key long, v long")
    small = spark.createDataFrame([(7, "a"), (7, "b"), (1, "c"), (2, "d"), (None, "e")], "key long, s string")
    plain = Counter(tuple(r) for r in big.join(small, "key").collect())
    salted = Counter(tuple(r) for r in salted_join(big, small, "key", [7], salts=8).collect())
    assert salted == plain
    per_key = Counter(tuple(r) for r in salted_join(big, small, "key", {7: 5, 1: 3, 5000000000: 2}).collect())
    assert per_key == plain
    left = Counter(tuple(r) for r in salted_join(big, small, "key", {7: 4}, how="left").collect())
    assert left == Counter(tuple(r) for r in big.join(small, "key", "left").collect())


def test_salts_grow_with_the_key(spark):
    from ledgerloom.operators.skew import salts_for

    assert salts_for({1: 10, 2: 3_500_000, 3: 10**12}, rows_per_salt=1_000_000, max_salts=64) == {1: 2, 2: 4, 3: 64}


def test_value_ranks_match_sorted_positions(spark):
    values = [5, 3, 3, 9, 1, 1, 1, 8, 5, 2] * 7 + list(range(100, 160))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for ascending in (True, False):
        got = {r[0]: r[1] for r in value_ranks(df, "v", ascending, buckets=8).collect()}
        ordered = sorted(values, reverse=not ascending)
        assert got == {v: ordered.index(v) + 1 for v in set(values)}


def test_heavy_keys_with_empty_partitions(spark):
    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 3, "customer_id long").repartition(16)
    got = {r[0]: r[1] for r in heavy_keys(df, "customer_id", 0.1).collect()}
    assert got == {1: 50}


@pytest.mark.parametrize("length", [90, 5000])
def test_long_chains_settle_in_logarithmic_rounds(spark, monkeypatch, length):
    rounds = []
    one_round = graph._label_round
    monkeypatch.setattr(graph, "_label_round", lambda *args: rounds.append(1) or one_round(*args))
    order = [1, *range(length, 1, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    nodes = spark.range(1, length + 3).select(F.col("id").alias("node"))
    got = dict(graph.connected_components(nodes, edges).collect())
    assert got == {n: 1 if n <= length else n for n in range(1, length + 3)}
    assert len(rounds) <= 2 * math.log2(length)
