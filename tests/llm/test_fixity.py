"""The audit against a plain comparison of two record tables that the test corrupts on purpose."""

import random
from collections import Counter, defaultdict

from ledgerloom.llm import fixity

SCHEMA = "archive string, offset long, record string, digest string"


def places(rows):
    held = defaultdict(Counter)
    for archive, offset, record, _ in rows:
        if offset is not None:
            held[archive or "", offset][record or ""] += 1
    return held


def test_differences_are_found(spark):
    rng = random.Random(2)
    rows = [(a, i * 1000 + rng.randint(0, 900), f"record {a} {i}", "x") for a in ("a", "b", None) for i in range(150)]
    rows += [("empty", 0, None, "x"), ("twice", 5, "same", "x"), ("twice", 5, "same", "x"), ("far", 1 << 45, "far", "x")]
    bad = [r if rng.random() > 0.1 else (r[0], r[1], r[2] + "!" if r[2] else "!", r[3]) for r in rows if rng.random() > 0.05]
    bad += [("new", 7, "only here", "x"), ("twice", 5, "same", "x")]
    ours, theirs = places(rows), places(bad)
    expected = {
        (*k, "missing" if k not in theirs else "extra" if k not in ours else "changed")
        for k in ours.keys() | theirs.keys()
        if ours.get(k) != theirs.get(k)
    }
    primary, replica = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(bad, SCHEMA)
    for spacing in (1, 1000):
        got = fixity.audit(primary, replica, spacing).collect()
        assert {tuple(r)[:3] for r in got} == expected and len(got) == len(expected)
    assert fixity.audit(primary, primary).collect() == []


def test_odd_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    unplaced = spark.createDataFrame([("a", None, "one", "x"), ("a", None, "two", "x")], SCHEMA)
    assert fixity.audit(none, none).collect() == []
    assert [tuple(r)[:3] for r in fixity.audit(unplaced, unplaced.where("record = 'one'")).collect()] == [("a", None, "missing")]
