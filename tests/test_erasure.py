"""Erased raw tables against plain Python, a failed rewrite, and no erased value left in any file."""

import glob

import pyarrow.parquet as pq
import pytest

from ledgerloom.plans import erasure
from ledgerloom.session import new_run_dir
from tests.oracle import norm_rows
from tests.test_over_time import newest_customers


def raw_rows(data_dir):
    return {name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in ("raw_customers", "raw_orders")}


def expected_rows(raw):
    closed = {r["customer_id"] for r in newest_customers(raw["raw_customers"]) if (r["status"] or "").strip(" ").lower() == "closed"}
    gone = {"raw_customers": ("first_name", "last_name", "email", "phone"), "raw_orders": ("shipping_address",)}
    return closed, {
        name: norm_rows(tuple(None if r["customer_id"] in closed and c in gone[name] else v for c, v in r.items()) for r in rows)
        for name, rows in raw.items()
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erasure(spark, data_root, folder):
    raw = raw_rows(f"{data_root}/{folder}")
    closed, expected = expected_rows(raw)
    root = new_run_dir(spark, "erasure-test")
    tables = erasure.ErasableTables(spark, root)
    tables.publish({name: spark.read.parquet(f"{data_root}/{folder}/{name}.parquet") for name in raw})
    for _ in range(2):
        erasure.erase_closed_customers(tables)
        assert {name: norm_rows(tables.read(name).collect()) for name in raw} == expected
    assert closed
    files = glob.glob(f"{root.removeprefix('file:')}/**/*.parquet", recursive=True)
    left = [r for f in files if "raw_customers" in f for r in pq.read_table(f).to_pylist()]
    assert len(left) == len(raw["raw_customers"])
    assert not any(r["email"] or r["phone"] for r in left if r["customer_id"] in closed)


def test_a_failed_rewrite_keeps_the_old_tables(spark, odd_dir, monkeypatch):
    tables = erasure.ErasableTables(spark, new_run_dir(spark, "failed-erasure"))
    tables.publish({name: spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("raw_customers", "raw_orders")})
    before = {name: norm_rows(tables.read(name).collect()) for name in ("raw_customers", "raw_orders")}
    write = tables.store.write_version
    monkeypatch.setattr(tables.store, "write_version", lambda df, name: write(df, name) if name == "raw_customers" else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        erasure.erase_closed_customers(tables)
    assert {name: norm_rows(tables.read(name).collect()) for name in before} == before
