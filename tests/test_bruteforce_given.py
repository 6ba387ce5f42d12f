"""Upserts and the streaming stage load on the given tables, against plain Python."""

from collections import Counter

import pytest

from ledgerloom.jobs import streams
from ledgerloom.sources.tables import read_table
from tests.csv_reference import CUSTOMER_TYPES, ORDER_TYPES, parse_record, split_records

KINDS = {"orders": ORDER_TYPES, "customers": CUSTOMER_TYPES}


def staged_records(stage_rows, entity):
    """(file_name, record_no, values, batch_date, file_bad) of distinct staged files of ``entity``."""
    seen, out = set(), []
    for r in stage_rows:
        if r["entity"] != entity or r["file_name"] in seen:
            continue
        seen.add(r["file_name"])
        parsed = [parse_record(x, KINDS[entity]) for x in split_records(r["content"])]
        bad = any(reason for _, reason in parsed)
        for i, (values, reason) in enumerate(parsed, start=1):
            out.append((r["file_name"], i, values, r["batch_date"], bad, reason))
    return out


def _none_low(v):
    return (v is not None, v if v is not None else 0)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_stream_stage_load_matches_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    recs = staged_records(read_table(spark, data_dir, "stage_files").collect(), "orders")
    expected = Counter(tuple(v) for _, _, v, _, bad, _ in recs if not bad)
    got = Counter(tuple(r) for r in streams.stream_load_stage_files_job(spark, data_dir).collect())
    assert got == expected
