"""Shards against a brute-force search over small tables made up for the test."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import sharding


def brute_capacity(sizes, shards):
    """The smallest largest sum over all ways to cut the list."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[j], sum(sizes[j:i])) for j in range(i + 1)) for i in range(len(sizes) + 1)]
    return best[-1]


@pytest.mark.parametrize("shards,groups,hot", [(4, 40, 1), (16, 60, 30), (5, 3, 1), (1, 9, 2)])
def test_shards_match_brute_force(spark, shards, groups, hot):
    rng = random.Random(groups)
    texts = ["é" * rng.randint(0, 50) + str(i) for i in range(groups)] + ["", None]
    rows = [(i, t) for i, t in enumerate(texts * 2)] + [(999 + i, texts[0]) for i in range(hot)] + [(0, texts[0]), (None, "x")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, shard int")
    got = sharding.assign_shards(docs, shards).collect()
    sized = sharding.text_digests(docs).groupBy("text_hash").agg(F.sum("size").alias("s")).orderBy("text_hash")
    expected = brute_capacity([r.s for r in sized.collect()], shards)
    slots, sums, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sums[r.shard] += r.size
        homes[r.text_crc32].add(r.shard)
    assert max(sums.values()) == expected
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    assert all(len(h) == 1 for h in homes.values())
    key = lambda r: (r[0] is None, r)
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=key) == sorted(
        ((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in rows), key=key
    )


def test_ranges_are_split_until_the_capacity_is_exact(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SPLIT", 4)
    sized = spark.range(3000).select(F.xxhash64("id").alias("text_hash"), (F.col("id") % 97 + 1).alias("size"))
    # hashes in one narrow range, so that the first sums tell nothing
    sized = sized.withColumn("text_hash", F.shiftrightunsigned("text_hash", 14)).cache()
    sizes = [r.size for r in sized.orderBy("text_hash").collect()]
    hashes = sorted(r.text_hash for r in sized.collect())
    bounds = sharding.minimax_boundaries(sized, 7)
    cuts = [0, *(hashes.index(b) for b in bounds), len(sizes)]
    ends = [sum(sizes[:i]) for i in range(len(sizes) + 1)]
    assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == sharding.smallest_capacity(ends, [False] * 3000, 7)


def test_empty_table(spark):
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []
