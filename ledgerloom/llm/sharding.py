"""Contiguous shards with the smallest possible largest shard.

Documents with equal texts form a group that no cut may split.  Groups lie in
order of their text's hash, which also mixes sources and languages evenly.  The
smallest capacity for which a given number of shards can hold all groups in this order is
found by binary search; each candidate is checked by filling the shards greedily.

The search needs the sizes of the groups near the cuts only.  It starts from the sizes of
4,096 ranges of hashes and splits ranges further where cuts fall, so each step is
one aggregation that returns a bounded number of sums, for any number of groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import ensure_checkpoint_dir

SPLIT = 4096
NUMBERED_TOGETHER = 10_000

# a range of hashes: first and last hash that occur in it, and the total size of their rows
HashRange = tuple[int, int, int]


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, text_crc32, text_hash)``: size is the UTF-8 bytes plus 1; NULL counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )


def _sums(sized: DataFrame, where: Column) -> list[HashRange]:
    sums = sized.groupBy(where.alias("part")).agg(F.min("text_hash"), F.max("text_hash"), F.sum("size"))
    return sorted(tuple(r)[1:] for r in sums.where("part IS NOT NULL").collect())


def _split_ranges(sized: DataFrame, ranges: list[HashRange]) -> list[HashRange]:
    """The given ranges, each cut into up to ``SPLIT`` narrower ones."""
    part = F.lit(None).cast("long")
    for i, (first, last, _) in enumerate(ranges):
        width = (last - first) // SPLIT + 1
        place = F.floor((F.col("text_hash") - first) / width) if width > 1 else F.col("text_hash") - first
        part = F.when(F.col("text_hash").between(first, last), place + i * (SPLIT + 1)).otherwise(part)
    within = F.col("text_hash").between(ranges[0][0], ranges[-1][1])
    return _sums(sized.where(within), part)


def fill_greedily(ends: list[int], divisible: list[bool], shards: int, capacity: int) -> list[int] | None:
    """Cut positions if ``shards`` of this capacity hold everything, filled from the left; else None.

    ``ends`` are the running totals, starting with 0.  Cuts fall between items or anywhere in a divisible one.
    """
    cuts, position = [], 0
    for _ in range(shards):
        reach = position + capacity
        if reach >= ends[-1]:
            return cuts
        item = bisect_right(ends, reach) - 1
        cut = reach if divisible[item] else ends[item]
        if cut <= position:
            return None
        cuts.append(cut)
        position = cut
    return None


def smallest_capacity(ends: list[int], divisible: list[bool], shards: int) -> int:
    """The smallest capacity for which :func:`fill_greedily` succeeds."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fill_greedily(ends, divisible, shards, middle) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _level_cuts(ends: list[int], shards: int, capacity: int) -> list[int]:
    """Items before which to cut: shards as even as their capacity allows."""
    needed = [ends[-1]]
    for _ in range(shards - 1):
        needed.append(ends[bisect_left(ends, needed[-1] - capacity)])
    cuts, position = [], 0
    for left in range(shards - 1, 0, -1):
        even = position + (ends[-1] - position) / (left + 1)
        item = bisect_right(ends, even) - 1
        if item + 1 < len(ends) and ends[item + 1] - even < even - ends[item]:
            item += 1
        item = max(item, bisect_left(ends, needed[left]))
        item = min(item, bisect_right(ends, position + capacity) - 1)
        cuts.append(item)
        position = ends[item]
    return cuts


def minimax_boundaries(sized: DataFrame, shards: int) -> list[int]:
    """The first ``text_hash`` of each shard but the first, for the smallest largest shard.

    ``sized`` has ``text_hash`` and ``size``; rows with equal hashes stay together.
    """
    ranges = _sums(sized, F.shiftright("text_hash", 52))
    while ranges:
        ends = [0, *accumulate(size for _, _, size in ranges)]
        divisible = [first != last for first, last, _ in ranges]
        whole = smallest_capacity(ends, [False] * len(ranges), shards)
        split = smallest_capacity(ends, divisible, shards)
        cuts = fill_greedily(ends, divisible, shards, split)
        cut_in = {bisect_right(ends, cut) - 1 for cut in cuts if cut not in ends}
        if whole == split or not cut_in:
            firsts = [*(first for first, _, _ in ranges), ranges[-1][1] + 1]
            return [firsts[item] for item in _level_cuts(ends, shards, whole)]
        narrower = _split_ranges(sized, [ranges[i] for i in sorted(cut_in)])
        ranges = sorted([r for i, r in enumerate(ranges) if i not in cut_in] + narrower)
    return []


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    Shards count from 0; rows with equal texts share one, and no other cutting of
    the same order has a smaller largest shard.  Slots number a shard's rows from
    0 without gaps.  A NULL text counts as empty.  Repeated rows each get a slot.
    With fewer groups than shards some shards stay empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = text_digests(docs).checkpoint(eager=True)
    shard = F.lit(0)
    for boundary in minimax_boundaries(sized, shards):
        # a boundary past the largest hash leaves the last shards empty
        shard = shard + (F.col("text_hash") >= F.lit(boundary)).cast("int")
    spread = F.ceil(F.lit(max(1, sized.count())) / NUMBERED_TOGETHER)
    placed = sized.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), spread))
    # rows are numbered in small parts, whose sizes give the number of their first slot
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    parts = parts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_hash"))
    return (
        placed.withColumn("number", number)
        .join(parts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("number") - 1).alias("slot"))
    )
