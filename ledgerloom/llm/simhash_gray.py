"""Near-duplicate documents by SimHash, searched through a hierarchical index in Gray order.

A fingerprint holds one bit for each of 64 positions: 1 if that bit is set in
more than half of the hashes of the text's word shingles.  Two documents are
linked when their fingerprints differ in at most two bits.

Fingerprints within two bits of each other agree in at least two of their four
16-bit segments, so each distinct fingerprint is filed under its six pairs of
segments.  Inside one such bucket the fingerprints are sorted by Gray rank, which
brings codes with few differing bits together.  Runs of neighbours become
leaves and runs of leaves become upper nodes.  A node stores the bits that all
its codes share, and a leaf stores only those that its upper node lacks.  A query adds
up its differences on the way down and skips a node, with everything below it, once
they exceed the limit.

A bucket with too many fingerprints is filed again under parts of its free bits (of three
parts, at least one agrees).  After two such steps at most 15 bits are free, so
no bucket can hold more than 2^15 fingerprints, however large a group of copies is.
Buckets return the links of a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import text_slices
from ledgerloom.operators.graph import connected_components
from ledgerloom.session import ensure_checkpoint_dir
from ledgerloom.tasks import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
BUCKET_LIMIT = 1 << 14
LEAF_CODES = 16
UPPER_CODES = 256
PAIRS_AT_ONCE = 4_000_000
HASHES_AT_ONCE = 1 << 16


def fingerprint_text(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text; 0 for a text without words."""
    tokens = text.lower().split()
    shingles = list(map(b" ".join, zip(*(tokens[i:] for i in range(words))))) or ([b" ".join(tokens)] if tokens else [])
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(shingles), HASHES_AT_ONCE):
        part = shingles[start : start + HASHES_AT_ONCE]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(HASH_SEED)), dtype=">u8", count=len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(shingles)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, code)`` for every row of ``docs``; a NULL text counts as empty."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            codes = np.array([fingerprint_text(t or b"", words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(compute, "doc_id long, code long")


def _segment_masks() -> list[int]:
    """The six masks that each cover two of the four 16-bit segments."""
    return [0xFFFF << 16 * i | 0xFFFF << 16 * j for i in range(4) for j in range(i)]


def _finer_masks(masks: list[int]) -> list[int]:
    """Each mask with one of three equal parts of its free bits added."""
    finer = []
    for mask in masks:
        free = [1 << b for b in range(64) if not mask >> b & 1]
        finer += [mask | sum(free[part::3]) for part in range(3)]
    return finer


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _filed(codes: DataFrame, masks: list[int], slots) -> DataFrame:
    """``(code, slot, key, members)``: codes under each mask whose number is in the array ``slots``."""
    table = F.array(*[F.lit(_signed(m)) for m in masks])
    placed = codes.select("code", F.explode(slots).alias("slot")).select(
        "code", "slot", F.col("code").bitwiseAND(F.get(table, F.col("slot"))).alias("key")
    )
    sizes = placed.groupBy("slot", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return placed.join(sizes, ["slot", "key"])


def _buckets(codes: DataFrame, limit: int) -> DataFrame:
    """``(mask, key, code)``: every bucket of two or more codes, each of bounded size."""
    masks = _segment_masks()
    filed = _filed(codes, masks, F.array(*[F.lit(i) for i in range(len(masks))]))
    found = []
    for level in range(3):
        table = F.array(*[F.lit(_signed(m)) for m in masks])
        fits = filed if level == 2 else filed.where(F.col("members") <= limit)
        found.append(fits.select(F.get(table, F.col("slot")).alias("mask"), "key", "code"))
        if level < 2:
            masks = _finer_masks(masks)
            crowded = filed.where(F.col("members") > limit)
            filed = _filed(crowded, masks, F.array(*[3 * F.col("slot") + i for i in range(3)]))
    return found[0].unionByName(found[1]).unionByName(found[2])


def _gray_rank(code):
    """The position of a 64-bit code in Gray order, as a sortable signed number."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


def _expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each unit of ``counts``: the index it belongs to and its number there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of each ``a`` and ``b``; a label is its set's first position."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        for end in (labels[a], labels[b]):
            np.minimum.at(labels, end, low)
        while not np.array_equal(labels, jumped := labels[labels]):
            labels = jumped
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
    return labels


def linked_codes(codes: np.ndarray, starts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each code, the position of the first code that it is linked with inside its bucket.

    ``codes`` are unsigned 64-bit fingerprints, bucket after bucket, each bucket
    in Gray order; ``starts`` marks the first code of each bucket.
    """
    count = len(codes)
    first = np.flatnonzero(starts)
    bucket = np.cumsum(starts) - 1
    sizes = np.diff(np.append(first, count))
    place = np.arange(count) - first[bucket]

    def nodes(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        begin = np.flatnonzero(place % width == 0)
        every = np.bitwise_and.reduceat(codes, begin)
        shared = ~(every ^ np.bitwise_or.reduceat(codes, begin))
        return begin, np.diff(np.append(begin, count)), shared, every & shared

    leaf_begin, leaf_size, leaf_mask, leaf_bits = nodes(LEAF_CODES)
    upper_begin, upper_size, upper_mask, upper_bits = nodes(UPPER_CODES)
    parent = np.searchsorted(upper_begin, leaf_begin, side="right") - 1
    own_mask = leaf_mask & ~upper_mask[parent]
    first_leaf = np.searchsorted(leaf_begin, upper_begin)
    leaves = np.diff(np.append(first_leaf, len(leaf_begin)))
    last_upper = np.searchsorted(upper_begin, first + sizes) - 1
    upper_of = np.searchsorted(upper_begin, np.arange(count), side="right") - 1

    labels = np.arange(count)
    load = np.cumsum(sizes[bucket])
    at = 0
    while at < count:
        end = max(at + 1, int(np.searchsorted(load, (load[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
        query = np.arange(at, end)
        owner, step = _expand(last_upper[bucket[query]] - upper_of[query] + 1)
        q, u = query[owner], upper_of[query][owner] + step
        bits = np.bitwise_count((codes[q] ^ upper_bits[u]) & upper_mask[u])
        q, u, bits = (x[bits <= max_bits] for x in (q, u, bits))
        owner, step = _expand(leaves[u])
        q, leaf, bits = q[owner], first_leaf[u][owner] + step, bits[owner]
        bits = bits + np.bitwise_count((codes[q] ^ leaf_bits[leaf]) & own_mask[leaf])
        q, leaf, bits = (x[bits <= max_bits] for x in (q, leaf, bits))
        owner, step = _expand(leaf_size[leaf])
        q, other, bits, seen = q[owner], leaf_begin[leaf][owner] + step, bits[owner], leaf_mask[leaf][owner]
        bits = bits + np.bitwise_count((codes[q] ^ codes[other]) & ~seen)
        near = (bits <= max_bits) & (other > q)
        labels = _merge(labels, q[near], other[near])
        at = end
    return labels


def _links(buckets: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)``: links between codes that join every bucket's linked codes."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), dtype=np.int64)

        def links(part: np.ndarray) -> pa.RecordBatch:
            starts = np.append(True, (part[:2, 1:] != part[:2, :-1]).any(axis=0))
            root = linked_codes(part[2].view(np.uint64), starts, max_bits)
            linked = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(part[2][linked]), pa.array(part[2][root[linked]])], ["a", "b"])

        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("mask", "key", "code")])
            held = np.concatenate([held, rows], axis=1)
            # the last bucket may go on in the next batch
            whole = np.flatnonzero((held[:2] != held[:2, -1:]).any(axis=0))
            if len(whole):
                yield links(np.ascontiguousarray(held[:, : whole[-1] + 1]))
                held = held[:, whole[-1] + 1 :]
        if held.shape[1]:
            yield links(np.ascontiguousarray(held))

    ordered = buckets.repartition("mask", "key").sortWithinPartitions("mask", "key", _gray_rank(F.col("code")))
    return ordered.mapInArrow(search, "a long, b long")


def near_duplicate_components(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable through links.  NULL and
    empty texts share fingerprint zero and are linked like any others; repeated
    rows each get their row; a NULL ``doc_id`` never names a component that has
    another id.  An empty table gives an empty result.  ``max_bits`` is at most 2,
    which is what the filing by pairs of segments covers.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    ensure_checkpoint_dir(docs.sparkSession)
    coded = fingerprints(docs, words).checkpoint(eager=True)
    codes = coded.groupBy("code").agg(F.min("doc_id").alias("lowest")).checkpoint(eager=True)
    links = _links(_buckets(codes.select("code"), bucket_limit), max_bits).distinct().checkpoint(eager=True)
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = connected_components(linked, links).withColumnRenamed("node", "code")
    named = codes.join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))
    lowest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    answer = named.select("code", "component").join(lowest, "component").select("code", "component_id")
    digits = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return coded.join(answer, "code").select("doc_id", digits.alias("fingerprint"), "component_id")
