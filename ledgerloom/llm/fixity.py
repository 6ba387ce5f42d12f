"""Fixity audit of web archive replicas with Merkle trees.

Every record is hashed where it lies, so only digests move.  The records of an archive
lie in order of their offset.  A node covers a range of offsets and hashes what
its children hash, up to one root for each archive.  The audit compares the roots
of both replicas, then only looks below nodes that differ, until the
corrupted, missing and extra records are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import ensure_checkpoint_dir

CHILD_BITS = 4
UNPLACED = 1 << 40


def record_digests(records: DataFrame) -> DataFrame:
    """``(archive, place, digest)``: one row for each offset, whatever copies it has.

    Records without an offset lie before the others, in places that their digests give.
    """
    hashed = records.select(
        F.coalesce(F.col("archive").cast("string"), F.lit("")).alias("archive"),
        F.col("offset").cast("long").alias("offset"),
        F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("sha256"),
    )
    place = F.coalesce("offset", -1 - F.pmod(F.xxhash64("sha256"), F.lit(UNPLACED)))
    copies = hashed.groupBy("archive", place.alias("place"), "sha256").agg(F.count(F.lit(1)).alias("copies"))
    each = F.when(F.col("copies") == 1, F.col("sha256")).otherwise(F.concat_ws("*", "sha256", "copies"))
    return copies.groupBy("archive", "place").agg(F.array_join(F.sort_array(F.collect_list(each)), "+").alias("digest"))


def _above(place: Column, bits: int) -> Column:
    return F.shiftright(place, bits)


def _parents(nodes: DataFrame, bits: int) -> DataFrame:
    """One node for each range of ``2^bits`` places, with the hash of its children in order."""
    children = F.sort_array(F.collect_list(F.struct("place", "digest")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["place"], c["digest"])), "\n")
    return nodes.groupBy("archive", _above(F.col("place"), bits).alias("place")).agg(F.sha2(joined, 256).alias("digest"))


def _differences(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Places whose digests differ or that only one side has."""
    both = ours.join(theirs.withColumnRenamed("digest", "replica_digest"), ["archive", "place"], "full")
    return both.where(~F.col("digest").eqNullSafe(F.col("replica_digest")))


def audit(primary: DataFrame, replica: DataFrame, spacing: int = 1) -> DataFrame:
    """``(archive, offset, state, digest, replica_digest)`` for each place where the replicas differ.

    Both sides have ``archive``, ``offset`` and ``record`` (text or bytes).
    ``state`` is ``changed``, ``missing`` (not in the replica) or ``extra``.  A lowest node
    covers ``2^CHILD_BITS`` times ``spacing`` bytes; ``spacing`` is about the length of a
    record.  A NULL record counts as empty, a NULL archive as ``''``; a NULL offset stays NULL in the
    result.  Records repeated at one offset count with their number of copies.  Equal replicas,
    and empty ones, give no rows.
    """
    ensure_checkpoint_dir(primary.sparkSession)
    levels = [tuple(record_digests(side).checkpoint(eager=True) for side in (primary, replica))]
    ends = [side.agg(F.min("place"), F.max("place")).first() for side in levels[0]]
    reach = max([0, *(abs(end) for row in ends for end in row if end is not None)])
    steps = [max(1, spacing).bit_length() - 1 + CHILD_BITS]
    while reach >> sum(steps):
        steps.append(CHILD_BITS)
    for bits in steps:
        levels.append(tuple(_parents(side, bits).checkpoint(eager=True) for side in levels[-1]))
    differing = _differences(*levels[-1])
    for bits, sides in zip(reversed(steps), reversed(levels[:-1])):
        suspects = differing.select("archive", F.col("place").alias("parent")).checkpoint(eager=True)
        below = [
            side.withColumn("parent", _above(F.col("place"), bits)).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
            for side in sides
        ]
        differing = _differences(*below)
    state = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    offset = F.when(F.col("place") >= 0, F.col("place"))
    return differing.select("archive", offset.alias("offset"), state.alias("state"), "digest", "replica_digest")
