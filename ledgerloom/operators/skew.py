"""Skew handling: find heavy keys cheaply and salt them in joins.

A single key (a shared guest account, a NULL key) can hold a large share of
the order rows.  Hash-partitioned joins and windows put every row of a key in
one task, so such keys are found first and split.

* ``heavy_keys`` reports heavy keys with estimated counts in one pass: a
  mergeable Misra-Gries summary per partition (``mapInArrow``), summed by a
  small aggregate.  With capacity ``k`` every estimate is at most
  ``N / (k + 1)`` below the true count, and at most ``k`` keys come back no
  matter how large the input is.
* ``hot_key_counts`` feeds joins without leaving the JVM: Spark's
  frequent-items summary proposes candidates and one more pass counts them.
* ``salted_join`` spreads each hot key over salts in proportion to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerloom.session import ensure_checkpoint_dir
from ledgerloom.tasks import ship_by_value

ship_by_value(__name__)

# Misra-Gries capacity: estimates are within N / 2001 of the truth.
DEFAULT_CAPACITY = 2000


def _prune(keys: pa.Array, counts: pa.Array, capacity: int) -> tuple[pa.Array, pa.Array]:
    """Keeps at most ``capacity`` counters by subtracting the (capacity+1)-th largest."""
    if len(counts) <= capacity:
        return keys, counts
    order = pc.array_sort_indices(counts, order="descending")
    cut = counts.take(order)[capacity].as_py()
    reduced = pc.subtract(counts, cut)
    keep = pc.greater(reduced, 0)
    return keys.filter(keep), reduced.filter(keep)


def _summarise(key: str, capacity: int, key_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = pa.array([], type=key_type)
        counts = pa.array([], type=pa.int64())
        total = 0
        for batch in batches:
            column = batch.column(0)
            total += len(column)
            if len(column) == 0:
                continue
            ones = pa.array(np.ones(len(column), dtype=np.int64))
            table = pa.table({"k": pa.concat_arrays([keys, column.cast(key_type)]),
                              "c": pa.concat_arrays([counts, ones])})
            grouped = table.group_by("k", use_threads=False).aggregate([("c", "sum")])
            keys, counts = _prune(grouped.column("k").combine_chunks(), grouped.column("c_sum").combine_chunks(), capacity)
        yield pa.RecordBatch.from_arrays(
            [keys, counts, pa.array([total] * len(keys), pa.int64()), pa.array([False] * len(keys), pa.bool_())],
            names=[key, "count", "part_rows", "is_total"],
        )
        # one extra row carries this partition's row count
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], type=key_type), pa.array([0], pa.int64()), pa.array([total], pa.int64()), pa.array([True], pa.bool_())],
            names=[key, "count", "part_rows", "is_total"],
        )

    return run


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.01, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Keys whose estimated share of rows is at least ``min_share - 1/(capacity+1)``.

    Returns ``(key, estimated_rows, total_rows)``; NULL is a key of its own.
    Every key with true share at least ``min_share`` is present, and no key
    whose true share is below ``min_share - 1/(capacity+1)`` appears.
    The result never has more than ``capacity`` rows.
    """
    key_field = df.schema[key]
    arrow_type = to_arrow_type(key_field.dataType)
    out_schema = T.StructType(
        [
            T.StructField(key, key_field.dataType),
            T.StructField("count", T.LongType()),
            T.StructField("part_rows", T.LongType()),
            T.StructField("is_total", T.BooleanType()),
        ]
    )
    # the summaries hold at most `capacity` rows per partition; storing them
    # once lets the row total and the merged counts share a single input pass
    ensure_checkpoint_dir(df.sparkSession)
    summaries = df.select(key).mapInArrow(_summarise(key, capacity, arrow_type), out_schema).checkpoint(eager=True)
    merged = summaries.groupBy(key, "is_total").agg(
        F.sum("count").alias("estimated_rows"), F.sum("part_rows").alias("part_rows")
    )
    # The row count of the input is a scalar subquery over the small summary.
    total = merged.where("is_total").select(F.sum("part_rows")).scalar()
    slack = 1.0 / (capacity + 1)
    return (
        merged.where(~F.col("is_total"))
        .select(key, "estimated_rows", total.alias("total_rows"))
        .where(F.col("estimated_rows") >= F.col("total_rows") * F.lit(max(min_share - slack, 0.0)))
    )


# Rows a salted task should receive at most, and the cap on salts per key.
ROWS_PER_SALT = 1_000_000
MAX_SALTS = 65536


def hot_key_counts(df: DataFrame, key: str, min_share: float = 0.01) -> dict:
    """``{key: rows}`` for non-NULL keys holding at least ``min_share`` of the rows.

    Spark's one-pass frequent-items summary keeps at most ``1 / min_share``
    counters and returns every key above the share plus possibly lighter
    ones; a second pass counts just those candidates, grouping into at most
    ``1 / min_share + 1`` buckets.  The dictionary is bounded by
    ``1 / min_share`` entries whatever the data size.
    """
    row = df.select(key).stat.freqItems([key], support=min_share).first()
    candidates = sorted(v for v in (row[0] if row is not None else []) if v is not None)
    if not candidates:
        return {}
    bucket = F.when(F.col(key).isin(candidates), F.col(key))
    counts = df.select(bucket.alias("_k")).groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).collect()
    total = sum(r["_n"] for r in counts)
    return {r["_k"]: r["_n"] for r in counts if r["_k"] is not None and r["_n"] >= min_share * total}


def salts_for(counts: dict, rows_per_salt: int = ROWS_PER_SALT, max_salts: int = MAX_SALTS) -> dict:
    """Salts per hot key: enough that each salted task gets about ``rows_per_salt`` rows."""
    return {k: int(min(max_salts, max(2, -(-n // rows_per_salt)))) for k, n in counts.items()}


def hot_key_values(df: DataFrame, key: str, min_share: float = 0.01) -> dict:
    """Hot keys of ``df`` with the number of salts each should be spread over."""
    return salts_for(hot_key_counts(df, key, min_share))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot_keys: dict | Sequence,
    salts: int = 32,
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join on ``key`` that spreads each hot key of ``big`` over several tasks.

    ``hot_keys`` maps each hot key to its number of salts (a plain list uses
    ``salts`` for every key).  Rows of ``big`` with a hot key get a salt from
    a hash of ``salt_by`` (default: every column), so a retried task
    computes the same salt; pass a few identifying columns so that unused
    columns can still be pruned from the scan.  The rows of ``small`` with a
    hot key are repeated once per salt; other keys keep salt 0.  ``how`` must
    keep ``big``'s side (inner or left).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins with the big side on the left")
    if not hot_keys:
        return big.join(small, key, how)
    per_key = dict(hot_keys) if isinstance(hot_keys, dict) else {k: salts for k in hot_keys}
    key_type = big.schema[key].dataType
    pairs = [x for k, n in sorted(per_key.items()) for x in (F.lit(k).cast(key_type), F.lit(n))]
    n_salts = F.coalesce(F.element_at(F.create_map(*pairs), F.col(key)), F.lit(1))
    spread = [F.col(c) for c in (salt_by or big.columns)]
    big_salted = big.withColumn(
        "_salt", F.when(n_salts > 1, F.pmod(F.xxhash64(*spread), n_salts)).otherwise(F.lit(0)).cast("int")
    )
    small_salted = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")
