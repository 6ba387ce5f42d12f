"""Keeping per-order newest versions in streaming state and emitting retractions.

Each order's newest version decides what it contributes (its day, customer,
completed flag and rounded amount).  When a newer version arrives, the
stateful step emits the negation of the old contribution and the new one;
an older or repeated version changes nothing.  A streaming aggregation then
sums these deltas, so earlier days are revised when late status changes
arrive.  State is never dropped, because a later version can arrive at any
time.

State is keyed by a hash bucket of the order id rather than by the order id
itself: one call of the Python function handles every order of a bucket
that appears in a micro-batch with vectorised pandas operations, which cuts
the per-group overhead of the stateful operator by the average bucket size.
Each bucket's state row holds its orders as parallel arrays.  Choose the
bucket count so that a bucket holds a few hundred orders (about the expected
number of orders divided by 200): the per-group cost of the operator
dominates below that, and rewriting a bucket's state row grows above it.
The count is fixed for the life of a checkpoint.

All filtering and cleaning happens in JVM expressions before the stateful
step; the Python function only compares versions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerloom.functions.calendar import ntz_micros
from ledgerloom.params import COMPLETED, START_DATE
from ledgerloom.plans.staging import order_keep_condition
from ledgerloom.tasks import ship_by_value

ship_by_value(__name__)

FIELDS = ["order_id", "updated_us", "counts", "day", "customer_id", "completed", "cents"]
STATE_SCHEMA = (
    "order_id array<long>, updated_us array<long>, counts array<boolean>, day array<date>, "
    "customer_id array<long>, completed array<boolean>, cents array<long>"
)
DELTA_COLUMNS = ["order_date", "customer_id", "d_orders", "d_completed", "d_cents", "d_completed_cents"]
DELTA_SCHEMA = (
    "order_date date, customer_id long, d_orders long, d_completed long, d_cents long, d_completed_cents long"
)
DEFAULT_BUCKETS = 1024


def contributions(raw_orders: DataFrame, start_date=START_DATE, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per order version: its state bucket, ordering stamp and would-be contribution (JVM side)."""
    cents = (F.col("total_amount").cast("decimal(18,2)") * 100).cast("long")
    return raw_orders.select(
        F.pmod(F.xxhash64("order_id"), F.lit(buckets)).alias("bucket"),
        "order_id",
        ntz_micros("updated_at").alias("updated_us"),
        F.coalesce(order_keep_condition(start_date), F.lit(False)).alias("counts"),
        F.col("order_date").cast("date").alias("day"),
        "customer_id",
        F.coalesce(F.upper(F.trim("order_status")) == COMPLETED, F.lit(False)).alias("completed"),
        cents.alias("cents"),
    )


DTYPES = {
    "order_id": "int64",
    "updated_us": "int64",
    "counts": "bool",
    "day": "object",
    "customer_id": "Int64",
    "completed": "bool",
    "cents": "Int64",
}


def _typed(frame: pd.DataFrame) -> pd.DataFrame:
    return frame.astype(DTYPES)


def _deltas(rows: pd.DataFrame, sign: int) -> pd.DataFrame:
    rows = rows[rows["counts"]]
    cents = rows["cents"].astype("Int64")
    return pd.DataFrame(
        {
            "order_date": rows["day"].to_numpy(),
            "customer_id": rows["customer_id"].astype("Int64").to_numpy(),
            "d_orders": np.full(len(rows), sign, dtype="int64"),
            "d_completed": np.where(rows["completed"].to_numpy(dtype=bool), sign, 0).astype("int64"),
            "d_cents": (cents * sign).to_numpy(),
            "d_completed_cents": (cents.where(rows["completed"].to_numpy(dtype=bool), 0) * sign).to_numpy(),
        },
        columns=DELTA_COLUMNS,
    )


def newest_version_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merges a bucket's new versions into its state and emits retraction and addition rows."""
    parts = [b[FIELDS] for b in batches if len(b)]
    if not parts:
        return
    incoming = _typed(pd.concat(parts, ignore_index=True))
    newest = incoming.sort_values(["order_id", "updated_us"], kind="stable").drop_duplicates("order_id", keep="last")
    if state.exists:
        old = _typed(pd.DataFrame({f: list(v) for f, v in zip(FIELDS, state.get)}, columns=FIELDS))
    else:
        old = _typed(pd.DataFrame({f: [] for f in FIELDS}, columns=FIELDS))
    merged = newest.merge(old[["order_id", "updated_us"]], on="order_id", how="left", suffixes=("", "_old"))
    newer = merged["updated_us_old"].isna().to_numpy() | (merged["updated_us"] > merged["updated_us_old"]).to_numpy()
    changed = newest[newer]
    if len(changed) == 0:
        return
    replaced = old[old["order_id"].isin(changed["order_id"])]
    kept = old[~old["order_id"].isin(changed["order_id"])]
    new_state = pd.concat([kept, changed], ignore_index=True)
    state.update(tuple(_as_list(new_state[f]) for f in FIELDS))
    out = pd.concat([_deltas(replaced, -1), _deltas(changed, 1)], ignore_index=True)
    if len(out):
        yield out


def _as_list(s: pd.Series) -> list:
    return [None if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA else v for v in s.tolist()]


def order_deltas(raw_orders: DataFrame, start_date=START_DATE, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Streaming (or batch) deltas of order contributions keyed by their newest version."""
    return (
        contributions(raw_orders, start_date, buckets)
        .groupBy("bucket")
        .applyInPandasWithState(
            newest_version_deltas, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
        )
    )


def cents_to_money(c: Column) -> Column:
    """Whole cents to a decimal(28,2) amount."""
    return (c.cast("decimal(38,0)") / 100).cast("decimal(28,2)")
