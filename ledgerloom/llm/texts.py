"""What operators share that read texts in Arrow batches."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.tasks import ship_by_value

ship_by_value(__name__)

SLICE_BYTES = 2_000_000  # words and what operators derive from them take up to 100 times the space
WORD = re.compile(r"\w+")


def fold(text: str) -> str:
    """Lower case, unless that would move characters."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else text


def once_per_worker(name: str, key: Hashable, build: Callable[[], Any]) -> Any:
    """``build()``, or its earlier result for the same ``key`` in this Python worker.

    Functions that are shipped by value get new globals in each task, so the result lies in a module of
    its own.  Only the last result of each ``name`` is kept.
    """
    kept = vars(sys.modules.setdefault("ledgerloom_worker_state", ModuleType("ledgerloom_worker_state")))
    if name not in kept or kept[name][0] != key:
        kept[name] = key, build()
    return kept[name][1]


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES, size_of: Callable[[pa.Array], pa.Array] = pc.binary_length
) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut so that a slice holds about ``limit`` bytes of text, or what ``size_of`` counts, or one row."""
    for batch in batches:
        start = held = 0
        for row, size in enumerate(size_of(batch.column(column)).to_pylist()):
            if held and held + (size or 0) > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def keep_rows(docs: DataFrame, chooser: Callable[[], Callable[[list[str]], np.ndarray]]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is chosen, with all their columns and without a shuffle.

    ``chooser`` is called once in each task and returns the function that says for a
    list of texts which to keep.  A NULL text is passed on as empty.
    """

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choose = chooser()
        for batch in text_slices(batches):
            kept = choose([text or "" for text in batch.column("text").to_pylist()])
            yield batch.filter(pa.array(np.asarray(kept, dtype=bool)))

    return docs.mapInArrow(compute, docs.schema)
