"""Conversations as training text, assembled column by column.

Each turn becomes ``<s>role``, a line break, the text and ``</s>``, and a line break.  Control strings
inside a text get a backslash after their first character, so the markers of the template
stay the only ones, and :func:`read_turns` gets the exact texts back.

A batch of turns is written into one preallocated Arrow buffer: the lengths of
all headers, contents and footers give their offsets by running totals, and one numpy
gather copies the bytes.  The same offsets give the loss mask, which covers what
assistants say.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import SLICE_BYTES, text_slices
from ledgerloom.tasks import ship_by_value

ship_by_value(__name__)

HEADER, FOOTER = "<s>", "</s>\n"
# strings that a text may not hold as they are: <s> </s> [INST] [/INST]
UNESCAPED = r"(?<=<)\\*(?=/?s>)|(?<=\[)\\*(?=/?INST\])"
ESCAPED = r"(?<=<)\\(?=\\*/?s>)|(?<=\[)\\(?=\\*/?INST\])"
LEARNED_ROLE = "assistant"
TURNS_TOGETHER = 1000

PARTS = "conv_id long, part long, formatted string, n_turns long, loss array<struct<start:long,length:long>>"


def read_text(escaped: str) -> str:
    """The text as it was before its control strings were escaped."""
    return re.sub(ESCAPED, "", escaped)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation or part."""
    turns = (turn[len(HEADER) :].partition("\n") for turn in formatted.split(FOOTER)[:-1])
    return [(unquote_plus(role), read_text(text)) for role, _, text in turns]


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The data of a string column and the offsets of its rows in it."""
    column = pa.concat_arrays([column])  # without the rows around a slice
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8), offsets.astype(np.int64)


def assemble(headers: pa.Array, contents: pa.Array, footer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All turns in one byte array, and the offsets of header, content and footer of each."""
    head, head_at = _bytes_of(headers)
    body, body_at = _bytes_of(contents)
    source = np.concatenate([head, body, np.frombuffer(footer, dtype=np.uint8)])
    rows = len(head_at) - 1
    starts = np.stack([head_at[:-1], len(head) + body_at[:-1], np.full(rows, len(head) + len(body))], axis=1).ravel()
    lengths = np.stack([np.diff(head_at), np.diff(body_at), np.full(rows, len(footer))], axis=1).ravel()
    offsets = np.append(0, np.cumsum(lengths))
    written = np.empty(offsets[-1], dtype=np.uint8)
    np.take(source, np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), out=written)
    return written, offsets


def _format_turns(turns: pa.RecordBatch, first_part: int) -> pa.RecordBatch:
    """One row for each run of turns with the same ``conv_id``."""
    written, offsets = assemble(turns.column("header"), turns.column("text"), FOOTER.encode())
    keys = turns.column("conv_id")
    ids = pc.fill_null(keys, 0).to_numpy(zero_copy_only=False)
    missing = keys.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])))
    ends = np.append(first, len(ids))
    text_at = offsets[3 * ends].astype(np.int32)
    characters = np.append(0, np.cumsum((written & 0xC0) != 0x80))
    learned = np.flatnonzero(turns.column("learned").to_numpy(zero_copy_only=False))
    begin, end = characters[offsets[3 * learned + 1]], characters[offsets[3 * learned + 2]]
    owner = np.searchsorted(first, learned, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(begin - characters[text_at[owner]]), pa.array(end - begin)], ["start", "length"])
    columns = [
        keys.take(pa.array(first)),
        pa.array(first_part + np.arange(len(first))),
        pa.StringArray.from_buffers(len(first), pa.py_buffer(text_at), pa.py_buffer(written)),
        pa.array(np.diff(ends)),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, ends).astype(np.int32)), spans),
    ]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "formatted", "n_turns", "loss"])


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE, part_bytes: int = SLICE_BYTES) -> DataFrame:
    """``(conv_id, part, formatted, n_turns, loss)`` from rows of ``conv_id, turn, role, text``.

    ``loss`` lists start and length, in characters of ``formatted``, of each text by
    ``learned_role``.  Turns are in order of ``turn``, then role and text; NULL turns come
    first, NULL roles and texts count as empty, repeated rows are repeated turns, and NULL
    ``conv_id`` is a conversation of its own.  Most conversations are one row.  One with more than
    ``part_bytes`` of text, or with turn numbers in several thousands, may be split into rows whose
    ``part`` rises, so that no task holds it whole.
    """

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        held: pa.RecordBatch | None = None
        for batch in text_slices(batches, limit=part_bytes):
            if held is not None:
                batch = pa.concat_batches([held, batch])
            same = pc.equal(pc.fill_null(batch.column("conv_id"), 0), pc.fill_null(batch.column("conv_id")[-1:], 0)[0])
            same = pc.and_(same, pc.equal(batch.column("conv_id").is_null(), batch.column("conv_id")[-1:].is_null()[0]))
            last = pc.index(same, True).as_py()
            # the last conversation may go on, so it waits unless it is too long for that
            ready = batch.num_rows if last == 0 and batch.nbytes > part_bytes else last
            held = batch.slice(ready) if ready < batch.num_rows else None
            if ready:
                done = _format_turns(batch.slice(0, ready), part)
                part += done.num_rows
                yield done
        if held is not None:
            yield _format_turns(held, part)

    role = F.coalesce("role", F.lit(""))
    source = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.concat(F.lit(HEADER), F.url_encode(role), F.lit("\n")).alias("header"),
        F.regexp_replace(F.coalesce("text", F.lit("")), UNESCAPED, r"\\$0").alias("text"),
        (role == learned_role).alias("learned"),
    )
    ranges = source.repartitionByRange("conv_id", F.floor(F.col("turn") / TURNS_TOGETHER))
    ordered = ranges.sortWithinPartitions("conv_id", "turn", "header", "text")
    return ordered.select("conv_id", "header", "text", "learned").mapInArrow(compute, PARTS)
