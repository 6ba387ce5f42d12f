"""Passages that repeat an earlier document, word by word, are cut out of later ones.

A window is a run of ``WINDOW`` words.  Most windows occur in one document only, so a count-min sketch goes first.
Its key is a window's rarest part: of the runs of ``PART`` words in it, the one with the least hash.  Equal windows have
equal parts, and neighbouring windows often share one.  Each task counts parts, once per document, in cells
of ``HASHES`` rows, and the cells of all tasks are added up.  The least cell of a part is never below the number of
documents with any of its windows, so a window whose part has a cell below two occurs once and is left out.

The second pass groups what is left exactly.  Windows in a row with the same part form a stretch.  Where all stretches of a part
have the same words, the first document with it is that of each of its windows too.  Only the windows of other parts, which
lie at the ends of repeated passages and around edits, are grouped one by one.

The sketch grows with the texts up to a fixed size.  Beyond that more stretches are grouped; no repeat is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import text_slices
from ledgerloom.session import ensure_checkpoint_dir, new_run_dir
from ledgerloom.tasks import ship_by_value

ship_by_value(__name__)

WINDOW = 50
PART = 20
HASHES = 2
LEAST_BITS, MOST_BITS = 20, 27  # of cells in a row of the sketch, as a power of two
BYTES_PER_CELL = 32
CACHED_WORDS = 500_000
COMMON = 100_000  # keys with a larger share of the rows than one in so many go to the tasks

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SPREADS = (0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)


class WordHashes(dict):
    """The hash of each word, worked out once while it is kept."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of the words of all texts, and the number of words of each."""
        if len(self) > CACHED_WORDS:
            self.clear()
        rows = [(text or b"").split() for text in texts.cast(pa.binary()).to_pylist()]
        lengths = np.array([len(row) for row in rows], dtype=np.int64)
        return np.fromiter((self[word] for row in rows for word in row), dtype=np.uint64, count=lengths.sum()), lengths


def run_hashes(words: np.ndarray, size: int, base: int) -> np.ndarray:
    """A hash of each run of ``size`` words, from the hashes of runs half as long."""
    if size == 1:
        return words
    half = run_hashes(words, size // 2, base)
    both = half[: len(half) - size // 2] * np.uint64(pow(base, size // 2, 1 << 64)) + half[size // 2 :]
    return both if size % 2 == 0 else both[:-1] * np.uint64(base) + words[size - 1 :]


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` values in a row."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def windows_of(words: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and rarest part of every window that lies in one text; first words are counted through all texts."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    if len(words) < size:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),)
    inside = np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :])
    part = min(PART, size)
    return owner[inside], inside, _least(run_hashes(words, part, BASES[0]), size - part + 1)[inside]


def _changes(owner: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Where a window has another text or part than the one before."""
    return np.flatnonzero(np.append(True, (parts[1:] != parts[:-1]) | (owner[1:] != owner[:-1])))


def _window_hashes(words: np.ndarray, size: int, start: np.ndarray) -> list[np.ndarray]:
    """Two independent hashes of the windows that begin at ``start``."""
    return [run_hashes(words ^ np.uint64(i * BASES[1]), size, BASES[i])[start] for i in range(2)]


def _cells(parts: np.ndarray, bits: int) -> np.ndarray:
    """The cells of all parts in each row of the sketch, counted through all rows."""
    mixed = parts ^ (parts >> np.uint64(31))
    return np.stack([((mixed * np.uint64(spread)) >> np.uint64(64 - bits)).astype(np.int64) + (i << bits) for i, spread in enumerate(SPREADS[:HASHES])])


def _marked(cells: DataFrame, bits: int) -> np.ndarray:
    """A bit for each cell of a sketch, set for those in ``cells``."""
    packed = cells.groupBy(F.shiftright("cell", 5).alias("at")).agg(F.expr("bit_or(shiftleft(1, CAST(cell % 32 AS int)))").alias("bits")).toArrow()
    sketch = np.zeros(HASHES << bits >> 5, dtype=np.int32)
    sketch[packed.column("at").to_numpy()] = packed.column("bits").to_numpy()
    return sketch


def _all_marked(parts: np.ndarray, sketch: np.ndarray, bits: int) -> np.ndarray:
    """Which parts have all their cells marked."""
    cells = _cells(parts, bits)
    return ((sketch[cells >> 5] >> (cells & 31)) & 1 == 1).all(axis=0)


def repeated_parts(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """The cells that count two documents or more in the merged sketches of all tasks."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in text_slices(batches):
            owner, _, parts = windows_of(*hashes.of(batch.column("text")), size)
            if len(parts) == 0:
                continue
            first = _changes(owner, parts)
            owner, parts = owner[first], parts[first]
            order = np.lexsort((parts, owner))
            cells, n = np.unique(_cells(parts[order][_changes(owner[order], parts[order])], bits), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    counts = docs.select("text").mapInArrow(compute, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return _marked(counts.where("n > 1"), bits)


def _stretches(docs: DataFrame, size: int, bits: int, sketch: np.ndarray, single: bool) -> DataFrame:
    """``(doc_id, text_hash, at, n, part, high, low)``: ``n`` windows from word ``at`` on whose part is marked in ``sketch``.

    With ``single`` each window has its own row; else windows in a row with the same part have one.
    """

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in text_slices(batches):
            words, lengths = hashes.of(batch.column("text"))
            owner, start, parts = windows_of(words, lengths, size)
            kept = np.flatnonzero(_all_marked(parts, sketch, bits))
            if len(kept) == 0:
                continue
            owner, start, parts = owner[kept], start[kept], parts[kept]
            first = np.arange(len(kept)) if single else _changes(owner, parts)
            n = np.diff(np.append(first, len(kept)))
            place = np.arange(len(kept)) - np.repeat(first, n)
            both = []
            for values, base in zip(_window_hashes(words, size, start), BASES):
                powers = np.cumprod(np.append(np.uint64(1), np.full(n.max() - 1, base, dtype=np.uint64)))
                both.append(np.add.reduceat(values * powers[place], first).astype(np.int64))
            at = start[first] - (np.cumsum(lengths) - lengths)[owner[first]]
            columns = [batch.column(name).take(pa.array(owner[first])) for name in ("doc_id", "text_hash")]
            columns += map(pa.array, (at, n, parts[first].astype(np.int64), *both))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "at", "n", "part", "high", "low"])

    return docs.mapInArrow(compute, "doc_id long, text_hash long, at long, n long, part long, high long, low long")


def _later_rows(rows: DataFrame, firsts: DataFrame, keys: list[str]) -> DataFrame:
    """``(doc_id, text_hash, at, n)`` of the ``rows`` whose keys have an earlier document in ``firsts``, which has their number in ``rows``."""
    total = rows.count()
    # at most COMMON keys, however many rows each of them has
    common = F.broadcast(firsts.where(F.col("rows") * COMMON >= total))
    others = rows.join(common, keys, "left_anti").join(firsts.where(F.col("rows") * COMMON < total), keys)
    return rows.join(common, keys).union(others).where("doc_id > first").select("doc_id", "text_hash", "at", "n")


def repeated_windows(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """``(doc_id, text_hash, at, n)``: ``n`` windows from word ``at`` on that also start in a document with a smaller ``doc_id``."""
    held = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("rows")]
    stretches = _stretches(docs, size, bits, repeated_parts(docs, size, bits), single=False).checkpoint(eager=True)
    equal = [F.min(c) == F.max(c) for c in ("n", "high", "low")]
    parts = stretches.groupBy("part").agg(*held, (equal[0] & equal[1] & equal[2]).alias("same")).where("first < last").checkpoint(eager=True)

    def cells_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_cells(batch.column("part").to_numpy().astype(np.uint64), bits).ravel())], ["cell"])

    differing = _marked(parts.where("NOT same").select("part").mapInArrow(cells_of, "cell long"), bits)
    windows = _stretches(docs, size, bits, differing, single=True).checkpoint(eager=True)
    single = windows.groupBy("high", "low").agg(*held).where("first < last").checkpoint(eager=True)
    return _later_rows(stretches, parts.where("same"), ["part"]).union(_later_rows(windows, single, ["high", "low"]))


def _without_repeats(size: int):
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("found")):
                words = (text or b"").split()
                sizes.append(len(words))
                removed.append(0)
                if found.is_valid:
                    at, n = (found.values.field(name).to_numpy() for name in ("at", "n"))
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + n + size - 1, -1)
                    left = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
                    removed[-1] = len(words) - len(left)
                    words = [words[i] for i in left]
                kept.append(b" ".join(words))
            numbers = [pa.array(values, pa.int64()) for values in (sizes, removed)]
            columns = [batch.column("doc_id"), *numbers, pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return compute


def drop_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs``.

    A word goes if it lies in a run of ``size`` words that also starts in a document with a smaller ``doc_id``, as the texts were before.
    ``kept`` has the other words with a space between them.  NULL and empty texts have no words.  Rows without a ``doc_id`` stay
    whole and count for no other; repeated rows of one ``doc_id`` do not count as repeats of each other.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, (held // BYTES_PER_CELL).bit_length()))
    found = repeated_windows(docs.where("doc_id IS NOT NULL"), size, bits)
    # a stored table has a known size, by which Spark chooses the join
    stored = new_run_dir(spark, "repeated-passages")
    found.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("at", "n")).alias("found")).write.parquet(stored)
    joined = docs.join(spark.read.parquet(stored), ["doc_id", "text_hash"], "left").select("doc_id", "text", "found")
    return joined.mapInArrow(_without_repeats(size), "doc_id long, n_words long, n_removed long, kept string")
