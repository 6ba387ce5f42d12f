"""Documents drawn so that their words are distributed like those of a target corpus.

A feature is a run of words, hashed into one of ``BUCKETS``.  An array holds for each bucket how much more frequent it
is in the target than in all documents, as a logarithm; the sum over a document's features is its weight.
Adding Gumbel noise to the weights and taking the highest scores draws without replacement, in proportion to the weights.

The ranks come from parallel sorting by regular sampling.  Each task sorts its documents; regular
samples of these runs give splitters that cut the order into segments of about equal size.  The
segments are exchanged, each is merged in one task, and the sizes of those before it give its first rank.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.texts import text_slices
from ledgerloom.session import ensure_checkpoint_dir
from ledgerloom.tasks import ship_by_value

ship_by_value(__name__)

BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PERCENT = 10
SEED = 2024
CACHED_FEATURES = 500_000
SEGMENT_ROWS = 200_000
MAX_SEGMENTS = 10_000
RUN_SAMPLES = 64  # at least, of a run with as many rows

# words are digits, letters and all characters beyond ASCII; A-Z become lower case
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
WORD_BYTES = bytes(c if chr(c).isdigit() or 97 <= c <= 122 or c >= 128 else 32 for c in _LETTERS)

Key = tuple[int, int, int]  # ascending keys are descending scores


class Features(dict):
    """The bucket of each feature, worked out once while it is kept."""

    def __missing__(self, feature: bytes) -> int:
        value = self[feature] = zlib.crc32(feature) % BUCKETS
        return value

    def of(self, text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
        """The number of words of ``text`` and the buckets of its runs of 1 to ``longest`` words."""
        if len(self) > CACHED_FEATURES:
            self.clear()
        words = (text or b"").translate(WORD_BYTES).split()
        runs = list(words)
        for size in range(2, longest + 1):
            runs += map(b" ".join, zip(*(words[i:] for i in range(size))))
        return len(words), np.fromiter(map(self.__getitem__, runs), dtype=np.int64, count=len(runs))


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts = Features(), np.zeros(BUCKETS, dtype=np.int64)
        for batch in text_slices(batches):
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                counts += np.bincount(features.of(text, longest)[1], minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(compute, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for r in found.collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the smoothed shares of each bucket in ``target`` and ``source``."""
    every, wanted = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    gain = lambda s, t: math.floor(1000 * math.log(float((t + 1) * every) / float((s + 1) * wanted)))
    return np.array([gain(s, t) for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def gumbel_noise(doc_id: int | None, seed: int = SEED) -> int:
    """Thousandths of a Gumbel variate that depends on the document's id alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, place)`` for each row; ``place`` tells equal rows apart."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, place = Features(), TaskContext.get().partitionId() << 33
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                n_words, buckets = features.of(text, longest)
                weight = int(gains[buckets].sum())
                rows.append((doc_id, n_words, len(buckets), weight, weight + gumbel_noise(doc_id, seed), place))
                place += 1
            names = ["doc_id", "n_words", "n_features", "weight", "score", "place"]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(compute, "doc_id long, n_words long, n_features long, weight long, score long, place long")


def _keys(batch: pa.RecordBatch) -> list[Key]:
    columns = (batch.column(name).to_pylist() for name in ("score", "doc_id", "place"))
    return [(-score, -(1 << 63) if doc_id is None else doc_id, place) for score, doc_id, place in zip(*columns)]


def _regular_samples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every n-th row of a sorted run, of which ``n`` doubles whenever there are too many."""
    samples: list[Key] = []
    step, seen = 1, 0
    for batch in batches:
        for key in _keys(batch):
            if seen % step == 0:
                samples.append(key)
                if len(samples) > 2 * RUN_SAMPLES:
                    samples, step = samples[::2], 2 * step
            seen += 1
    score, doc_id, place = zip(*samples) if samples else ((), (), ())
    columns = [*(pa.array(c, pa.int64()) for c in (score, doc_id, place)), pa.array([step] * len(samples), pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, ["score", "doc_id", "place", "rows"])


def regular_splitters(runs: DataFrame) -> list[Key]:
    """Keys that cut the rows of locally sorted ``runs`` into segments of about ``SEGMENT_ROWS``."""
    found = runs.select("score", "doc_id", "place").mapInArrow(_regular_samples, "score long, doc_id long, place long, rows long")
    samples = sorted(map(tuple, found.collect()))
    total = sum(rows for *_, rows in samples)
    width, passed, splitters = max(SEGMENT_ROWS, total // MAX_SEGMENTS), 0, []
    for *key, rows in samples:
        if passed >= width * (len(splitters) + 1):
            splitters.append(tuple(key))
        passed += rows
    return splitters


def _segment_finder(splitters: list[Key]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = pa.array([bisect_right(splitters, key) for key in _keys(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, segments], [*batch.schema.names, "segment"])

    return compute


def rank_scores(scored: DataFrame, first: int) -> DataFrame:
    """``scored`` with ``rank`` from 1 for its ``first`` highest scores, ties by smaller ``doc_id``; all others have NULL."""
    order = [F.desc("score"), F.asc_nulls_first("doc_id"), F.asc("place")]
    runs = scored.sortWithinPartitions(*order).checkpoint(eager=True)
    fields = ", ".join(f"{name} {kind}" for name, kind in runs.dtypes)
    cut = runs.mapInArrow(_segment_finder(regular_splitters(runs)), f"{fields}, segment long").checkpoint(eager=True)
    before, firsts = 0, []
    for r in cut.groupBy("segment").count().orderBy("segment").collect():
        if before < first:
            firsts.append((r.segment, before))
        before += r["count"]
    # a row for each segment, of which there are at most MAX_SEGMENTS
    starts = F.broadcast(cut.sparkSession.createDataFrame(firsts, "segment long, before long"))
    number = F.row_number().over(Window.partitionBy("segment").orderBy(*order)) + F.col("before")
    ranked = cut.join(starts, "segment").withColumn("rank", number.cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= first, F.col("rank")))
    others = cut.join(starts, "segment", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*scored.columns, "rank").union(others.select(*scored.columns, "rank"))


def draw_documents(
    docs: DataFrame, target: DataFrame, percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, longest: int = 1, seed: int = SEED
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn; they have a rank, the rest NULL.
    ``target`` has the texts whose distribution is wanted; with none, all buckets of equal frequency count the same.
    NULL and empty texts have no features and a weight of 0.  Repeated rows are drawn one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    scored = score_documents(docs, gains, longest, seed).checkpoint(eager=True)
    usable = scored.where(F.col("n_words") >= min_words)
    ranked = rank_scores(usable, usable.count() * percent // 100)
    short = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.union(short).select("doc_id", "n_features", "weight", "score", "rank")
