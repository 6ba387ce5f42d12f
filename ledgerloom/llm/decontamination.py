"""Benchmark items that leaked into training documents, exact, edited or paraphrased.

Runs of three words that are rare enough not to meet by chance are the seeds.  Rare means
that independent words of their frequencies would hardly ever meet.  Frequencies leave out
passages that repeat an item, so the number of copies of a leaked item has no part in it.  Each
stretch of an item has a seed, however common its words are.  Where a document holds a seed of an item, Smith-Waterman
alignment compares the item with the words around the seed.  The best local alignment, with its
inserted, dropped and changed words, gives the similarity.  What is left of the window on both sides is compared again.

A match counts only if its words would hardly ever meet by chance.  Items of fewer than ``SHORT_ITEM`` words must
match as a whole.  So an item of a few common words, such as "yes", is never reported.

Benchmark items go to the tasks in blocks of a bounded size, each against all
documents, so documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import WORD, fold, keep_rows, text_slices
from ledgerloom.tasks import ship_by_value

ship_by_value(__name__)

SEED_WORDS = 3
RARE_CHANCE = 1e-8  # a seed's words meet by chance at most this often per word of text
LEAST_SEEDS = 5  # of each item, spread over it, however common its words are
STRETCH = 6  # an item has a seed at least once in so many words
PASSAGE_WORDS = 5  # so many words in a row, as in an item, are taken for a copy of it
SHORT_ITEM = 12
MIN_SIMILARITY = 0.5  # equal words less edits, over the words of the item
BLOCK_BYTES = 8_000_000
CELLS_AT_ONCE = 2_000_000

Item = tuple[int | None, list[str]]
LEAKS = "doc_id long, item_id long, similarity double, start long, end long"


def _runs(words: list[str], size: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[i:] for i in range(size)))


def word_counts(docs: DataFrame, items: list[Item]) -> tuple[Counter, int]:
    """How often each word of ``items`` occurs in all documents, and the number of all words.

    Runs of words that stand in an item, and the words next to them, do not count.
    """
    known = {word for _, words in items for word in words}
    passages = {run for _, words in items for run in _runs(words, PASSAGE_WORDS)}

    def outside(words: list[str]) -> list[str]:
        if passages.isdisjoint(_runs(words, PASSAGE_WORDS)):
            return words
        kept, end = [], 0
        for at, run in enumerate(_runs(words, PASSAGE_WORDS)):
            if run in passages:
                kept += words[end : max(end, at - PASSAGE_WORDS)]
                end = at + 2 * PASSAGE_WORDS
        return kept + words[end:]

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        total = 0
        for batch in text_slices(batches):
            for text in batch.column("text").to_pylist():
                found = outside(WORD.findall(fold(text or "")))
                total += len(found)
                counts.update(filter(known.__contains__, found))
        rows = [*counts.items(), (None, total)]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows])], ["word", "n"])

    rows = docs.select("text").mapInArrow(compute, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = Counter({r.word: r.n for r in rows})
    return counts, counts.pop(None, 0)


def word_chance(word: str, counts: Counter, total: int) -> float:
    """The logarithm of a word's share of all words."""
    return math.log(max(counts[word], 1) / max(total, 1))


def rare_seeds(items: list[Item], counts: Counter, total: int) -> dict[tuple[str, ...], list[tuple[int, int]]]:
    """For each seed, the numbers of its items and its places there."""
    rarity = lambda word: word_chance(word, counts, total)
    seeds = defaultdict(list)
    for number, (_, words) in enumerate(items):
        runs = list(_runs(words, min(SEED_WORDS, len(words))))
        chances = [sum(map(rarity, run)) for run in runs]
        stretch = max(1, min(STRETCH, len(runs) // LEAST_SEEDS))
        spread = {min(range(at, min(at + stretch, len(runs))), key=chances.__getitem__) for at in range(0, len(runs), stretch)}
        for place, (run, chance) in enumerate(zip(runs, chances)):
            if chance <= math.log(RARE_CHANCE) or place in spread:
                seeds[run].append((number, place))
    return dict(seeds)


def align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best local alignment score of ``item`` in each row of ``windows``, and where it ends there.

    An equal word gives 1; a changed, inserted or dropped word costs 1.
    """
    rows, width = windows.shape
    steps = np.arange(width)
    scores = np.zeros((rows, width + 1), dtype=np.int32)
    best, end = np.zeros(rows, dtype=np.int32), np.zeros(rows, dtype=np.int64)
    for word in item:
        reached = np.maximum(scores[:, :-1] + np.where(windows == word, 1, -1), scores[:, 1:] - 1)
        # a run of inserted words costs 1 each, so the best one ends a running maximum
        scores[:, 1:] = np.maximum(np.maximum.accumulate(np.maximum(reached, 0) + steps, axis=1) - steps, 0)
        at = scores[:, 1:].argmax(axis=1)
        top = scores[np.arange(rows), at + 1]
        end = np.where(top > best, at + 1, end)
        best = np.maximum(best, top)
    return best, end


class LeakFinder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[Item], counts: Counter, total: int, min_similarity: float):
        self.items, self.seeds, self.min_similarity = items, rare_seeds(items, counts, total), min_similarity
        seeds = self.seeds
        self.sizes = sorted({len(seed) for seed in seeds})
        self.numbers: dict[str, int] = {}
        for _, words in items:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers))
        # the last one is that of words in no item
        self.chances = np.array([*(word_chance(word, counts, total) for word in self.numbers), 0.0])

    def _windows(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """``(item, first word, end word)`` around the seeds that a text holds."""
        starts = defaultdict(list)
        for size in self.sizes:
            if self.seeds.keys().isdisjoint(zip(*(words[i:] for i in range(size)))):
                continue
            for at, run in enumerate(zip(*(words[i:] for i in range(size)))):
                for number, place in self.seeds.get(run, ()):
                    starts[number].append(at - place)
        for number, found in starts.items():
            length = len(self.items[number][1])
            spare = length // 2 + 1
            found.sort()
            first = last = found[0]
            for start in [*found[1:], None]:
                if start is None or start > last + length:
                    yield number, max(0, first - spare), min(len(words), last + length + spare)
                    first = start
                last = start

    def find(self, texts: list[str]) -> list[tuple[int, int, float, int, int]]:
        """``(text, item, similarity, first character, end character)`` of every leak."""
        folded = [fold(text) for text in texts]
        windows = defaultdict(list)
        for row, text in enumerate(folded):
            words = WORD.findall(text)
            for number, first, end in self._windows(words):
                ids = np.array([self.numbers.get(w, -1) for w in words[first:end]], dtype=np.int32)
                windows[number].append((row, first, ids))
        found = []
        for number, held in windows.items():
            item = np.array([self.numbers[w] for w in self.items[number][1]], dtype=np.int32)
            least = len(item) if len(item) < SHORT_ITEM else self.min_similarity * len(item)
            while held:
                held.sort(key=lambda w: len(w[2]))
                part = [held.pop()]
                while held and len(part) * len(part[0][2]) < CELLS_AT_ONCE:
                    part.append(held.pop())
                table = np.full((len(part), len(part[0][2])), -1, dtype=np.int32)
                for row, (_, _, ids) in zip(table, part):
                    row[: len(ids)] = ids
                best, ends = align(item, table)
                for i in np.flatnonzero(best >= least):
                    row, first, ids = part[i]
                    # the alignment read backwards ends where it starts
                    end = int(ends[i])
                    start = end - int(align(item[::-1], table[i : i + 1, :end][:, ::-1])[1][0])
                    if self.chances[np.unique(ids[start:end])].sum() <= math.log(RARE_CHANCE):
                        found.append((row, number, best[i] / len(item), first + start, first + end))
                    rest = ((row, first, ids[:start]), (row, first + end, ids[end:]))
                    held += [window for window in rest if len(window[2]) >= least]
        at = {row: [m.span() for m in WORD.finditer(folded[row])] for row in {f[0] for f in found}}
        return [(row, number, float(s), at[row][a][0], at[row][b - 1][1]) for row, number, s, a, b in sorted(found)]


def leak_finders(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> Iterator[LeakFinder]:
    """One finder for each block of benchmark items."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        held = [(r.item_id, WORD.findall(fold(r.text))) for r in rows]
        counts, total = word_counts(docs, held)
        yield LeakFinder(held, counts, total, min_similarity)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(doc_id, item_id, similarity, start, end)``: every place where a document holds a benchmark item.

    ``start`` and ``end`` are characters of the document.  ``similarity`` is 1 for an exact copy, up to case
    and punctuation; the least that counts means about one word in four edited.  NULL texts
    and items without words match nothing.  Repeated documents each get their rows; repeated items do not.
    """

    def leaks_of(finder: LeakFinder) -> DataFrame:
        def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                found = finder.find([text or "" for text in batch.column("text").to_pylist()])
                rows, numbers, *rest = zip(*found) if found else [()] * 5
                kinds = (pa.float64(), pa.int64(), pa.int64())
                columns = [batch.column("doc_id").take(pa.array(rows, pa.int64()))]
                columns += [pa.array([finder.items[n][0] for n in numbers], pa.int64())]
                columns += [pa.array(values, kind) for values, kind in zip(rest, kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "similarity", "start", "end"])

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(compute, LEAKS)

    return reduce(DataFrame.union, map(leaks_of, leak_finders(docs, benchmark, min_similarity)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""

    def without(finder: LeakFinder):
        def clean(texts: list[str]) -> np.ndarray:
            kept = np.ones(len(texts), dtype=bool)
            kept[[row for row, *_ in finder.find(texts)]] = False
            return kept

        return lambda: clean

    for finder in list(leak_finders(docs, benchmark, min_similarity)):
        docs = keep_rows(docs, without(finder))
    return docs
