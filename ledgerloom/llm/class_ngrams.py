"""Perplexity of texts under a Brown class-based n-gram model.

Words belong to classes.  The probability of a word is that of its class after the class of the
word before it, times that of the word among the words of its class.

Exchange clustering assigns the classes in two steps.  First come the words that make up at least one in
``FREQUENT`` tokens, and groups of all others by their last characters (``ENDINGS``): each in turn moves to
the class where the likelihood of the class sequence is highest, until none moves.  These are the classes
in which a word counts as the one before.  Then every word that occurs at least ``LISTED`` times gets a class of its
own as the one that follows: all words move at once to where the model gives their occurrences the highest
probability, Spark sums the class table anew, and so on.  The number of words clustered so grows with
the corpus, while only the class table is on the driver.  Rarer words and unseen ones keep the class of their ending.

Counts cover all training texts.  Those of common words, at least one in ``COMMON`` tokens, go to the
tasks; those of all others are joined by word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import text_slices
from ledgerloom.session import ensure_checkpoint_dir
from ledgerloom.tasks import ship_by_value

ship_by_value(__name__)

FREQUENT = 4000
COMMON = 500_000
LISTED = 10
EXCHANGES = 6
ENDINGS = 1024
ENDING_BYTES = 3
CLASSES = 64
ADDED = 0.1  # to each word's count; the same for one unseen word of each class
PRIOR_MOVES = 5.0
NUMBERED_BYTES = 16_000_000  # of text whose words are numbered together
END = b""  # closes every text; no word is empty


@dataclass
class Tokens:
    """The tokens of some texts, by their places among the different words."""

    words: pa.Array  # each word once; the last one is the end
    ids: np.ndarray  # the place in ``words`` of each token, text after text
    sizes: np.ndarray  # the number of tokens of each text


def number_tokens(texts: pa.Array) -> Tokens:
    """The words of each text with A-Z in lower case, then the end.

    Arrow cuts and numbers the words, so Python sees each different word once and not each token.
    """
    cut = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
    parts = cut.flatten()
    # white space at the edges of a text leaves empty parts
    filled = pc.greater(pc.binary_length(parts), 0)
    before = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))
    edges = np.append(0, np.cumsum(pc.list_value_length(cut).to_numpy()))
    sizes = np.diff(before[edges]) + 1
    found = parts.filter(filled).dictionary_encode()
    ids = np.full(sizes.sum(), len(found.dictionary), dtype=np.int64)
    is_word = np.ones(len(ids), dtype=bool)
    is_word[np.cumsum(sizes) - 1] = False
    ids[is_word] = found.indices.to_numpy()
    return Tokens(pa.concat_arrays([found.dictionary, pa.array([END.decode()])]), ids, sizes)


def tokens_of(text: str | None) -> list[bytes]:
    """The tokens of one text."""
    tokens = number_tokens(pa.array([text], pa.string()))
    return tokens.words.take(pa.array(tokens.ids)).cast(pa.binary()).to_pylist()


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts of ``docs``; the end is the empty word."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=NUMBERED_BYTES):
            tokens = number_tokens(batch.column("text"))
            yield pa.RecordBatch.from_arrays([tokens.words, pa.array(np.bincount(tokens.ids, minlength=len(tokens.words)))], ["word", "n"])

    return docs.select("text").mapInArrow(compute, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _places_of(words: pa.Array, places: dict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(places.__getitem__, words.cast(pa.binary()).to_pylist()), dtype=np.int64, count=len(words))


class Units(dict):
    """The unit of each word: a number of its own, or the one of its ending."""

    def __init__(self, frequent: list[bytes]):
        super().__init__({word: i for i, word in enumerate(frequent)})
        self.frequent = len(frequent)
        self.size = len(frequent) + ENDINGS

    def __missing__(self, word: bytes) -> int:
        return self.frequent + zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS


def count_successions(docs: DataFrame, frequent: list[bytes]) -> np.ndarray:
    """How often each unit follows each other one; texts start after an end."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = Units(frequent)
        table = np.zeros(units.size**2, dtype=np.int64)
        for batch in text_slices(batches, limit=NUMBERED_BYTES):
            tokens = number_tokens(batch.column("text"))
            unit = _places_of(tokens.words, units)
            ids = unit[tokens.ids]
            np.add.at(table, np.append(unit[-1], ids[:-1]) * units.size + ids, 1)
        pairs = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(table[pairs])], ["pair", "n"])

    found = docs.select("text").mapInArrow(compute, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    size = len(frequent) + ENDINGS
    table = np.zeros(size**2, dtype=np.int64)
    table[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return table.reshape(size, size)


def _times_log(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def class_likelihood(moves: np.ndarray) -> float:
    """Log likelihood of a class sequence with these successions, up to a constant of the words."""
    return float(_times_log(moves).sum() - _times_log(moves.sum(axis=0)).sum() - _times_log(moves.sum(axis=1)).sum())


def exchange_classes(table: np.ndarray, classes: int = CLASSES, passes: int = 20) -> np.ndarray:
    """The class of each unit, from how often units follow each other."""
    order = np.argsort(-table.sum(axis=0), kind="stable")
    home = np.empty(len(table), dtype=np.int64)
    home[order] = np.arange(len(table)) % classes
    moves = np.zeros((classes, classes), dtype=np.int64)
    np.add.at(moves, (home[:, None], home[None, :]), table)
    used = order[table.sum(axis=0)[order] + table.sum(axis=1)[order] > 0]
    same = np.arange(classes)
    for _ in range(passes):
        moved = 0
        for unit in used:
            now, own = home[unit], table[unit, unit]
            to = np.bincount(home, table[unit], classes).astype(np.int64)
            back = np.bincount(home, table[:, unit], classes).astype(np.int64)
            to[now] -= own
            back[now] -= own
            moves[now] -= to
            moves[:, now] -= back
            moves[now, now] -= own
            before = _times_log(moves)
            joined = moves[same, same] + to + back + own
            gain = (_times_log(moves + to) - before).sum(axis=1) + (_times_log(moves + back[:, None]) - before).sum(axis=0)
            gain += _times_log(joined) + before[same, same]
            gain -= _times_log(moves[same, same] + to) + _times_log(moves[same, same] + back)
            for sums, more in ((moves.sum(axis=1), to.sum() + own), (moves.sum(axis=0), back.sum() + own)):
                gain -= _times_log(sums + more) - _times_log(sums)
            best = int(gain.argmax()) if gain.max() > gain[now] + 1e-6 else now
            moves[best] += to
            moves[:, best] += back
            moves[best, best] += own
            moved += best != now
            home[unit] = best
        if not moved:
            break
    return home


def count_contexts(training: DataFrame, frequent: list[bytes], home: np.ndarray, classes: int) -> DataFrame:
    """``(word, n, ending, contexts)``: how often each word occurs, the class of its unit, and its counts after each class."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = Units(frequent)
        for batch in text_slices(batches, limit=NUMBERED_BYTES):
            tokens = number_tokens(batch.column("text"))
            ending = home[_places_of(tokens.words, units)]
            after = np.append(ending[-1], ending[tokens.ids[:-1]])
            pairs, seen = np.unique(tokens.ids * classes + after, return_counts=True)
            for at in range(0, len(pairs), 100_000):
                word, context = np.divmod(pairs[at : at + 100_000], classes)
                columns = [tokens.words.take(pa.array(word)), pa.array(ending[word]), pa.array(context), pa.array(seen[at : at + 100_000])]
                yield pa.RecordBatch.from_arrays(columns, ["word", "ending", "context", "n"])

    found = training.select("text").mapInArrow(compute, "word string, ending long, context long, n long")
    # tasks have added up their own counts, so one exchange by word serves both groupings
    after = found.repartition("word").groupBy("word", "ending", "context").agg(F.sum("n").alias("n"))
    return after.groupBy("word").agg(F.sum("n").alias("n"), F.max("ending").alias("ending"), F.collect_list(F.struct("context", "n")).alias("contexts"))


def _chosen(batch: pa.RecordBatch, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The class of each word of ``batch`` where its occurrences are most likely; then word, context and count of each entry."""
    lists = batch.column("contexts")
    entries, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
    context, n = entries.field("context").to_numpy(), entries.field("n").to_numpy()
    word = np.repeat(np.arange(len(sizes)), sizes)
    held = np.zeros((len(sizes), len(gains)))
    held[word, context] = n
    return (held @ gains).argmax(axis=1), word, context, n


@dataclass
class ClassTable:
    """How often each class follows each context class, and the tokens and words of each class."""

    moves: np.ndarray
    words: np.ndarray

    def probabilities(self) -> np.ndarray:
        """The smoothed probability of each class after each context class."""
        share = (self.moves.sum(axis=0) + ADDED) / (self.moves.sum() + ADDED * len(self.moves))
        return (self.moves + PRIOR_MOVES * share) / (self.moves.sum(axis=1, keepdims=True) + PRIOR_MOVES)

    def weights(self) -> np.ndarray:
        """The smoothed number of tokens of each class, one unseen word included."""
        return self.moves.sum(axis=0) + ADDED * (self.words + 1)

    def gains(self) -> np.ndarray:
        """What a token of each class after each context class adds to the log10 probability, besides its word's own count."""
        return np.log10(self.probabilities()) - np.log10(self.weights())

    def likelihood(self) -> float:
        """The part of the training texts' log likelihood that depends on the classes."""
        return float(_times_log(self.moves).sum() - _times_log(self.moves.sum(axis=0)).sum())


def _sum_classes(listed: DataFrame, gains: np.ndarray) -> ClassTable:
    """The class table of the words of ``listed`` once each has moved to its best class under ``gains``."""
    classes = len(gains)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((classes + 1, classes), dtype=np.int64)
        for batch in batches:
            best, word, context, n = _chosen(batch, gains)
            np.add.at(table, (context, best[word]), n)
            table[classes] += np.bincount(best, minlength=classes)
        places = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(table.ravel()[places])], ["place", "n"])

    found = listed.select("contexts").mapInArrow(compute, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((classes + 1) * classes, dtype=np.int64)
    table[found.column("place").to_numpy()] = found.column("n").to_numpy()
    table = table.reshape(classes + 1, classes)
    return ClassTable(table[:-1], table[-1])


def _table_by_endings(words: DataFrame, classes: int) -> ClassTable:
    """The class table of ``words`` if each has the class of its unit."""
    table = ClassTable(np.zeros((classes, classes), dtype=np.int64), np.zeros(classes, dtype=np.int64))
    for r in words.select("ending", F.explode("contexts").alias("c")).groupBy("ending", "c.context").agg(F.sum("c.n").alias("n")).collect():
        table.moves[r.context, r.ending] = r.n
    for r in words.groupBy("ending").agg(F.count(F.lit(1)).alias("words")).collect():
        table.words[r.ending] = r.words
    return table


def exchange_words(words: DataFrame, classes: int, exchanges: int = EXCHANGES) -> tuple[np.ndarray, ClassTable]:
    """The gains by which words that occur ``LISTED`` times choose their classes, and the class table that results."""
    listed = words.where(F.col("n") >= LISTED)
    others, now = _table_by_endings(words.where(F.col("n") < LISTED), classes), _table_by_endings(words, classes)
    best = None
    for _ in range(exchanges):
        gains = now.gains()
        moved = _sum_classes(listed, gains)
        now = ClassTable(moved.moves + others.moves, moved.words + others.words)
        if best and now.likelihood() <= best[1].likelihood():
            break
        best = gains, now
    return best


def with_classes(words: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(word, n, class)`` for all ``words``."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("n").to_numpy() >= LISTED
            home = np.where(listed, _chosen(batch, gains)[0], batch.column("ending").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(home)], ["word", "n", "class"])

    return words.select("word", "n", "ending", "contexts").mapInArrow(compute, "word string, n long, class long")


@dataclass
class ClassModel:
    """What scoring needs, besides the counts and classes of words that are not common."""

    frequent: list[bytes]
    home: np.ndarray  # class of each unit, for the word before
    gains: np.ndarray  # log10 of what a token adds, by the class before it and its own
    common: dict[bytes, tuple[int, int]]  # count and class
    tokens: int
    types: int


def fit_classes(training: DataFrame, classes: int = CLASSES) -> tuple[ClassModel, DataFrame]:
    """The model for the texts of ``training``, and ``(word, n, class)`` for all of their words."""
    ensure_checkpoint_dir(training.sparkSession)
    counts = count_tokens(training).checkpoint(eager=True)
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = sorted(r.word.encode() for r in counts.where(F.col("n") * FREQUENT >= tokens).collect())
    home = exchange_classes(count_successions(training, frequent), classes)
    contexts = count_contexts(training, frequent, home, classes).checkpoint(eager=True)
    chosen, table = exchange_words(contexts, classes)
    words = with_classes(contexts, chosen).checkpoint(eager=True)
    common = {r.word.encode(): (r.n, r["class"]) for r in words.where(F.col("n") * COMMON >= tokens).collect()}
    return ClassModel(frequent, home, table.gains(), common, tokens, types), words


class _Places(dict):
    """Common words have a place each; any other word has the place of its ending's class after them."""

    def __init__(self, model: ClassModel):
        super().__init__({word: i for i, word in enumerate(model.common)})
        self.units, self.model = Units(model.frequent), model

    def __missing__(self, word: bytes) -> int:
        return len(self.model.common) + int(self.model.home[self.units[word]])


def _score_tokens(docs: DataFrame, model: ClassModel) -> DataFrame:
    """For each text a row with its sums over common words, and a row for each other word.

    The rows of texts have a ``word`` with a space, which no word has, so that they spread over a join by word.
    """

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, row = _Places(model), TaskContext.get().partitionId() << 33
        classes, common = len(model.gains), len(model.common)
        context = np.append(model.home[[places.units[w] for w in model.common]], np.arange(classes)).astype(np.int64)
        counts, home = np.array(list(model.common.values()), dtype=np.int64).reshape(-1, 2).T
        # other words add nothing here
        log_count = np.append(np.log10(counts + ADDED), np.zeros(classes))
        home = np.append(home, np.full(classes, classes))
        gains = np.column_stack([model.gains, np.zeros(classes)])
        first = model.home[places.units[END]]
        for batch in text_slices(batches, limit=NUMBERED_BYTES):
            tokens = number_tokens(batch.column("text"))
            sizes = tokens.sizes
            starts = np.cumsum(sizes) - sizes
            place = _places_of(tokens.words, places)[tokens.ids]
            before = np.append(first, context[place[:-1]])
            before[starts] = first
            rare = np.flatnonzero(place >= common)
            rows = row + np.arange(len(sizes))
            row += len(sizes)
            sums = {
                "tokens": sizes,
                "known": sizes - np.add.reduceat(place >= common, starts, dtype=np.int64),
                "counts": np.add.reduceat(log_count[place], starts),
                "classes": np.add.reduceat(gains[before, home[place]], starts),
            }
            names = ["row", "doc_id", "word", "before", "ending", *sums]
            none = [pa.nulls(len(rows), pa.int64())] * 2
            keys = pa.array([f" {r}" for r in rows.tolist()], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column("doc_id"), keys, *none, *map(pa.array, sums.values())], names)
            for at in range(0, len(rare), 100_000):
                part = rare[at : at + 100_000]
                owner = np.searchsorted(starts, part, side="right") - 1
                word = tokens.words.take(pa.array(tokens.ids[part]))
                empty = [pa.nulls(len(part), kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                edge = [pa.array(before[part]), pa.array(place[part] - common)]
                yield pa.RecordBatch.from_arrays([pa.array(rows[owner]), pa.nulls(len(part), pa.int64()), word, *edge, *empty], names)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sums = "tokens long, known long, counts double, classes double"
    return source.mapInArrow(compute, f"row long, doc_id long, word string, before long, ending long, {sums}")


def score_texts(docs: DataFrame, training: DataFrame, classes: int = CLASSES) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    ``score`` is the log10 probability of the text under the class model, learned
    from ``training``; ``base_score`` is that under smoothed single-word counts.  The end of a text counts
    as a token.  NULL and empty texts have that one only; repeated rows each get their row.  With an
    empty ``training`` no word is known.
    """
    model, words = fit_classes(training, classes)
    rare = words.where(F.col("n") * COMMON < model.tokens)
    is_word = F.col("before").isNotNull()
    place = (F.col("before") * classes + F.coalesce("class", "ending")).cast("int")
    values = {
        "known": F.when(is_word, F.col("n").isNotNull().cast("long")).otherwise(F.col("known")),
        "counts": F.when(is_word, F.log10(F.coalesce("n", F.lit(0)) + ADDED)).otherwise(F.col("counts")),
        "classes": F.when(is_word, F.get(F.lit(model.gains.ravel()), place)).otherwise(F.col("classes")),
    }
    sums = (
        _score_tokens(docs, model)
        .join(rare, "word", "left")
        .select("row", "doc_id", "tokens", *[value.alias(name) for name, value in values.items()])
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("tokens", "known", "counts", "classes")])
    )
    every = float(np.log10(model.tokens + ADDED * (model.types + 1)))
    return sums.select(
        "doc_id",
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("tokens") * every).alias("base_score"),
        (F.col("counts") + F.col("classes")).alias("score"),
    )
