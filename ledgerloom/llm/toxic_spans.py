"""Toxic passages by a linear-chain conditional random field over words.

Only whole documents carry labels, so the words to learn from are labelled first: a word is toxic if
it holds a stem that occurs in far more toxic documents than chance
allows.  A word after the same other word counts for one document only, so
copies count once.  The field then learns, from the stems of each word and from its
neighbour's tag, to tag any word, known or not.

The forward-backward recursion gives each word's chance of being toxic.  Runs of likely words
are the offending spans, and their expected number decides about the document.

The model is small: it is fitted on a bounded sample of labelled documents on the driver and goes to
the tasks with the scoring function.  All documents are scored in whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import WORD, fold, keep_rows, text_slices
from ledgerloom.tasks import ship_by_value

ship_by_value(__name__)

SAMPLE_DOCS = 1000  # labelled documents of either class to learn from, about
SAMPLE_CHARS = 5_000_000  # of each label
STEM_SIZES = (4, 5, 6, 7, 8)
MIN_DOCS = 3  # stems of fewer documents are no features
STEPS = 40
CACHED_WORDS = 300_000


@dataclass
class ToxicModel:
    """Weights of stems, tag transitions from clean and toxic, and the document's score."""

    stems: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    document: np.ndarray = field(default_factory=lambda: np.array([0.0, -8.0]))


def word_stems(word: str) -> set[str]:
    """The first characters of a word in several lengths, and the whole word with a mark at its end."""
    return {word[:n] for n in STEM_SIZES if len(word) >= n} | {word + "$"}


def chain_marginals(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray, count_pairs: bool = False
) -> tuple[np.ndarray, np.ndarray | None]:
    """Each word's chance of being toxic and, on request, the expected count of each pair of neighbouring tags.

    ``scores`` are the log odds that single words give, document after document;
    ``starts`` marks first words.  The words are laid out in lanes that advance together.
    Each lane's product of potentials gives its neighbours' messages, so the result is exact.
    """
    count = len(scores)
    if not count:
        return np.zeros(0), np.zeros((2, 2)) if count_pairs else None
    steps = math.isqrt(count - 1) + 1
    lanes = -(-count // steps)
    weight = np.exp(transitions)
    toxic = np.exp(np.clip(scores, -30, 30))
    # potentials from either tag to either tag; a first word ignores the tag before it
    full = np.empty((4, lanes * steps))
    full[:, count:] = np.array([1.0, 0.0, 0.0, 1.0])[:, None]
    full[0, :count], full[1, :count] = weight[0, 0], weight[0, 1] * toxic
    full[2, :count] = np.where(starts, weight[0, 0], weight[1, 0])
    full[3, :count] = np.where(starts, weight[0, 1], weight[1, 1]) * toxic
    m = np.ascontiguousarray(full.reshape(4, lanes, steps).transpose(2, 0, 1))

    a, b, c, d = np.ones(lanes), np.zeros(lanes), np.zeros(lanes), np.ones(lanes)
    for p, q, r, s in m:
        a, b, c, d = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        total = a + b + c + d
        a, b, c, d = a / total, b / total, c / total, d / total
    entering, leaving = np.zeros((2, lanes)), np.ones((2, lanes))
    entering[0, 0] = 1.0
    for i in range(lanes - 1):
        x, y = entering[:, i]
        x, y = x * a[i] + y * c[i], x * b[i] + y * d[i]
        entering[:, i + 1] = x / (x + y), y / (x + y)
        j = lanes - 1 - i
        x, y = leaving[:, j]
        x, y = a[j] * x + b[j] * y, c[j] * x + d[j] * y
        leaving[:, j - 1] = x / (x + y), y / (x + y)

    ahead, behind = np.empty((steps + 1, 2, lanes)), np.empty((steps + 1, 2, lanes))
    ahead[0], behind[steps] = entering, leaving
    for i, (p, q, r, s) in enumerate(m):
        x, y = ahead[i]
        x, y = x * p + y * r, x * q + y * s
        ahead[i + 1] = x / (x + y), y / (x + y)
    for i in range(steps - 1, -1, -1):
        p, q, r, s = m[i]
        x, y = behind[i + 1]
        x, y = p * x + q * y, r * x + s * y
        behind[i] = x / (x + y), y / (x + y)
    both = ahead[1:] * behind[1:]
    chance = (both[:, 1] / both.sum(axis=1)).T.ravel()[:count]
    if not count_pairs:
        return chance, None
    pairs = ahead[:-1, [0, 0, 1, 1]] * m * behind[1:, [0, 1, 0, 1]]
    pairs = (pairs / pairs.sum(axis=1, keepdims=True)).transpose(1, 2, 0).reshape(4, -1)[:, :count]
    inner = pairs[:, ~starts].sum(axis=1)
    first = pairs[:, starts].reshape(2, 2, -1).sum(axis=(0, 2))
    return chance, inner.reshape(2, 2) + np.stack([first, np.zeros(2)])


def toxic_stems(rows: list[list[str]], labels: np.ndarray) -> set[str]:
    """Stems that occur in far more toxic documents than their share of all documents explains.

    A word in its context, which is the word before it, counts for one document only: a clean one if
    there is any, else the first.
    """
    owners: dict[tuple[str, str], int] = {}
    for document in np.argsort(labels, kind="stable").tolist():
        for context in zip(["", *rows[document]], rows[document]):
            owners.setdefault(context, document)
    own: dict[int, set[str]] = {}
    for (_, word), document in owners.items():
        own.setdefault(document, set()).add(word)
    seen, bad = Counter(), Counter()
    for document, words in own.items():
        stems = set().union(*map(word_stems, words))
        seen.update(stems)
        if labels[document]:
            bad.update(stems)
    share = labels.mean()
    surprise = math.log(10 * len(seen) + 1)

    def stands_out(stem: str) -> bool:
        rate = min(bad[stem] / seen[stem], 1 - 1e-9)
        evidence = seen[stem] * (rate * math.log(rate / share) + (1 - rate) * math.log((1 - rate) / (1 - share)))
        return rate > max(0.9, share) and evidence > surprise

    return {stem for stem in bad if stands_out(stem)}


def document_features(chance: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The log of the expected number of toxic words of documents of the given lengths, and 1."""
    sums = np.diff(np.append(0, np.cumsum(chance))[np.append(0, np.cumsum(words))])
    return np.stack([np.log(np.maximum(sums, 0) + 0.1), np.ones(len(words))], axis=1)


def _fit_document_score(features: np.ndarray, labels: np.ndarray, toxic_share: float) -> np.ndarray:
    """Logistic regression by Newton's method, for the given share of toxic documents."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, features.T @ (labels - chance) - 0.1 * weights)
    odds = lambda share: math.log(share / (1 - share))
    weights[-1] += odds(toxic_share) - odds(labels.mean())
    return weights


def fit_sample(texts: list[str], labels: np.ndarray, toxic_share: float) -> ToxicModel:
    """The model for a sample of texts with labels 0 and 1, of which both must occur."""
    rows = [WORD.findall(fold(text)) for text in texts]
    marks = toxic_stems(rows, labels)
    known = Counter(stem for row in rows for stem in set().union(*map(word_stems, set(row))))
    number = {stem: i for i, stem in enumerate(sorted(g for g, n in known.items() if n >= MIN_DOCS))}

    vocabulary: dict[str, int] = {}
    words = np.array([vocabulary.setdefault(w, len(vocabulary)) for row in rows for w in row], dtype=np.int64)
    lengths = np.array([len(row) for row in rows])
    stems = [[number[g] for g in word_stems(w) if g in number] for w in vocabulary]
    owner, stem = np.repeat(np.arange(len(stems)), [len(g) for g in stems]), np.array([g for row in stems for g in row], dtype=np.int64)
    marked = np.array([not marks.isdisjoint(word_stems(w)) for w in vocabulary], dtype=bool)
    truth = marked[words] & np.repeat(labels == 1, lengths)
    starts = np.zeros(len(words), dtype=bool)
    starts[(np.cumsum(lengths) - lengths)[lengths > 0]] = True

    before = np.where(starts, 0, np.append(0, truth[:-1])).astype(int)
    observed = np.bincount(2 * before + truth, minlength=4).reshape(2, 2)
    params = np.append(np.zeros(len(number) + 4), -9.0)
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        word_scores = np.bincount(owner, params[stem], len(vocabulary)) + params[-1]
        chance, expected = chain_marginals(word_scores[words], starts, params[-5:-1].reshape(2, 2), count_pairs=True)
        missed = np.bincount(words, truth - chance, len(vocabulary))
        slope = np.concatenate([np.bincount(stem, missed[owner], len(number)), (observed - expected).ravel(), [missed.sum()]])
        slope -= 0.05 * params
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        params += 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    kept = {g: float(params[i]) for g, i in number.items() if abs(params[i]) > 1e-3}
    model = ToxicModel(kept, float(params[-1]), params[-5:-1].reshape(2, 2).copy())
    scores = np.array([sum(kept.get(g, 0.0) for g in word_stems(w)) for w in vocabulary] or [0.0]) + model.bias
    chance, _ = chain_marginals(scores[words], starts, model.transitions)
    model.document = _fit_document_score(document_features(chance, lengths), labels, toxic_share)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicModel:
    """Learns from about ``sample_docs`` documents of each label in ``labels`` (``doc_id, toxic``).

    The sample is drawn by a hash of ``doc_id``, from texts of any length, and has up to ``SAMPLE_CHARS`` characters of each label or one text.  Without both labels the model calls every document clean.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicModel()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = F.when(F.col("toxic") == 1, sample_docs / counts[1]).otherwise(sample_docs / counts[0])
    # about two thousand ids at most, so the documents need not move
    drawn = F.broadcast(known.where(place < share * 1_000_000))
    usable = docs.where(F.length("text") > 0).select("doc_id", "text").join(drawn, "doc_id")
    sizes = usable.select("toxic", place.alias("place"), "doc_id", F.length("text").alias("chars")).collect()
    chosen, held = set(), {0: 0, 1: 0}
    for r in sorted(sizes):
        if held[r.toxic] == 0 or held[r.toxic] + r.chars <= SAMPLE_CHARS:
            chosen.add(r.doc_id)
            held[r.toxic] += r.chars
    rows = sorted(usable.where(F.col("doc_id").isin(chosen)).select("doc_id", "text", "toxic").collect())
    if len({r.toxic for r in rows}) < 2:
        return ToxicModel()
    return fit_sample([r.text for r in rows], np.array([r.toxic for r in rows]), counts[1] / sum(counts.values()))


class WordScores(dict):
    """The log odds that a word gives, worked out once for each word."""

    def __init__(self, model: ToxicModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        get = self.model.stems.get
        value = self[word] = self.model.bias + sum([get(stem, 0.0) for stem in word_stems(word)])
        return value


def _spans(text: str, chance: np.ndarray) -> list[dict[str, int]]:
    """Start and end characters of runs of likely toxic words."""
    spans: list[dict[str, int]] = []
    joined = False
    for match, likely in zip(WORD.finditer(text), chance >= 0.5):
        if likely and joined:
            spans[-1]["end"] = match.end()
        elif likely:
            spans.append({"start": match.start(), "end": match.end()})
        joined = likely
    return spans


def score_texts(texts: list[str], known: WordScores) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
    """The chance that each text is toxic, and its toxic spans."""
    if len(known) > CACHED_WORDS:
        known.clear()
    folded = [fold(text) for text in texts]
    rows = [WORD.findall(text) for text in folded]
    lengths = np.array([len(row) for row in rows])
    scores = np.fromiter((known[word] for row in rows for word in row), dtype=float, count=lengths.sum())
    first = np.cumsum(lengths) - lengths
    starts = np.zeros(len(scores), dtype=bool)
    starts[first[lengths > 0]] = True
    chance, _ = chain_marginals(scores, starts, known.model.transitions)
    odds = document_features(chance, lengths) @ known.model.document
    likely = np.append(0, np.cumsum(chance >= 0.5))
    some = likely[first + lengths] > likely[first]
    spans = [_spans(t, chance[f : f + n]) if s else [] for t, f, n, s in zip(folded, first, lengths, some)]
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500))), spans


def score_toxicity(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """``(doc_id, score, spans)`` for every row of ``docs``.

    ``score`` is the chance that the document is toxic, and ``spans`` has the start and end characters of
    toxic passages.  NULL and empty texts have no spans and the score of a text without toxic words.
    """

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model)
        for batch in text_slices(batches):
            score, spans = score_texts([t or "" for t in batch.column("text").to_pylist()], known)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array(score), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "spans"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(compute, "doc_id long, score double, spans array<struct<start:long,end:long>>")


def drop_toxic(docs: DataFrame, model: ToxicModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""

    def chooser():
        known = WordScores(model)
        return lambda texts: score_texts(texts, known)[0] < threshold

    return keep_rows(docs, chooser)
