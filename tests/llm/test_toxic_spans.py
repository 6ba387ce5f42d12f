"""The tagger's recursion against all tag sequences, and held-out accuracy on texts made up for the test."""

import itertools
import math
import random

import numpy as np
import pytest

from ledgerloom.llm import toxic_spans


@pytest.mark.parametrize("lengths", [[1], [3, 1, 4], [2, 5, 1, 1, 6]])
def test_marginals_match_all_sequences(lengths):
    rng = np.random.default_rng(len(lengths))
    scores, transitions = rng.normal(0, 2, sum(lengths)), rng.normal(0, 1, (2, 2))
    starts = np.zeros(len(scores), dtype=bool)
    starts[np.cumsum([0, *lengths[:-1]])] = True
    expected, pairs, at = [], np.zeros((2, 2)), 0
    for n in lengths:
        weights, seen = np.zeros(n), np.zeros((2, 2))
        total = 0.0
        for tags in itertools.product((0, 1), repeat=n):
            steps = list(zip((0, *tags), tags))
            weight = math.exp(sum(transitions[s] for s in steps) + sum(scores[at + i] for i, t in enumerate(tags) if t))
            total += weight
            weights += weight * np.array(tags)
            for s in steps:
                seen[s] += weight
        expected += list(weights / total)
        pairs += seen / total
        at += n
    chance, counted = toxic_spans.chain_marginals(scores, starts, transitions, count_pairs=True)
    assert np.allclose(chance, expected) and np.allclose(counted, pairs)


def made_up_rows():
    """Invented clean words, and invented insults in a third of the texts."""
    rng = random.Random(6)
    syllables = ["ta", "ri", "mo", "len", "su", "ka", "né"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(400)]
    for i in range(900):
        text = rng.choices(words, k=rng.randint(5, 150))
        toxic = int(i % 3 == 0)
        for _ in range(rng.randint(2, 5) * toxic):
            text.insert(rng.randint(0, len(text)), rng.choice(["Grumblex", "snorf" + rng.choice(syllables)]))
        yield i, " ".join(text), toxic


def test_held_out_documents_and_spans(spark):
    rows = list(made_up_rows())
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxic_spans.fit_toxicity(docs, labels)
    held = docs.where("doc_id % 5 = 0")
    odd = spark.createDataFrame([(-1, None, ""), (-2, "", ""), (-3, "İx " * 5 + "grumblex, snorfta", ""), (None, "ta", "")], docs.schema)
    got = {r.doc_id: r for r in toxic_spans.score_toxicity(held.union(odd).union(odd), model).collect()}
    wrong = [i for i, _, y in rows if i % 5 == 0 and (got[i].score >= 0.5) != bool(y)]
    assert len(wrong) <= 2
    assert got[-1].score == got[-2].score < 0.5 and got[-1].spans == []
    assert [("İx " * 5 + "grumblex, snorfta")[s.start : s.end] for s in got[-3].spans] == ["grumblex, snorfta"]
    texts = {i: t for i, t, _ in rows}
    found = [texts[i][s.start : s.end] for i, r in got.items() if i is not None and i >= 0 for s in r.spans]
    assert found and all("rumblex" in f or "snorf" in f for f in found)


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    model = toxic_spans.fit_toxicity(none, labels)
    assert toxic_spans.score_toxicity(none, model).collect() == []
    one = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert toxic_spans.score_toxicity(one, model).first().score < 0.5


def test_learns_from_long_texts_where_all_toxic_ones_are_long(spark):
    clean = " ".join(text for _, text, toxic in made_up_rows() if not toxic)
    rows = [(i, f"{clean[i * 100 : i * 100 + 12_000]} Grumblex snorfta grumblex" if toxic else text, toxic) for i, text, toxic in list(made_up_rows())[:90]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxic_spans.fit_toxicity(docs, docs)
    got = {r.doc_id: r.score for r in toxic_spans.score_toxicity(docs, model).collect()}
    assert min(got[i] for i, _, toxic in rows if toxic) > max(got[i] for i, _, toxic in rows if not toxic)
