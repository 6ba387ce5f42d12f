"""Removed words against plain Python, over texts made up for the test."""

import random
import re

import numpy as np
import pytest

from ledgerloom.llm import repeated_passages

DOCS = "doc_id long, text string, n_words string"


def plain_removal(docs, size):
    rows = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in docs]
    first = {}
    for doc, words in rows:
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            first[window] = min(doc, first.get(window, doc))
    out = []
    for doc, words in rows:
        gone = {j for i in range(len(words) - size + 1) if first[tuple(words[i : i + size])] < doc for j in range(i, i + size)}
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def made_up_texts(size):
    rng = random.Random(size)
    prose = lambda n: rng.choices(["".join(rng.choices("abcXYé\x1c", k=3)) for _ in range(200)], k=n)
    shared = [prose(rng.randint(size, 3 * size)) for _ in range(8)]
    texts = []
    for _ in range(250):
        words = prose(rng.randint(0, 4 * size))
        for _ in range(rng.choice([0, 0, 1, 3])):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(shared)[rng.randint(0, 2) :]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    copied = " ".join(prose(2 * size))
    texts += [None, "", " \x0b ", "a " * size, "a " * (size - 1), "a " * 5 * size, *[copied] * 40, copied + " more", " ".join(prose(size - 1))]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [1, 2, 7, 12, 50])
def test_same_words_go_as_in_plain_python(spark, size):
    docs = list(enumerate(made_up_texts(size)))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS).repartition(6)
    assert sorted(map(tuple, repeated_passages.drop_repeated_passages(table, size).collect())) == plain_removal(docs, size)


@pytest.mark.parametrize("common", [1, 3])
def test_a_full_sketch_loses_nothing(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "LEAST_BITS", 6)
    monkeypatch.setattr(repeated_passages, "MOST_BITS", 6)
    monkeypatch.setattr(repeated_passages, "COMMON", common)  # nothing, or little, goes to the tasks
    docs = list(enumerate(made_up_texts(12)))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS)
    assert sorted(map(tuple, repeated_passages.drop_repeated_passages(table, 12).collect())) == plain_removal(docs, 12)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text, None), (3, text, None), (3, text, None), (3, text + " end", None)], DOCS)
    got = repeated_passages.drop_repeated_passages(docs).collect()
    assert [(r.n_words, r.n_removed) for r in sorted(got, key=lambda r: r.n_words)] == [(60, 0)] * 3 + [(61, 0)]
    assert repeated_passages.drop_repeated_passages(docs.limit(0)).collect() == []


def test_windows_that_the_sketch_drops_occur_once():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 62, 500).astype(np.uint64)
    words[300:390] = words[100:190]
    _, start, parts = repeated_passages.windows_of(words, np.array([250, 0, 250]), 50)
    assert list(start) == [*range(201), *range(250, 451)]
    by_start = dict(zip(start.tolist(), parts.tolist()))
    assert all(by_start[100 + i] == by_start[300 + i] for i in range(41))
