"""Alignment against the plain recursion, and leaks planted in texts made up for the test."""

import random

import numpy as np

from ledgerloom.llm import decontamination


def plain_alignment(item, window):
    score = [[0] * (len(window) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(window, 1):
            step = score[i - 1][j - 1] + (1 if a == b else -1)
            score[i][j] = max(0, step, score[i - 1][j] - 1, score[i][j - 1] - 1)
    return max(map(max, score))


def test_alignment_matches_the_recursion():
    rng = np.random.default_rng(3)
    for _ in range(40):
        item, windows = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, (6, rng.integers(1, 25)))
        best, ends = decontamination.align(item, windows)
        assert list(best) == [plain_alignment(item, w) for w in windows]
        assert all(plain_alignment(item, w[:e]) == b for w, e, b in zip(windows, ends, best))


def edited(words, rng, share, vocabulary):
    """A copy with some words changed, dropped or doubled."""
    out = []
    for word in words:
        kind = rng.random()
        out += [word] if kind > share else rng.choice([[], [rng.choice(vocabulary)], [word, rng.choice(vocabulary)]])
    return out


def test_planted_leaks_are_found(spark):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(3000)] + ["the", "of"] * 300
    prose = lambda n: rng.choices(vocabulary, k=n)
    items = [(i, prose(rng.randint(15, 40))) for i in range(30)]
    rows, expected = [], set()
    for doc in range(400):
        words = prose(rng.randint(0, 300))
        if doc % 4 == 0:
            item, text = rng.choice(items[:20])
            at = rng.randint(0, len(words))
            words[at:at] = edited(text, rng, 0.1 * (doc % 8 == 0), vocabulary)
            expected.add((doc, item))
        rows.append((doc, ", ".join(words).upper() if doc % 3 == 0 else "\n".join(words), 1))
    docs = spark.createDataFrame(rows + [(999, None, 1), (None, "", 1)], "doc_id long, text string, item_id int")
    table = [(i, " ".join(w)) for i, w in items] + [(50, None), (51, ""), (52, "!?"), (0, " ".join(items[0][1]))]
    benchmark = spark.createDataFrame(table, "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    texts, held = {r[0]: r[1] for r in rows}, dict(table)
    for r in found:
        if r.similarity == 1:
            assert decontamination.WORD.findall(texts[r.doc_id][r.start : r.end].lower()) == held[r.item_id].split()
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in expected} | {999, None}


def test_edited_copies_are_found_among_many_exact_ones(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    item = rng.choices(vocabulary, k=60)
    texts = [rng.choices(vocabulary, k=200) for _ in range(100)] + [item] * 400
    copies = [[rng.choice(vocabulary) if rng.random() < 0.2 else word for word in item] for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(copies + texts)], "doc_id long, text string")
    found = {r.doc_id for r in decontamination.find_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()}
    expected = {i for i, words in enumerate(copies) if plain_alignment(item, words) >= 30} | set(range(300, 700))
    assert found == expected


def test_every_part_of_an_item_has_seeds():
    # all words are common, those at the start a little less so
    words = [f"w{i}" for i in range(60)]
    seeds = decontamination.rare_seeds([(1, words)], {w: 1000 + i for i, w in enumerate(words)}, 60_000)
    places = sorted(place for held in seeds.values() for _, place in held)
    assert places[-1] > 50 and max(b - a for a, b in zip(places, places[1:])) <= 2 * decontamination.STRETCH


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(docs, benchmark).collect() == []
    assert decontamination.drop_contaminated(docs, benchmark).count() == 1
    assert decontamination.find_leaks(docs.limit(0), docs.selectExpr("doc_id AS item_id", "text")).collect() == []


def test_short_items_match_only_as_a_whole(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(500)] + ["what", "is", "the", "yes", "of"] * 50
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(100)]
    texts += ["I wonder what is the best way to cook rice", "Well, what is the capital of France? Paris.", "yes"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is the capital of France"), (2, "Yes"), (3, "is the")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.similarity) for r in decontamination.find_leaks(docs, items).collect()] == [(101, 1, 1.0)]


def test_each_copy_in_a_row_is_found(spark):
    item = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"Start {item} {item} {item} end"), (2, " ".join(f"other{i}" for i in range(3000)))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted((r.start, r.end) for r in found) == [(6 + i * (len(item) + 1), 6 + i * (len(item) + 1) + len(item)) for i in range(3)]
