"""Tree encoding against single calls of the tokenizer, over texts made up for the test."""

import json
import os
import random

import numpy as np
import pytest

from ledgerloom.llm import bpe_tree


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def odd_runs():
    rng = random.Random(3)
    alphabets = ["abcdefghij", "aaaaab", "the", "0123456789", "a1b2", "'sdtrevm", "éèüßñ", "éäo", "!?.,-", "日本語中文", "🙂👍x", "ΣσςAbC", "각각", "İIı", "<|endoftext|>"]
    for alphabet in alphabets:
        for length in (1, 63, 64, 65, 700, 3001):
            yield "".join(rng.choices(alphabet, k=length))
    yield "<|endoftext|>" * 90
    yield "hello<|endoftext|>" * 60
    yield "".join(rng.choices("".join(alphabets), k=5000))
    yield "a" * 20_000


def test_tree_equals_one_call(definition):
    tokenizer = bpe_tree.load_tokenizer(definition)
    for run in odd_runs():
        expected = tokenizer.encode(run, add_special_tokens=False).ids
        for piece in (7, 50, 512):
            assert bpe_tree.encode_run(tokenizer, run, piece, 8).tolist() == expected, (run[:60], piece)


def test_documents(spark, definition):
    tokenizer = bpe_tree.load_tokenizer(definition)
    rng = random.Random(4)
    runs = [r for r in odd_runs()]
    texts = [None, "", " \n\t ", "Plain words, twice. Plain words!", "nbsp and wide\x1cgaps\x85here", "a ́b"]
    texts += ["".join(r + rng.choice([" ", "\n", " ", "  "]) for r in rng.sample(runs, 5)) for _ in range(20)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(map(tuple, bpe_tree.encode_documents(docs, definition, piece=100).collect()))
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    assert got == sorted((r[0], ids, tokenizer.decode(ids, skip_special_tokens=False)) for r, ids in zip(rows, expected))
    assert bpe_tree.encode_documents(docs.limit(0), definition).collect() == []


def test_cut_points_cover_the_run():
    ends = bpe_tree._cut_points(0, 1000, 7)
    assert ends[-1] == 1000 and max(np.diff([0, *ends])) <= 7


def test_short_ascii_runs_need_no_tokenizer(definition):
    tokenizer = bpe_tree.load_tokenizer(definition)
    encoder = bpe_tree.RunEncoder(tokenizer, merges=bpe_tree.load_merges(definition))
    encoder.tokenizer = None
    rng = random.Random(5)
    symbols = [chr(c) for c in range(128) if not chr(c).isspace() or c in range(28, 32)]
    alphabets = [[s for s in symbols if s != "|"], list("'sdtrevmlLS!"), list("theandingTHE"), list("aA1'.")]
    texts = [" ".join("".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 64))) for _ in range(200)) for _ in range(20)]
    ids, ends, decoded = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected
    assert decoded.to_pylist() == tokenizer.decode_batch(expected, skip_special_tokens=False)


def test_merges_come_apart_the_same_way(definition):
    """Pairs join wherever they give a known token, so each token must come from the pair of its merge."""
    merges, model = bpe_tree.load_merges(definition), json.loads(definition)["model"]
    ranks_of = {merges.decode_single_token_bytes(i): i for i in range(merges.n_vocab)}
    for known, (left, right) in enumerate(model["merges"], start=512):
        halves = [merges.decode_single_token_bytes(model["vocab"][half]) for half in (left, right)]
        whole = b"".join(halves)
        parts = [whole[k : k + 1] for k in range(len(whole))]
        while len(parts) > 1:
            ranks = [ranks_of.get(a + b, known) for a, b in zip(parts, parts[1:])]
            if min(ranks) >= known:
                break
            k = ranks.index(min(ranks))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        assert parts == halves, (left, right)


def test_merges_are_not_used_for_text_prepared_in_another_way(definition):
    changed = json.loads(definition)
    changed["normalizer"]["normalizers"].pop()
    assert bpe_tree.load_merges(json.dumps(changed)) is None
    changed = json.loads(definition)
    changed["added_tokens"][0]["content"] = "<start>"
    assert bpe_tree.load_merges(json.dumps(changed)) is None
