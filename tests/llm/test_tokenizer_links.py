"""Aligned tokens against plain Python over whole texts, which are made up for the test."""

import json
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerloom.llm import tokenizer_links


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return definition, file.read()


def plain_tokens(definition, model, texts):
    """The ids and the bytes of each token of both tokenizers, for whole texts."""
    a, b = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    symbols = tokenizer_links.byte_symbols()
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        x = a.encode(" " + (text or ""), add_special_tokens=False).ids
        y = b.encode(text or "")
        row = [(i, bytes(symbols[c] for c in a.id_to_token(i))) for i in x], [(i, piece(i)) for i in y]
        same = text and all(b"".join(t for _, t in side) == f" {text}".encode() for side in row)
        yield row if same else ([], [])


def plain_links(rows):
    spans = lambda side: [(i, end - len(t), end) for (i, t), end in zip(side, [sum(len(t) for _, t in side[: n + 1]) for n in range(len(side))])]
    found, count = [], Counter()
    for a, b in rows:
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        count.update(set(links))
        common = sorted({e for *_, e in a} & {f for *_, f in b})
        groups, start = [], 0
        for end in common:
            inside = lambda side: ",".join(str(i) for i, s, e in side if start <= s and e <= end)
            groups.append(f"{inside(a)}|{inside(b)}")
            start = end
        found.append((len(a), len(b), groups, links))
    top = defaultdict(int)
    for (i, _), n in count.items():
        top[i] = max(top[i], n)
    for n_a, n_b, groups, links in found:
        best = sum(count[link] == top[link[0]] for link in links)
        yield n_a, n_b, len(groups), len(links), best, sum(count[link] for link in links), ";".join(groups)


def made_up_texts():
    rng = random.Random(8)
    parts = ["the", "Unbelievable", "don't", "naïve", "東京タワー", "🙂👍", "x;\r\n", "\n\n", "\t", "  ", "   indented", " ", "\x1c", "12345", "!!!", "á"]
    parts += ["<|endoftext|>", "<s>", "<0x41>", "\x00", "".join(rng.choices("abcdefgh", k=200)), "a" * 300]
    texts = [rng.choice([" ", "", "  ", "\n"]).join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(250)]
    return texts + [None, "", " ", "  ", "\n", " a", "a ", "a  ", "a\n  b", "a\n b", "a \nb", "a▁b", "plain words again"] * 2


@pytest.mark.parametrize("common", [200_000, 30, 1])
def test_same_links_as_in_plain_python(spark, monkeypatch, files, common):
    monkeypatch.setattr(tokenizer_links, "COMMON", common)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, link int").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in tokenizer_links.link_tokens(docs, *files).collect()}
    expected = list(plain_links(plain_tokens(*files, texts)))
    assert len(got) == len(texts)
    for i, row in enumerate(expected):
        assert got[i] == row, texts[i]


def test_repeated_rows_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(None, "some words"), (1, "some words"), (1, "some words")], "doc_id long, text string")
    rows = tokenizer_links.link_tokens(docs, *files).collect()
    assert [r.count_sum for r in rows] == [3 * rows[0].n_links] * 3
    assert tokenizer_links.link_tokens(docs.limit(0), *files).collect() == []


def test_merging_by_rank_repeats_the_merges_of_the_definition(files):
    """Each merged token falls into the two parts of its merge when only earlier tokens are used, so both ways agree on all texts."""
    model, symbols = json.loads(files[0])["model"], tokenizer_links.byte_symbols()
    ranks = {bytes(symbols[c] for c in t): i for t, i in model["vocab"].items() if not t.startswith("<|")}
    for left, right in model["merges"][::7]:
        left, right = (bytes(symbols[c] for c in side) for side in (left, right))
        parts = [bytes([b]) for b in left + right]
        while True:
            known = [(ranks.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(known, default=(1 << 30, 0))
            if rank >= ranks[left + right]:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert parts == [left, right]
