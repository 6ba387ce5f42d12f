"""Exact round trips through formatted conversations; all turns are made up for the test."""

import random
from collections import defaultdict

import pytest

from ledgerloom.llm import chat_format


def conversations():
    rng = random.Random(8)
    bits = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "<\\s>", "<\\/s>", "[\\\\INST]", "\n", "été", "🙂", "plain", "<", "s>", ""]
    for conv in [*range(-3, 30), None]:
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "system", None, "<s>odd\nrole +%"])
            yield conv, turn, role, rng.choice([None, "".join(rng.choices(bits, k=rng.randint(0, 12)))])
    for turn in range(3000):
        yield 99, turn, "assistant", "long " * (turn % 7)
    yield 5, None, "user", "no turn"
    yield 5, 0, "user", "same turn"
    yield 5, 0, "user", "same turn"


@pytest.mark.parametrize("part_bytes", [chat_format.SLICE_BYTES, 200])
def test_turns_come_back(spark, part_bytes):
    rows = list(conversations())
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, header string")
    parts = defaultdict(list)
    for r in chat_format.format_conversations(turns, part_bytes=part_bytes).collect():
        parts[r.conv_id].append(r)
    expected = defaultdict(list)
    for conv, turn, role, text in rows:
        expected[conv].append((turn is not None, turn or 0, role or "", text or ""))
    assert set(parts) == set(expected)
    for conv, of in parts.items():
        of.sort(key=lambda r: r.part)
        got = [t for r in of for t in chat_format.read_turns(r.formatted)]
        wanted = sorted(expected[conv])
        assert sorted(got) == sorted(t[2:] for t in wanted)
        if conv not in (5, None):
            assert got == [t[2:] for t in wanted]
        learned = [chat_format.read_text(r.formatted[s.start : s.start + s.length]) for r in of for s in r.loss]
        assert learned == [text for role, text in got if role == "assistant"]
        assert sum(r.n_turns for r in of) == len(got)
        assert sum(r.formatted.count("<s>") for r in of) == len(got)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.format_conversations(turns).collect() == []
