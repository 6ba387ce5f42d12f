"""SimHash components against a brute-force version over small texts made up for the test."""

import random
import re

import numpy as np
import pytest
import xxhash

from ledgerloom.llm import simhash_gray


def brute_code(text, words=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(tokens[i : i + words]) for i in range(len(tokens) - words + 1)] or ([" ".join(tokens)] if tokens else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, codes, max_bits=2):
    parent = list(range(len(ids)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= max_bits:
                parent[find(i)] = find(j)
    lowest = {}
    for i, doc in enumerate(ids):
        if doc is not None:
            lowest[find(i)] = min(doc, lowest.get(find(i), doc))
    return [lowest.get(find(i)) for i in range(len(ids))]


def texts():
    rng = random.Random(5)
    vocabulary = ["alpha", "Beta", "gamma", "delta", "été", "zeta", "eta", "Theta"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 60)))) for i in range(60)]
    rows += [(100 + i, rows[i % 20][1] + rng.choice(["", " ", " tail", "\n"])) for i in range(60)]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "one"), (204, "one two"), (205, " "), (None, "one two")]
    return rows + [rows[0], (300, "word " * 200_000)]


def test_components_match_brute_force(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    codes = [brute_code(t) for _, t in rows]
    expected = sorted(zip([r[0] for r in rows], (f"{c:016x}" for c in codes), brute_components([r[0] for r in rows], codes)), key=str)
    for limit in (simhash_gray.BUCKET_LIMIT, 2):
        got = simhash_gray.near_duplicate_components(docs, bucket_limit=limit)
        assert got.columns == ["doc_id", "fingerprint", "component_id"]
        assert sorted(map(tuple, got.collect()), key=str) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_gray.near_duplicate_components(docs).collect() == []


@pytest.mark.parametrize("bucket_limit", [1 << 14, 8])
def test_crowded_buckets_keep_every_link(spark, bucket_limit):
    rng = random.Random(bucket_limit)
    center = rng.getrandbits(64)
    codes = {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(400)}
    codes = sorted(codes | {rng.getrandbits(64) for _ in range(100)})
    table = spark.createDataFrame([(simhash_gray._signed(c),) for c in codes], "code long")
    links = simhash_gray._links(simhash_gray._buckets(table, bucket_limit), 2).collect()
    place = {simhash_gray._signed(c): i for i, c in enumerate(codes)}
    labels = simhash_gray._merge(np.arange(len(codes)), *(np.array([place[r[k]] for r in links]) for k in (0, 1)))
    assert list(labels) == brute_components(list(range(len(codes))), codes)
    assert all((a ^ b).bit_count() >= 1 for a, b in links)
