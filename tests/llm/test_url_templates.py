"""URL parsing and rules against plain Python; learned templates on planted hosts made up for the test."""

import random
import re

from ledgerloom.llm import url_templates

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def plain(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host) :]).group()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [
        r for r, _ in RULES
        if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])
    ]
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_rules(spark):
    rng = random.Random(1)
    urls = [None, "", "x", "://", "http://", "http:///a", "http://A.ORG", "http://a.org?q=http://b.com/fr/", "a\nb://ÉX.org/en\n/1#x"]
    hosts = ["example.org", "EXAMPLE.org", "m.example.org", "notexample.org", "org", "a.com", "com", "xcom"]
    urls += [f"https://{rng.choice(hosts)}{rng.choice(['/en/1', '/en/12?x', '/es/', '/es', '/fr/a', '/de/9#', '', '/'])}" for _ in range(200)]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id long, url string, good int, host string")
    got = url_templates.judge_urls(pages, RULES).collect()
    assert sorted(r.page_id for r in got) == list(range(len(urls)))
    for r in got:
        assert (r.host, r.path, r.rule) == plain(urls[r.page_id])
        assert r.verdict == (dict(RULES)[r.rule] if r.rule else "allow")


def test_bad_branches_are_blocked(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        part = rng.choice(["shop", "news", "blog"])
        good = rng.random() < (0.05 if part == "shop" else 0.9)
        rows.append((i, f"https://site.example/{part}/{i}.html", int(good) if i % 2 else None))
        rows.append((10_000 + i, f"https://bad.example/{rng.getrandbits(40):x}", int(rng.random() < 0.1) if i % 3 else None))
    rows += rows[:5]
    judged = url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int")).collect()
    assert len(judged) == len(rows)
    for r in judged:
        blocked = r.host == "bad.example" or r.path.startswith("/shop")
        assert r.verdict == ("block" if blocked else "allow"), r
    assert {r.template for r in judged if r.host == "bad.example"} == {"/*"}
    assert {r.template for r in judged if r.path.startswith("/shop")} == {"/shop/*"}


def test_large_branches_stay_apart_among_many_single_pages(spark):
    rows = [(f"/slug{i:x}", int(i % 10 < 7)) for i in range(500)] + [(f"/good/{i}", 1) for i in range(200)] + [(f"/spam/{i}", 0) for i in range(200)]
    table = [(i, "https://site.example" + path, good if i % 2 else None) for i, (path, good) in enumerate(rows)]
    judged = url_templates.judge_urls(spark.createDataFrame(table, "page_id long, url string, good int")).collect()
    for r in judged:
        assert r.verdict == ("block" if r.path.startswith("/spam") else "allow"), r
    assert {r.template for r in judged} == {"/*", "/good/*", "/spam/*"}


def test_deep_branches_are_told_apart(spark):
    rows = [(f"/en/blog/2020/{part}/{i}", int(part == "good")) for i in range(60) for part in ("good", "spam")]
    rows += [("/en/blog", 1), ("/en/blog/", 1), ("", 1), ("/en" * 200, 1)]
    table = [(i, "https://site.example" + path, good if i % 3 else None) for i, (path, good) in enumerate(rows)]
    judged = url_templates.judge_urls(spark.createDataFrame(table, "page_id long, url string, good int")).collect()
    assert sorted(r.page_id for r in judged) == list(range(len(rows)))
    for r in judged:
        assert r.verdict == ("block" if "/spam/" in r.path else "allow"), r
    assert {r.template for r in judged if "/spam/" in r.path} == {"/*/*/*/spam/*"}


def test_empty_table(spark):
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string, good int")).collect() == []
