"""URL verdicts against plain string code, and mined rules against planted ones."""

import random
from itertools import combinations

from reelstats.llm.urls import RULES, host_and_path, judged, mine, parts

URLS = [None, "", "no scheme", "http://", "HTTP://A.Com", "http://x.com/", "http://WWW.example.com/en/1?a=b", "http://example.com/en/",
        "http://notexample.com/en/2", "https://m.example.com/en/x.html#top", "http://example.com/en", "http://a.net/es/1", "http://net/fr/",
        "http://a.net?x=/es/", "http://a.net#/es/", "a://b://c.com/d", "http://x.com/" + "y" * 100_000, "http://x.com/\nz"]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_given_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)] + [(None, None, None)], "page_id long, url string, rule string")
    got = judged(pages, RULES).collect()
    assert len(got) == len(URLS) * 2 + 1
    for r in got:
        host, path, rule, verdict = expected(URLS[r.page_id % len(URLS)] if r.page_id is not None else None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")
    assert judged(pages.limit(0), RULES).count() == 0


def test_mined_combination_decides_other_urls(spark):
    rng = random.Random(1)
    rows = [(i, f"http://s{rng.randint(0, 5)}.{rng.choice(['com', 'net'])}/{rng.choice(['es', 'de'])}/{i}") for i in range(400)]
    rows += [(1000 + i, f"http://s{i}.org/{lang}/1") for i, lang in enumerate(["es", "de"] * 10)]
    got = judged(spark.createDataFrame(rows, "page_id long, url string"), [("allow", "com", "/"), ("allow", "net", "/de/"), ("block", "net", "/es/")])
    assert {r.verdict for r in got.collect() if r.page_id >= 1000 and r.path.startswith("/de/")} == {"allow"}


def test_every_part_of_a_url_counts(spark):
    row = spark.createDataFrame([("HTTP://a.b.c.com/x/y/x/z.html?k=1&l&k=2#?m=3",), ("",)], "url string")
    got = row.select(parts(row.url, *host_and_path(row.url)).alias("parts")).collect()
    assert sorted(got[0].parts) == ["asks=k", "asks=l", "ending=html", "host=a", "host=b", "host=c", "host=com",
                                    "path=x", "path=y", "path=z.html", "scheme=http"]
    assert got[1].parts == []


def test_rare_verdict_and_middle_host_name_are_learned(spark):
    rows = [(i, f"http://www.s{i % 50}.example.com/{i}/page") for i in range(2000)]
    rows += [(3000 + i, f"http://n{i}.spam.example.com/ads/{i}/page") for i in range(15)]
    rows += [(4000, "http://new.spam.example.org/1/page"), (4001, "http://new.other.example.org/1/page")]
    got = judged(spark.createDataFrame(rows, "page_id long, url string"), [("allow", "com", "/"), ("block", "spam.example.com", "/")])
    assert {r.page_id: r.verdict for r in got.collect() if r.page_id >= 4000} == {4000: "block", 4001: "allow"}


def test_mined_rules_equal_a_plain_count(spark):
    rng = random.Random(5)
    rows = [([x for x in "abcdef" if rng.random() < 0.5], rng.choice(["allow", "allow", "block"])) for _ in range(300)]
    rows = [(own, "block" if {"a", "b"} <= set(own) else verdict) for own, verdict in rows]
    expected, sure = {}, {}
    size = {v: sum(w == v for _, w in rows) for v in ("allow", "block")}
    for n in range(1, 7):
        for own in map(frozenset, combinations("abcdef", n)):
            having = [v for x, v in rows if own <= set(x)]
            for verdict in size:
                share = having.count(verdict) / len(having) if having else 0
                below = max(sure.get((own - {x}, verdict), 0) for x in own)
                sure[own, verdict] = max(share, below)
                if having.count(verdict) >= max(5, 0.05 * size[verdict]) and share >= 0.7 and share > below:
                    expected[own] = (verdict, share, having.count(verdict) / size[verdict])
    rules = mine(spark.createDataFrame(rows, "parts array<string>, verdict string"), support=0.05, confidence=0.7)
    assert expected and {r.parts: (r.verdict, r.confidence, r.support) for r in rules} == expected


def test_redundant_combinations_are_left_out(spark):
    rows = [(["a=1", "b=1"], "block")] * 50 + [(["a=2", "b=1"], "allow")] * 50
    rules = mine(spark.createDataFrame(rows, "parts array<string>, verdict string"))
    assert {(tuple(r.parts), r.verdict) for r in rules} == {(("a=1",), "block"), (("a=2",), "allow")}
