"""Nearest vectors against brute force."""

import math
import random

from reelstats.llm import search


def brute_force(rows, queries, k):
    good = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and good(v)]
    out = []
    for q, query in [r for r in rows if r[0] in queries]:
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def test_matches_brute_force_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(search, "ROWS", 40)
    monkeypatch.setattr(search, "QUERIES", 3)
    rng = random.Random(1)
    rows = [(i, [rng.choice([0.0, rng.uniform(-1, 1), 0.5]) for _ in range(12)]) for i in range(300)]
    rows += [(400 + i, [0.5] * 12) for i in range(30)]
    rows += [(None, [1.0] * 12), (500, None), (550, [None] + [1.0] * 11), (600, [math.nan] * 12), (650, [math.inf] * 12),
             (700, []), (750, [0.25] * 5), (3, [0.9] * 12)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = search.top_scores(frame.selectExpr("*", "1 as score"), frame.filter("vec_id % 50 == 0"), 5)
    queries = {i for i, _ in rows if i is not None and i % 50 == 0}
    assert sorted(map(tuple, got.collect())) == brute_force(rows, queries, 5)
    assert search.top_scores(frame.limit(0), frame, 5).count() == 0
    assert search.top_scores(frame, frame.limit(0), 5).count() == 0


def test_fewer_rows_than_asked_for(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in search.top_scores(frame, frame.filter("vec_id = 0"), 5).collect()] == [(0, 1, 1, 256 * 512)]
