"""Text fingerprints against the exact overlap of word runs. All texts are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from reelstats.llm.fingerprints import as_text, likeness, with_fingerprint


def runs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def compared(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id long, a string, b string")
    rows = with_fingerprint(with_fingerprint(rows, "a", "fa"), "b", "fb")
    found = rows.select("id", likeness(F.col("fa"), F.col("fb")).alias("near"), as_text(F.col("fa")).alias("text"))
    return {r.id: (r.near, r.text) for r in found.collect()}


def test_likeness_follows_the_overlap_of_word_runs(spark):
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("abcdefghij", k=6))
    pairs = []
    for length in (6, 12, 40, 150, 600, 3000):
        for share in (0.0, 0.5, 0.9):
            for _ in range(15):
                start = [word() for _ in range(int(length * share))]
                pairs.append(tuple(" ".join(start + [word() for _ in range(length - len(start))]) for _ in "ab"))
    found = compared(spark, pairs)
    errors = [found[i][0] - len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for i, (a, b) in enumerate(pairs)]
    assert max(map(abs, errors)) < 0.16
    assert abs(sum(errors) / len(errors)) < 0.012
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.034


def test_odd_texts_have_defined_fingerprints(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    found = compared(spark, [("", None), (" \n\t", ""), ("one", "ONE"), ("one", "two"), (None, "one"), (long, long + " end"),
                             ("a b c d e", "A  b\nc d\te")])
    near = [found[i][0] for i in range(7)]
    assert near[:3] == [1, 1, 1] and near[3] < 0.15 and near[4] < 0.15 and near[5] > 0.99 and near[6] == 1
    assert found[0][1] == found[1][1] == found[4][1] and re.fullmatch("[0-9a-f]{256}", found[0][1])


def test_other_columns_stay(spark):
    rows = spark.createDataFrame([("x y", 1, "old")] * 2, "text string, _words int, fingerprint string")
    found = with_fingerprint(rows)
    assert found.columns == ["text", "_words", "fingerprint"]
    assert {(r[0], r[1], len(r[2])) for r in found.collect()} == {("x y", 1, 16)} and found.count() == 2
    assert with_fingerprint(rows.limit(0)).collect() == []
