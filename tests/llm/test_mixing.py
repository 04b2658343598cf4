"""The mix against its targets, and its texts against the documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelstats.llm.mixing import document_mix, mixed_texts, shuffled, targets


def rows():
    rng = random.Random(2)
    out = [(None, "one two", "b"), (1, None, "a"), (2, "", None), (2, "", None), (3, "é x y\tz", None)]
    for i in range(400):
        source = rng.choice(["a", "a", "a", "b", "Z", "é", None])
        out.append((10 + i, " ".join(f"w{i}x{j}" for j in range(rng.choice([1, 30, 400]))), source))
    return [*out, (900, " ".join(f"long{j}" for j in range(30_000)), "a")]


def filled(sizes, weights=(5, 2, 1)):
    """Share out the total again and again until no source is over twice its size."""
    order = sorted(sizes, key=lambda x: (x is None, (x or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        level = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if weight[s] * level > 2 * sizes[s]]
        if not over:
            return fixed | {s: weight[s] * level for s in free}
        fixed |= {s: 2.0 * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 30, None: 5}, {"x": 7}, {"x": 0, "y": 0}, {"x": 0, "y": 9},
                                   {chr(97 + i): i * i for i in range(20)}])
def test_targets_match_repeated_sharing(spark, sizes):
    got = targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(filled(sizes))


def test_mix_meets_its_targets_and_repeats_itself(spark, tmp_path):
    data = rows()
    spark.createDataFrame(data, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_mix(spark, str(tmp_path)).collect()
    assert Counter(got) == Counter(document_mix(spark, str(tmp_path)).collect())
    size = lambda text: len((text or "").encode().split())
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((i, size(text)) for i, text, _ in data)
    sizes = Counter()
    for _, text, source in data:
        sizes[source] += size(text)
    expected, taken = filled(sizes), Counter()
    source_of = {i: source for i, _, source in data}
    for r in got:
        taken[source_of[r.doc_id]] += r.taken
        assert r.taken <= 2 * r["size"]
        assert r.source_size == sizes[source_of[r.doc_id]]
        assert r.target == pytest.approx(expected[source_of[r.doc_id]])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 0.5


def test_blocks_are_whole_and_keep_white_space(spark):
    data = [(i, f" \n{text}\t\n  " if i and i % 3 else text, source) for i, text, source in rows()]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string").selectExpr("*", "1 as row", "'x' as shard")
    got = mixed_texts(docs, 50).collect()
    count = lambda text: len(text.encode().split())
    blocks = {}
    for r in sorted(got, key=lambda r: (r.slot, r.position)):
        assert r.position == sum(map(count, blocks.setdefault((r.source, r.shard, r.slot), [])))
        blocks[r.source, r.shard, r.slot].append(r.text)
    for source in {source for source, *_ in blocks}:
        lengths = [sum(map(count, texts)) for (s, *_), texts in blocks.items() if s == source]
        assert max(lengths) <= 50 and sum(n != 50 for n in lengths) <= 3  # the rest, once a turn, and the last block
    # Every text of a source that is taken twice in full can be put together again.
    twice = {(r.slot, r.position): r.text for r in got if r.source == "Z"}
    size = sum(count(text or "") for _, text, source in data if source == "Z")
    assert sum(map(count, twice.values())) == 2 * size
    for i, text, source in data:
        stretches = [r.text for r in got if r.doc_id == i]
        assert all(part in text for part in stretches)
        if source == "Z" and 0 < count(text) <= 50 and len(stretches) == 2:
            assert stretches == [text, text]
    assert mixed_texts(docs.limit(0)).count() == 0


def test_permutations_visit_every_place_once(spark):
    for size in (1, 2, 7, 1000):
        keys = F.transform(F.sequence(F.lit(1), F.lit(48)), lambda n: F.pmod(F.xxhash64(n), F.lit(size)))
        got = [r[0] for r in spark.range(size).select(shuffled(F.col("id"), F.lit(size), keys)).collect()]
        assert sorted(got) == list(range(size))
    assert sum(a == b for a, b in enumerate(got)) < 10 and sum(b == a + 1 for a, b in zip(got, got[1:])) < 10
