"""SimHash near duplicates against brute force over all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelstats.llm.components import connected_components
from reelstats.llm.covering import GOLAY, HAMMING, Anchors, spanning_forest
from reelstats.llm.simhash import fingerprint_links, near_duplicates, one_of_each_group, simhash


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def grouped(nodes, links):
    """Smallest member of each node's component, by repeated relabelling."""
    label = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def near(values, bits):
    values = sorted(values)
    return [(a, b) for i, a in enumerate(values) for b in values[i + 1:]
            if ((a ^ b) & (2**64 - 1)).bit_count() <= bits]


def clustered_fingerprints(seed, centres, each, flips):
    rng = random.Random(seed)
    out = {0}
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(each):
            out.add(signed(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, flips)))))
    return sorted(out)


@pytest.mark.parametrize("codes", [[GOLAY, GOLAY], [GOLAY, GOLAY, HAMMING]])
def test_close_fingerprints_share_an_anchor(codes):
    rng = random.Random(3)
    anchors = Anchors(codes, 4)
    for _ in range(150):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << i for i in rng.sample(range(64), 4))
        pair = np.array([signed(a), signed(b)], dtype=np.int64)
        anchor, row = anchors.near(pair)
        assert set(anchor[row == 0]) & set(anchor[row == 1])


@pytest.mark.parametrize("many", [1, 1 << 20])
def test_links_connect_what_brute_force_connects(spark, many):
    values = clustered_fingerprints(1, 12, 40, 5)
    frame = spark.createDataFrame([(v,) for v in values], "value long")
    links = [tuple(r) for r in fingerprint_links(frame, 4, many).collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in links)
    assert grouped(values, links) == grouped(values, near(values, 4))


def test_spanning_forest_has_one_row_less_than_each_group():
    values = np.array(clustered_fingerprints(2, 1, 300, 2)[:-1], dtype=np.int64)
    links = spanning_forest(values, 4).tolist()
    expected = grouped(values.tolist(), near(values.tolist(), 4))
    assert grouped(values.tolist(), links) == expected
    assert len(links) == len(values) - len(set(expected.values()))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 400)]
    frame = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.label for r in connected_components(frame).collect()}
    assert got == grouped({x for pair in links for x in pair}, links)
    assert connected_components(frame.limit(0)).count() == 0


def test_fingerprint_follows_its_definition():
    text = "The QUICK\tbrown fox Été  the quick brown fox"
    words = ["the", "quick", "brown", "fox", "Été", "the", "quick", "brown", "fox"]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(6)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert simhash(text, 4) == signed(expected)
    assert simhash("One two", 4) == signed(xxh64_intdigest(b"one two", 42))
    assert simhash(None, 4) == simhash("", 4) == simhash(" \n\v", 4) == 0


def corpus(rng):
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 6) for _ in range(300)) for _ in range(8)]
    rows = [(None, "no id", "x"), (5, None, "x"), (6, "", "x"), (6, "", "x"), (7, " \t ", "x"), (8, "a" * 300_000, "x")]
    for i in range(120):
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((1000 - i, " ".join(words), None))
    return rows


def test_groups_match_brute_force(spark):
    rows = corpus(random.Random(4))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    got = near_duplicates(docs).collect()
    fingerprints = [simhash(text, 4) for _, text, _ in rows]
    group = grouped(set(fingerprints), near(set(fingerprints), 4))
    least = {}
    for (doc_id, _, _), value in zip(rows, fingerprints, strict=True):
        if doc_id is not None:
            least[group[value]] = min(doc_id, least.get(group[value], doc_id))
    expected = [(doc_id, value, least.get(group[value])) for (doc_id, _, _), value in zip(rows, fingerprints, strict=True)]
    key = lambda row: tuple((x is None, x) for x in row)
    assert sorted([(r.doc_id, r.simhash, r.component_id) for r in got], key=key) == sorted(expected, key=key)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group.values()))
    assert {r.doc_id for r in kept.collect()} == {least.get(g) for g in set(group.values())}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert one_of_each_group(docs).count() == 0


def test_columns_named_like_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "y", "z", "kept"), (2, "a b", None, None, None, None)],
                                 "doc_id long, text string, `group` string, component_id string, simhash string, label string")
    got = near_duplicates(docs)
    assert sorted(got.columns) == ["component_id", "doc_id", "group", "label", "simhash"]
    assert {(r.doc_id, r.component_id, r.label) for r in got.collect()} == {(1, 1, "kept"), (2, 1, None)}
