"""Benchmark matches against a plain table of edit distances."""

import random

from reelstats.llm.decontaminate import Search, budget, leaks, least_distance, plain, positions, without_leaks


def table_distance(item, text):
    before = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        row = [i]
        for j, y in enumerate(text, 1):
            row.append(min(before[j - 1] + (x != y), before[j] + 1, row[-1] + 1))
        before = row
    return min(before)


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "j"]) + text[at + 1:]
    return text


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(400):
        item = "".join(rng.choices("abc", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 120)))
        assert least_distance(positions(item), len(item), text) == table_distance(item, text)


def test_every_item_within_budget_is_found():
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 8)))
    items = tuple(plain(" ".join(word() for _ in range(n))) for n in (3, 8, 20, 40, 60) for _ in range(4))
    search = Search(items)
    for _ in range(150):
        number = rng.randrange(len(items))
        item = items[number]
        hidden = plain(edited(rng, item, rng.randint(0, budget(len(item)) + 4)))
        text = plain(" ".join([*(word() for _ in range(20)), hidden, *(word() for _ in range(20))]))
        expected = {n for n, x in enumerate(items) if budget(len(x)) and table_distance(x, text) <= budget(len(x))}
        assert {n for n, _ in search.matches(text) if budget(len(items[n]))} == expected


def test_documents_with_leaks_are_reported_and_dropped(spark):
    item = "Which of these three rivers reaches the northern sea before it freezes in the autumn?"
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, " "), (10, "yes"), (None, "Another question that nobody has an answer to.")],
                                      "item_id long, text string")
    rows = [(1, f"Intro.\n{item.upper()} Outro", "k"), (2, item.replace("three", "four").replace(" ", "\n"), "k"), (3, None, "k"),
            (4, "", None), (5, "yesterday " * 50_000, "k"), (6, "Oh yes!", "k"), (None, "a clean text", "k"),
            (11, "another question that nobody has an answer to. " * 2, "k"), (12, item[:40], "k")]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, item_id string")
    got = sorted((r.doc_id, r.item_id or 0, r.distance) for r in leaks(docs, benchmark).collect())
    assert got == [(1, 7, 0), (2, 7, table_distance(plain(item), plain(rows[1][1]))), (6, 10, 0), (11, 0, 0)]
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, None, 12}
    assert leaks(docs, benchmark.limit(0)).count() == leaks(docs.limit(0), benchmark).count() == 0
