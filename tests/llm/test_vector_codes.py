"""Vector codes against a plain search through all codebook entries."""

import random

import numpy as np
import pytest

from reelstats.llm.vector_codes import Cells, encoded, fit

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain(rows, parts, entries, rounds):
    """Codebooks, codes and errors by comparing each part with each entry."""
    points = np.array([[np.floor(1024 * np.float64(np.float32(x))) for x in v] for _, v in sorted(rows)]).astype(int)
    points = points.reshape(len(rows), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    apart = lambda: ((points[:, :, None] - books[None]) ** 2).sum(3)
    for _ in range(rounds):
        nearest = apart().argmin(2)
        for part, entry in np.ndindex(books.shape[:2]):
            own = points[nearest[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(0) // len(own)
    return books, apart().argmin(2), apart().min(2).sum(1)


@pytest.mark.parametrize("spread", [0.01, 0.3])
def test_codes_equal_a_plain_search(spark, spread):
    rnd = random.Random(2)
    centres = [[rnd.gauss(0, 0.2) for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + rnd.gauss(0, spread) for x in rnd.choice(centres)]) for i in range(400)]
    table = spark.createDataFrame([(i, v, i % 3, "x") for i, v in rows], SCHEMA)
    books, codes, errors = plain(rows, 2, 20, 3)
    found = fit(table, parts=2, entries=20, rounds=3)
    assert np.array_equal(found, books)
    got = {r.vec_id: (r.code, r.error) for r in encoded(table, found).collect()}
    assert got == {i: ("".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in range(400)}


def test_ties_go_to_the_first_entry():
    entry, apart = Cells(np.array([[9., 9.], [0., 2.], [2., 0.], [0., 2.]]), side=4).nearest(np.array([[1., 1.], [9., 9.]]))
    assert entry.tolist() == [1, 0] and apart.tolist() == [2, 0]


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.5, 0.25], 1, ""), (1, [0.5, 0.25], None, ""), (2, None, 1, ""), (3, [1.0, None], 1, ""),
            (4, [1.0, float("nan")], 1, ""), (5, [float("inf"), 1.0], 1, ""), (None, [0.5], 1, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    books = fit(table, parts=2)
    assert books.tolist() == [[[512], [512], [512]], [[256], [256], [0]]]
    assert sorted((r.code, r.error, r.vec_id or 0) for r in encoded(table, books).collect()) == [
        ("0000", 0, 1), ("0000", 0, 1), ("0002", 0, 0)]
    assert encoded(table.limit(0), fit(table.limit(0))).collect() == []
