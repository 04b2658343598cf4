"""Compress vectors to a few bytes each: one codebook entry for each part of a vector.

Codebooks are improved in rounds, in whole numbers throughout, so that equal
input gives equal codes on any cluster. To find a part's nearest entry, the part
falls into a cell of a grid. For each cell, the entries that can be nearest to
some point in it are worked out once and remembered: those whose least distance
to the cell does not exceed the smallest greatest distance of any entry. Only
these are compared with the part itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelstats.operators.relational import spread_join
from reelstats.session import stored

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Side of a grid cell. Finer cells leave fewer entries to compare, coarser ones are shared by more parts.
CELL = 32
#: Cells that each task remembers for a part, 32 bytes of entries each.
REMEMBERED = 200_000
#: Vectors compared at a time, so that the work of a task fits into a few tens of MB.
ROWS = 1024
#: Components from here on would not be summed exactly.
LARGEST = 1 << 23


class Cells:
    """Finds the nearest entry of one codebook, remembering the candidates of each cell."""

    def __init__(self, entries: np.ndarray, side: int = CELL):
        self.entries, self.side, self.known = entries, side, {}

    def candidates(self, corner: np.ndarray) -> np.ndarray:
        """Which entries may be nearest to a point of each cell; cells are given by their lower corners."""
        low = corner[:, None] - self.entries[None]
        high = -low - (self.side - 1)
        nearest = np.maximum(np.maximum(low, high), 0)
        farthest = np.maximum(np.abs(low), np.abs(high))
        least, most = (np.einsum("cek,cek->ce", x, x) for x in (nearest, farthest))
        return least <= most.min(axis=1)[:, None]

    def masks(self, points: np.ndarray) -> np.ndarray:
        """The candidates of each point's cell."""
        cells = np.floor(points / self.side) * self.side
        names = [cell.tobytes() for cell in cells]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({name: n for n, name in enumerate(names) if name not in self.known}.items())
        for at in range(0, len(new), 64):
            some = new[at:at + 64]
            packed = np.packbits(self.candidates(cells[[n for _, n in some]]), axis=1)
            self.known |= {name: row.tobytes() for (name, _), row in zip(some, packed, strict=True)}
        found = np.frombuffer(b"".join(map(self.known.__getitem__, names)), np.uint8).reshape(len(points), -1)
        return np.unpackbits(found, axis=1, count=len(self.entries)).astype(bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry to each point, the first of equals, and its squared distance."""
        if not len(points):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        row, entry = np.nonzero(self.masks(points))
        apart = points[row] - self.entries[entry]
        apart = np.einsum("rk,rk->r", apart, apart)
        start = np.searchsorted(row, np.arange(len(points)))
        least = np.minimum.reduceat(apart, start)
        equal = np.flatnonzero(apart == least[row])
        first = equal[np.searchsorted(row[equal], np.arange(len(points)))]
        return entry[first], least.astype(np.int64)


def whole_parts(vectors: pa.ChunkedArray | pa.Array, parts: int, width: int) -> np.ndarray:
    """Scaled and floored components, by vector, part and position; missing ones are zero."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    value = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(value) and np.abs(value).max() >= LARGEST:
        raise ValueError(f"vectors hold components of {LARGEST // SCALE} or more")
    out = np.zeros((len(size), parts * width))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(value)) - np.repeat(np.cumsum(size) - size, size)] = value
    return out.reshape(len(size), parts, width)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is there and has only finite components."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & ~broken)


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``vectors(vec_id, embedding)``: an array by part, entry and position.

    They start as the parts of the ``entries`` vectors with the smallest ids.
    Each round moves every entry to the floored mean of the parts nearest to it;
    an entry without parts stays. All vectors take part in each round. What
    reaches the driver is one sum for each component of the codebooks. Rows
    with unusable vectors are left out, null ids come last, and of equal ids the
    smaller vector comes first. Without any vector, the codebooks are empty.
    """
    kept = usable(vectors.select("vec_id", "embedding"))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // parts)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    books = whole_parts(first["embedding"], parts, width).transpose(1, 0, 2)
    for _ in range(rounds if books.size else 0):
        totals = _sums(kept, books)
        members = totals[..., -1:]
        books = np.where(members > 0, totals[..., :-1] // np.maximum(members, 1), books.astype(np.int64)).astype(np.float64)
    return books.astype(np.int64)


def _sums(kept: DataFrame, books: np.ndarray) -> np.ndarray:
    """For each entry, the sum of the parts nearest to it and, last, their number."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for part, points, entry, _ in _nearest(batches, books):
            np.add.at(total[part], entry, np.c_[points, np.ones(len(points))].astype(np.int64))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": used, "total": total.ravel()[used]})

    rows = (kept.select("embedding").mapInArrow(sums, "slot long, total long")
            .groupBy("slot").agg(F.sum("total").alias("total")).toArrow())
    out = np.zeros(parts * entries * (width + 1), np.int64)
    out[rows["slot"].to_numpy()] = rows["total"].to_numpy()
    return out.reshape(parts, entries, width + 1)


def _nearest(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple]:
    """Part by part, the points of a few rows, their nearest entries and the squared distances."""
    parts, _, width = books.shape
    cells = [Cells(book.astype(np.float64)) for book in books]
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            points = whole_parts(batch.slice(at, ROWS)["embedding"], parts, width)
            for part in range(parts):
                yield part, points[:, part], *cells[part].nearest(points[:, part])


def encoded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The code of every usable row of ``vectors(vec_id, embedding, label)`` under the codebooks of :func:`fit`.

    Returns ``vec_id, label, code, error``: the entries' numbers from zero in order
    of the parts, two hexadecimal digits each, and the squared distance between
    the scaled vector and its entries. Repeated rows stay.
    """
    parts = len(books)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.zeros((parts, batch.num_rows), np.int64)
            error = np.zeros(batch.num_rows, np.int64)
            at = 0
            for part, points, entry, apart in _nearest(iter([batch]), books):
                number[part, at:at + len(points)] = entry
                error[at:at + len(points)] += apart
                at += len(points) if part == parts - 1 else 0
            text = ["".join(f"{n:02x}" for n in row) for row in number.T.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(text, pa.string()), pa.array(error)],
                names=["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema.fields}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    return usable(vectors.select("vec_id", "label", "embedding")).mapInArrow(codes, schema)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position, as text joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with each one's error and the error of its label: ``vec_id, code, error, label_error``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    books = fit(vectors)
    rows = stored(encoded(vectors, books).withColumn("label", F.struct("label")), "vector-codes")
    totals = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    return spread_join(rows, totals, "label", by="vec_id").select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
