"""Find benchmark items in documents, with a bounded number of edits.

An item that occurs with at most ``k`` edits, cut into ``k + 1`` pieces, has at
least one piece that no edit touched. So exact hits of pieces show every place
worth a look, and a bit-parallel edit distance decides there. The same holds for
halves of an item with half of the edits, so ever larger parts around a hit are
compared, and most chance hits end with the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: One edit is allowed for so many characters, and pieces have at least PIECE characters.
PER_EDIT, PIECE = 10, 8
#: Characters of items that one search holds; more items are searched in several parts.
PART = 20_000_000
MATCHES = "array<struct<item:int,distance:int>>"


def plain(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def budget(length: int) -> int:
    """Edits allowed in an item of the given length."""
    return max(0, min(length // PER_EDIT, length // PIECE - 1))


def least_distance(item: dict[str, int], length: int, text: str) -> int:
    """Least edit distance between an item and any stretch of ``text``, after Myers.

    ``item`` maps characters to the bits of their positions. The numbers hold a
    whole column of the distance table, as steps up and down.
    """
    mask, top = (1 << length) - 1, 1 << (length - 1)
    up, down, distance = mask, 0, length
    best = length
    for character in text:
        match = item.get(character, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise = down | ~(diagonal | up) & mask
        fall = diagonal & up
        distance += bool(rise & top) - bool(fall & top)
        best = min(best, distance)
        rise, fall = rise << 1, fall << 1
        up = (fall | ~(diagonal | rise)) & mask
        down = diagonal & rise & mask
    return best


def widening(begin: int, end: int, edits: int) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """Cut a stretch of an item into ``edits + 1`` pieces.

    Yields each piece's begin and end with the parts around it, the smallest
    first: begin, end and the edits allowed. Two halves share one edit less than
    the whole has: if both had more than their share, the whole would have too many.
    """
    if not edits:
        yield begin, end, []
        return
    left = (edits - 1) // 2
    middle = begin + (end - begin) * (left + 1) // (edits + 1)
    for half in ((begin, middle, left), (middle, end, edits - 1 - left)):
        for first, last, around in widening(*half):
            yield first, last, [*around, (begin, end, edits)]


def positions(text: str) -> dict[str, int]:
    """Each character with the bits of its positions."""
    bits: dict[str, int] = {}
    for at, character in enumerate(text):
        bits[character] = bits.get(character, 0) | 1 << at
    return bits


class Search:
    """Looks for a fixed set of items in texts."""

    def __init__(self, items: tuple[str, ...]):
        self.items = items
        self.bits: dict[tuple[int, int, int], dict[str, int]] = {}
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list] = {}
        for number, item in enumerate(items):
            for begin, end, around in widening(0, len(item), budget(len(item))) if item else ():
                places.setdefault(item[begin:end], []).append((number, begin, around))
        for piece, at in places.items():
            self.pieces.add_word(piece, (len(piece), at))
        self.pieces.make_automaton()

    def matches(self, text: str | None) -> list[tuple[int, int]]:
        """Items within their budget of edits, each with the least distance of a place that a piece led to."""
        text = plain(text)
        found: dict[int, int] = {}
        for last, (size, places) in self.pieces.iter(text) if len(self.pieces) else ():
            for number, offset, around in places:
                if found.get(number) != 0:
                    distance = self._distance(number, last + 1 - size - offset, around, text)
                    if distance is not None:
                        found[number] = min(distance, found.get(number, distance))
        return sorted(found.items())

    def _distance(self, number: int, start: int, around: list[tuple[int, int, int]], text: str) -> int | None:
        """Distance of an item that would begin at ``start``; none if a part around the piece has too many edits."""
        item = self.items[number]
        if start >= 0 and text.startswith(item, start):
            ends = text[start - 1:start] + text[start + len(item):start + len(item) + 1]
            whole = around or not any(x.isalnum() for x in ends)  # short items don't count within longer words
            return 0 if whole else None
        distance = None
        for begin, end, edits in around:
            bits = self.bits.get((number, begin, end))
            if bits is None:
                bits = self.bits[number, begin, end] = positions(item[begin:end])
            stretch = text[max(0, start + begin - edits):max(0, start + end + edits)]
            distance = least_distance(bits, end - begin, stretch)
            if distance > edits:
                return None
        return distance


@lru_cache(maxsize=4)
def search(items: tuple[str, ...]) -> Search:
    """One search for each set of items and worker process."""
    return Search(items)


def benchmark_matches(text: Column, items: tuple[str, ...]) -> Column:
    """Numbers of the items (already :func:`plain`) that occur in a text, with their distances."""

    @F.pandas_udf(MATCHES)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = search(items)
        for texts in batches:
            yield pd.Series([[{"item": n, "distance": d} for n, d in finder.matches(x)] for x in texts], dtype=object)

    return of(text)


def item_parts(benchmark: DataFrame) -> Iterator[tuple[list, tuple[str, ...]]]:
    """Ids and plain texts of ``benchmark(item_id, text)``, in parts of about ``PART`` characters."""
    rows = benchmark.select("item_id", "text").filter("length(trim(text)) > 0")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // PART + 1
    for part in range(parts):
        own = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct()
        found = sorted(((r.item_id, plain(r.text)) for r in own.collect()), key=lambda x: (x[0] is None, x))
        if found:
            yield [x[0] for x in found], tuple(x[1] for x in found)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in ``docs(doc_id, text)``: ``doc_id, item_id, distance``.

    Letter case and the kind and amount of white space don't count. Null and
    empty texts match nothing; repeated rows are reported each.
    """
    found = None
    for ids, items in item_parts(benchmark):
        names = F.array(*map(F.lit, ids)).cast(f"array<{benchmark.schema['item_id'].dataType.simpleString()}>")
        hit = (docs.select("doc_id", F.explode(benchmark_matches(F.col("text"), items)).alias("hit"))
               .select("doc_id", F.get(names, F.col("hit.item")).alias("item_id"), F.col("hit.distance").alias("distance")))
        found = hit if found is None else found.union(hit)
    if found is None:
        return docs.select("doc_id", F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"),
                           F.lit(0).alias("distance")).limit(0)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item occurs; columns stay as they are."""
    for _, items in item_parts(benchmark):
        docs = docs.filter(F.size(benchmark_matches(F.col("text"), items)) == 0)
    return docs


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents: ``doc_id, item_id, distance``."""
    return leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
