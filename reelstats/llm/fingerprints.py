"""Short fingerprints of texts that tell how alike two texts are.

One-permutation MinHash: every run of five words is hashed once and falls into
one of 256 bins, which keeps its smallest hash. An empty bin takes over the hash
of another one, found by its own fixed order of all bins; so two texts agree in
a bin as often as their runs of words overlap, however short they are. Four bits
of each bin are stored. Bits of different hashes agree by chance once in 16
times, which :func:`likeness` takes off again.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE = 5
BINS, BITS = 256, 4
#: A hash is stored as its bin followed by this many further bits. All of them set marks an empty bin.
REST = 46
EMPTY = (1 << REST) - 1
#: The first places in a bin's order are tried one by one; beyond them, all filled bins are compared.
TRIES = 8

# Bin i looks into bins START[i], START[i] + STEP[i], START[i] + 2 * STEP[i] ... (mod BINS); odd steps reach all.
_random = Random(5)
START = [_random.randrange(BINS) for _ in range(BINS)]
STEP = [_random.randrange(1, BINS, 2) for _ in range(BINS)]


def _table(numbers: list[int]) -> Column:
    return F.array(*map(F.lit, numbers))


def with_fingerprint(rows: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name``, an array of 16 longs.

    Texts are lower-cased; words are runs of other characters than ASCII white
    space. A text of fewer than five words is one run. Null and texts without
    words share a fingerprint of their own. Equal texts have equal fingerprints.
    Other columns stay; an existing column ``name`` is replaced.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0))
    rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != name]).alias("row"),
                       F.transform(words, lambda w: F.xxhash64(w)).alias("_words"))
    later = lambda i: [F.get("_words", i + n) for n in range(1, SHINGLE)]
    runs = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - SHINGLE + 1, F.lit(1)))
    hashes = F.transform(runs, lambda w, i: F.shiftrightunsigned(F.xxhash64(w, *later(i)), 64 - REST - 8))
    ends = _table([(i << REST) | EMPTY for i in range(BINS)])
    rows = rows.withColumn("_words", F.sort_array(F.concat(hashes, ends)))
    bin_of = lambda x: F.shiftright(x, REST)
    least = F.filter("_words", lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get("_words", i - 1))))
    rows = rows.withColumn("_words", F.transform(least, lambda x: F.when(x.bitwiseAND(F.lit(EMPTY)) != EMPTY, x)))
    rows = rows.withColumn("_filled", F.array_compact("_words"))
    tried = _table([(START[i] + n * STEP[i]) % BINS for i in range(BINS) for n in range(TRIES)])
    start, back = _table(START), _table([pow(step, -1, BINS) for step in STEP])

    def nearest(i: Column) -> Column:
        """The filled bin that comes first in the order of bin ``i``."""
        place = lambda x: ((bin_of(x) - F.get(start, i)) * F.get(back, i)).bitwiseAND(F.lit(BINS - 1))
        first = F.array_min(F.transform("_filled", lambda x: F.shiftleft(place(x), REST + 8).bitwiseOR(x)))
        return first.bitwiseAND(F.lit((1 << REST + 8) - 1))

    full = F.transform("_words", lambda x, i: F.coalesce(
        x, *[F.get("_words", F.get(tried, i * TRIES + n)) for n in range(TRIES)], nearest(i)))
    # The bin's number takes part, so that two bins with the same hash agree by chance independently.
    rows = rows.withColumn("_words", F.transform(full, lambda x, i: F.xxhash64(x, i).bitwiseAND(F.lit((1 << BITS) - 1))))
    each = 64 // BITS
    packed = F.array(*[F.aggregate(
        F.slice("_words", at, each), F.lit(0).cast("long"), lambda done, x: F.shiftleft(done, BITS).bitwiseOR(x))
        for at in range(1, BINS, each)])
    return rows.select("row.*", packed.alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the runs of words in either text that are in both, from 0 to 1.

    The standard error is at most 0.034. Null if a fingerprint is null.
    """
    def unequal(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        for n in (1, 2):
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, n))
        return F.bit_count(differ.bitwiseAND(F.lit(0x1111111111111111)))

    total = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda done, n: done + n)
    chance = 2.0 ** -BITS
    return F.greatest((1 - total / F.lit(BINS) - chance) / (1 - chance), F.lit(0.0))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 256 hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")
