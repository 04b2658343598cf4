"""Which documents may teach a model, and which are held out to judge it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for one document in ``folds``, by the CRC-32 of its id as text; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def bounded_sample(rows: DataFrame, order: Column, most: int) -> DataFrame:
    """At most ``most`` rows, spread evenly: those whose ``order`` hashes lowest."""
    return rows.orderBy(F.xxhash64(order), order).limit(most)
