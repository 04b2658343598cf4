"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits and changes little when a text changes little. Texts
whose fingerprints differ in few bits are linked, and chains of links form
groups. Close fingerprints are found through anchor points: each fingerprint
goes to every anchor near it, and only fingerprints that meet at an anchor are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from reelstats.llm.components import connected_components
from reelstats.llm.covering import GOLAY, HAMMING, Anchors, close_links
from reelstats.session import stored

SEED = 42
#: From this many different fingerprints on, a third block multiplies the anchors by 2,048.
MANY = 1 << 20


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text, as a signed 64-bit number.

    A-Z are lower-cased, words are runs of other characters than ASCII white
    space. Each run of ``shingle`` words counts, repeats included; a shorter
    text is one shingle. A bit is set if over half of the shingles' hashes have
    it. Null and texts without words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begin = np.r_[0, end[:-1] + 1]
    span = min(shingle, len(words)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in
                       zip(begin[:len(begin) - span].tolist(), end[span:].tolist(), strict=True)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """:func:`simhash` of a text column."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(x, shingle) for x in batch], dtype="int64")

    return of(text)


def fingerprint_links(fingerprints: DataFrame, max_bits: int, many: int = MANY) -> DataFrame:
    """Links ``a, b`` that connect different fingerprints at most ``max_bits`` bits apart.

    ``fingerprints`` has one column of different values. The number of anchors
    follows their count, so that few unrelated ones meet at an anchor.
    """
    count = fingerprints.count()
    codes = [GOLAY, GOLAY, HAMMING] if count >= many else [GOLAY, GOLAY]

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(codes, max_bits)
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 2000):
                part = values[at:at + 2000]
                anchor, row = anchors.near(part)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row])], ["anchor", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, value in whole_groups(batches):
            links = close_links(anchor, value, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return (fingerprints.repartition(count // 50_000 + 1).mapInArrow(replicate, "anchor long, value long")
            .repartition("anchor").sortWithinPartitions("anchor", "value")
            .mapInArrow(compare, "a long, b long").distinct())


def whole_groups(batches: Iterator[pa.RecordBatch],
                 rows: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted batches so that no anchor's rows are torn apart."""
    keys: list[np.ndarray] = []
    values: list[np.ndarray] = []
    held = 0
    for batch in batches:
        key, value = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(key):
            continue
        cut = int(np.searchsorted(key, key[-1]))
        if held >= rows and (cut or keys[-1][-1] != key[0]):
            yield np.concatenate([*keys, key[:cut]]), np.concatenate([*values, value[:cut]])
            keys, values, held, key, value = [], [], 0, key[cut:], value[cut:]
        keys.append(key)
        values.append(value)
        held += len(key)
    if held:
        yield np.concatenate(keys), np.concatenate(values)


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, many: int = MANY) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` by chains of close fingerprints.

    Returns one row for each input row, its other columns kept: ``doc_id``, the
    others but ``text``, ``simhash`` (long), ``group``, the group's smallest
    fingerprint, and ``component_id``, its smallest ``doc_id`` (null if no row
    of it has one). Copies share a
    fingerprint and are compared as one, so only different fingerprints grow
    the work. Null, empty and wordless texts all have fingerprint zero and are
    linked like any other. Repeated rows and ids stay, each with its group.
    Columns of ``docs`` that are named like a result are replaced by it.
    """
    marked = stored(docs.drop("group", "component_id").withColumn("simhash", fingerprint(F.col("text"), shingle)).drop("text"), "fingerprints")
    single = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "fingerprint-ids")
    labels = connected_components(fingerprint_links(single.select("simhash"), max_bits, many))
    linked = stored(labels.join(single, F.col("node") == F.col("simhash")).select("simhash", "label", "first_id"),
                    "linked")
    smallest = stored(linked.groupBy("label").agg(F.min("first_id").alias("least_id")), "group-ids")
    grouped = stored(single.join(linked.join(smallest, "label").select("simhash", "label", "least_id"),
                                 "simhash", "left")
                     .select("simhash", F.coalesce("label", "simhash").alias("group"),
                             F.coalesce("least_id", "first_id").alias("component_id")), "groups")
    return marked.join(grouped, "simhash")


def one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the smallest ``doc_id`` stays.

    Where that id or a null id repeats within a group, one of its rows stays.
    Columns and their order are those of ``docs``.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    groups = near_duplicates(rows.select("row", "doc.doc_id", "doc.text"), shingle, max_bits)
    kept = (groups.groupBy("group")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
            .select(F.col("first.row").alias("row")))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents: ``doc_id, fingerprint, component_id``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
