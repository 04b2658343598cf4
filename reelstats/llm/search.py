"""Exact nearest vectors by integer inner product.

Vectors and queries are dealt into a grid of cells of bounded size. Within a
cell, every component of a query adds its products with the components of all
vectors to their scores. The best of each cell are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

ROWS, QUERIES = 8192, 1024


def whole_components(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The components that aren't zero: row, dimension and ``floor(256 * x)``."""
    lists = vectors.combine_chunks()
    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    value = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * 256).astype(np.int64)
    row = np.repeat(np.arange(len(size)), size)
    dimension = np.arange(len(value)) - np.repeat(np.cumsum(size) - size, size)
    kept = value != 0
    return row[kept], dimension[kept], value[kept]


def postings(vectors: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each dimension, the rows that have it and their weights."""
    row, dimension, value = whole_components(vectors)
    order = np.argsort(dimension, kind="stable")
    names, start = np.unique(dimension[order], return_index=True)
    return {int(n): (row[part], value[part]) for n, part in zip(names, np.split(order, start[1:]), strict=bool(len(names)))}


def best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(score) > k:
        near = np.flatnonzero(score >= np.partition(score, -k)[-k])
    else:
        near = np.arange(len(score))
    return near[np.lexsort((ids[near], -score[near]))[:k]]


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest scores for each row of ``queries``.

    Both have ``vec_id, embedding``. Returns ``query_id, rank, vec_id, score``;
    rows with the query's own id are left out, ties go to the smaller id. Rows
    without an id, or whose vector is null or holds a component that is null or
    not finite, take no part. Missing components of shorter vectors count as
    zero. Of queries with the same id the smallest vector counts. Scores must
    fit 64 bits.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors, queries = (t.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~broken) for t in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks, batches = vectors.count() // ROWS + 1, queries.count() // QUERIES + 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.select("*", deal(batches).alias("batch"), each(blocks).alias("block"))
    right = vectors.select("*", each(batches).alias("batch"), deal(blocks).alias("block"))

    def score(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids = vectors["vec_id"].to_numpy()
        weights = postings(vectors["embedding"])
        row, dimension, value = whole_components(queries["embedding"])
        start = np.searchsorted(row, np.arange(queries.num_rows + 1))
        out = []
        for n, query in enumerate(queries["vec_id"].to_numpy()):
            total = np.zeros(len(ids), dtype=np.int64)
            for at in range(start[n], start[n + 1]):
                rows, weight = weights.get(int(dimension[at]), (None, None))
                if rows is not None:
                    total[rows] += weight * value[at]
            others = np.flatnonzero(ids != query)
            chosen = others[best(total[others], ids[others], k)]
            out.append(np.stack([np.full(len(chosen), query), ids[chosen], total[chosen]]))
        found = np.concatenate(out, axis=1) if out else np.zeros((3, 0), dtype=np.int64)
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})

    found = (left.groupBy("block", "batch").cogroup(right.groupBy("block", "batch"))
             .applyInArrow(score, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of each one whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_scores(vectors, vectors.filter(F.col("vec_id") % every == 0))
