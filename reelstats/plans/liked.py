"""Movies that are liked together: rules of the form "liked A and B, so likes C"."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import stored

#: Users whose likes are multiplied at a time.
ROWS = 2048
#: Counters that a task may hold while it counts threes; more are counted in further passes.
CELLS = 1 << 25


def like_rows(batches: Iterator[pa.RecordBatch], n_movies: int) -> Iterator[np.ndarray]:
    """Who likes what, as 0 and 1 by user and movie, for some users at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            lists = batch["liked"].slice(at, ROWS)
            size = lists.value_lengths().to_numpy(zero_copy_only=False)
            likes = np.zeros((len(size), n_movies), np.float32)
            likes[np.repeat(np.arange(len(size)), size), lists.flatten().to_numpy(zero_copy_only=False)] = 1
            yield likes


def pair_counter(n_movies: int) -> Callable:
    """Counts the users that like both movies of each pair."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_movies, n_movies), np.int64)
        for likes in like_rows(batches, n_movies):
            total += (likes.T @ likes).astype(np.int64)
        a, b = np.nonzero(np.triu(total, 1))
        yield pa.RecordBatch.from_pydict({"a": a, "b": b, "n": total[a, b]})

    return count


def triple_counter(n_movies: int, partners: dict[int, np.ndarray]) -> Callable:
    """Counts the users that like a movie and any two of its ``partners``, which have higher numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {a: np.zeros((len(others), len(others)), np.int64) for a, others in partners.items()}
        for likes in like_rows(batches, n_movies):
            for a, others in partners.items():
                theirs = likes[likes[:, a] > 0][:, others]
                total[a] += (theirs.T @ theirs).astype(np.int64)
        for a, others in partners.items():
            b, c = np.nonzero(np.triu(total[a], 1))
            yield pa.RecordBatch.from_pydict({"a": np.full(len(b), a), "b": others[b], "c": others[c], "n": total[a][b, c]})

    return count


def passes(partners: dict[int, np.ndarray], cells: int = CELLS) -> list[dict[int, np.ndarray]]:
    """Deal movies into passes whose counters fit into a task."""
    parts, free = [], 0
    for a, others in partners.items():
        if not parts or len(others) ** 2 > free:
            parts.append({})
            free = cells
        parts[-1][a] = others
        free -= len(others) ** 2
    return parts


def liked_together_rules(current: DataFrame, min_support: float = 0.02, liked: float = 4) -> DataFrame:
    """Rules from all threes of movies that at least ``min_support`` of the users like.

    ``current`` has one rating per user and movie. Only movies, then pairs, with
    enough users can be part of such a three, so each step counts fewer
    candidates. Their number doesn't grow with the data: with a support of 2%
    there are at most 50 times as many movies as an average user likes. Users are
    counted as products of 0/1 tables, so no pair or three is written out per
    user, and active users cost no more than others.
    """
    spark = current.sparkSession
    users = current.select("user_id").distinct().count()
    least = max(1, math.ceil(Fraction(str(min_support)) * users))
    likes = current.filter(F.col("rating") >= liked).select("user_id", "movie_id")
    popular = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    movies = sorted((r["movie_id"], r["n"]) for r in popular.collect())
    numbers = spark.createDataFrame([(m, i, n) for i, (m, n) in enumerate(movies)], "movie_id long, i int, n_suggested long")
    lists = stored(likes.join(F.broadcast(numbers), "movie_id").groupBy("user_id").agg(F.collect_list("i").alias("liked"))
                   .select("liked"), "liked-movies")

    enough = lambda counts: counts.filter(F.col("n") >= least)
    pairs = enough(lists.mapInArrow(pair_counter(len(movies)), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")))
    pairs = stored(pairs, "liked-pairs")
    partners: dict[int, list[int]] = {}
    for a, b in sorted((r["a"], r["b"]) for r in pairs.select("a", "b").collect()):
        partners.setdefault(a, []).append(b)
    threes = spark.createDataFrame([], "a long, b long, c long, n long")
    for part in passes({a: np.array(others) for a, others in partners.items() if len(others) > 1}):
        threes = threes.union(lists.mapInArrow(triple_counter(len(movies), part), threes.schema))
    threes = enough(threes.groupBy("a", "b", "c").agg(F.sum("n").alias("n")))

    choice = lambda a, b, c: F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(c).alias("c"))
    rules = threes.select("n", F.explode(F.array(choice("a", "b", "c"), choice("a", "c", "b"), choice("b", "c", "a"))).alias("r"))
    id_of = lambda name, out: F.broadcast(numbers.select(F.col("i").cast("long").alias(name), F.col("movie_id").alias(out)))
    return (rules.select("r.*", F.col("n").alias("n_users")).join(pairs, ["a", "b"])
            .join(id_of("a", "liked_a"), "a").join(id_of("b", "liked_b"), "b")
            .join(F.broadcast(numbers.select(F.col("i").cast("long").alias("c"), F.col("movie_id").alias("suggested_id"),
                                             "n_suggested")), "c")
            .withColumn("confidence", F.col("n_users") / F.col("n"))
            .select("liked_a", "liked_b", "suggested_id", "n_users", "confidence",
                    (F.col("confidence") / (F.col("n_suggested") / F.lit(users))).alias("lift")))
