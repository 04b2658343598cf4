"""How sure the ranking of movies is, by ranking them again under random weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import stored

#: Movies whose redraws are ranked at a time.
ROWS = 512
DRAWN = "movie_id long, redraw int, mean double, weight long, mean_low double, mean_high double"


def redraw(movie: int, values: np.ndarray, counts: np.ndarray, redraws: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Weighted means and sums of weights of one movie, the same for every run and cluster.

    Each rating weighs a Poisson number with mean 1. The weights of all ratings
    with one value add up to a Poisson number with their count as mean, so one
    draw for each value stands for all of its ratings.
    """
    weights = np.random.default_rng([seed, movie % (1 << 64)]).poisson(counts, (redraws, len(counts)))
    total = weights.sum(axis=1)
    return np.where(total > 0, weights @ values / np.maximum(total, 1), np.nan), total


def rounded(mean: np.ndarray) -> np.ndarray:
    """Two decimals, halves away from zero; movies without weight go last."""
    scaled = np.nan_to_num(mean, nan=-1.0) * 100
    whole = np.floor(scaled)
    return (whole + (scaled - whole >= 0.5)) / 100


def top_movies_confidence(ratings: DataFrame, min_ratings: int = 20, k: int = 10, redraws: int = 1000,
                          seed: int = 1) -> DataFrame:
    """For each movie with ``min_ratings``, how often it is among the ``k`` best and where its mean lies.

    Ratings are counted by movie and value first; the redraws work on these
    counts alone. A task passes on only the ``k`` best of its movies in each
    redraw. With 1,000 redraws the share has a standard error of at most 0.016.
    """
    values = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    movies = (values.groupBy("movie_id").agg(
        F.sum("n").alias("total_ratings"), (F.sum(F.col("rating") * F.col("n")) / F.sum("n")).alias("avg_rating"),
        F.array_sort(F.collect_list(F.struct("rating", "n"))).alias("votes")).filter(F.col("total_ratings") >= min_ratings))
    movies = stored(movies, "rating-counts")

    def best(ids: np.ndarray, means: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """The ``k`` best movies of each redraw; all three are by redraw and movie."""
        order = np.lexsort((ids, -weights, -means), axis=-1)[:, :k]
        return [np.take_along_axis(x, order, axis=1) for x in (ids, means, weights)]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("movie_id", pa.int64()), ("redraw", pa.int32()), ("mean", pa.float64()), ("weight", pa.int64()),
                            ("mean_low", pa.float64()), ("mean_high", pa.float64())])
        top = [np.zeros((redraws, 0), kind) for kind in (np.int64, np.float64, np.int64)]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = part["movie_id"].to_pylist()
                drawn = [redraw(movie, np.array([v["rating"] for v in votes]), np.array([v["n"] for v in votes]), redraws, seed)
                         for movie, votes in zip(ids, part["votes"].to_pylist(), strict=True)]
                means, weights = (np.stack(x, axis=1) for x in zip(*drawn, strict=True))
                low, high = np.nanquantile(means, [0.025, 0.975], axis=0)
                none = pa.nulls(len(ids))
                yield pa.RecordBatch.from_arrays([x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in
                                                  zip([ids, none, none, none, low, high], schema, strict=True)], schema=schema)
                both = zip(top, (np.tile(ids, (redraws, 1)), rounded(means), weights), strict=True)
                top = best(*[np.concatenate(x, axis=1) for x in both])
        number = np.repeat(np.arange(redraws), top[0].shape[1])
        none = pa.nulls(len(number), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(top[0].ravel()), pa.array(number, pa.int32()), pa.array(top[1].ravel()),
                                          pa.array(top[2].ravel()), none, none], schema=schema)

    drawn = stored(movies.select("movie_id", "votes").mapInArrow(draw, DRAWN), "redraws")
    place = Window.partitionBy("redraw").orderBy(F.col("mean").desc(), F.col("weight").desc(), "movie_id")
    leading = (drawn.filter("redraw IS NOT NULL").withColumn("place", F.row_number().over(place)).filter(F.col("place") <= k)
               .groupBy("movie_id").agg((F.count(F.lit(1)) / redraws).alias("share")))
    ranges = drawn.filter("redraw IS NULL").select("movie_id", "mean_low", "mean_high")
    return (movies.join(ranges, "movie_id").join(leading, "movie_id", "left").select(
        "movie_id", "total_ratings", "avg_rating", F.coalesce("share", F.lit(0.0)).alias("top10_share"), "mean_low", "mean_high"))
