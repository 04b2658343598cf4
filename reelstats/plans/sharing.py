"""A ratings dataset that others may study: no user ids, no exact times, no rare users or movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.relational import spread_join
from reelstats.session import new_workdir
from reelstats.sources.files import publish_table
from reelstats.sources.folders import OWN


#: So many ids may be sent whole to all machines.
FEW = 1 << 19


def without(rows: DataFrame, ids: DataFrame, key: str, by: str) -> DataFrame:
    """``rows`` without those whose ``key`` is among ``ids``. The rows stay where they are if there are few ids."""
    if ids.count() <= FEW:
        return rows.join(F.broadcast(ids), key, "left_anti")
    return spread_join(rows, ids, key, by=by, how="left_anti")


def often_rated(current: DataFrame, min_ratings: int, folder: str) -> DataFrame:
    """The largest part of ``current`` in which every user and every movie has ``min_ratings`` rows.

    Leaving out a user can leave a movie short and the reverse, so users and
    movies are looked through in turn until neither has rare ones. The rows are
    stored once, in the new folder ``folder``, and each turn adds only the ids
    that it leaves out. The result reads from there.
    """
    spark = current.sparkSession
    OWN.add(folder, folder)
    current.write.parquet(f"{folder}/rows")
    kept = rows = spark.read.schema(current.schema).parquet(f"{folder}/rows")
    key, other, turn, complete = "user_id", "movie_id", 0, 0
    while complete < 2:
        rare = kept.groupBy(key).count().filter(F.col("count") < min_ratings).select(key)
        rare.write.parquet(f"{folder}/{key}/turn={turn}")
        ids = {name: spark.read.schema(f"{name} long").parquet(f"{folder}/{name}/turn=*") for name in (key, other)[:turn + 1]}
        complete = complete + 1 if spark.read.schema(rare.schema).parquet(f"{folder}/{key}/turn={turn}").isEmpty() else 1
        kept = rows
        for name, gone in ids.items():
            kept = without(kept, gone, name, by=other if name == key else key)
        key, other, turn = other, key, turn + 1
    return kept.select(*current.columns)


def release_ratings(spark: SparkSession, current: DataFrame, secret: str, warehouse: str, min_ratings: int = 20) -> DataFrame:
    """Store the shareable ratings as table ``shared.ratings`` and return it.

    ``current`` has one rating per user and movie. A user's token is the same
    everywhere and can't be traced back without ``secret``, which is not stored;
    use a long random one. Rows are sorted by token, so that their order tells
    nothing about ids or times.
    """
    folder = new_workdir(spark, "often-rated")
    kept = often_rated(current.select("user_id", "movie_id", "rating", "rating_ts"), min_ratings, folder)
    # Tokens are sorted as bytes, half as long as their text and in the same order.
    token = F.unhex(F.sha2(F.concat(F.lit(secret + ":"), F.col("user_id").cast("string")), 256))
    shared = kept.select(token.alias("token"), "movie_id", "rating", F.trunc("rating_ts", "month").alias("rating_month"))
    text = F.lower(F.hex("token")).alias("user_token")
    path = publish_table(spark, shared.orderBy("token", "movie_id").select(text, "movie_id", "rating", "rating_month"),
                         "shared", "ratings", warehouse)
    OWN.discard(spark, folder)
    return spark.read.parquet(path)
