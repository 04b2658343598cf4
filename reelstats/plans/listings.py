"""What the raw exports and the catalog list: a profile of every column, and films listed under several ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelstats.operators.relational import spread_join, union_all
from reelstats.session import stored


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct values, the most frequent value and the range of every column.

    Nothing is cleaned first. Each column is reduced to its values with their
    counts, so a value that fills most rows is combined before the shuffle, and
    only that column is read.
    """
    return union_all([_profile(df, table, name) for table, df in tables.items() for name in df.columns])


def _profile(df: DataFrame, table: str, name: str) -> DataFrame:
    text = isinstance(df.schema[name].dataType, StringType)
    values = df.select(F.col(f"`{name}`").alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    present = F.when(F.col("v").isNotNull(), F.col("n"))
    length, number = (F.length("v"), F.lit(None)) if text else (F.lit(None), F.col("v"))
    return values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("v").alias("n_distinct"),
        F.coalesce(F.max(present), F.lit(0)).alias("top_count"),
        F.max_by(F.col("v").cast("string"), present).alias("top_value"),
        F.min(length).cast("int").alias("min_length"), F.max(length).cast("int").alias("max_length"),
        F.min(number).cast("double").alias("min_number"), F.max(number).cast("double").alias("max_number"),
    ).select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), "*")


def match_title(title: str) -> F.Column:
    """A title for comparison: lower case, its article in front, only letters and digits between single spaces."""
    fronted = F.regexp_replace(F.lower(title), r"(?s)^(.*), (the|an|a)\z", "$2 $1")
    return F.trim(F.regexp_replace(fronted, r"[^\p{L}\p{M}\p{Nd}]+", " "))


def merged_films(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Films catalogued under several ids, with the rating figures of all their ids together.

    Rows with the same :func:`match_title` and release year are one film. An id
    listed under two titles counts for both. Films without ratings have zeros.
    """
    film = ["match_title", "release_year"]
    listed = (movies.select(F.col("movie_id").cast("bigint").alias("movie_id"), match_title("title").alias("match_title"),
                            "release_year").dropna().filter("match_title <> ''"))
    films = (listed.groupBy(*film).agg(F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
             .filter(F.size("movie_ids") > 1))
    rated = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    ids = films.select(*film, F.explode("movie_ids").alias("movie_id"))
    sums = [F.sum("n").alias("n"), F.sum("s").alias("s")]
    figures = (spread_join(rated, ids, "movie_id", by="user_id").groupBy(*film, "user_id").agg(*sums)
               .groupBy(*film).agg(*sums, F.count(F.lit(1)).alias("n_users")))
    return films.join(figures, film, "left").select(
        *film, "movie_ids", F.coalesce("n", F.lit(0)).alias("total_ratings"),
        F.coalesce("n_users", F.lit(0)).alias("n_users"), (F.col("s") / F.col("n")).alias("avg_rating"))


#: Titles of fewer characters are found by leaving out characters anywhere, longer ones by their first and last part.
LONG, PART = 40, 20


def allowed_edits(length: Column) -> Column:
    """How many characters may differ in titles of this length."""
    return F.when(length >= 10, 2).when(length >= 5, 1).otherwise(0)


def spellings(title: Column) -> Column:
    """Hashes of which two titles that differ by no more than the allowed edits share at least one.

    Titles that differ by two characters become equal when at most two are left
    out of each. In a long title, at most one edit is in the first or in the last
    part, so leaving out one character there is enough. Titles near the limit
    between short and long have the hashes of both kinds.
    """
    length = F.length(title)
    without = lambda text, i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    hashes = lambda c, kind="": F.xxhash64(c, F.lit(kind))
    places = lambda first, last: F.sequence(first, F.greatest(first, last))
    one = F.transform(places(F.lit(1), length), lambda i: hashes(without(title, i)))
    two = F.flatten(F.transform(places(F.lit(1), length), lambda i: F.transform(
        places(i, length - 1), lambda j: hashes(without(without(title, i), j)))))

    def end(text: Column, kind: str) -> Column:
        start = lambda c: F.substring(c, 1, PART - 1)
        return F.transform(F.sequence(F.lit(1), F.lit(PART)), lambda i: hashes(start(without(text, i)), kind))

    edits = allowed_edits(length)
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(
        F.when(length < LONG + 2, F.array(hashes(title))).otherwise(none),
        F.when((length < LONG + 2) & (edits >= 1), one).otherwise(none),
        F.when((length < LONG + 2) & (edits >= 2), two).otherwise(none),
        F.when(length >= LONG - 2, F.concat(end(title, "first"), end(F.reverse(title), "last"))).otherwise(none)))


def near_duplicate_films(movies: DataFrame) -> DataFrame:
    """Pairs of catalog ids whose titles differ by a typo or whose years by one: ``movie_a, movie_b, distance, year_gap``.

    Titles are compared as :func:`match_title` gives them, and only where they
    share one of their :func:`spellings`, so the work grows with the different
    titles and their misspellings, not with all pairs. Years and ids are looked
    up for similar titles alone. Pairs that :func:`merged_films` reports are left out.
    """
    film = ["match_title", "release_year"]
    listed = stored(movies.select(F.col("movie_id").cast("bigint").alias("movie_id"), match_title("title").alias("match_title"),
                                  "release_year").dropna().filter("match_title <> ''").distinct(), "catalog-films")
    titles = stored(listed.select("match_title").distinct().withColumn("number", F.monotonically_increasing_id()), "titles")
    # A title takes far longer to spell than to read, so titles are dealt to all cores first.
    spelt = (titles.repartition(4 * movies.sparkSession.sparkContext.defaultParallelism)
             .select("number", F.explode(spellings(F.col("match_title"))).alias("spelling")))
    pairs = (spelt.withColumnRenamed("number", "a").join(spelt.withColumnRenamed("number", "b"), "spelling")
             .filter("a < b").select("a", "b").distinct())
    named = lambda side: titles.select(F.col("number").alias(side), F.col("match_title").alias(f"title_{side}"))
    shorter = F.least(F.length("title_a"), F.length("title_b"))
    similar = (pairs.join(named("a"), "a").join(named("b"), "b").withColumn("distance", F.levenshtein("title_a", "title_b"))
               .filter(F.col("distance") <= allowed_edits(shorter)).select("title_a", "title_b", "distance"))
    same = titles.select(F.col("match_title").alias("title_a"), F.col("match_title").alias("title_b"), F.lit(0).alias("distance"))
    ids = lambda side: listed.select(F.col("match_title").alias(f"title_{side}"), F.col("release_year").alias(f"year_{side}"),
                                     F.col("movie_id").alias(f"id_{side}"))
    years = F.when(F.col("title_a") == F.col("title_b"), F.array(F.lit(1))).otherwise(F.array(*map(F.lit, (-1, 0, 1))))
    matched = (similar.unionByName(same).join(ids("a"), "title_a").withColumn("gap", F.explode(years))
               .withColumn("year_b", F.col("year_a") + F.col("gap")).join(ids("b"), ["title_b", "year_b"])
               .withColumn("year_gap", F.abs("gap")).filter("id_a <> id_b"))
    best = F.min(F.struct("distance", "year_gap")).alias("best")
    matched = matched.groupBy(F.least("id_a", "id_b").alias("movie_a"), F.greatest("id_a", "id_b").alias("movie_b")).agg(best)
    films = lambda name: listed.groupBy(F.col("movie_id").alias(name)).agg(F.collect_set(F.struct(*film)).alias(f"films_{name}"))
    return (matched.join(films("movie_a"), "movie_a").join(films("movie_b"), "movie_b")
            .filter(~F.arrays_overlap("films_movie_a", "films_movie_b")).select("movie_a", "movie_b", "best.*"))
