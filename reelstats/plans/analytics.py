"""Analyses over the unified ratings and the cleaned catalog.

Where ratings meet the catalog, they are first reduced by (movie, key) so
the join and any genre fan-out see one row per movie and key instead of one
per rating. Rankings within groups use a window with a row-number limit,
which Spark plans with a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import (
    MONTH_ABBREVIATIONS,
    month_of,
    parse_timestamp,
    round_scaled,
    split_literal,
    strip_year,
    to_text,
    trailing_year,
    trim_spaces,
    year_count,
    year_of,
)
from reelstats.operators.moments import mean_of, merged_moments, partial_moments, stddev_of
from reelstats.operators.relational import resolve, spread_join, union_all
from reelstats.plans.marts import genre_bridge
from reelstats.plans.staging import NO_GENRES, UNIFIED_COLUMNS
from reelstats.sources.raw import ADDITIONAL, HISTORY

DAY_MICROS = 86_400 * 1_000_000


# ---------------------------------------------------------------- genres

def row_genres(col: str = "genres") -> Column:
    """The distinct non-empty genre tokens of one row, as an array."""
    tokens = F.array_distinct(split_literal(col, "|"))
    return F.filter(tokens, lambda t: t != "")


def listed(df: DataFrame, col: str = "genres") -> DataFrame:
    return df.filter(F.col(col).isNotNull() & (F.col(col) != NO_GENRES))


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id bigint, genre) per bridge row, for joining ratings."""
    return genre_bridge(movies).select(F.col("movie_id").cast("bigint").alias("movie_id"), "genre")


def rating_genre_groups(ratings: DataFrame, movies: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Rating-genre rows grouped by genre and ``keys``: n and sum of ratings.

    Ratings are first reduced per (movie, keys); only those rows meet the
    bridge. The join key is the movie, so a hot movie is one row per key.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    per_movie = ratings.groupBy("movie_id", *key_cols).agg(*partial_moments("rating"))
    names = per_movie.columns[1:len(key_cols) + 1]
    return (per_movie.join(movie_genres(movies), "movie_id")
            .groupBy("genre", *names).agg(*merged_moments()))


def top_movies_per_genre(kpis: DataFrame, min_ratings: int = 20, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` best catalogued movies by rounded mean, then count."""
    ranked = (kpis.filter(F.col("title").isNotNull() & (F.col("total_rating") >= min_ratings)
                          & F.col("avg_rating").between(0, 5))
              .transform(listed)
              .select("movie_id", "title", "total_rating",
                      round_scaled("avg_rating").alias("avg_rating"),
                      F.explode(row_genres()).alias("genre")))
    w = Window.partitionBy("genre").orderBy(
        F.col("avg_rating").desc(), F.col("total_rating").desc(), F.col("movie_id"), F.col("title"))
    return (ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("genre", "rank", "movie_id", "title", "total_rating", "avg_rating"))


def genre_monthly_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings count and mean per genre and UTC calendar month."""
    g = rating_genre_groups(ratings, movies, [year_of("rating_ts").alias("rating_year"),
                                              month_of("rating_ts").alias("month_number")])
    return g.select("genre", "rating_year", "month_number", F.col("n").alias("total_ratings"),
                    mean_of().alias("avg_rating"))


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, genre): ratings, mean, and share of the user's rating-genre rows."""
    g = rating_genre_groups(ratings, movies, ["user_id"])
    w = Window.partitionBy("user_id")
    return g.select("user_id", "genre", F.col("n").alias("n_ratings"), mean_of().alias("avg_rating"),
                    (F.col("n") / F.sum("n").over(w)).alias("share"))


def genre_affinity_lift(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, genre): the user's share of their rating-genre rows over the genre's share of all of them.

    A lift above 1 marks a genre the user rates more than the population
    does. Counts are reduced per (user, genre) first; the genre totals come
    from those reduced rows, so they have one row per genre token and the
    overall share is taken over that small table only.
    """
    g = rating_genre_groups(ratings, movies, ["user_id"]).select("user_id", "genre", "n")
    totals = g.groupBy("genre").agg(F.sum("n").alias("genre_n"))
    shares = totals.select("genre", (F.col("genre_n") / F.sum("genre_n").over(Window.partitionBy())).alias("genre_share"))
    user_share = F.col("n") / F.sum("n").over(Window.partitionBy("user_id"))
    return (g.join(shares, "genre")
            .select("user_id", "genre", F.col("n").alias("n_ratings"), user_share.alias("user_share"), "genre_share")
            .withColumn("lift", F.col("user_share") / F.col("genre_share")))


def genre_token_catalog(movies: DataFrame) -> DataFrame:
    """Every genre token with the catalog rows carrying it and distinct ids."""
    tokens = listed(movies).select("movie_id", F.explode(row_genres()).alias("genre"))
    return tokens.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"),
                                       F.count_distinct("movie_id").alias("n_distinct_ids"))


def genre_share_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release year and genre token: movies and ratings, and their share of the year.

    A year's movies are the distinct ids of catalog rows with that release
    year; a movie counts once per distinct token of its rows, so the shares of
    one year add up to more than 1 when movies carry several genres. Ratings
    are counted per movie before they meet the catalog, so the joins and the
    genre fan-out see one row per movie.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("r"))
    dated = movies.filter(F.col("movie_id").isNotNull() & F.col("release_year").isNotNull()).select(
        F.col("movie_id").cast("bigint").alias("movie_id"), "release_year", "genres")
    year_movies = dated.select("movie_id", "release_year").distinct()
    years = (year_movies.join(per_movie, "movie_id", "left").groupBy("release_year")
             .agg(F.count(F.lit(1)).alias("year_movies"), F.sum(F.coalesce("r", F.lit(0))).alias("year_ratings")))
    tokens = (listed(dated).select("movie_id", "release_year", F.explode(row_genres()).alias("genre"))
              .distinct())
    genres = (tokens.join(per_movie, "movie_id", "left").groupBy("release_year", "genre")
              .agg(F.count(F.lit(1)).alias("n_movies"), F.sum(F.coalesce("r", F.lit(0))).alias("n_ratings")))
    return (genres.join(years, "release_year")
            .select("release_year", "genre", "n_movies",
                    (F.col("n_movies") / F.col("year_movies")).alias("movie_share"),
                    F.col("n_ratings").cast("bigint").alias("n_ratings"),
                    F.when(F.col("year_ratings") > 0, F.col("n_ratings") / F.col("year_ratings"))
                    .alias("rating_share")))


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Catalog rows listing both genres of each unordered pair.

    Pairs are formed inside one catalog row from its own few tokens, with
    array functions, so no join is needed.
    """
    tokens = F.array_sort(row_genres())
    pairs = F.flatten(F.transform(tokens, lambda a, i: F.transform(
        F.slice(tokens, i + 2, F.greatest(F.size(tokens) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    exploded = listed(movies).select(F.explode(pairs).alias("p")).select("p.*")
    return exploded.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_movies"))


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; NULL for under two rows or a constant column."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def popularity_correlation(pvq: DataFrame) -> DataFrame:
    return pvq.agg(F.count(F.lit(1)).alias("n_movies"),
                   pearson(F.col("total_rating").cast("double"), F.col("avg_rating")).alias("pearson_r"))


def genre_popularity_correlation(pvq: DataFrame) -> DataFrame:
    rows = (pvq.filter(F.col("title").isNotNull()).transform(listed)
            .select("total_rating", "avg_rating", F.explode(row_genres()).alias("genre")))
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        pearson(F.col("total_rating").cast("double"), F.col("avg_rating")).alias("pearson_r"))


# ------------------------------------------------------------------ time

def month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def movie_yearly_trend(ratings: DataFrame) -> DataFrame:
    return (ratings.groupBy("movie_id", year_of("rating_ts").alias("rating_year"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))


def monthly_active_users(ratings: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct users, ratings and distinct movies per UTC month.

    Exact form: (month, user) and (month, movie) are reduced separately and
    joined on the month, rather than one aggregate with two distinct counts,
    which would copy every row once per distinct column.
    """
    month = [year_of("rating_ts").alias("rating_year"), month_of("rating_ts").alias("month_number")]
    keys = ["rating_year", "month_number"]
    if approximate:
        out = ratings.groupBy(*month).agg(
            F.approx_count_distinct("user_id", rsd).alias("active_users"),
            F.count(F.lit(1)).alias("n_ratings"),
            F.approx_count_distinct("movie_id", rsd).alias("distinct_movies"))
    else:
        users = (ratings.groupBy(*month, "user_id").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy(*keys).agg(F.count(F.lit(1)).alias("active_users"),
                                     F.sum("n").alias("n_ratings")))
        movies = (ratings.select(*month, "movie_id").distinct()
                  .groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_movies")))
        out = users.join(movies, keys)
    return out.select(*keys, "active_users", "n_ratings", "distinct_movies").orderBy(*keys)


def user_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Users by month of first rating, and how many rate again in later months."""
    active = ratings.select("user_id", month_index(F.col("rating_ts")).alias("m")).distinct()
    first = F.min("m").over(Window.partitionBy("user_id"))
    rel = active.select("user_id", first.alias("cohort"), (F.col("m") - first).alias("months_since"))
    counts = rel.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort"))
    cohort_month = F.make_date((F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"),
                               F.lit(1))
    return counts.select(cohort_month.alias("cohort_month"),
                         F.col("months_since").cast("int").alias("months_since"),
                         size.alias("cohort_size"), "active_users",
                         (F.col("active_users") / size).alias("retention"))


def rating_hour_weekday_heatmap(ratings: DataFrame) -> DataFrame:
    """Ratings by weekday (1 = Monday) and UTC hour."""
    return (ratings.groupBy((F.weekday("rating_ts") + 1).alias("weekday"),
                            F.hour("rating_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))


def rating_value_distribution(ratings: DataFrame) -> DataFrame:
    counts = ratings.groupBy("src", year_of("rating_ts").alias("rating_year"), "rating").agg(
        F.count(F.lit(1)).alias("n_ratings"))
    w = Window.partitionBy("src", "rating_year")
    return counts.withColumn("share", F.col("n_ratings") / F.sum("n_ratings").over(w))


def seasonality_matrix(heatmap: DataFrame) -> DataFrame:
    """Year-by-month grid of rating counts, zero where a month is absent."""
    grid = heatmap.groupBy("rating_year").pivot("month_name", list(MONTH_ABBREVIATIONS)).agg(
        F.sum("total_ratings"))
    return grid.select("rating_year", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m)
                                        for m in MONTH_ABBREVIATIONS])


def engagement_distribution(activity: DataFrame, width: int = 5) -> DataFrame:
    bucket = (F.floor(F.col("total_ratings") / width) * width).cast("bigint")
    return (activity.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("n_users"))
            .orderBy("bucket_start"))


def rolling_movie_mean(ratings: DataFrame, days: int = 90) -> DataFrame:
    """Per rating, count and mean of the same movie's ratings in the trailing window.

    Ratings at the same instant share a window, so counts and sums are first
    combined per (movie, instant); partial aggregation folds a hot movie's
    rows before any shuffle. The window then runs over distinct instants. To
    keep a hot movie's timeline out of one task it is cut into blocks as long
    as the window: a window reaches back at most into the previous block, so
    every instant is also emitted into the next block, where it counts from the
    start and is taken off again once it is too old. A running sum per (movie,
    block) then gives every window, in time proportional to the instants.
    The per-instant figures join back to the rating rows.
    """
    span = days * DAY_MICROS
    t = F.unix_micros("rating_ts")
    block = F.floor(F.col("t") / span)
    step = lambda at, when, sign, own: F.struct(at.alias("block"), when.alias("at"), F.lit(sign).alias("sign"),
                                                F.lit(own).alias("own"))
    steps = F.array(step(block, F.col("t"), 1, True), step(block + 1, F.col("t"), 1, False),
                    step(block + 1, F.col("t") + span + 1, -1, False))
    instants = (ratings.groupBy("movie_id", "rating_ts")
                .agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
                .withColumn("t", t)
                .select("movie_id", "rating_ts", "c", "s", F.explode(steps).alias("k"))
                .select("movie_id", "rating_ts", "k.block", "k.at", "k.own",
                        (F.col("c") * F.col("k.sign")).alias("c"), (F.col("s") * F.col("k.sign")).alias("s")))
    w = Window.partitionBy("movie_id", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    windows = (instants
               .select("movie_id", "rating_ts", "own", F.sum("c").over(w).alias("window_ratings"),
                       F.sum("s").over(w).alias("window_sum"))
               .filter("own")
               .select("movie_id", "rating_ts", "window_ratings",
                       (F.col("window_sum") / F.col("window_ratings")).alias("window_mean")))
    return (ratings.select("user_id", "movie_id", "rating_ts", "rating")
            .join(windows, ["movie_id", "rating_ts"])
            .select("user_id", "movie_id", "rating_ts", "rating",
                    F.col("window_ratings").cast("bigint").alias("window_ratings"), "window_mean"))


def rating_sessions(ratings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per sitting: a user's ratings that follow each other within the gap.

    A sitting ends where the next rating of the same user comes ``gap_minutes``
    or more later. Time is cut into buckets as long as the gap, so all ratings
    of a user in one bucket belong to one sitting: ratings are first reduced to
    the first and last instant of each (user, bucket). Only those rows, which
    the calendar bounds however active the user is, are then put in order to
    find where a sitting goes on from one bucket to the next.
    """
    gap = gap_minutes * 60 * 1_000_000
    t = F.unix_micros("rating_ts")
    buckets = ratings.groupBy("user_id", (t - F.pmod(t, F.lit(gap))).alias("bucket")).agg(
        F.min(t).alias("s"), F.max(t).alias("e"), F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("user_id").orderBy("bucket")
    before = F.lag("e").over(own)
    starts = buckets.withColumn("start", F.when(before.isNull() | (F.col("s") - before >= gap), F.col("s")))
    sessions = (starts.withColumn("s", F.max("start").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .groupBy("user_id", "s").agg(F.max("e").alias("e"), F.sum("n").alias("n_ratings")))
    return sessions.select(
        "user_id", F.timestamp_micros("s").alias("session_start"), F.timestamp_micros("e").alias("session_end"),
        F.col("n_ratings").cast("bigint").alias("n_ratings"),
        ((F.col("e") - F.col("s")) / 1_000_000).alias("duration_seconds"))


def session_profile(sessions: DataFrame, binge_ratings: int = 10) -> DataFrame:
    """Per user: sittings, ratings per sitting, sitting length, share of ratings given in binges.

    A binge is a sitting with at least ``binge_ratings`` ratings.
    """
    n = F.col("n_ratings")
    return (sessions.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_sessions"), F.sum(n).alias("n_ratings"),
                 F.max(n).alias("max_session_ratings"), F.avg("duration_seconds").alias("mean_session_seconds"),
                 F.max("duration_seconds").alias("max_session_seconds"),
                 F.sum(F.when(n >= binge_ratings, n).otherwise(0)).alias("binge"))
            .select("user_id", "n_sessions", "n_ratings",
                    (F.col("n_ratings") / F.col("n_sessions")).alias("mean_session_ratings"),
                    "max_session_ratings", "mean_session_seconds", "max_session_seconds",
                    (F.col("binge") / F.col("n_ratings")).alias("binge_share")))


def movie_rating_drift(ratings: DataFrame, first: int = 20) -> DataFrame:
    """Per movie: mean of its first ratings against the mean of all later ones.

    "First" is by rating time, then user and value, so ties are broken the
    same way on every run. The row-number filter is planned as a group limit
    inside each input partition, so at most ``first`` rows per movie and
    partition reach the shuffle; the totals are partial sums.
    """
    order = Window.partitionBy("movie_id").orderBy("rating_ts", "user_id", "rating")
    early = (ratings.select("movie_id", "rating_ts", "user_id", "rating")
             .withColumn("rn", F.row_number().over(order)).filter(F.col("rn") <= first)
             .groupBy("movie_id").agg(F.count(F.lit(1)).alias("early_n"), F.sum("rating").alias("early_s")))
    totals = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    later_n = F.col("n") - F.col("early_n")
    early_mean = F.col("early_s") / F.col("early_n")
    later_mean = F.when(later_n > 0, (F.col("s") - F.col("early_s")) / later_n)
    return (totals.join(early, "movie_id")
            .select("movie_id", F.col("n").alias("n_ratings"), F.col("early_n").alias("early_ratings"),
                    early_mean.alias("early_mean"), later_n.alias("later_ratings"),
                    later_mean.alias("later_mean"), (later_mean - early_mean).alias("drift")))


def genre_transitions_in_sessions(ratings: DataFrame, movies: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often a sitting moves from one genre to the next between consecutive ratings.

    A user's ratings are ordered by time, then movie; a move is a rating and
    the one just before it when they are less than ``gap_minutes`` apart, so
    both fall in one sitting. Each move counts once for every pair of genre
    tokens of the two movies. As in :func:`rating_sessions`, time is cut into
    buckets as long as the gap and every rating is also emitted into the next
    bucket as context, so the window runs per (user, bucket) and holds at most
    two buckets of one user's ratings. Moves are counted per movie pair before
    they meet the genre bridge, so the fan-out copies pairs, not ratings.
    """
    gap = gap_minutes * 60 * 1_000_000
    t = F.col("t")
    bucket = F.floor(t / gap)
    copies = F.array(F.struct(bucket.alias("bucket"), F.lit(True).alias("own")),
                     F.struct((bucket + 1).alias("bucket"), F.lit(False).alias("own")))
    rows = (ratings.select("user_id", "movie_id", F.unix_micros("rating_ts").alias("t"))
            .filter(t.isNotNull())
            .select("user_id", "movie_id", "t", F.explode(copies).alias("k"))
            .select("user_id", "movie_id", "t", "k.bucket", "k.own"))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("t", "movie_id")
    moves = (rows.withColumn("prev_movie", F.lag("movie_id").over(in_bucket))
             .withColumn("prev_t", F.lag("t").over(in_bucket))
             .filter(F.col("own") & (t - F.col("prev_t") < gap))
             .groupBy("prev_movie", "movie_id").agg(F.count(F.lit(1)).alias("c")))
    genres = movie_genres(movies).select("movie_id", "genre").distinct()
    counts = (moves.join(genres.select(F.col("movie_id").alias("prev_movie"), F.col("genre").alias("from_genre")),
                         "prev_movie")
              .join(genres.select("movie_id", F.col("genre").alias("to_genre")), "movie_id")
              .groupBy("from_genre", "to_genre").agg(F.sum("c").alias("n_transitions")))
    return counts.select("from_genre", "to_genre", "n_transitions",
                         (F.col("n_transitions") / F.sum("n_transitions").over(Window.partitionBy("from_genre")))
                         .alias("share_of_from"))


# ---------------------------------------------------------- distributions

def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_ratings"))


def movie_rating_quantiles(ratings: DataFrame) -> DataFrame:
    """Exact quartiles per movie, linearly interpolated.

    Spark's exact percentile keeps a map of value to count per group, so its
    memory follows the number of distinct rating values, not of ratings, and
    partial maps merge across tasks: a hot movie costs no more than another.
    """
    q = F.percentile("rating", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q"))
            .select("movie_id", "n_ratings", F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("p75")))


def genre_rating_quantiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Quartiles of rating-genre rows per genre, from a value histogram.

    Ratings take few distinct values, so (movie, value) counts joined to the
    bridge give a (genre, value) histogram; the q-quantile is the smallest
    value whose running count reaches ceil(q * n). No rating-level row is
    sorted or fanned out, and the result is exact.
    """
    hist = (ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
            .join(movie_genres(movies), "movie_id")
            .groupBy("genre", "rating").agg(F.sum("c").alias("c")))
    w = Window.partitionBy("genre").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    running = hist.select("genre", "rating", F.sum("c").over(w).alias("cum"),
                          F.sum("c").over(Window.partitionBy("genre")).alias("n"))

    def pick(q: float) -> Column:
        return F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * q), F.col("rating")))

    return running.groupBy("genre").agg(F.max("n").alias("n_ratings"), pick(0.25).alias("p25"),
                                        pick(0.5).alias("median"), pick(0.75).alias("p75"))


def release_decade_performance(kpis: DataFrame) -> DataFrame:
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int")
    return kpis.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("total_rating").alias("total_ratings"),
        (F.sum(F.col("avg_rating") * F.col("total_rating")) / F.sum("total_rating")).alias("avg_rating"))


def user_rating_bias(ratings: DataFrame) -> DataFrame:
    """Per user, mean and mean absolute offset from each movie's mean.

    Ratings are reduced to (user, movie, value) counts before they meet the
    per-movie means, so repeated values cost one row.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    cells = ratings.groupBy("user_id", "movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    diff = F.col("rating") - F.col("movie_mean")
    return (spread_join(cells, per_movie, "movie_id", by="user_id").groupBy("user_id")
            .agg(F.sum("c").alias("n_ratings"), F.sum(diff * F.col("c")).alias("d"),
                 F.sum(F.abs(diff) * F.col("c")).alias("a"))
            .select("user_id", "n_ratings", (F.col("d") / F.col("n_ratings")).alias("mean_offset"),
                    (F.col("a") / F.col("n_ratings")).alias("mean_abs_offset")))


def user_rating_scale_use(ratings: DataFrame) -> DataFrame:
    """Per user: how much of the rating scale they use, half stars, mean and deviation.

    Users differ in how they use the scale (some give only whole stars, some
    only 3 to 5), so comparing users needs their range and spread. Ratings are
    first reduced to (user, value) counts, which a map-side partial aggregate
    absorbs; the per-user step then sees one row per distinct value, a handful
    however many ratings one user gives.
    """
    cells = ratings.groupBy("user_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    r, c = F.col("rating"), F.col("c")
    per_user = cells.groupBy("user_id").agg(
        F.sum(c).alias("n"), F.count(r).alias("distinct_values"), F.min(r).alias("min_rating"),
        F.max(r).alias("max_rating"), F.sum(F.when(r != F.floor(r), c).otherwise(0)).alias("half"),
        F.sum(r * c).alias("s"), F.sum(r * r * c).alias("q"))
    return per_user.select(
        "user_id", F.col("n").alias("n_ratings"), "distinct_values", "min_rating", "max_rating",
        (F.col("half") / F.col("n")).alias("half_star_share"), (F.col("half") > 0).alias("uses_half_stars"),
        mean_of().alias("mean_rating"), stddev_of().alias("stddev_rating"))


def user_normalised_movie_kpi(ratings: DataFrame) -> DataFrame:
    """Per movie: the mean z-score of its ratings against each rater's own mean and deviation.

    Generous and harsh raters shift a plain mean; the z-score of a rating,
    (rating - user mean) / user deviation, takes that out. Raters with one
    rating or a single value have no deviation and are left out of the score
    (``n_scored`` counts the ratings that are in). Ratings are reduced to
    (user, movie, value) counts once; the per-user moments come from the same
    counts, and the join on the user then carries one row per cell, so a very
    active user costs rows in proportion to the titles they rated, not to
    their ratings.
    """
    cells = ratings.groupBy("user_id", "movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    r, c = F.col("rating"), F.col("c")
    users = (cells.groupBy("user_id").agg(F.sum(c).alias("n"), F.sum(r * c).alias("s"), F.sum(r * r * c).alias("q"),
                                          (F.min(r) < F.max(r)).alias("varied"))
             .select("user_id", mean_of().alias("mu"), F.when(F.col("varied"), stddev_of()).alias("sd")))
    scored = F.col("sd") > 0
    z = (r - F.col("mu")) / F.col("sd")
    per_movie = (cells.join(users, "user_id").groupBy("movie_id")
                 .agg(F.sum(c).alias("n"), F.sum(r * c).alias("s"),
                      F.sum(F.when(scored, c).otherwise(0)).alias("n_scored"),
                      F.sum(F.when(scored, z * c)).alias("zs")))
    return per_movie.select("movie_id", F.col("n").alias("n_ratings"), mean_of().alias("mean_rating"),
                            "n_scored", F.when(F.col("n_scored") > 0, F.col("zs") / F.col("n_scored")).alias("mean_z"))


# ------------------------------------------------------ audits and repeats

def orphan_movie_ids(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated ids missing from the catalog, with ratings, users, first and last."""
    catalog_ids = (movies.select(F.col("movie_id").cast("bigint").alias("movie_id"))
                   .filter(F.col("movie_id").isNotNull()).distinct())
    per_user = ratings.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("rating_ts").alias("f"), F.max("rating_ts").alias("l"))
    return (spread_join(per_user, catalog_ids, "movie_id", by="user_id", how="left_anti").groupBy("movie_id")
            .agg(F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
                 F.min("f").alias("first_rating_ts"), F.max("l").alias("last_rating_ts")))


def title_year_anomalies(raw_movies: DataFrame) -> DataFrame:
    """Catalog records whose raw title does not end in exactly one year.

    kind: no_year (no parenthesised four-digit number), several_years (two or
    more), else year_not_at_end (one, but not where a release year is read).
    """
    years = year_count("title")
    year = trailing_year("title")
    kind = (F.when(years == 0, "no_year").when(years >= 2, "several_years")
            .when(year.isNull(), "year_not_at_end"))
    return (raw_movies.select(F.col("movieId").cast("bigint").alias("movie_id"),
                              F.col("title").alias("raw_title"),
                              trim_spaces(strip_year("title")).alias("clean_title"),
                              year.alias("release_year"), kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def catalog_id_conflicts(raw_movies: DataFrame) -> DataFrame:
    versions = raw_movies.groupBy("movieId", "title", "genres").agg(F.count(F.lit(1)).alias("c"))
    return (versions.groupBy("movieId")
            .agg(F.sum("c").alias("n_records"), F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_records") > 1)
            .select(F.col("movieId").cast("bigint").alias("movie_id"), "n_records", "n_versions",
                    (F.col("n_versions") > 1).alias("conflicting")))


def exact_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    return (ratings.groupBy(*UNIFIED_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") > 1))


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs rated at two or more distinct times.

    The earliest (time, value) and the latest (time, -value) structs give the
    first and last rating, the smaller value on ties, in one aggregate.
    """
    first = F.min(F.struct("rating_ts", "rating"))
    last = F.max(F.struct(F.col("rating_ts"), (-F.col("rating")).alias("neg")))
    g = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                                   first.alias("f"), last.alias("l"))
    return (g.filter(F.col("f.rating_ts") != F.col("l.rating_ts"))
            .select("user_id", "movie_id", "n_ratings", F.col("f.rating_ts").alias("first_ts"),
                    F.col("l.rating_ts").alias("last_ts"), F.col("f.rating").alias("first_rating"),
                    (-F.col("l.neg")).alias("last_rating"),
                    (F.col("f.rating") != -F.col("l.neg")).alias("changed")))


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """The current rating per (user, movie): latest time, then largest value,
    then the main cohort before the additional one."""
    src_rank = F.when(F.col("src") == HISTORY, 1).otherwise(0)
    best = F.max(F.struct(F.col("rating_ts"), F.col("rating"), src_rank.alias("r"), F.col("src")))
    return (ratings.groupBy("user_id", "movie_id")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("n_versions"))
            .select("user_id", "movie_id", F.col("b.rating").alias("rating"),
                    F.col("b.rating_ts").alias("rating_ts"), F.col("b.src").alias("src"), "n_versions"))


def cohort_overlap_users(ratings: DataFrame) -> DataFrame:
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count_if(F.col("src") == HISTORY).alias("h"), F.count_if(F.col("src") == ADDITIONAL).alias("a"))
    return (per_pair.groupBy("user_id")
            .agg(F.sum("h").alias("history_ratings"), F.sum("a").alias("additional_ratings"),
                 F.count_if((F.col("h") > 0) & (F.col("a") > 0)).alias("shared_movies"))
            .filter((F.col("history_ratings") > 0) & (F.col("additional_ratings") > 0)))


def unparsed_timestamps(raw_by_src: dict[str, DataFrame]) -> DataFrame:
    """Raw time texts that staging turns into NULL, by source and digit shape."""
    parts = []
    for label, raw in raw_by_src.items():
        t = to_text(F.col(resolve(raw, "tstamp")))
        parts.append(raw.select(F.lit(label).alias("src"), t.alias("t"), parse_timestamp(t).alias("ts")))
    rows = union_all(parts).filter(F.col("t").isNotNull() & F.col("ts").isNull())
    return (rows.groupBy("src", F.regexp_replace("t", "[0-9]", "9").alias("shape"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("t").alias("example")))


def sampled_movie_kpi(sample: DataFrame, fraction: float) -> DataFrame:
    """Per-movie count and mean, estimated from ratings of which each was kept with chance ``fraction``."""
    return (sample
            .groupBy("movie_id").agg(F.count(F.lit(1)).alias("sample_n"), F.avg("rating").alias("sample_mean"))
            .select("movie_id", "sample_n", (F.col("sample_n") / F.lit(fraction)).alias("est_total"),
                    "sample_mean"))


def heavy_hitter_movies(ratings: DataFrame, k: int = 100, floor_share: float = 0.001) -> DataFrame:
    """The most-rated movies: exact per-movie counts, the top ``k`` above N/1000.

    Counting is a partial aggregate per task, so memory is bounded by the
    distinct movies per task and spills beyond that; N is a scalar subquery.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return (counts.filter(F.col("est_count") >= total * F.lit(floor_share))
            .orderBy(F.col("est_count").desc(), F.col("movie_id")).limit(k))

