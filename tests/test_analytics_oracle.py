"""Analyses agree with their SQL statements on real and odd data."""

import pytest

from reelstats.jobs import analytics
from reelstats.plans import oracle_sql as sql
from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows

CASES = [
    ("top_movies_per_genre", sql.TOP_MOVIES_PER_GENRE_SQL, False),
    ("genre_monthly_trend", sql.GENRE_MONTHLY_TREND_SQL, False),
    ("user_genre_affinity", sql.USER_GENRE_AFFINITY_SQL, False),
    ("genre_affinity_lift", sql.GENRE_AFFINITY_LIFT_SQL, False),
    ("release_decade_performance", sql.RELEASE_DECADE_PERFORMANCE_SQL, False),
    ("movie_yearly_trend", sql.MOVIE_YEARLY_TREND_SQL, False),
    ("monthly_active_users", sql.MONTHLY_ACTIVE_USERS_SQL, True),
    ("user_cohort_retention", sql.USER_COHORT_RETENTION_SQL, False),
    ("rating_hour_weekday_heatmap", sql.RATING_HOUR_WEEKDAY_HEATMAP_SQL, False),
    ("movie_rating_histogram", sql.MOVIE_RATING_HISTOGRAM_SQL, False),
    ("movie_rating_median", sql.MOVIE_RATING_MEDIAN_SQL, False),
    ("genre_cooccurrence", sql.GENRE_COOCCURRENCE_SQL, False),
    ("genre_token_catalog", sql.GENRE_TOKEN_CATALOG_SQL, False),
    ("popularity_quality_correlation", sql.POPULARITY_QUALITY_CORRELATION_SQL, False),
    ("genre_popularity_quality_correlation", sql.GENRE_POPULARITY_QUALITY_CORRELATION_SQL, False),
    ("seasonality_matrix", sql.SEASONALITY_MATRIX_SQL, False),
    ("engagement_distribution", sql.ENGAGEMENT_DISTRIBUTION_SQL, True),
    ("invalid_rating_quarantine", sql.INVALID_RATING_QUARANTINE_SQL, False),
    ("orphan_movie_ids", sql.ORPHAN_MOVIE_IDS_SQL, False),
    ("title_year_anomalies", sql.TITLE_YEAR_ANOMALIES_SQL, False),
    ("catalog_id_conflicts", sql.CATALOG_ID_CONFLICTS_SQL, False),
    ("exact_duplicate_ratings", sql.EXACT_DUPLICATE_RATINGS_SQL, False),
    ("rerated_pairs", sql.RERATED_PAIRS_SQL, False),
    ("latest_rating_per_pair", sql.LATEST_RATING_PER_PAIR_SQL, False),
    ("cohort_overlap_users", sql.COHORT_OVERLAP_USERS_SQL, False),
    ("unparsed_timestamp_report", sql.UNPARSED_TIMESTAMP_REPORT_SQL, False),
    ("rating_value_distribution", sql.RATING_VALUE_DISTRIBUTION_SQL, False),
    ("user_rating_bias", sql.USER_RATING_BIAS_SQL, False),
    ("rolling_movie_mean_90d", sql.ROLLING_MOVIE_MEAN_90D_SQL, False),
    ("approx_genre_rating_quantiles", sql.APPROX_GENRE_RATING_QUANTILES_SQL, False),
    ("user_session_bursts", sql.USER_SESSION_BURSTS_SQL, False),
    ("user_session_profile", sql.USER_SESSION_PROFILE_SQL, False),
    ("movie_rating_drift", sql.MOVIE_RATING_DRIFT_SQL, False),
    ("genre_share_by_release_year", sql.GENRE_SHARE_BY_RELEASE_YEAR_SQL, False),
    ("user_rating_scale_use", sql.USER_RATING_SCALE_USE_SQL, False),
    ("genre_transition_in_sittings", sql.GENRE_TRANSITION_IN_SITTINGS_SQL, False),
    ("user_normalised_movie_kpi", sql.USER_NORMALISED_MOVIE_KPI_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement,is_ordered", CASES, ids=[c[0] for c in CASES])
def test_analysis_matches_sql(spark, scale, name, statement, is_ordered):
    folder = data_dir(scale)
    df = getattr(analytics, name)(spark, folder)
    cols, expected = duck_rows(statement, folder)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, ordered=is_ordered)


def test_rolling_mean_matches_brute_force(spark):
    import datetime as dt

    from reelstats.plans.analytics import rolling_movie_mean
    # made-up ratings: repeats at one instant, a row exactly 90 days back, gaps across block edges
    start = dt.datetime(2001, 1, 1)
    offsets = [0, 0, 1, 45, 90, 90, 91, 179, 180, 181, 400, 400, 489, 490]
    rows = [(i, 7, start + dt.timedelta(days=d), float(1 + i % 5)) for i, d in enumerate(offsets)]
    rows += [(99, 8, start + dt.timedelta(days=3, seconds=5), 2.5)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating_ts timestamp, rating double")
    got = sorted(tuple(r) for r in rolling_movie_mean(df).collect())
    want = []
    for u, m, ts, r in rows:
        win = [x[3] for x in rows if x[1] == m and ts - dt.timedelta(days=90) <= x[2] <= ts]
        want.append((u, m, ts, r, len(win), sum(win) / len(win)))
    assert [g[:5] for g in got] == [w[:5] for w in sorted(want)]
    assert all(abs(g[5] - w[5]) < 1e-12 for g, w in zip(got, sorted(want)))



def test_sessions_match_brute_force(spark):
    import datetime as dt

    from reelstats.plans.analytics import rating_sessions
    # made-up ratings: repeats at one instant, a gap of exactly 30 minutes, gaps just under it,
    # a sitting that runs across many 30-minute buckets, and a user with a single rating
    start = dt.datetime(2005, 3, 1, 11, 50)
    minutes = [0, 0, 29.99, 59.98, 89.98, 119.5] + [149.0 + 29 * k for k in range(23)] + [868.999, 899.0, 929.0]
    rows = [(1, i, start + dt.timedelta(minutes=m), 3.0) for i, m in enumerate(minutes)]
    rows += [(2, 5, start, 1.0), (3, 6, start, 2.0), (3, 7, start + dt.timedelta(minutes=30), 2.0)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating_ts timestamp, rating double")
    got = sorted(tuple(r) for r in rating_sessions(df, gap_minutes=30).collect())

    want = []
    for user in sorted({r[0] for r in rows}):
        times = sorted(r[2] for r in rows if r[0] == user)
        sittings = [[times[0]]]
        for ts in times[1:]:
            if ts - sittings[-1][-1] < dt.timedelta(minutes=30):
                sittings[-1].append(ts)
            else:
                sittings.append([ts])
        want += [(user, g[0], g[-1], len(g), (g[-1] - g[0]).total_seconds()) for g in sittings]
    assert got == sorted(want)
    assert len(want) == 8 and max(w[4] for w in want) > 5 * 3600


def test_genre_transitions_match_brute_force(spark):
    import datetime as dt
    from collections import Counter

    from reelstats.plans.analytics import genre_transitions_in_sessions
    # made-up ratings: two movies at one instant, a gap of exactly 30 minutes, gaps just under it
    # across bucket edges, a movie missing from the catalog and one with no genres
    start = dt.datetime(2005, 3, 1, 11, 50)
    minutes = [0, 0, 29.99, 59.98, 89.98, 119.98, 149.97, 200.0, 230.0, 259.5]
    movie_of = [1, 2, 3, 1, 4, 9, 2, 3, 5, 1]
    rows = [(1, m, start + dt.timedelta(minutes=t), 3.0) for m, t in zip(movie_of, minutes)]
    rows += [(2, 3, start, 1.0), (2, 1, start + dt.timedelta(minutes=10), 2.0)]
    catalog = [(1, "Drama|Comedy"), (2, "Comedy"), (3, "Horror|Drama"), (4, "(no genres listed)"), (5, "Drama")]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating_ts timestamp, rating double")
    movies = spark.createDataFrame([(m, f"t{m}", g) for m, g in catalog], "movie_id int, title string, genres string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in genre_transitions_in_sessions(ratings, movies).collect()}

    tokens = {m: [] if g == "(no genres listed)" else g.split("|") for m, g in catalog}
    counts = Counter()
    for user in {r[0] for r in rows}:
        seq = sorted((r[2], r[1]) for r in rows if r[0] == user)
        for (t0, m0), (t1, m1) in zip(seq, seq[1:]):
            if t1 - t0 < dt.timedelta(minutes=30):
                for a in tokens.get(m0, []):
                    for b in tokens.get(m1, []):
                        counts[(a, b)] += 1
    out_of = Counter()
    for (a, _), n in counts.items():
        out_of[a] += n
    assert {k: v[0] for k, v in got.items()} == dict(counts)
    assert all(abs(v[1] - counts[k] / out_of[k[0]]) < 1e-12 for k, v in got.items())


def test_scale_use_matches_brute_force(spark):
    import statistics

    from reelstats.plans.analytics import user_rating_scale_use
    # made-up ratings: whole stars only, half stars, a single rating and repeated values
    rows = [(1, 1, 4.0), (1, 2, 4.0), (1, 3, 5.0), (2, 1, 0.5), (2, 2, 3.5), (2, 3, 3.0), (2, 4, 3.5), (3, 9, 2.5)]
    df = spark.createDataFrame([(u, m, None, r) for u, m, r in rows],
                               "user_id bigint, movie_id bigint, rating_ts timestamp, rating double")
    got = {r[0]: tuple(r[1:]) for r in user_rating_scale_use(df).collect()}
    for user in {r[0] for r in rows}:
        vals = [r[2] for r in rows if r[0] == user]
        half = sum(v != int(v) for v in vals)
        want = (len(vals), len(set(vals)), min(vals), max(vals), half / len(vals), half > 0,
                statistics.fmean(vals), statistics.stdev(vals) if len(vals) > 1 else None)
        assert got[user][:7] == want[:7]
        assert (got[user][7] is None) == (want[7] is None)
        if want[7] is not None:
            assert abs(got[user][7] - want[7]) < 1e-12


def test_normalised_kpi_matches_brute_force(spark):
    import statistics

    from reelstats.plans.analytics import user_normalised_movie_kpi
    # made-up ratings: a harsh and a generous rater, a rater with one value only, a single rating, a repeat
    rows = [(1, 1, 1.0), (1, 2, 2.0), (1, 3, 3.0), (2, 1, 4.0), (2, 2, 5.0), (2, 2, 5.0), (2, 3, 4.5),
            (3, 1, 3.0), (3, 3, 3.0), (4, 2, 2.5)]
    df = spark.createDataFrame([(u, m, None, r) for u, m, r in rows],
                               "user_id bigint, movie_id bigint, rating_ts timestamp, rating double")
    got = {r[0]: tuple(r[1:]) for r in user_normalised_movie_kpi(df).collect()}
    stats = {}
    for user in {r[0] for r in rows}:
        vals = [r[2] for r in rows if r[0] == user]
        stats[user] = (statistics.fmean(vals), statistics.stdev(vals) if len(vals) > 1 else None)
    for movie in {r[1] for r in rows}:
        vals = [(u, r) for u, m, r in rows if m == movie]
        zs = [(r - stats[u][0]) / stats[u][1] for u, r in vals if stats[u][1]]
        n, mean, n_scored, mean_z = got[movie]
        assert (n, n_scored) == (len(vals), len(zs))
        assert abs(mean - statistics.fmean(r for _, r in vals)) < 1e-12
        assert abs(mean_z - statistics.fmean(zs)) < 1e-12
