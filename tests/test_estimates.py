"""Estimating queries stay within their stated error bounds."""

from reelstats.jobs import analytics
from reelstats.plans import oracle_sql as sql
from tests.helpers import data_dir, duck_rows


def test_approx_monthly_active_users_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = {(r[0], r[1]): r for r in analytics.approx_monthly_active_users(spark, folder).collect()}
    _, exact = duck_rows(sql.MONTHLY_ACTIVE_USERS_SQL, folder)
    assert len(approx) == len(exact)
    for year, month, users, n, movies in exact:
        got = approx[(year, month)]
        assert got[3] == n
        assert abs(got[2] - users) <= 0.05 * users
        assert abs(got[4] - movies) <= 0.05 * movies


def test_heavy_hitters_bounds(spark):
    folder = data_dir("sf0.01")
    got = {r["movie_id"]: r["est_count"] for r in analytics.approx_heavy_hitter_movies(spark, folder).collect()}
    _, counts = duck_rows(sql.MODEL_CTES + "SELECT movie_id, COUNT(*) FROM int_ratings_unified GROUP BY 1", folder)
    exact = dict(counts)
    total = sum(exact.values())
    assert len(got) <= 100
    for movie, c in exact.items():
        if c > total / 100:
            assert movie in got
    for movie, est in got.items():
        assert exact[movie] <= est <= exact[movie] + total / 1000
        assert exact[movie] >= total / 1000


def test_sampled_kpi_close_for_large_movies(spark):
    """Counts and means sit within four standard deviations of independent sampling."""
    folder = data_dir("sf0.1")
    f = 0.01
    got = {r["movie_id"]: r for r in analytics.sampled_movie_kpi(spark, folder).collect()}
    _, rows = duck_rows(sql.MODEL_CTES + """
        SELECT movie_id, COUNT(*), AVG(rating) FROM int_ratings_unified GROUP BY 1 HAVING COUNT(*) >= 10000""",
                        folder)
    assert rows, "the data should hold at least one movie with 10,000 ratings"
    for movie, n, mean in rows:
        sd_count = (n * f * (1 - f)) ** 0.5
        assert abs(got[movie]["sample_n"] - n * f) <= 4 * sd_count
        assert abs(got[movie]["sample_mean"] - mean) <= 4 * 1.5 / (n * f) ** 0.5
