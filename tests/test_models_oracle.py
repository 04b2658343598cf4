"""The ten model relations agree with their SQL statements on real data."""

import pytest

from reelstats.jobs import models
from reelstats.plans import oracle_sql
from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows

CASES = [
    ("stg_movies", oracle_sql.STG_MOVIES_SQL, False),
    ("stg_user_rating_history", oracle_sql.STG_USER_RATING_HISTORY_SQL, False),
    ("stg_ratings_for_additional_users", oracle_sql.STG_RATINGS_FOR_ADDITIONAL_USERS_SQL, False),
    ("int_ratings_unified", oracle_sql.INT_RATINGS_UNIFIED_SQL, False),
    ("int_movie_kpi", oracle_sql.INT_MOVIE_KPI_SQL, False),
    ("movie_kpi_catalog_only", oracle_sql.MOVIE_KPI_CATALOG_ONLY_SQL, False),
    ("mart_top_movies", oracle_sql.MART_TOP_MOVIES_SQL, True),
    ("mart_popularity_vs_quality", oracle_sql.MART_POPULARITY_VS_QUALITY_SQL, True),
    ("mart_ratings_heatmap", oracle_sql.MART_RATINGS_HEATMAP_SQL, True),
    ("mart_genre_performance", oracle_sql.MART_GENRE_PERFORMANCE_SQL, True),
    ("mart_user_activity", oracle_sql.MART_USER_ACTIVITY_SQL, True),
    ("movie_genre_bridge", oracle_sql.MOVIE_GENRE_BRIDGE_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,is_ordered", CASES, ids=[c[0] for c in CASES])
def test_relation_matches_sql(spark, scale, name, sql, is_ordered):
    folder = data_dir(scale)
    df = getattr(models, name)(spark, folder)
    cols, expected = duck_rows(sql, folder)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, ordered=is_ordered)
