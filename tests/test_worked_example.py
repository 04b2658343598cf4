"""A small invented catalog with ratings, from CSV files to checked marts, against results worked out by hand."""

import datetime as dt

import pytest

from reelstats.operators.quality import QualityGateError
from reelstats.plans.model import RatingModel
from reelstats.sources.folders import exists

MOVIES = '''movieId,title,genres
1,Harbor Lights (1995),Drama|Comedy
2,"Orchard, The (2001)",Drama
3,Signal (1984) Redux (2010),Sci-Fi||Drama
4,No Year Given,(no genres listed)
5,"The ""Quiet"" Café (1999) ",NA
6,Never Rated (2020),Horror
'''
HISTORY = '''userId,movieId,rating,tstamp
10,1,4,2020-01-15 10:00:00
10,1,4,2020-01-15 10:00:00
10,2,3,2020-02-01 00:30:00+02:00
10,3,-1,2020-02-02 09:00:00
11,1,NA,2020-02-03 09:00:00
11,99,5,2020-02-04 09:00:00
'''
ADDITIONAL = '''userId,movieId,rating,tstamp
20,1,1,2021-03-01 12:00:00
20,3,0,2021-03-02 12:00:00
20,4,2.5,2021-03-03 12:00:00
20,5,4.5,2021-03-04 12:00:00
21,2,5,not a date
abc,2,5,2021-03-05 12:00:00
'''


def near(rows):
    return [tuple(pytest.approx(x, abs=1e-6) if isinstance(x, float) else x for x in row) for row in rows]


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    for name, text in (("movies", MOVIES), ("user_rating_history", HISTORY), ("ratings_for_additional_users", ADDITIONAL)):
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_thresholds_rounding_and_ties(spark):
    ratings = {1: [5.0] * 19, 2: [5.0] * 19 + [4.5], 3: [5.0] * 28 + [4.5] * 2, 4: [4.0] * 49, 5: [4.0] * 50}
    ratings |= {movie: [3.0] * 20 for movie in range(6, 13)}
    rows = [(n, movie, x, "2020-01-01 00:00:00") for movie, values in ratings.items() for n, x in enumerate(values)]
    columns = "userId bigint, movieId bigint, rating double, tstamp string"
    movies = spark.createDataFrame([(m, f"M{m} (2000)", "Drama") for m in ratings], "movieId bigint, title string, genres string")
    model = RatingModel(movies, spark.createDataFrame(rows, columns), spark.createDataFrame([], columns))
    assert [r.movie_id for r in model.mart_top_movies.collect()] == [3, 2, 5, 4, 6, 7, 8, 9, 10, 11]
    assert [r.movie_id for r in model.mart_popularity_vs_quality.collect()] == [5]
