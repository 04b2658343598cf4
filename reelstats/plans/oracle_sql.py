"""Independent SQL statements of what the jobs compute, for testing.

Written for DuckDB over the raw tables registered as views named
``movies``, ``user_rating_history`` and ``ratings_for_additional_users``.
The tests run each statement and compare its rows with the Spark job's.
Each constant is one complete statement; ``MODEL_CTES`` holds the staging
and intermediate relations that the statements share.
"""

from __future__ import annotations

# Lenient number parsing: plain decimal text with optional sign and spaces.
_NUM = r"'^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$'"


def _bigint(col: str) -> str:
    return (f"CASE WHEN regexp_matches(CAST({col} AS VARCHAR), {_NUM}) "
            f"THEN TRY_CAST(round(TRY_CAST(trim(CAST({col} AS VARCHAR)) AS DOUBLE)) AS BIGINT) END")


def _double(col: str) -> str:
    return (f"CASE WHEN regexp_matches(CAST({col} AS VARCHAR), {_NUM}) "
            f"THEN TRY_CAST(trim(CAST({col} AS VARCHAR)) AS DOUBLE) END")


def _timestamp(col: str) -> str:
    t = f"CAST({col} AS VARCHAR)"
    offset_minutes = (
        f"CASE WHEN length({t}) = 19 THEN 0 ELSE "
        f"(CASE WHEN substr({t}, 20, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({t}, 21, 2) AS INTEGER) * 60 + "
        f"COALESCE(TRY_CAST(NULLIF(substr(replace(substr({t}, 23), ':', ''), 1, 2), '') AS INTEGER), 0)) END")
    return (f"CASE WHEN regexp_full_match({t}, "
            r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}(:?\d{2})?)?') "
            f"THEN try_strptime(substr({t}, 1, 19), '%Y-%m-%d %H:%M:%S') - to_minutes(CAST({offset_minutes} AS BIGINT)) END")


_TRIM = r"'^\p{Zs}+|\p{Zs}+$', '', 'g'"


def _stg_ratings(table: str) -> str:
    return (f"SELECT {_bigint('userId')} AS user_id, {_bigint('movieId')} AS movie_id, "
            f"{_double('rating')} AS rating, {_timestamp('tstamp')} AS rating_ts FROM {table}")


_VALID = ("user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL "
          "AND rating_ts IS NOT NULL AND rating BETWEEN 0 AND 5")

MODEL_CTES = f"""
WITH stg_movies AS (
  SELECT TRY_CAST(movieId AS INTEGER) AS movie_id,
         regexp_replace(regexp_replace(title, '(?s)^(.*?)\\(\\d{{4}}\\)', '\\1'), {_TRIM}) AS title,
         regexp_replace(genres, {_TRIM}) AS genres,
         TRY_CAST(NULLIF(regexp_extract(title, '\\((\\d{{4}})\\)[ \\t\\n\\r\\f\\v]*$', 1), '') AS INTEGER) AS release_year
  FROM movies
),
stg_user_rating_history AS ({_stg_ratings('user_rating_history')}),
stg_ratings_for_additional_users AS ({_stg_ratings('ratings_for_additional_users')}),
int_ratings_unified AS (
  SELECT user_id, movie_id, rating, rating_ts, 'user_rating_history' AS src
  FROM stg_user_rating_history WHERE {_VALID}
  UNION ALL
  SELECT user_id, movie_id, rating, rating_ts, 'ratings_for_additional_users' AS src
  FROM stg_ratings_for_additional_users WHERE {_VALID}
),
int_movie_kpi AS (
  SELECT r.movie_id, m.title, m.genres, m.release_year,
         COUNT(*) AS total_rating, AVG(r.rating) AS avg_rating, STDDEV_SAMP(r.rating) AS std_rating,
         MIN(r.rating_ts) AS first_rating_ts, MAX(r.rating_ts) AS last_rating_ts
  FROM int_ratings_unified r LEFT JOIN stg_movies m ON r.movie_id = m.movie_id
  GROUP BY r.movie_id, m.title, m.genres, m.release_year
),
movie_genre_bridge AS (
  SELECT movie_id, title, genre FROM (
    SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM stg_movies
    WHERE genres IS NOT NULL AND genres <> '(no genres listed)')
  WHERE genre <> ''
),
rating_genres AS (
  SELECT r.*, b.genre FROM int_ratings_unified r JOIN movie_genre_bridge b ON r.movie_id = b.movie_id
),
mart_ratings_heatmap AS (
  SELECT CAST(year(rating_ts) AS BIGINT) AS rating_year, CAST(month(rating_ts) AS BIGINT) AS month_number,
         strftime(rating_ts, '%b') AS month_name, COUNT(*) AS total_ratings
  FROM int_ratings_unified GROUP BY ALL
),
mart_user_activity AS (
  SELECT user_id, COUNT(*) AS total_ratings, COUNT(DISTINCT movie_id) AS distinct_movies_rated,
         AVG(rating) AS avg_rating, STDDEV_SAMP(rating) AS std_rating,
         MIN(rating_ts) AS first_activity_ts, MAX(rating_ts) AS last_activity_ts
  FROM int_ratings_unified GROUP BY user_id
),
mart_popularity_vs_quality AS (
  SELECT movie_id, title, genres, release_year, total_rating, round(avg_rating * 100) / 100 AS avg_rating
  FROM int_movie_kpi WHERE total_rating >= 50 AND avg_rating BETWEEN 0 AND 5
),
mart_genre_performance AS (
  SELECT genre, COUNT(*) AS total_ratings, AVG(rating) AS avg_rating, STDDEV_SAMP(rating) AS std_rating
  FROM rating_genres GROUP BY genre
)
"""

STG_MOVIES_SQL = MODEL_CTES + "SELECT * FROM stg_movies"
STG_USER_RATING_HISTORY_SQL = MODEL_CTES + "SELECT * FROM stg_user_rating_history"
STG_RATINGS_FOR_ADDITIONAL_USERS_SQL = MODEL_CTES + "SELECT * FROM stg_ratings_for_additional_users"
INT_RATINGS_UNIFIED_SQL = MODEL_CTES + "SELECT * FROM int_ratings_unified"
INT_MOVIE_KPI_SQL = MODEL_CTES + "SELECT * FROM int_movie_kpi"
MOVIE_KPI_CATALOG_ONLY_SQL = MODEL_CTES + "SELECT * FROM int_movie_kpi WHERE title IS NOT NULL"
MART_TOP_MOVIES_SQL = MODEL_CTES + """
SELECT movie_id, title, genres, release_year, total_rating, round(avg_rating * 100) / 100 AS avg_rating
FROM int_movie_kpi WHERE total_rating >= 20 AND avg_rating BETWEEN 0 AND 5
ORDER BY avg_rating DESC, total_rating DESC, movie_id, title, genres, release_year
LIMIT 10"""
MART_POPULARITY_VS_QUALITY_SQL = MODEL_CTES + """
SELECT * FROM mart_popularity_vs_quality
ORDER BY avg_rating DESC, total_rating DESC, movie_id, title, genres, release_year"""
MART_RATINGS_HEATMAP_SQL = MODEL_CTES + "SELECT * FROM mart_ratings_heatmap ORDER BY rating_year, month_number"
MART_GENRE_PERFORMANCE_SQL = MODEL_CTES + """
SELECT * FROM mart_genre_performance ORDER BY total_ratings DESC, avg_rating DESC, genre"""
MART_USER_ACTIVITY_SQL = MODEL_CTES + """
SELECT * FROM mart_user_activity ORDER BY total_ratings DESC, avg_rating DESC, user_id"""
MOVIE_GENRE_BRIDGE_SQL = MODEL_CTES + "SELECT * FROM movie_genre_bridge"

CHECK_UNIQUE_SQL = MODEL_CTES + """
SELECT movie_id, COUNT(*) AS n_records FROM stg_movies WHERE movie_id IS NOT NULL
GROUP BY movie_id HAVING COUNT(*) > 1"""
CHECK_ACCEPTED_VALUES_SQL = MODEL_CTES + """
SELECT rating, COUNT(*) AS n_records FROM int_ratings_unified
WHERE rating IS NOT NULL AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
GROUP BY rating"""
CHECK_RELATIONSHIPS_SQL = MODEL_CTES + """
SELECT r.* FROM int_ratings_unified r
WHERE r.movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_movies m WHERE m.movie_id = r.movie_id)"""

_NOT_NULL_DECLARED = [
    ("stg_movies", "movie_id"),
    ("stg_user_rating_history", "movie_id"), ("stg_user_rating_history", "user_id"),
    ("stg_user_rating_history", "rating_ts"),
    ("stg_ratings_for_additional_users", "movie_id"), ("stg_ratings_for_additional_users", "user_id"),
    ("stg_ratings_for_additional_users", "rating_ts"),
    ("int_ratings_unified", "movie_id"), ("int_ratings_unified", "user_id"),
    ("int_ratings_unified", "rating_ts"), ("int_ratings_unified", "rating"),
    ("int_movie_kpi", "movie_id"),
    ("mart_top_movies", "movie_id"), ("mart_popularity_vs_quality", "movie_id"),
    ("mart_ratings_heatmap", "rating_year"), ("mart_ratings_heatmap", "month_number"),
    ("mart_ratings_heatmap", "month_name"), ("mart_ratings_heatmap", "total_ratings"),
    ("mart_user_activity", "user_id"), ("mart_genre_performance", "genre"),
]
_TOP_CTE = """, mart_top_movies AS (
  SELECT movie_id, title, genres, release_year, total_rating, round(avg_rating * 100) / 100 AS avg_rating
  FROM int_movie_kpi WHERE total_rating >= 20 AND avg_rating BETWEEN 0 AND 5
  ORDER BY avg_rating DESC, total_rating DESC, movie_id LIMIT 10)
"""
CHECK_NOT_NULL_SQL = MODEL_CTES + _TOP_CTE + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS relation, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {r}"
    for r, c in _NOT_NULL_DECLARED)
QUALITY_REPORT_SQL = MODEL_CTES + _TOP_CTE + """, checks AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS relation, '{c}' AS column_name, 'not_null' AS check_name, 'error' AS severity, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS failures FROM {r}" for r, c in _NOT_NULL_DECLARED) + """
UNION ALL
SELECT 'stg_movies', 'movie_id', 'unique', 'error', (SELECT COUNT(*) FROM (
  SELECT movie_id FROM stg_movies WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'int_ratings_unified', 'rating', 'accepted_values', 'error', (SELECT COUNT(DISTINCT rating)
  FROM int_ratings_unified WHERE rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
UNION ALL
SELECT 'int_ratings_unified', 'movie_id', 'relationships', 'warn', (SELECT COUNT(*) FROM int_ratings_unified r
  WHERE r.movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_movies m WHERE m.movie_id = r.movie_id))
)
SELECT relation, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM checks"""

# Analyses. ``_GENRE_ROWS`` holds each listed catalog row's distinct tokens.
_GENRE_ROWS = """, genre_rows AS (
  SELECT row_number() OVER () AS rid, movie_id, title, genres,
         list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS toks
  FROM stg_movies WHERE genres IS NOT NULL AND genres <> '(no genres listed)'
), genre_tokens AS (SELECT rid, movie_id, unnest(toks) AS genre FROM genre_rows)
"""
TOP_MOVIES_PER_GENRE_SQL = MODEL_CTES + """, ranked AS (
  SELECT movie_id, title, total_rating, round(avg_rating * 100) / 100 AS avg_rating,
         unnest(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))) AS genre
  FROM int_movie_kpi
  WHERE title IS NOT NULL AND total_rating >= 20 AND avg_rating BETWEEN 0 AND 5
    AND genres IS NOT NULL AND genres <> '(no genres listed)'
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, total_rating DESC,
                                movie_id, title) AS rank FROM ranked
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, total_rating, avg_rating
FROM numbered WHERE rank <= 10"""
GENRE_MONTHLY_TREND_SQL = MODEL_CTES + """
SELECT genre, CAST(year(rating_ts) AS BIGINT) AS rating_year, CAST(month(rating_ts) AS BIGINT) AS month_number,
       COUNT(*) AS total_ratings, AVG(rating) AS avg_rating
FROM rating_genres GROUP BY ALL"""
USER_GENRE_AFFINITY_SQL = MODEL_CTES + """
SELECT user_id, genre, COUNT(*) AS n_ratings, AVG(rating) AS avg_rating,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY user_id) AS share
FROM rating_genres GROUP BY user_id, genre"""
GENRE_AFFINITY_LIFT_SQL = MODEL_CTES + """, ug AS (
  SELECT user_id, genre, COUNT(*) AS n FROM rating_genres GROUP BY user_id, genre
), gt AS (
  SELECT genre, SUM(n) / SUM(SUM(n)) OVER () AS genre_share FROM ug GROUP BY genre
)
SELECT user_id, genre, n AS n_ratings, n / SUM(n) OVER (PARTITION BY user_id) AS user_share, genre_share,
       n / SUM(n) OVER (PARTITION BY user_id) / genre_share AS lift
FROM ug JOIN gt USING (genre)"""
RELEASE_DECADE_PERFORMANCE_SQL = MODEL_CTES + """
SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade, COUNT(*) AS n_movies,
       CAST(SUM(total_rating) AS BIGINT) AS total_ratings,
       SUM(avg_rating * total_rating) / SUM(total_rating) AS avg_rating
FROM int_movie_kpi GROUP BY 1"""
MOVIE_YEARLY_TREND_SQL = MODEL_CTES + """
SELECT movie_id, CAST(year(rating_ts) AS BIGINT) AS rating_year, COUNT(*) AS n_ratings, AVG(rating) AS avg_rating
FROM int_ratings_unified GROUP BY ALL"""
MONTHLY_ACTIVE_USERS_SQL = MODEL_CTES + """
SELECT CAST(year(rating_ts) AS BIGINT) AS rating_year, CAST(month(rating_ts) AS BIGINT) AS month_number,
       COUNT(DISTINCT user_id) AS active_users, COUNT(*) AS n_ratings, COUNT(DISTINCT movie_id) AS distinct_movies
FROM int_ratings_unified GROUP BY ALL ORDER BY 1, 2"""
USER_COHORT_RETENTION_SQL = MODEL_CTES + """, active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', rating_ts) AS DATE) AS m FROM int_ratings_unified
), firsts AS (SELECT user_id, MIN(m) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, a.m) AS INTEGER) AS months_since,
       s.cohort_size, COUNT(*) AS active_users, COUNT(*) / s.cohort_size AS retention
FROM active a JOIN firsts f USING (user_id) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, months_since, s.cohort_size"""
RATING_HOUR_WEEKDAY_HEATMAP_SQL = MODEL_CTES + """
SELECT CAST(isodow(rating_ts) AS INTEGER) AS weekday, CAST(hour(rating_ts) AS INTEGER) AS hour,
       COUNT(*) AS n_ratings, AVG(rating) AS avg_rating
FROM int_ratings_unified GROUP BY ALL"""
MOVIE_RATING_HISTOGRAM_SQL = MODEL_CTES + """
SELECT movie_id, rating, COUNT(*) AS n_ratings FROM int_ratings_unified GROUP BY ALL"""
MOVIE_RATING_MEDIAN_SQL = MODEL_CTES + """
SELECT movie_id, COUNT(*) AS n_ratings, quantile_cont(rating, 0.25) AS p25,
       quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS p75
FROM int_ratings_unified GROUP BY movie_id"""
GENRE_COOCCURRENCE_SQL = MODEL_CTES + _GENRE_ROWS + """
SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(*) AS n_movies
FROM genre_tokens a JOIN genre_tokens b ON a.rid = b.rid AND a.genre < b.genre GROUP BY 1, 2"""
GENRE_TOKEN_CATALOG_SQL = MODEL_CTES + _GENRE_ROWS + """
SELECT genre, COUNT(*) AS n_movies, COUNT(DISTINCT movie_id) AS n_distinct_ids FROM genre_tokens GROUP BY genre"""
POPULARITY_QUALITY_CORRELATION_SQL = MODEL_CTES + """
SELECT COUNT(*) AS n_movies,
       covar_samp(total_rating, avg_rating) / nullif(stddev_samp(total_rating) * stddev_samp(avg_rating), 0)
         AS pearson_r
FROM mart_popularity_vs_quality"""
GENRE_POPULARITY_QUALITY_CORRELATION_SQL = MODEL_CTES + """, rows AS (
  SELECT total_rating, avg_rating,
         unnest(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))) AS genre
  FROM mart_popularity_vs_quality
  WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '(no genres listed)')
SELECT genre, COUNT(*) AS n_movies,
       covar_samp(total_rating, avg_rating) / nullif(stddev_samp(total_rating) * stddev_samp(avg_rating), 0)
         AS pearson_r
FROM rows GROUP BY genre"""
SEASONALITY_MATRIX_SQL = MODEL_CTES + "SELECT rating_year, " + ", ".join(
    f"CAST(SUM(CASE WHEN month_number = {i + 1} THEN total_ratings ELSE 0 END) AS BIGINT) AS {m}"
    for i, m in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])
) + " FROM mart_ratings_heatmap GROUP BY rating_year"
ENGAGEMENT_DISTRIBUTION_SQL = MODEL_CTES + """
SELECT CAST(floor(total_ratings / 5) * 5 AS BIGINT) AS bucket_start, COUNT(*) AS n_users
FROM mart_user_activity GROUP BY 1 ORDER BY 1"""
INVALID_RATING_QUARANTINE_SQL = MODEL_CTES + """, tagged AS (
  SELECT 'user_rating_history' AS src, * FROM stg_user_rating_history
  UNION ALL SELECT 'ratings_for_additional_users', * FROM stg_ratings_for_additional_users)
SELECT * FROM (
  SELECT src, user_id, movie_id, rating, rating_ts,
         CASE WHEN user_id IS NULL THEN 'null_user_id' WHEN movie_id IS NULL THEN 'null_movie_id'
              WHEN rating IS NULL THEN 'null_rating' WHEN rating_ts IS NULL THEN 'null_rating_ts'
              WHEN rating < 0 OR rating > 5 THEN 'rating_out_of_range' END AS reason
  FROM tagged) WHERE reason IS NOT NULL"""
ORPHAN_MOVIE_IDS_SQL = MODEL_CTES + """
SELECT movie_id, COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users,
       MIN(rating_ts) AS first_rating_ts, MAX(rating_ts) AS last_rating_ts
FROM int_ratings_unified r
WHERE NOT EXISTS (SELECT 1 FROM stg_movies m WHERE m.movie_id = r.movie_id) GROUP BY movie_id"""
TITLE_YEAR_ANOMALIES_SQL = MODEL_CTES + """, y AS (
  SELECT movieId, title, len(regexp_extract_all(title, '\\(\\d{4}\\)')) AS years,
         TRY_CAST(NULLIF(regexp_extract(title, '\\((\\d{4})\\)[ \\t\\n\\r\\f\\v]*$', 1), '') AS INTEGER) AS yr,
         regexp_replace(regexp_replace(title, '(?s)^(.*?)\\(\\d{4}\\)', '\\1'), '^\\p{Zs}+|\\p{Zs}+$', '', 'g') AS clean
  FROM movies)
SELECT CAST(movieId AS BIGINT) AS movie_id, title AS raw_title, clean AS clean_title, yr AS release_year,
       CASE WHEN years = 0 THEN 'no_year' WHEN years >= 2 THEN 'several_years' ELSE 'year_not_at_end' END AS kind
FROM y WHERE years <> 1 OR yr IS NULL"""
CATALOG_ID_CONFLICTS_SQL = """
SELECT CAST(movieId AS BIGINT) AS movie_id, COUNT(*) AS n_records,
       COUNT(DISTINCT (coalesce(title, chr(0) || 'null'), coalesce(genres, chr(0) || 'null'))) AS n_versions,
       COUNT(DISTINCT (coalesce(title, chr(0) || 'null'), coalesce(genres, chr(0) || 'null'))) > 1 AS conflicting
FROM movies GROUP BY movieId HAVING COUNT(*) > 1"""
EXACT_DUPLICATE_RATINGS_SQL = MODEL_CTES + """
SELECT user_id, movie_id, rating, rating_ts, src, COUNT(*) AS n_copies
FROM int_ratings_unified GROUP BY ALL HAVING COUNT(*) > 1"""
RERATED_PAIRS_SQL = MODEL_CTES + """, g AS (
  SELECT user_id, movie_id, COUNT(*) AS n_ratings, MIN(rating_ts) AS first_ts, MAX(rating_ts) AS last_ts
  FROM int_ratings_unified GROUP BY user_id, movie_id HAVING COUNT(DISTINCT rating_ts) >= 2),
v AS (
  SELECT g.*,
    (SELECT MIN(rating) FROM int_ratings_unified r WHERE r.user_id = g.user_id AND r.movie_id = g.movie_id
       AND r.rating_ts = g.first_ts) AS first_rating,
    (SELECT MIN(rating) FROM int_ratings_unified r WHERE r.user_id = g.user_id AND r.movie_id = g.movie_id
       AND r.rating_ts = g.last_ts) AS last_rating
  FROM g)
SELECT *, first_rating <> last_rating AS changed FROM v"""
LATEST_RATING_PER_PAIR_SQL = MODEL_CTES + """
SELECT user_id, movie_id, rating, rating_ts, src, n_versions FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY user_id, movie_id) AS n_versions,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_ts DESC, rating DESC,
                            CASE WHEN src = 'user_rating_history' THEN 0 ELSE 1 END) AS rn
  FROM int_ratings_unified) WHERE rn = 1"""
COHORT_OVERLAP_USERS_SQL = MODEL_CTES + """
SELECT user_id, COUNT(*) FILTER (WHERE src = 'user_rating_history') AS history_ratings,
       COUNT(*) FILTER (WHERE src = 'ratings_for_additional_users') AS additional_ratings,
       (SELECT COUNT(*) FROM (
          SELECT movie_id FROM int_ratings_unified r2 WHERE r2.user_id = r.user_id
          GROUP BY movie_id HAVING COUNT(DISTINCT src) = 2)) AS shared_movies
FROM int_ratings_unified r GROUP BY user_id HAVING COUNT(DISTINCT src) = 2"""
UNPARSED_TIMESTAMP_REPORT_SQL = MODEL_CTES + """, raw_ts AS (
  SELECT 'user_rating_history' AS src, CAST(tstamp AS VARCHAR) AS t, """ + _timestamp("tstamp") + """ AS ts
  FROM user_rating_history
  UNION ALL
  SELECT 'ratings_for_additional_users', CAST(tstamp AS VARCHAR), """ + _timestamp("tstamp") + """
  FROM ratings_for_additional_users)
SELECT src, regexp_replace(t, '[0-9]', '9', 'g') AS shape, COUNT(*) AS n_rows, MIN(t) AS example
FROM raw_ts WHERE t IS NOT NULL AND ts IS NULL GROUP BY ALL"""
RATING_VALUE_DISTRIBUTION_SQL = MODEL_CTES + """, c AS (
  SELECT src, CAST(year(rating_ts) AS BIGINT) AS rating_year, rating, COUNT(*) AS n_ratings
  FROM int_ratings_unified GROUP BY ALL)
SELECT *, n_ratings / SUM(n_ratings) OVER (PARTITION BY src, rating_year) AS share FROM c"""
USER_RATING_BIAS_SQL = MODEL_CTES + """, m AS (SELECT movie_id, AVG(rating) AS mu FROM int_ratings_unified GROUP BY 1)
SELECT user_id, COUNT(*) AS n_ratings, AVG(rating - mu) AS mean_offset, AVG(abs(rating - mu)) AS mean_abs_offset
FROM int_ratings_unified JOIN m USING (movie_id) GROUP BY user_id"""
ROLLING_MOVIE_MEAN_90D_SQL = MODEL_CTES + """
SELECT user_id, movie_id, rating_ts, rating,
       COUNT(*) OVER w AS window_ratings, AVG(rating) OVER w AS window_mean
FROM int_ratings_unified
WINDOW w AS (PARTITION BY movie_id ORDER BY rating_ts
             RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND CURRENT ROW)"""
APPROX_GENRE_RATING_QUANTILES_SQL = MODEL_CTES + """
SELECT genre, COUNT(*) AS n_ratings,
       list_sort(list(rating))[CAST(ceil(0.25 * COUNT(*)) AS BIGINT)] AS p25,
       list_sort(list(rating))[CAST(ceil(0.5 * COUNT(*)) AS BIGINT)] AS median,
       list_sort(list(rating))[CAST(ceil(0.75 * COUNT(*)) AS BIGINT)] AS p75
FROM rating_genres GROUP BY genre"""

# Streaming results equal batch relations over the same input.
STREAMING_DEDUP_RATINGS_SQL = MODEL_CTES + "SELECT DISTINCT * FROM int_ratings_unified"
STREAMING_LATEST_RATING_UPSERT_SQL = MODEL_CTES + """
SELECT user_id, movie_id, rating, rating_ts, src FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_ts DESC, rating DESC,
                               CASE WHEN src = 'user_rating_history' THEN 0 ELSE 1 END) AS rn
  FROM int_ratings_unified) WHERE rn = 1"""
STREAMING_QUALITY_COUNTS_SQL = MODEL_CTES + """, tagged AS (
  SELECT 'user_rating_history' AS src, * FROM stg_user_rating_history
  UNION ALL SELECT 'ratings_for_additional_users', * FROM stg_ratings_for_additional_users),
reasons AS (
  SELECT src, movie_id,
         CASE WHEN user_id IS NULL THEN 'null_user_id' WHEN movie_id IS NULL THEN 'null_movie_id'
              WHEN rating IS NULL THEN 'null_rating' WHEN rating_ts IS NULL THEN 'null_rating_ts'
              WHEN rating < 0 OR rating > 5 THEN 'rating_out_of_range' ELSE 'accepted' END AS reason
  FROM tagged)
SELECT src, reason, COUNT(*) AS n_rows FROM reasons GROUP BY ALL
UNION ALL
SELECT src, 'orphan', COUNT(*) FROM reasons r
WHERE reason = 'accepted' AND NOT EXISTS (SELECT 1 FROM stg_movies m WHERE m.movie_id = r.movie_id)
GROUP BY src"""

MOVIE_PAIR_CORATING_SQL = MODEL_CTES + """, p AS (SELECT DISTINCT user_id, movie_id FROM int_ratings_unified)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, COUNT(*) AS n_users
FROM p a JOIN p b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING COUNT(*) >= 20"""
ITEM_COSINE_NEIGHBOURS_SQL = MODEL_CTES + """, cur AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_ts DESC, rating DESC,
                                 CASE WHEN src = 'user_rating_history' THEN 0 ELSE 1 END) AS rn
    FROM int_ratings_unified) WHERE rn = 1),
norms AS (SELECT movie_id, sqrt(SUM(rating * rating)) AS norm FROM cur GROUP BY 1),
dots AS (
  SELECT a.movie_id AS m, b.movie_id AS n, SUM(a.rating * b.rating) AS dot, COUNT(*) AS common_users
  FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 5),
sims AS (
  SELECT m AS movie_id, n AS neighbour_id, dot / (na.norm * nb.norm) AS similarity, common_users
  FROM dots JOIN norms na ON na.movie_id = m JOIN norms nb ON nb.movie_id = n),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbour_id) AS rank FROM sims)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, neighbour_id, similarity, common_users FROM ranked WHERE rank <= 20"""

_SESSIONS = """, inst AS (
  SELECT user_id, rating_ts, COUNT(*) AS c FROM int_ratings_unified GROUP BY user_id, rating_ts
), flagged AS (
  SELECT *, CASE WHEN lag(rating_ts) OVER (PARTITION BY user_id ORDER BY rating_ts)
                      > rating_ts - INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS is_start
  FROM inst
), numbered AS (
  SELECT *, SUM(is_start) OVER (PARTITION BY user_id ORDER BY rating_ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM flagged
), sessions AS (
  SELECT user_id, MIN(rating_ts) AS session_start, MAX(rating_ts) AS session_end, SUM(c) AS n_ratings,
         epoch(MAX(rating_ts)) - epoch(MIN(rating_ts)) AS duration_seconds
  FROM numbered GROUP BY user_id, sid
)
"""
USER_SESSION_BURSTS_SQL = MODEL_CTES + _SESSIONS + "SELECT * FROM sessions"
USER_SESSION_PROFILE_SQL = MODEL_CTES + _SESSIONS + """
SELECT user_id, COUNT(*) AS n_sessions, SUM(n_ratings) AS n_ratings, SUM(n_ratings) / COUNT(*) AS mean_session_ratings,
       MAX(n_ratings) AS max_session_ratings, AVG(duration_seconds) AS mean_session_seconds,
       MAX(duration_seconds) AS max_session_seconds,
       SUM(CASE WHEN n_ratings >= 10 THEN n_ratings ELSE 0 END) / SUM(n_ratings) AS binge_share
FROM sessions GROUP BY user_id
"""
MOVIE_RATING_DRIFT_SQL = MODEL_CTES + """, ranked AS (
  SELECT movie_id, rating,
         row_number() OVER (PARTITION BY movie_id ORDER BY rating_ts, user_id, rating) AS rn
  FROM int_ratings_unified
), g AS (
  SELECT movie_id, COUNT(*) AS n_ratings, COUNT(*) FILTER (WHERE rn <= 20) AS early_ratings,
         AVG(rating) FILTER (WHERE rn <= 20) AS early_mean, COUNT(*) FILTER (WHERE rn > 20) AS later_ratings,
         AVG(rating) FILTER (WHERE rn > 20) AS later_mean
  FROM ranked GROUP BY movie_id
)
SELECT *, later_mean - early_mean AS drift FROM g
"""
GENRE_SHARE_BY_RELEASE_YEAR_SQL = MODEL_CTES + """, pm AS (
  SELECT movie_id, COUNT(*) AS r FROM int_ratings_unified GROUP BY movie_id
), ym AS (
  SELECT DISTINCT movie_id, release_year FROM stg_movies WHERE movie_id IS NOT NULL AND release_year IS NOT NULL
), yt AS (
  SELECT release_year, COUNT(*) AS year_movies, SUM(COALESCE(r, 0)) AS year_ratings
  FROM ym LEFT JOIN pm USING (movie_id) GROUP BY release_year
), tok AS (
  SELECT DISTINCT movie_id, release_year, genre FROM (
    SELECT movie_id, release_year, unnest(string_split(genres, '|')) AS genre FROM stg_movies
    WHERE movie_id IS NOT NULL AND release_year IS NOT NULL
      AND genres IS NOT NULL AND genres <> '(no genres listed)')
  WHERE genre <> ''
), g AS (
  SELECT release_year, genre, COUNT(*) AS n_movies, SUM(COALESCE(r, 0)) AS n_ratings
  FROM tok LEFT JOIN pm USING (movie_id) GROUP BY release_year, genre
)
SELECT g.release_year, genre, n_movies, n_movies / year_movies AS movie_share, CAST(n_ratings AS BIGINT) AS n_ratings,
       CASE WHEN year_ratings > 0 THEN n_ratings / year_ratings END AS rating_share
FROM g JOIN yt USING (release_year)
"""
GENRE_TRANSITION_IN_SITTINGS_SQL = MODEL_CTES + """, ordered AS (
  SELECT movie_id, rating_ts, lag(movie_id) OVER w AS prev_movie, lag(rating_ts) OVER w AS prev_ts
  FROM int_ratings_unified WHERE rating_ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY rating_ts, movie_id)
), moves AS (
  SELECT prev_movie, movie_id FROM ordered WHERE prev_ts > rating_ts - INTERVAL 30 MINUTE
), tokens AS (
  SELECT DISTINCT movie_id, genre FROM movie_genre_bridge
), t AS (
  SELECT a.genre AS from_genre, b.genre AS to_genre, COUNT(*) AS n_transitions
  FROM moves JOIN tokens a ON a.movie_id = moves.prev_movie
             JOIN tokens b ON b.movie_id = moves.movie_id
  GROUP BY 1, 2
)
SELECT from_genre, to_genre, n_transitions,
       n_transitions / SUM(n_transitions) OVER (PARTITION BY from_genre) AS share_of_from
FROM t
"""
USER_RATING_SCALE_USE_SQL = MODEL_CTES + """
SELECT user_id, COUNT(*) AS n_ratings, COUNT(DISTINCT rating) AS distinct_values,
       MIN(rating) AS min_rating, MAX(rating) AS max_rating,
       COUNT(*) FILTER (WHERE rating <> floor(rating)) / COUNT(*) AS half_star_share,
       COUNT(*) FILTER (WHERE rating <> floor(rating)) > 0 AS uses_half_stars,
       AVG(rating) AS mean_rating, STDDEV_SAMP(rating) AS stddev_rating
FROM int_ratings_unified GROUP BY user_id
"""
USER_NORMALISED_MOVIE_KPI_SQL = MODEL_CTES + """, u AS (
  SELECT user_id, AVG(rating) AS mu, STDDEV_SAMP(rating) AS sd FROM int_ratings_unified GROUP BY user_id
)
SELECT movie_id, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating,
       COUNT(*) FILTER (WHERE sd > 0) AS n_scored,
       AVG((rating - mu) / sd) FILTER (WHERE sd > 0) AS mean_z
FROM int_ratings_unified JOIN u USING (user_id) GROUP BY movie_id
"""

USER_GROWTH_ACCOUNTING_SQL = MODEL_CTES + """, active AS (
  SELECT DISTINCT user_id, year(rating_ts) * 12 + month(rating_ts) - 1 AS m FROM int_ratings_unified
), calendar AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM active), counts AS (
SELECT CAST(c.m // 12 AS BIGINT) AS rating_year, CAST(c.m % 12 + 1 AS BIGINT) AS month_number,
       (SELECT COUNT(*) FROM active a WHERE a.m = c.m) AS active_users,
       (SELECT COUNT(*) FROM (SELECT MIN(m) AS m FROM active GROUP BY user_id) f WHERE f.m = c.m) AS new_users,
       (SELECT COUNT(*) FROM active a JOIN active b ON a.user_id = b.user_id AND b.m = a.m - 1 WHERE a.m = c.m) AS retained_users,
       (SELECT COUNT(*) FROM active a WHERE a.m = c.m - 1) AS users_before
FROM calendar c)
SELECT rating_year, month_number, active_users, new_users, retained_users,
       active_users - new_users - retained_users AS returned_users, users_before - retained_users AS lost_users
FROM counts ORDER BY 1, 2
"""


def _subtotal(*dims: str) -> str:
    columns = [d if d in dims else f"NULL AS {d}" for d in ("genre", "release_decade", "rating_year")]
    listed = "".join(f", {d}" for d in dims)
    return (f"SELECT '{','.join(dims)}' AS grouped_by, {', '.join(columns)}, COUNT(*) AS n_ratings, "
            f"COUNT(DISTINCT user_id) AS n_users, AVG(rating) AS avg_rating "
            f"FROM (SELECT DISTINCT row_id, user_id, rating{listed} FROM rated) "
            + (f"GROUP BY {', '.join(dims)}" if dims else "HAVING COUNT(*) > 0"))


AUDIENCE_CUBE_SQL = MODEL_CTES + """, numbered AS (SELECT *, row_number() OVER () AS row_id FROM int_ratings_unified),
rated AS MATERIALIZED (
  SELECT r.row_id, r.user_id, r.rating, year(r.rating_ts) AS rating_year, g.genre,
         CAST(floor(g.release_year / 10) * 10 AS INTEGER) AS release_decade
  FROM numbered r JOIN (
    SELECT movie_id, release_year, unnest(string_split(genres, '|')) AS genre FROM stg_movies
    WHERE genres <> '(no genres listed)') g ON r.movie_id = g.movie_id WHERE g.genre <> ''
)
""" + " UNION ALL ".join([
    _subtotal(), _subtotal("genre"), _subtotal("release_decade"), _subtotal("rating_year"),
    _subtotal("genre", "release_decade"), _subtotal("genre", "rating_year"), _subtotal("release_decade", "rating_year"),
    _subtotal("genre", "release_decade", "rating_year")])

MERGED_FILM_KPI_SQL = MODEL_CTES + r""", titled AS (
  SELECT movie_id, release_year, trim(regexp_replace(
    regexp_replace(lower(title), '(?s)^(.*), (the|an|a)$', '\2 \1'), '[^\p{L}\p{M}\p{Nd}]+', ' ', 'g')) AS match_title
  FROM stg_movies WHERE movie_id IS NOT NULL AND title IS NOT NULL AND release_year IS NOT NULL
), films AS (
  SELECT match_title, release_year, list_sort(list(DISTINCT movie_id)) AS movie_ids FROM titled
  WHERE match_title <> '' GROUP BY 1, 2 HAVING COUNT(DISTINCT movie_id) > 1
)
SELECT match_title, release_year, movie_ids, COUNT(r.rating) AS total_ratings, COUNT(DISTINCT r.user_id) AS n_users,
       AVG(r.rating) AS avg_rating
FROM films LEFT JOIN int_ratings_unified r ON list_contains(movie_ids, r.movie_id) GROUP BY ALL
"""

RATINGS_MONTH_BACKFILL_SQL = MODEL_CTES + """
SELECT CAST(year(rating_ts) AS BIGINT) AS rating_year, CAST(month(rating_ts) AS BIGINT) AS month_number,
       COUNT(*) FILTER (src = 'user_rating_history') AS rows_before, COUNT(*) AS rows_after,
       bool_or(src = 'ratings_for_additional_users') AS rewritten
FROM int_ratings_unified GROUP BY 1, 2
"""

POINT_IN_TIME_FEATURES_SQL = MODEL_CTES + """
SELECT user_id, movie_id, rating, rating_ts, src, COUNT(*) OVER m AS movie_ratings_before, AVG(rating) OVER m AS movie_mean_before,
       COUNT(*) OVER u AS user_ratings_before, AVG(rating) OVER u AS user_mean_before
FROM int_ratings_unified
WINDOW m AS (PARTITION BY movie_id ORDER BY rating_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       u AS (PARTITION BY user_id ORDER BY rating_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

# Every rating of a movie is compared with every month that the movie has ratings in.
MOVIE_RECEPTION_CHANGE_SQL = MODEL_CTES + """, cuts AS (
  SELECT DISTINCT movie_id, CAST(date_trunc('month', rating_ts) AS DATE) AS change_month FROM int_ratings_unified
), parts AS (
  SELECT movie_id, change_month, COUNT(*) FILTER (rating_ts < change_month) AS n_before,
         AVG(rating) FILTER (rating_ts < change_month) AS mean_before,
         COUNT(*) FILTER (rating_ts >= change_month) AS n_after, AVG(rating) FILTER (rating_ts >= change_month) AS mean_after,
         VAR_POP(rating) FILTER (rating_ts < change_month) AS v_before, VAR_POP(rating) FILTER (rating_ts >= change_month) AS v_after,
         VAR_POP(rating) AS v, MIN(rating) = MAX(rating) AS equal
  FROM cuts JOIN int_ratings_unified USING (movie_id) GROUP BY ALL HAVING n_before >= 20 AND n_after >= 20
), judged AS (
  SELECT *, CASE WHEN NOT equal THEN 1 - (n_before * v_before + n_after * v_after) / ((n_before + n_after) * v) END AS explained FROM parts
), best AS (
  SELECT *, MAX(explained) OVER (PARTITION BY movie_id) AS top FROM judged
)
SELECT movie_id, change_month, n_before, mean_before, n_after, mean_after, explained
FROM best WHERE equal OR explained >= top - 1e-9
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY change_month) = 1
"""

LIKED_TOGETHER_RULES_SQL = MODEL_CTES + """, latest AS (
  SELECT user_id, movie_id, rating FROM int_ratings_unified
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_ts DESC, rating DESC) = 1
), n AS (SELECT COUNT(DISTINCT user_id) AS users FROM latest),
every_like AS (SELECT user_id, movie_id FROM latest WHERE rating >= 4),
one AS (SELECT movie_id, COUNT(*) AS n_one FROM every_like GROUP BY 1 HAVING 50 * COUNT(*) >= (SELECT users FROM n)),
likes AS (SELECT * FROM every_like SEMI JOIN one USING (movie_id)),
two AS (SELECT a.movie_id AS a, b.movie_id AS b, COUNT(*) AS n_two FROM likes a JOIN likes b USING (user_id)
        WHERE a.movie_id <> b.movie_id GROUP BY 1, 2 HAVING 50 * COUNT(*) >= (SELECT users FROM n)),
three AS (SELECT two.a, two.b, c.movie_id AS c, n_two, COUNT(*) AS n_users
          FROM two JOIN likes x ON x.movie_id = two.a JOIN likes y ON y.user_id = x.user_id AND y.movie_id = two.b
          JOIN likes c ON c.user_id = x.user_id AND c.movie_id NOT IN (two.a, two.b)
          WHERE two.a < two.b GROUP BY ALL HAVING 50 * COUNT(*) >= (SELECT users FROM n))
SELECT a AS liked_a, b AS liked_b, c AS suggested_id, n_users, n_users / n_two AS confidence,
       (n_users / n_two) / (n_one / (SELECT users FROM n)) AS lift
FROM three JOIN one ON one.movie_id = c
"""

# Exact users, to hold estimates against.
GENRE_REACH_BY_PERIOD_SQL = MODEL_CTES + """, rated AS (
  SELECT genre, CAST(year(rating_ts) AS BIGINT) AS y, user_id FROM int_ratings_unified JOIN movie_genre_bridge USING (movie_id)
), years AS (SELECT unnest(range(MIN(y), MAX(y) + 1)) AS y FROM rated)
SELECT genre, f.y AS first_year, l.y AS last_year, COUNT(*) AS total_ratings, CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS est_users
FROM years f JOIN years l ON f.y <= l.y JOIN rated ON rated.y BETWEEN f.y AND l.y GROUP BY ALL
"""

MOVIE_BURST_ALERTS_SQL = MODEL_CTES + """, days AS (
  SELECT movie_id, CAST(rating_ts AS DATE) AS alert_day, COUNT(DISTINCT user_id) AS n_users, AVG(rating) AS avg_rating
  FROM int_ratings_unified GROUP BY 1, 2
), compared AS (
  SELECT a.movie_id, a.alert_day, a.n_users, COALESCE(SUM(b.n_users), 0) / 28 AS baseline, a.avg_rating
  FROM days a LEFT JOIN days b ON a.movie_id = b.movie_id AND b.alert_day BETWEEN a.alert_day - 28 AND a.alert_day - 1 GROUP BY ALL
)
SELECT * FROM compared WHERE n_users >= 5 AND n_users >= 5 * baseline
"""
