"""Reference SQL for the expected results of the queries in :mod:`reelwise.queries.history`."""

from reelwise.queries.inputs_sql import (
    CATALOG_CTE,
    FEED_VERSIONS_CTE,
    HISTORY_CTE,
    SPLIT_CTE,
)

USABLE_RATINGS = f"WITH {HISTORY_CTE} SELECT user_id, movie_id, rating FROM history"

SPLIT_RATINGS = f"WITH {SPLIT_CTE} SELECT * FROM split_history"

COLD_START_STATUS = f"""
WITH {SPLIT_CTE}
SELECT user_id, movie_id, rating,
       CASE WHEN has_user AND has_movie THEN 'warm' WHEN has_movie THEN 'cold_user'
            WHEN has_user THEN 'cold_movie' ELSE 'cold_both' END AS status
FROM (SELECT *, user_id IN (SELECT user_id FROM train) AS has_user,
             movie_id IN (SELECT movie_id FROM train) AS has_movie FROM test)
"""

LEAVE_LAST_OUT_SPLIT = f"""
WITH {HISTORY_CTE}
SELECT *, IF(count(DISTINCT movie_id) OVER (PARTITION BY user_id) > 1 AND movie_id = first_value(movie_id) OVER (
                 PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC), 'test', 'train') AS split
FROM history
"""

QUALITY_REPORT = f"""
WITH {HISTORY_CTE},
pairs AS (SELECT count(*) AS n, count(DISTINCT rating) AS n_values FROM history GROUP BY user_id, movie_id)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM ratings WHERE user_id IS NULL) AS n_null_user,
       (SELECT count(*) FROM ratings WHERE movie_id IS NULL) AS n_null_movie,
       (SELECT count(*) FROM ratings WHERE rating IS NULL OR NOT isfinite(rating)) AS n_bad_rating,
       count(*) AS n_valid, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       (SELECT count(*) FROM pairs) AS n_keys,
       (SELECT count(*) FROM pairs WHERE n > 1) AS n_repeated_keys,
       (SELECT count(*) FROM pairs WHERE n_values > 1) AS n_conflicting_keys,
       min(rating) AS min_rating, max(rating) AS max_rating,
       (SELECT count(*) FROM pairs) / nullif(n_users * n_movies, 0) AS density
FROM history
"""

LATEST_RATINGS = f"""
WITH {HISTORY_CTE}
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions FROM history
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""

MERGED_RATINGS = f"""
WITH {HISTORY_CTE}, {FEED_VERSIONS_CTE},
winners AS (
    SELECT * FROM (SELECT * FROM feed_versions UNION ALL SELECT *, NULL, 'rate' FROM history)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1
)
SELECT * EXCLUDE (event_kind) FROM winners WHERE event_kind = 'rate'
"""

MOVIE_SUMMARY = f"""
WITH {HISTORY_CTE}, {CATALOG_CTE}
SELECT movie_id, title, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (rating > 2) AS n_liked, avg(rating) AS mean_rating, median(rating) AS median_rating
FROM history FULL JOIN titles USING (movie_id) GROUP BY 1, 2
"""

USER_PROFILES = f"""
WITH {HISTORY_CTE},
co_ratings AS (
    SELECT a.user_id, count(*) AS n FROM history a JOIN history b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    GROUP BY 1
)
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       max(rated_at) AS last_rated_at, coalesce(max(n), 0) AS n_coratings,
       coalesce(max(n), 0) / (SELECT sum(n) FROM co_ratings) AS corating_share
FROM history LEFT JOIN co_ratings USING (user_id) GROUP BY 1
"""

ID_INDEX = """
WITH sightings AS (
    SELECT 'user' AS side, user_id AS id, false AS in_feed FROM ratings
    UNION ALL SELECT 'movie', movie_id, false FROM ratings
    UNION ALL SELECT 'user', user_id, true FROM rating_events
    UNION ALL SELECT 'movie', movie_id, true FROM rating_events
)
SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY is_new, id) - 1)::INTEGER AS idx, is_new
FROM (SELECT side, id, bool_and(in_feed) AS is_new FROM sightings WHERE id IS NOT NULL GROUP BY 1, 2)
"""

K_CORE = f"""
WITH RECURSIVE {HISTORY_CTE},
passes(user_id, movie_id, earlier_size, is_settled) AS (
    SELECT DISTINCT user_id, movie_id, -1::BIGINT, false FROM history
    UNION ALL
    SELECT user_id, movie_id, count(*) OVER (), count(*) OVER () = earlier_size FROM passes WHERE NOT is_settled
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5 AND count(*) OVER (PARTITION BY movie_id) >= 5
)
SELECT * FROM history SEMI JOIN (FROM passes WHERE is_settled) USING (user_id, movie_id)
"""

RATING_BURSTS = f"""
WITH {HISTORY_CTE},
marked AS (SELECT *, count(DISTINCT movie_id) OVER (PARTITION BY user_id) = 1 AS is_single FROM history),
days AS (
    SELECT movie_id, rated_at::DATE AS rated_on, count(DISTINCT user_id) AS n_users, count(*) AS n,
           count(DISTINCT user_id) FILTER (WHERE is_single) AS n_single, avg(rating) AS mean_rating
    FROM marked WHERE rated_at IS NOT NULL GROUP BY ALL
)
SELECT d.movie_id, d.rated_on, d.n_users, d.n_single, coalesce(sum(b.n_users), 0)::BIGINT AS n_before, d.mean_rating,
       sum(b.n * b.mean_rating) / sum(b.n) AS mean_before
FROM days d LEFT JOIN days b ON b.movie_id = d.movie_id AND d.rated_on - b.rated_on BETWEEN 1 AND 28
WHERE d.n_users >= 5 GROUP BY 1, 2, 3, 4, 6 HAVING 28 * d.n_users > 5 * n_before
"""
