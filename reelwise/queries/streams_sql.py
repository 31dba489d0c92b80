"""Reference batch SQL for the final results of the streaming queries in :mod:`reelwise.queries.streams`."""

from reelwise.queries.inputs_sql import (
    BLEND_EXPR,
    ERROR_METRICS_EXPR,
    FEED_VERSIONS_CTE,
    HISTORY_CTE,
    RATE_EVENTS_CTE,
    RATING_FILES_CTE,
    SCORE_EXPR,
    SHOWN_ENTRIES_CTE,
    STORED_SIMILARITIES_CTE,
    edges_sql,
    moments_sql,
    position_sql,
    predictions_sql,
    ranked_neighbors_sql,
)

FILE_TOTALS = f"""
WITH {RATING_FILES_CTE}
SELECT movie_id, count(*) AS n_ratings, count(*) FILTER (rating > 2) AS n_liked, avg(rating) AS mean_rating
FROM file_ratings GROUP BY 1
"""

CURRENT_RATINGS = f"""
WITH {FEED_VERSIONS_CTE},
winners AS (
    SELECT * FROM feed_versions
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1
)
SELECT * EXCLUDE (event_kind) FROM winners WHERE event_kind = 'rate'
"""

TRENDING_MOVIES = f"""
WITH {RATE_EVENTS_CTE},
likes AS (
    SELECT time_bucket(INTERVAL 6 HOURS, rated_at) - unnest([0, 1, 2, 3]) * INTERVAL 6 HOURS AS window_start, movie_id
    FROM rates WHERE rating > 2 AND logged_at <= rated_at + INTERVAL 24 HOURS
)
SELECT window_start, {position_sql("window_start", "n_liked DESC, movie_id")}, movie_id, n_liked
FROM (SELECT window_start, movie_id, count(*) AS n_liked FROM likes GROUP BY 1, 2) QUALIFY position <= 10
"""

CURRENT_SIMILARITIES = f"""
WITH in_force AS ({CURRENT_RATINGS}) SELECT movie_a, movie_b, similarity, n_pairs FROM {moments_sql("in_force")}
"""

DAILY_ERRORS = f"""
WITH {RATE_EVENTS_CTE},
errors AS (
    SELECT rated_at::DATE AS rated_on, {SCORE_EXPR} - rating AS error
    FROM rates LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
    WHERE rated_at IS NOT NULL
)
SELECT rated_on, count(*) AS n_events, count(error) AS n_scored, count(*) - count(error) AS n_cold, {ERROR_METRICS_EXPR}
FROM errors GROUP BY 1
"""

EVENT_PREDICTIONS = f"""
WITH {RATE_EVENTS_CTE}, {HISTORY_CTE}, {STORED_SIMILARITIES_CTE},
cf AS {predictions_sql(ranked_neighbors_sql("rates", "history", edges_sql("stored", both_ways=False)))}
SELECT event_id, rating, {SCORE_EXPR} AS als_prediction, cf_prediction, {BLEND_EXPR} AS prediction
FROM rates JOIN cf USING (user_id, movie_id) JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
"""

RECOMMENDATION_HITS = f"""
WITH {RATE_EVENTS_CTE}, {SHOWN_ENTRIES_CTE}
SELECT list_id, event_id, movie_id, rating, min(position) AS position,
       (epoch_us(rated_at) - epoch_us(shown_at)) // 1000000 AS delay_seconds
FROM entries JOIN rates USING (user_id, movie_id)
WHERE shown_at <= rated_at AND rated_at < shown_at + INTERVAL 7 DAYS GROUP BY ALL
"""

NEXT_MOVIES = f"""
WITH {RATE_EVENTS_CTE}, {STORED_SIMILARITIES_CTE},
timed AS (SELECT * FROM rates WHERE rated_at IS NOT NULL),
last_likes AS (
    SELECT user_id, movie_id AS liked_id FROM timed WHERE rating > 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, event_id DESC) = 1
),
similar_movies AS (
    SELECT user_id, liked_id, neighbor_id AS movie_id, similarity
    FROM last_likes JOIN {edges_sql("stored", both_ways=True)} e ON e.movie_id = liked_id
)
SELECT user_id, {position_sql("user_id", "similarity DESC, movie_id")}, liked_id, movie_id, similarity
FROM similar_movies ANTI JOIN timed USING (user_id, movie_id) QUALIFY position <= 5
"""

EXACT_AUDIENCE_SIZES = f"WITH {RATE_EVENTS_CTE} SELECT movie_id, count(DISTINCT user_id) AS n_users FROM rates GROUP BY 1"
