"""Reference SQL for the expected results of the queries in :mod:`reelwise.queries.evaluation`."""

from reelwise.queries.inputs_sql import (
    CATALOG_CTE,
    ERROR_METRICS_EXPR,
    HISTORY_CTE,
    RATE_EVENTS_CTE,
    SCORE_EXPR,
    SHOWN_ENTRIES_CTE,
    SPLIT_CTE,
)
from reelwise.queries.scoring_sql import TOP_100_CTE, TOP_LISTS

HISTORY_ERRORS_CTE = f"""{HISTORY_CTE},
errors AS (
    SELECT user_id, movie_id, rating, {SCORE_EXPR} - rating AS error
    FROM history JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
)"""


def _relevant_cte(ratings: str) -> str:
    return f"""relevant AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_relevant
    FROM (SELECT DISTINCT user_id, movie_id FROM {ratings} WHERE rating > 2)
),
users_with_likes AS (SELECT DISTINCT user_id, n_relevant FROM relevant)"""


def _average_precision_sql(entries: str, group_key: str) -> str:
    return f"""(
    SELECT {group_key}, count(*) AS n_recommended, n_relevant, count(hit) AS n_hits,
           sum(IF(hit IS NULL, 0, hits_so_far / position)) / n_relevant AS average_precision
    FROM (
        SELECT e.{group_key}, position, j.n_relevant, r.movie_id AS hit,
               count(r.movie_id) OVER (PARTITION BY e.{group_key} ORDER BY position) AS hits_so_far
        FROM {entries} e JOIN users_with_likes j ON j.user_id = e.user_id
        LEFT JOIN relevant r ON r.user_id = e.user_id AND r.movie_id = e.movie_id
    ) GROUP BY {group_key}, n_relevant
)"""


PREDICTION_ERRORS = f"WITH {HISTORY_ERRORS_CTE} SELECT * FROM errors"

RMSE = f"WITH {HISTORY_ERRORS_CTE} SELECT sqrt(avg(error * error)) AS rmse, count(*) AS n FROM errors"

MAE = f"WITH {HISTORY_ERRORS_CTE} SELECT avg(abs(error)) AS mae, count(*) AS n FROM errors"

ACTIVITY_BAND_EXPR = "CASE WHEN count(*) < 10 THEN 'light' WHEN count(*) < 100 THEN 'medium' ELSE 'heavy' END"

ERRORS_BY_ACTIVITY = f"""
WITH {HISTORY_ERRORS_CTE}
SELECT coalesce(u.band, 'all') AS user_band, coalesce(m.band, 'all') AS movie_band, count(*) AS n_scored, {ERROR_METRICS_EXPR}
FROM errors JOIN (SELECT user_id, {ACTIVITY_BAND_EXPR} AS band FROM history GROUP BY 1) u USING (user_id)
JOIN (SELECT movie_id, {ACTIVITY_BAND_EXPR} AS band FROM history GROUP BY 1) m USING (movie_id)
GROUP BY CUBE (u.band, m.band)
"""

MEAN_AVERAGE_PRECISION = f"""
WITH {SPLIT_CTE}, {TOP_100_CTE}, {_relevant_cte("test")}
SELECT avg(average_precision) AS mean_ap, count(*) AS n_users
FROM {_average_precision_sql("(SELECT * FROM top_100 WHERE score > 2)", "user_id")}
"""

RELEVANT_RATINGS = f"WITH {SPLIT_CTE} SELECT * FROM test WHERE rating > 2"

RELEVANT_LISTS = f"""
SELECT user_id, list(DISTINCT movie_id ORDER BY movie_id) AS relevant, count(DISTINCT movie_id) AS n_relevant
FROM ({RELEVANT_RATINGS}) GROUP BY 1
"""

LISTS_WITH_LABELS = f"SELECT user_id, recommended, relevant FROM ({TOP_LISTS}) JOIN ({RELEVANT_LISTS}) USING (user_id)"

ENTRIES_ABOVE_THRESHOLD = f"""
WITH {SHOWN_ENTRIES_CTE}
SELECT list_id, position, user_id, movie_id, score FROM entries
WHERE movie_id IS NOT NULL AND isfinite(score) AND score > 2
"""

LIST_AVERAGE_PRECISION = f"""
WITH {RATE_EVENTS_CTE}, {_relevant_cte("rates")},
kept AS (
    SELECT list_id, user_id, movie_id, row_number() OVER (PARTITION BY list_id ORDER BY min(e.position)) AS position
    FROM ({ENTRIES_ABOVE_THRESHOLD}) e GROUP BY 1, 2, 3
)
SELECT * FROM {_average_precision_sql("kept", "list_id")}
"""

METRICS_AT_K = f"""
WITH {RATE_EVENTS_CTE}, {SHOWN_ENTRIES_CTE}, {_relevant_cte("rates")},
lengths AS (SELECT unnest([5, 10, 20, 100]) AS k),
hits AS (
    SELECT list_id, min(position) AS position FROM entries JOIN relevant USING (user_id, movie_id)
    GROUP BY list_id, movie_id
),
per_list AS (
    SELECT k, n_relevant, count(position) AS n_hits, coalesce(sum(1 / log2(position + 1)), 0) AS gain,
           list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(k, n_relevant))]) AS best_gain
    FROM (SELECT list_id, n_relevant, k FROM shown_lists JOIN users_with_likes USING (user_id), lengths) l
    LEFT JOIN hits ON hits.list_id = l.list_id AND position <= k
    GROUP BY l.list_id, k, n_relevant
)
SELECT k, count(n_hits) AS n_lists, avg(n_hits / k) AS precision_at_k, avg(n_hits / n_relevant) AS recall_at_k,
       avg((n_hits > 0)::INTEGER) AS hit_rate, avg(gain / best_gain) AS ndcg
FROM lengths LEFT JOIN per_list USING (k) GROUP BY k
"""

COVERAGE = f"""
WITH {CATALOG_CTE}, {SHOWN_ENTRIES_CTE},
lengths AS (SELECT unnest([1, 10, 100]) AS k),
exposures AS (
    SELECT k, movie_id, count(DISTINCT list_id) AS n_lists FROM lengths JOIN entries ON position <= k
    WHERE movie_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT k, coalesce(n_lists, 0) AS exposure, row_number() OVER (PARTITION BY k ORDER BY coalesce(n_lists, 0)) AS i,
           count(*) OVER (PARTITION BY k) AS n
    FROM (SELECT k, movie_id FROM lengths, titles) LEFT JOIN exposures USING (k, movie_id)
)
SELECT k, count(*) FILTER (exposure > 0) AS n_covered,
       (SELECT count(*) FROM exposures e ANTI JOIN titles USING (movie_id) WHERE e.k = lengths.k) AS n_unknown,
       count(*) FILTER (exposure > 0) / max(n) AS coverage,
       sum((2 * i - n - 1) * exposure) / nullif(max(n) * sum(exposure), 0) AS gini
FROM lengths LEFT JOIN ranked USING (k) GROUP BY k
"""

LIST_DIVERSITY = f"""
WITH {SHOWN_ENTRIES_CTE},
listed AS (
    SELECT DISTINCT list_id, movie_id, features::DOUBLE[] AS v FROM entries JOIN movie_factors USING (movie_id)
    WHERE list_dot_product(v, v) > 0
)
SELECT a.list_id, count(DISTINCT a.movie_id) AS n_movies, 1 - avg(list_cosine_similarity(a.v, b.v)) AS diversity
FROM listed a JOIN listed b ON a.list_id = b.list_id AND a.movie_id <> b.movie_id GROUP BY 1
"""
