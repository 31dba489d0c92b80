"""Reference SQL for :mod:`reelwise.queries.scoring`. Scoring is brute force, so it is only suitable for small data."""

from reelwise.queries.inputs_sql import SCORE_EXPR, position_sql

SCORES_CTE = f"scores AS (SELECT user_id, movie_id, {SCORE_EXPR} AS score FROM user_factors u, movie_factors m)"

TOP_100_CTE = f"""{SCORES_CTE},
top_100 AS (
    SELECT user_id, {position_sql("user_id", "score DESC, movie_id")}, movie_id, score FROM scores
    QUALIFY position <= 100
)"""

TOP_ENTRIES = f"WITH {TOP_100_CTE} SELECT * FROM top_100"

TOP_ENTRIES_ABOVE_THRESHOLD = (
    f"WITH {TOP_100_CTE} SELECT * FROM top_100 WHERE score > 2"
)

TOP_LISTS = f"""
WITH {TOP_100_CTE}
SELECT user_id, list(movie_id ORDER BY position) AS recommended, max(score) AS best_score, min(score) AS last_score
FROM top_100 WHERE score > 2 GROUP BY 1
"""

TOP_UNSEEN = f"""
WITH {SCORES_CTE}
SELECT user_id, {position_sql("user_id", "score DESC, movie_id")}, movie_id, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id) QUALIFY position <= 10
"""

TOP_USERS_PER_MOVIE = f"""
WITH {SCORES_CTE}
SELECT movie_id, {position_sql("movie_id", "score DESC, user_id")}, user_id, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id) QUALIFY position <= 10
"""

NEAREST_IN_FACTOR_SPACE = f"""
WITH vectors AS (SELECT movie_id, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS size FROM movie_factors),
cosines AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, list_dot_product(a.v, b.v) / (a.size * b.size) AS similarity
    FROM vectors a JOIN vectors b ON a.movie_id <> b.movie_id WHERE a.size > 0 AND b.size > 0
)
SELECT movie_id, {position_sql("movie_id", "round(similarity, 6) DESC, neighbor_id")}, neighbor_id, similarity
FROM cosines QUALIFY position <= 10
"""
