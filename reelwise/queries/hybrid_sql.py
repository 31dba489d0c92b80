"""Reference SQL for the expected results of the queries in :mod:`reelwise.queries.hybrid`."""

from reelwise.queries.inputs_sql import (
    BLEND_EXPR,
    ERROR_METRICS_EXPR,
    HISTORY_CTE,
    SCORE_EXPR,
    edges_sql,
    moments_sql,
    position_sql,
    predictions_sql,
    ranked_neighbors_sql,
)
from reelwise.queries.neighborhood_sql import HELD_OUT_CTE
from reelwise.queries.scoring_sql import SCORES_CTE

BLENDED_CTE = f"""{HELD_OUT_CTE},
blended AS (
    SELECT user_id, movie_id, rating, {SCORE_EXPR} AS als_prediction, cf_prediction, {BLEND_EXPR} AS prediction
    FROM test LEFT JOIN cf USING (user_id, movie_id)
    LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)"""

BLENDED_PREDICTIONS = (
    f"WITH {BLENDED_CTE} SELECT * FROM blended WHERE prediction IS NOT NULL"
)

ERRORS_BY_WEIGHT = f"""
WITH {BLENDED_CTE},
errors AS (
    SELECT als_percent::INTEGER AS als_percent,
           als_percent / 100 * als_prediction + (1 - als_percent / 100) * cf_prediction - rating AS error
    FROM range(0, 101, 10) weights(als_percent) LEFT JOIN blended ON prediction IS NOT NULL
)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), als_percent) = 1 AS is_best
FROM (SELECT als_percent, count(error) AS n_scored, {ERROR_METRICS_EXPR} FROM errors GROUP BY 1)
"""

FALLBACK_PREDICTIONS = f"""
WITH {BLENDED_CTE}
SELECT user_id, movie_id, rating,
       CASE WHEN b.prediction IS NOT NULL THEN 'blend' WHEN als_prediction IS NOT NULL THEN 'als'
            WHEN cf_prediction IS NOT NULL THEN 'cf' WHEN movie_mean IS NOT NULL THEN 'movie_mean'
            ELSE 'global_mean' END AS source,
       coalesce(b.prediction, als_prediction, cf_prediction, movie_mean, (SELECT avg(rating) FROM train)) AS prediction
FROM blended b LEFT JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY 1) USING (movie_id)
"""

BLENDED_RECOMMENDATIONS = f"""
WITH {HISTORY_CTE}, {SCORES_CTE},
pairs AS {moments_sql("history")},
shortlist AS (
    SELECT user_id, movie_id, score AS als_prediction FROM scores ANTI JOIN history USING (user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) <= 100
),
cf AS {predictions_sql(ranked_neighbors_sql("shortlist", "history", edges_sql("pairs", both_ways=True)))}
SELECT user_id, {position_sql("user_id", "round(score, 6) DESC, movie_id")}, movie_id,
       als_prediction AS als_score, cf_prediction AS cf_score, score
FROM (SELECT *, coalesce({BLEND_EXPR}, als_prediction) AS score FROM shortlist LEFT JOIN cf USING (user_id, movie_id))
QUALIFY position <= 10
"""

# Any row scored from training-set neighbors has its user and movie in that set, so the factor model scores it too.
MEAN_AND_NEIGHBOR_ERRORS = f"""
WITH {HELD_OUT_CTE},
common AS (
    FROM test JOIN {predictions_sql(ranked_neighbors_sql("test", "train", edges_sql("train_pairs", both_ways=False)))}
    USING (user_id, movie_id)
)
SELECT model, count(*) AS n_common, {ERROR_METRICS_EXPR}
FROM (SELECT 'cf' AS model, cf_prediction - rating AS error FROM common
      UNION ALL SELECT 'mean', (SELECT avg(rating) FROM train) - rating FROM common)
GROUP BY model
"""
