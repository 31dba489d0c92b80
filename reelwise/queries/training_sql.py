"""Reference SQL for the queries in :mod:`reelwise.queries.training` whose training can be expressed in SQL."""

from reelwise.queries.inputs_sql import SPLIT_CTE

OFFSET_ITERATIONS_CTE = ",".join(f"""
movies_{iteration} AS MATERIALIZED (
    SELECT movie_id, sum(residual - user_offset) / (count(*) + 5) AS movie_offset
    FROM residuals JOIN users_{iteration - 1} USING (user_id) GROUP BY 1
),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, sum(residual - movie_offset) / (count(*) + 5) AS user_offset
    FROM residuals JOIN movies_{iteration} USING (movie_id) GROUP BY 1
)""" for iteration in range(1, 11))

OFFSET_PREDICTIONS = f"""
WITH {SPLIT_CTE},
residuals AS (SELECT user_id, movie_id, rating - (SELECT avg(rating) FROM train) AS residual FROM train),
users_0 AS (SELECT DISTINCT user_id, 0 AS user_offset FROM train),{OFFSET_ITERATIONS_CTE}
SELECT user_id, movie_id, rating,
       (SELECT avg(rating) FROM train) + coalesce(user_offset, 0) + coalesce(movie_offset, 0) AS prediction
FROM test LEFT JOIN users_10 USING (user_id) LEFT JOIN movies_10 USING (movie_id)
"""
