"""Reference SQL for the expected results of the queries in :mod:`reelwise.queries.files`."""

from reelwise.queries.inputs_sql import (
    CATALOG_CTE,
    RATING_FILES_CTE,
    STORED_SIMILARITIES_CTE,
)

SCANNED_RATINGS = f"WITH {RATING_FILES_CTE} SELECT file_name, user_id, movie_id, rating FROM csv_lines WHERE NOT is_skipped"

LOAD_LEDGER = f"""
WITH {RATING_FILES_CTE},
outcomes AS (
    SELECT *, CASE WHEN is_skipped THEN 'skipped' WHEN user_id IS NULL THEN 'user' WHEN movie_id IS NULL THEN 'movie'
                   WHEN rating IS NULL THEN 'rating' ELSE 'loaded' END AS outcome
    FROM csv_lines
)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome = 'loaded') AS n_loaded, count(*) FILTER (outcome = 'user') AS n_bad_user,
       count(*) FILTER (outcome = 'movie') AS n_bad_movie, count(*) FILTER (outcome = 'rating') AS n_bad_rating,
       sum(IF(outcome = 'loaded', rating, 0)) AS rating_sum
FROM outcomes GROUP BY file_name
"""

TITLES = f"WITH {CATALOG_CTE} SELECT * FROM titles"

SIMILARITY_LINES = f"WITH {STORED_SIMILARITIES_CTE} SELECT * FROM accepted_similarities"

SIMILARITY_FOLDER = f"WITH {STORED_SIMILARITIES_CTE} SELECT * EXCLUDE (line_id) FROM accepted_similarities"
