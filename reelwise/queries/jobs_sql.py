"""Reference SQL for the expected results of the jobs in :mod:`reelwise.queries.jobs` that do not train a model."""

from reelwise.queries.inputs_sql import RATING_FILES_CTE, moments_sql

FILE_SIMILARITIES = f"""
WITH {RATING_FILES_CTE} SELECT movie_a, movie_b, similarity, n_pairs FROM {moments_sql("file_ratings")}
"""
