"""Similarity job: read rating files and write the movies' cosine similarities as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.similarity import cosine_similarity
from reelwise.sources.rating_files import read_ratings
from reelwise.sources.similarity_text import read_similarity_text, write_similarity_text
from reelwise.sources.storage import materialize, require_path_not_exists, scratch_scope


def run_similarity_job(
    spark: SparkSession, ratings_path: str, output_path: str
) -> DataFrame:
    """Write the similarity of every co-rated movie pair to a new directory, and return the rows read back from it."""
    require_path_not_exists(spark, output_path)
    with scratch_scope(spark):
        ratings = materialize(read_ratings(spark.read, ratings_path), "ratings")
        write_similarity_text(cosine_similarity(ratings), output_path)
    return read_similarity_text(spark, output_path)
