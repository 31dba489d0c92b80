"""Queries that read, load and write the raw text formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.similarity import cosine_similarity
from reelwise.plans.loads import RatingFileLoader, load_catalog, load_similarities
from reelwise.queries import inputs
from reelwise.sources.catalog import read_catalog
from reelwise.sources.dataset import read_table
from reelwise.sources.rating_files import scan_ratings
from reelwise.sources.similarity_text import read_similarity_text, write_similarity_text
from reelwise.sources.storage import new_scratch_path


def ratings_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the rating files into three typed columns, with null for invalid fields."""
    return scan_ratings(spark, inputs.rating_folder(spark, data_dir))


def ratings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files and return per-file counts of lines skipped, loaded and quarantined (by reason)."""
    return RatingFileLoader(spark, new_scratch_path(spark, "load")).load(
        inputs.rating_folder(spark, data_dir)
    )


def item_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one ASCII title per movie directly from the catalog file."""
    return read_catalog(spark, inputs.restore_catalog_file(spark, data_dir))


def movie_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog file into a table with one ASCII title per movie, quarantining rejected lines."""
    return load_catalog(
        spark,
        inputs.restore_catalog_file(spark, data_dir),
        new_scratch_path(spark, "catalog"),
    )


def similarity_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the imported similarity files into typed columns."""
    return read_similarity_text(spark, inputs.restore_similarity_files(spark, data_dir))


def similarity_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the imported similarity lines into a typed table, preserving line IDs and quarantining rejected lines."""
    return load_similarities(
        read_table(spark, data_dir, "similarity_lines"),
        new_scratch_path(spark, "similarities"),
    )


def similarity_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the similarities computed from the rating history as text files and read them back."""
    path = new_scratch_path(spark, "similarities")
    write_similarity_text(cosine_similarity(inputs.history(spark, data_dir)), path)
    return read_similarity_text(spark, path)
