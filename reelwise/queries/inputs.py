"""Helpers that read the dataset's tables and prepare them as query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.factor_model import FactorModel
from reelwise.operators.ratings import filter_valid_ratings
from reelwise.operators.splits import assign_split, get_train_and_test
from reelwise.sources.archive import restore_rating_files, restore_text_file
from reelwise.sources.catalog import get_latest_titles, parse_catalog_lines
from reelwise.sources.dataset import read_table
from reelwise.sources.similarity_text import latest_similarities, parse_similarity_lines
from reelwise.sources.storage import materialize, new_scratch_path

STORED_MODEL_RANK = 8


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating history, keeping rows with non-null user and movie IDs and a finite rating."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def read_split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history with split and fold assignments, as ``user_id, movie_id, rating, split, fold``."""
    return assign_split(history(spark, data_dir).drop("rated_at"))


def materialize_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the history as ``user_id, movie_id, rating, split`` so repeated reads do not recompute the hash."""
    return materialize(read_split_history(spark, data_dir).drop("fold"), "split")


def held_out(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of the history."""
    return get_train_and_test(read_split_history(spark, data_dir))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rating events from the live feed."""
    return read_table(spark, data_dir, "rating_events")


def shown_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the impression log of recommendation lists shown to users."""
    return read_table(spark, data_dir, "shown_lists")


def stored_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the imported factor model."""
    return FactorModel.load(spark, data_dir, STORED_MODEL_RANK)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog, keeping the latest title for each movie."""
    return get_latest_titles(
        parse_catalog_lines(read_table(spark, data_dir, "movie_lines"))
    )


def read_stored_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the imported similarities, keeping the latest row for each movie pair."""
    return latest_similarities(
        parse_similarity_lines(read_table(spark, data_dir, "similarity_lines"))
    )


def rating_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived rating files to a scratch directory and return its path."""
    path = new_scratch_path(spark, "rating-files")
    restore_rating_files(read_table(spark, data_dir, "rating_lines"), path)
    return path


def restore_catalog_file(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived catalog file to a scratch directory and return the directory path."""
    path = new_scratch_path(spark, "catalog-file")
    restore_text_file(read_table(spark, data_dir, "movie_lines"), "line_no", path)
    return path


def restore_similarity_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived similarity text files to a scratch directory and return its path."""
    path = new_scratch_path(spark, "similarity-files")
    read_table(spark, data_dir, "similarity_lines").select("line").write.text(path)
    return path
