"""Queries that validate, split, summarize and maintain the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.profiles import (
    summarize_movies,
    build_quality_report,
    build_user_profiles,
)
from reelwise.operators.ratings import get_latest_ratings, project_ratings
from reelwise.operators.screening import filter_k_core, detect_rating_bursts
from reelwise.operators.splits import with_cold_start_status, leave_last_out
from reelwise.plans.steps import write_split
from reelwise.plans.stores import IdIndex, RatingStore
from reelwise.queries import inputs
from reelwise.sources.dataset import read_table
from reelwise.sources.storage import new_scratch_path


def ratings_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three typed columns used for training, dropping rows where any is missing."""
    return project_ratings(read_table(spark, data_dir, "ratings"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 80/20 split and three folds, stored so that train and test can be read separately."""
    return write_split(
        ratings_projection(spark, data_dir), new_scratch_path(spark, "split")
    )


def cold_start_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each test rating by whether its user and movie appear in the training set."""
    return with_cold_start_status(*inputs.held_out(spark, data_dir)).drop("fold")


def leave_last_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history by holding out each user's most recently rated movie."""
    return leave_last_out(inputs.history(spark, data_dir))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row data quality report on the raw history, for review before training."""
    return build_quality_report(read_table(spark, data_dir, "ratings"))


def ratings_k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the history: every user has at least five movies and every movie at least five users."""
    return filter_k_core(inputs.history(spark, data_dir))


def rating_burst_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a movie had over five times its baseline rater count, and count raters with no other movie."""
    return detect_rating_bursts(inputs.history(spark, data_dir))


def ratings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and movie in the history, with its version count."""
    return get_latest_ratings(inputs.history(spark, data_dir))


def ratings_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's inserts, updates and retractions into the stored history and return the current ratings."""
    store = RatingStore(spark, new_scratch_path(spark, "ratings"))
    store.add_history(inputs.history(spark, data_dir))
    store.apply_events(inputs.feed(spark, data_dir), "feed")
    return store.current()


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title and rating counts, mean and median, including uncataloged and unrated movies."""
    return summarize_movies(
        inputs.history(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity, mean rating and share of the co-ratings that the similarity job processes."""
    return build_user_profiles(inputs.history(spark, data_dir))


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the IDs in the history to dense matrix indices, then extend the mapping with new IDs from the feed."""
    index = IdIndex(spark, new_scratch_path(spark, "index"))
    index.extend(read_table(spark, data_dir, "ratings"), "history")
    index.extend(inputs.feed(spark, data_dir), "feed")
    return index.table.read().selectExpr(
        "side", "id", "idx", "batch = 'feed' AS is_new"
    )
