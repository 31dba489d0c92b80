"""Queries for recommendations and nearest neighbors from the stored factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise import defaults
from reelwise.operators.ordering import SCORE_DECIMALS
from reelwise.operators.ranking import (
    filter_entries_by_score,
    filter_lists_by_score,
    explode_recommendations,
)
from reelwise.operators.vector_search import (
    find_cosine_neighbors,
    find_approx_cosine_neighbors,
)
from reelwise.queries import inputs
from reelwise.sources.dataset import read_table
from reelwise.sources.storage import new_scratch_path
from reelwise.sources.tables import publish

NEIGHBOR_COLUMNS = ("position", "item_id AS neighbor_id", "score AS similarity")


def recommendations_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 100 movies by score, exploded to one row per recommendation."""
    return explode_recommendations(inputs.stored_model(spark, data_dir).recommend())


def recommendation_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 100 movies filtered to scores above 2.0, one row per recommendation."""
    return filter_entries_by_score(inputs.stored_model(spark, data_dir).recommend())


def model_top_n_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 100 movies as a ranked list, filtered to scores above 2.0."""
    return filter_lists_by_score(
        inputs.stored_model(spark, data_dir).recommend()
    ).selectExpr(
        "user_id",
        "recommendations.movie_id AS recommended",
        "element_at(recommendations, 1).score AS best_score",
        "element_at(recommendations, -1).score AS last_score",
    )


def model_top_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each user's top ten movies, excluding user-movie pairs already in the ratings table."""
    recommendations = inputs.stored_model(spark, data_dir).recommend(
        defaults.PAGE_SIZE, read_table(spark, data_dir, "ratings")
    )
    return publish(
        explode_recommendations(recommendations),
        new_scratch_path(spark, "recommendations"),
    )


def model_top_users_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten users by score, excluding user-movie pairs already in the ratings table."""
    return inputs.stored_model(spark, data_dir).likely_fans(
        seen=read_table(spark, data_dir, "ratings")
    )


def model_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbors by factor-vector cosine similarity, which requires no co-ratings."""
    neighbors = find_cosine_neighbors(
        inputs.stored_model(spark, data_dir).movies, defaults.PAGE_SIZE, SCORE_DECIMALS
    )
    return neighbors.selectExpr("query_id AS movie_id", *NEIGHBOR_COLUMNS)


def model_top_n_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top ten movies, scoring a candidate set instead of the full catalog."""
    return explode_recommendations(
        inputs.stored_model(spark, data_dir).recommend_from_shortlist()
    )


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten approximate nearest neighbors, searching only nearby regions of the factor space."""
    neighbors = find_approx_cosine_neighbors(
        inputs.stored_model(spark, data_dir).users, defaults.PAGE_SIZE
    )
    return neighbors.selectExpr("query_id AS user_id", *NEIGHBOR_COLUMNS)
