"""Evaluation queries for rating predictions and recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reelwise import defaults
from reelwise.functions import metrics
from reelwise.functions.predicates import is_liked
from reelwise.operators import ranking
from reelwise.operators.charts import recommend_popular
from reelwise.operators.evaluation import (
    error_quantiles,
    errors_by_activity,
    prediction_errors,
    rmse_interval,
)
from reelwise.operators.factorization import fit_model
from reelwise.operators.neighborhood import recommend_from_neighbors
from reelwise.operators.ratings import get_liked_pairs, filter_rate_events
from reelwise.operators.similarity import cosine_similarity, find_nearest_movies
from reelwise.operators.splits import leave_last_out, get_train_and_test
from reelwise.queries import inputs
from reelwise.sources.storage import materialize


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's root mean squared error on the rating history, and the number of scored rows."""
    return _compute_history_errors(spark, data_dir).agg(
        metrics.rmse("error").alias("rmse"), count("*").alias("n")
    )


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's mean absolute error on the rating history, and the number of scored rows."""
    return _compute_history_errors(spark, data_dir).agg(
        metrics.mae("error").alias("mae"), count("*").alias("n")
    )


def model_error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's error metrics on the rating history, overall and by user activity and movie popularity."""
    return errors_by_activity(
        inputs.history(spark, data_dir), inputs.stored_model(spark, data_dir)
    )


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's RMSE on the rating history, with a 95% confidence interval clustered by user."""
    return rmse_interval(_compute_history_errors(spark, data_dir))


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail quantiles of the stored model's absolute error, by actual rating."""
    return error_quantiles(_compute_history_errors(spark, data_dir))


def model_mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean average precision of the stored model's top 100 against the held-out movies that users liked."""
    _, test = inputs.held_out(spark, data_dir)
    return ranking.evaluate_model_map(inputs.stored_model(spark, data_dir), test)


def relevance_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out ratings above 2.0, which are the ground truth for the ranking metrics."""
    _, test = inputs.held_out(spark, data_dir)
    return test.filter(is_liked("rating")).drop("fold")


def relevant_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's held-out liked movies into a sorted array."""
    _, test = inputs.held_out(spark, data_dir)
    return ranking.collect_relevant_movies(get_liked_pairs(test))


def ranking_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's recommendations to their held-out liked movies, keeping only users who have both."""
    relevant = materialize(relevant_movie_lists(spark, data_dir), "relevant")
    recommendations = ranking.filter_lists_by_score(
        inputs.stored_model(spark, data_dir).for_users(relevant).recommend()
    )
    return recommendations.join(relevant, "user_id").selectExpr(
        "user_id", "recommendations.movie_id AS recommended", "relevant"
    )


def recommendations_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per shown recommendation with a score above 2.0."""
    entries = ranking.filter_entries_by_score(inputs.shown_lists(spark, data_dir))
    return entries.select("list_id", "position", "user_id", "movie_id", "score")


def list_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average precision of each shown list against the movies that its user liked in the feed."""
    shown_lists = ranking.filter_lists_by_score(inputs.shown_lists(spark, data_dir))
    return ranking.average_precision(
        shown_lists, _get_feed_liked_pairs(spark, data_dir)
    )


def ranking_metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision, recall, hit rate and NDCG of the shown lists at k = 5, 10, 20 and 100."""
    return ranking.metrics_at_k(
        inputs.shown_lists(spark, data_dir), _get_feed_liked_pairs(spark, data_dir)
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue coverage and exposure concentration of the top 1, 10 and 100 entries of the shown lists."""
    return ranking.catalog_coverage(
        inputs.shown_lists(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intra-list diversity of each shown list, based on the stored movie factors."""
    return ranking.list_diversity(
        inputs.shown_lists(spark, data_dir), inputs.stored_model(spark, data_dir).movies
    )


def next_movie_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-last-out hit rate at 10 for the popularity, neighbourhood and factor recommenders."""
    train, test = get_train_and_test(
        materialize(leave_last_out(inputs.history(spark, data_dir)), "split")
    )
    recommendations_by_method = {
        "popular": recommend_popular(train),
        "neighbors": recommend_from_neighbors(
            train, find_nearest_movies(cosine_similarity(train))
        ),
        "factors": ranking.explode_recommendations(
            fit_model(train).recommend(defaults.PAGE_SIZE, seen=train)
        ),
    }
    return ranking.compute_hit_rates(recommendations_by_method, test)


def _compute_history_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_errors(
        inputs.history(spark, data_dir), inputs.stored_model(spark, data_dir)
    )


def _get_feed_liked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_liked_pairs(filter_rate_events(inputs.feed(spark, data_dir)))
