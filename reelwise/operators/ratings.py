"""Validation, deduplication and aggregation of historical ratings and live rating events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, struct, when

from reelwise import defaults
from reelwise.functions.predicates import has_ids, is_finite, is_liked

RATING_KEY = ["user_id", "movie_id"]


def project_ratings(
    df: DataFrame,
    user_col: str = "user_id",
    movie_col: str = "movie_id",
    rating_col: str = "rating",
) -> DataFrame:
    """Rename and cast the given columns to the ``user_id, movie_id, rating`` schema, dropping invalid rows."""
    return filter_valid_ratings(
        df.select(
            col(user_col).try_cast("bigint").alias("user_id"),
            col(movie_col).try_cast("bigint").alias("movie_id"),
            col(rating_col).try_cast("double").alias("rating"),
        )
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with both ids and a finite rating, cast to double. Duplicates and other columns are preserved."""
    return ratings.filter(has_ids() & is_finite("rating")).withColumn(
        "rating", expr("double(rating)")
    )


def aggregate_rating_cells(ratings: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate to one row (cell) per user and movie, with count ``n``, sum ``total`` and sum of squares ``total_sq``.

    These sums are sufficient statistics for the models, so any number of duplicates collapses to a single row.
    """
    return ratings.groupBy(*RATING_KEY, *extra_group_cols).agg(
        expr("count(*) AS n"),
        expr("sum(rating) AS total"),
        expr("sum(rating * rating) AS total_sq"),
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user and movie, with ``n_versions``.

    Null timestamps sort as oldest, and ties go to the higher rating.
    """
    return (
        ratings.groupBy(*RATING_KEY)
        .agg(
            F.max(struct("rated_at", "rating")).alias("latest"),
            count("*").alias("n_versions"),
        )
        .select(*RATING_KEY, "latest.rating", "latest.rated_at", "n_versions")
    )


def get_liked_pairs(
    ratings: DataFrame, threshold: float = defaults.LIKE_THRESHOLD
) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` pairs with any rating strictly above ``threshold``."""
    return ratings.filter(is_liked("rating", threshold)).select(*RATING_KEY).distinct()


def filter_rate_events(events: DataFrame) -> DataFrame:
    """Return the ``rate`` events with a valid rating. Duplicate deliveries are preserved."""
    return filter_valid_ratings(events.filter("event_kind = 'rate'")).drop("event_kind")


def deduplicate_rate_events(events: DataFrame) -> DataFrame:
    """Return the ``rate`` events with a valid rating, deduplicated by ``event_id``."""
    return filter_rate_events(events).dropDuplicates(["event_id"])


def get_latest_rating_changes(events: DataFrame) -> DataFrame:
    """Return the latest change event for each user and movie, ordered by ``rated_at`` and then ``event_id``.

    The rating is null if that event is a retraction. Events without a timestamp cannot be ordered and are ignored.
    """
    is_rate = expr("event_kind = 'rate'") & is_finite("rating")
    changes = events.filter(
        has_ids() & isnotnull("rated_at") & (is_rate | expr("event_kind = 'retract'"))
    )
    version = struct(
        "rated_at", "event_id", when(is_rate, expr("double(rating)")).alias("rating")
    )
    return (
        changes.groupBy(*RATING_KEY)
        .agg(F.max(version).alias("last"))
        .select(*RATING_KEY, "last.*")
    )
