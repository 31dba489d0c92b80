"""Data profiling for the rating history: a data quality report and per-movie and per-user statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, try_divide, when

from reelwise import defaults
from reelwise.functions.predicates import has_ids, is_finite, is_liked
from reelwise.operators.ratings import RATING_KEY
from reelwise.sources.storage import materialize


def build_quality_report(raw_ratings: DataFrame) -> DataFrame:
    """Build a one-row report of missing values, duplicate and conflicting keys, rating range and density in one scan."""
    finite_rating = when(is_finite("rating"), expr("double(rating)"))
    key_stats = raw_ratings.groupBy(*RATING_KEY).agg(
        count("*").alias("n"),
        count(finite_rating).alias("n_finite"),
        F.min(finite_rating).alias("low"),
        F.max(finite_rating).alias("high"),
    )
    report = key_stats.withColumn("valid", has_ids() & expr("n_finite > 0")).selectExpr(
        "nvl(sum(n), 0) AS n_rows",
        "nvl(sum(n) FILTER (WHERE user_id IS NULL), 0) AS n_null_user",
        "nvl(sum(n) FILTER (WHERE movie_id IS NULL), 0) AS n_null_movie",
        "nvl(sum(n - n_finite), 0) AS n_bad_rating",
        "nvl(sum(n_finite) FILTER (WHERE valid), 0) AS n_valid",
        "count(DISTINCT user_id) FILTER (WHERE valid) AS n_users",
        "count(DISTINCT movie_id) FILTER (WHERE valid) AS n_movies",
        "count_if(valid) AS n_keys",
        "count_if(valid AND n_finite > 1) AS n_repeated_keys",
        "count_if(valid AND low < high) AS n_conflicting_keys",
        "min(low) FILTER (WHERE valid) AS min_rating",
        "max(high) FILTER (WHERE valid) AS max_rating",
    )
    return report.selectExpr(
        "*", "try_divide(n_keys, double(n_users) * n_movies) AS density"
    )


def summarize_movies(
    ratings: DataFrame,
    catalog: DataFrame,
    like_threshold: float = defaults.LIKE_THRESHOLD,
) -> DataFrame:
    """Return the title, counts, mean and exact median rating of every movie that is rated or in the catalogue.

    The median is computed from each movie's rating histogram, so a hot movie's rows are never shuffled to one task.
    """
    histogram = ratings.groupBy("movie_id", "rating").agg(count("*").alias("n"))
    cumulative_window = Window.partitionBy("movie_id").orderBy("rating")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rating_stats = (
        histogram.withColumns(
            {
                "reached": F.sum("n").over(cumulative_window),
                "size": F.sum("n").over(full_window),
            }
        )
        .groupBy("movie_id")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.sum(when(is_liked("rating", like_threshold), col("n"))).alias("n_liked"),
            expr("sum(n * rating) / sum(n) AS mean_rating"),
            expr("min(rating) FILTER (WHERE 2 * reached >= size) AS lower_middle"),
            expr("min(rating) FILTER (WHERE 2 * reached > size) AS upper_middle"),
        )
    )
    user_counts = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_users")
    )
    return (
        rating_stats.join(user_counts, "movie_id")
        .join(catalog, "movie_id", "full")
        .selectExpr(
            "movie_id",
            "title",
            *(
                f"nvl({count_col}, 0) AS {count_col}"
                for count_col in ("n_ratings", "n_users", "n_liked")
            ),
            "mean_rating",
            "(lower_middle + upper_middle) / 2 AS median_rating",
        )
    )


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Return each user's activity, mean rating and co-rating count, computed without generating the rating pairs."""
    cells = ratings.groupBy(*RATING_KEY).agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.max("rated_at").alias("rated_at"),
    )
    # Cast to decimal: for very large histories the squared counts overflow 64 bits long before their difference does.
    profiles = (
        cells.withColumn("wide", expr("CAST(n AS decimal(18, 0))"))
        .groupBy("user_id")
        .agg(
            expr("sum(n) AS n_ratings"),
            expr("count(*) AS n_movies"),
            expr("sum(total) / sum(n) AS mean_rating"),
            expr("max(rated_at) AS last_rated_at"),
            expr("(sum(wide) * sum(wide) - sum(wide * wide)) DIV 2 AS n_coratings"),
        )
    )
    profiles = materialize(profiles, "profiles")
    total_coratings = profiles.selectExpr("sum(double(n_coratings))").scalar()
    return profiles.withColumn(
        "corating_share", try_divide("n_coratings", total_coratings)
    )
