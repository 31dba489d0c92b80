"""Pre-training screening of the rating history: k-core filtering and detection of rating campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, unix_date

from reelwise.operators.ratings import RATING_KEY
from reelwise.operators.skew import skew_aware_join
from reelwise.sources.storage import materialize


def filter_k_core(
    ratings: DataFrame, min_movies: int = 5, min_users: int = 5
) -> DataFrame:
    """Keep the largest subset in which each user has at least ``min_movies`` and each movie at least ``min_users``.

    Duplicate rows are preserved but count once. Sparse users and movies are pruned alternately until convergence, with
    no iteration limit. Each iteration reads the materialized result of the previous one.
    """
    pairs = materialize(ratings.select(*RATING_KEY).distinct(), "core")
    previous_count = None
    while (pair_count := pairs.count()) != previous_count:
        for key, min_count in (("user_id", min_movies), ("movie_id", min_users)):
            sparse_keys = (
                pairs.groupBy(key).count().filter(col("count") < min_count).select(key)
            )
            pairs = skew_aware_join(pairs, sparse_keys, key, "left_anti")
        pairs = materialize(pairs, "core")
        previous_count = pair_count
    return skew_aware_join(ratings, pairs, RATING_KEY, "left_semi")


def detect_rating_bursts(
    ratings: DataFrame,
    baseline_days: int = 28,
    min_users: int = 5,
    burst_factor: int = 5,
) -> DataFrame:
    """Find the days on which a movie had at least ``min_users`` raters and over ``burst_factor`` times its baseline.

    The baseline is the mean daily number of raters over the preceding ``baseline_days`` calendar days. ``n_single``
    counts the day's raters who never rated another movie, which is typical of accounts created for a campaign. Rows are
    aggregated to one per movie and day before the per-movie window is applied.
    """
    user_flags = ratings.groupBy("user_id").agg(
        expr("min(movie_id) = max(movie_id) AS is_single")
    )
    grouped = ratings.filter("rated_at IS NOT NULL").groupBy(
        *RATING_KEY, expr("date(rated_at) AS rated_on")
    )
    daily_cells = grouped.agg(count("*").alias("n"), F.sum("rating").alias("total"))
    daily_stats = (
        skew_aware_join(daily_cells, user_flags, "user_id")
        .groupBy("movie_id", "rated_on")
        .agg(
            expr("count(*) AS n_users"),
            expr("count_if(is_single) AS n_single"),
            expr("sum(n) AS n"),
            expr("sum(total) AS total"),
        )
    )
    baseline_window = (
        Window.partitionBy("movie_id")
        .orderBy(unix_date("rated_on"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_stats.select(
        *("movie_id", "rated_on", "n_users", "n_single"),
        coalesce(F.sum("n_users").over(baseline_window), lit(0)).alias("n_before"),
        expr("total / n AS mean_rating"),
        (F.sum("total").over(baseline_window) / F.sum("n").over(baseline_window)).alias(
            "mean_before"
        ),
    )
    return with_baseline.filter(
        f"n_users >= {min_users} AND {baseline_days} * n_users > {burst_factor} * n_before"
    )
