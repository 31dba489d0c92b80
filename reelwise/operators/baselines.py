"""Baseline models, used as benchmarks for other models and as fallbacks when those cannot make a prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from reelwise.operators.ratings import aggregate_rating_cells
from reelwise.operators.skew import skew_aware_join
from reelwise.sources.storage import materialize

CHECKPOINT_INTERVAL = 5


def mean_rating(ratings: DataFrame) -> Column:
    """Return the global mean rating as a scalar subquery, which is null if there are no ratings."""
    return ratings.selectExpr("avg(rating)").scalar()


def predict_from_biases(
    train: DataFrame, targets: DataFrame, rounds: int = 10, damping: float = 5
) -> DataFrame:
    """Add a ``prediction`` to ``targets``: the global mean rating plus fitted user and movie biases.

    Each iteration updates the movie biases, then the user biases. ``damping`` shrinks biases based on few ratings
    towards 0. Ids missing from ``train`` get a bias of 0.
    """
    cells = materialize(aggregate_rating_cells(train).drop("total_sq"), "cells")
    global_mean = lit(cells.selectExpr("sum(total) / sum(n)").first()[0]).cast("double")
    bias = (
        (expr("sum(total - n * offset)") - F.sum("n") * global_mean)
        / (F.sum("n") + damping)
    ).alias("offset")
    with_user_bias = cells.withColumn("offset", lit(0.0))
    for iteration in range(1, rounds + 1):
        movie_biases = with_user_bias.groupBy("movie_id").agg(bias)
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == rounds:
            movie_biases = materialize(movie_biases, "offsets")
        user_biases = (
            skew_aware_join(cells, movie_biases, "movie_id")
            .groupBy("user_id")
            .agg(bias)
        )
        with_user_bias = skew_aware_join(cells, user_biases, "user_id")
    scored = skew_aware_join(
        targets,
        user_biases.withColumnRenamed("offset", "user_offset"),
        "user_id",
        "left",
    )
    prediction = global_mean + expr("nvl(user_offset, 0) + nvl(offset, 0)")
    return skew_aware_join(scored, movie_biases, "movie_id", "left").select(
        *targets.columns, prediction.alias("prediction")
    )
