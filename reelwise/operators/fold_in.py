"""Fold-in: solve for user or movie vectors while holding the other side's factors fixed, without retraining."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelwise.kernels.fold_in import (
    PARTIAL_SUMS_SCHEMA,
    SOLUTION_SCHEMA,
    solve_anchored,
    sum_equations,
)
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.factorization import Setting
from reelwise.operators.skew import skew_aware_join


def fold_in_users(
    ratings: DataFrame, model: FactorModel, reg_param: float = Setting().reg_param
) -> DataFrame:
    """Return ``user_id, n_ratings, features, loss`` for users not in the model, using their ratings of known movies."""
    new_user_ratings = skew_aware_join(
        ratings, model.users.select("user_id"), "user_id", "left_anti"
    )
    return solve_vectors(
        skew_aware_join(
            new_user_ratings, model.movies.select("movie_id", "features"), "movie_id"
        ),
        "user_id",
        reg_param,
    )


def solve_vectors(
    ratings: DataFrame,
    key_col: str,
    reg_param: float,
    anchors: DataFrame | None = None,
    anchor_weight: float = 0.0,
) -> DataFrame:
    """Solve for the optimal non-negative vector ``x`` per key and return ``<key_col>, n_ratings, features, loss``.

    ``ratings`` must contain ``key_col``, ``rating`` and the other side's ``features``. The loss is the mean squared
    error plus ``reg_param * |x|^2``. A key with a vector in ``anchors`` is regularised towards that vector instead of
    zero, with a penalty of ``anchor_weight * |x - anchor|^2`` added to the sum of squared errors. The normal equations
    are aggregated map-side, so a hot key shuffles only one small row per task.
    """
    normal_equations = (
        ratings.selectExpr(f"bigint({key_col}) AS id", "rating", "features")
        .sortWithinPartitions("id")
        .mapInArrow(sum_equations, PARTIAL_SUMS_SCHEMA)
        .groupBy("id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("total_sq").alias("total_sq"),
            vector_to_array(Summarizer.sum(array_to_vector("equations"))).alias(
                "equations"
            ),
        )
    )
    if anchors is None:
        normal_equations = normal_equations.withColumn(
            "given", lit(None).cast("array<float>")
        )
    else:
        normal_equations = normal_equations.join(
            anchors.selectExpr(f"{key_col} AS id", "features AS given"), "id", "left"
        )
    # For rank r the equations array has r * (r + 1) values, so its integer square root is the rank.
    solver_inputs = normal_equations.selectExpr(
        "* EXCEPT (given)",
        "nvl(given, array_repeat(0F, int(sqrt(size(equations))))) AS anchor",
        f"IF(given IS NULL, n_ratings * {reg_param}D, {anchor_weight}D) AS ridge",
    )
    return solver_inputs.mapInArrow(solve_anchored, SOLUTION_SCHEMA).withColumnRenamed(
        "id", key_col
    )
