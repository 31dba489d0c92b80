"""Implicit-feedback ALS on liked movies (Hu, Koren and Volinsky, "Implicit Feedback Datasets", 2008)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelwise import defaults
from reelwise.functions.predicates import is_liked
from reelwise.kernels.half_round import GRAM_ENTRY_SCHEMA, gram_entries
from reelwise.operators.blocked_ratings import (
    SIDES,
    BlockedRatings,
    BlockSizes,
    FitSpec,
)
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.factorization import HISTORY_OPTIONS, Setting
from reelwise.operators.ratings import RATING_KEY
from reelwise.operators.user_histories import UserHistories
from reelwise.session import session_options
from reelwise.sources.storage import materialize, new_scratch_path, scratch_scope


def fit_implicit_model(
    ratings: DataFrame,
    params: Setting = Setting(),
    path: str | None = None,
    like_threshold: float = defaults.LIKE_THRESHOLD,
    seed: int = defaults.SEED,
    sizes: BlockSizes = BlockSizes(),
) -> FactorModel:
    """Fit unconstrained factors for users and movies with at least one like, and save them to a new directory ``path``.

    A liked pair with maximum rating ``r`` adds ``(1 + r)(1 - u.v)^2 + reg_param * (|u|^2 + |v|^2)`` to the loss, and
    every other pair of these users and movies adds ``(u.v)^2``. The other pairs are never enumerated: they are covered
    by adding the fixed side's Gram matrix, the sum of ``v v'``, to every linear system in a half-iteration.
    """
    path = path or new_scratch_path(ratings.sparkSession, "model")
    liked = (
        ratings.filter(is_liked("rating", like_threshold))
        .groupBy(*RATING_KEY)
        .agg(F.max("rating").alias("weight"))
    )
    with scratch_scope(ratings.sparkSession):
        # On top of the (u.v)^2 term common to all pairs, a liked pair adds r * ((1 + r) / r - u.v)^2 plus a constant.
        cells = materialize(
            liked.selectExpr("*", "1 + 1 / weight AS rating", "1L AS n", "0 AS part"),
            "cells",
        )
        fit_specs = [FitSpec(params.rank, params.reg_param)]
        if (
            histories := UserHistories(cells, fit_specs, sizes, implicit=True)
        ).is_small:
            with histories:
                vectors = _train_by_user(histories, params, seed)
        else:
            with BlockedRatings(cells, fit_specs, sizes) as blocked:
                vectors = _train_in_blocks(blocked, params, seed)
        return FactorModel.from_factors(
            vectors.select("side", "id", "features"), params.rank
        ).save(path)


def _train_by_user(histories: UserHistories, params: Setting, seed: int) -> DataFrame:
    movies = histories.start(seed)
    with session_options(histories.spark, HISTORY_OPTIONS):
        for _ in range(params.max_iter - 1):
            movies = histories.next_movies(movies).toArrow()
        final_movie_factors = histories.movie_factors(
            histories.next_movies(movies).toArrow()
        )
        return materialize(
            histories.user_factors(movies).union(final_movie_factors), "vectors"
        )


def _train_in_blocks(blocked: BlockedRatings, params: Setting, seed: int) -> DataFrame:
    vectors = blocked.random_start(seed)
    for side in SIDES * params.max_iter:
        gram = _gram_matrix(vectors.filter(col("side") != side), params.rank)
        vectors = materialize(blocked.solve(side, vectors, gram), "vectors")
    return vectors


def _gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    entries = (
        vectors.select("features")
        .mapInArrow(gram_entries, GRAM_ENTRY_SCHEMA)
        .groupBy("place")
        .sum("value")
    )
    sums_by_index = dict(entries.collect())
    return np.array(
        [sums_by_index.get(index, 0.0) for index in range(rank * rank)]
    ).reshape(rank, rank)
