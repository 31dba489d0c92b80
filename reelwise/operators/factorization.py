"""Non-negative matrix factorisation by alternating least squares (ALS).

The loss is the mean over all ratings of ``(rating - u.v)^2 + reg_param * (|u|^2 + |v|^2)``, as in Zhou et al.,
"Large-Scale Parallel Collaborative Filtering for the Netflix Prize", 2008. Each iteration solves exactly for all user
vectors and then for all movie vectors.

MLlib's ALS minimises the same loss but lacks features these jobs need: 64-bit ids, splitting of hot user and movie
keys, warm starts, resuming from a checkpoint, and training multiple models with several output iterations in one run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from reelwise import defaults
from reelwise.operators.blocked_ratings import (
    MOVIE,
    BlockedRatings,
    BlockSizes,
    FitSpec,
)
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.ratings import RATING_KEY
from reelwise.operators.user_histories import UserHistories
from reelwise.session import (
    ADAPTIVE_EXECUTION_OPTION,
    ARROW_BATCH_BYTES_OPTION,
    SHUFFLE_CLEANUP_OPTION,
    CODEGEN_CLASS_ID_OPTION,
    session_options,
)
from reelwise.sources.storage import materialize, new_scratch_path, scratch_scope
from reelwise.sources.tables import Table

FACTOR_SCHEMA = "fit int, round_no int, side string, id bigint, n_ratings bigint, features array<float>"
CHECKPOINT_INTERVAL = 10
# Shuffles must match the cached partitioning, so AQE has nothing to replan. Shuffle files are not needed once a
# checkpoint is written. Omitting stage ids from codegen class names lets all iterations reuse the same compiled code.
ROUND_OPTIONS = {
    ADAPTIVE_EXECUTION_OPTION: "false",
    SHUFFLE_CLEANUP_OPTION: "true",
    CODEGEN_CLASS_ID_OPTION: "false",
}
# Each history block is a multi-megabyte row. By default a Python worker would get all of a task's blocks in one batch.
HISTORY_OPTIONS = ROUND_OPTIONS | {ARROW_BATCH_BYTES_OPTION: str(1 << 20)}


class Setting(NamedTuple):
    """Iteration count, regularisation strength and rank of a model."""

    max_iter: int = 20
    reg_param: float = 0.1
    rank: int = 10


def fit_model(
    ratings: DataFrame,
    params: Setting = Setting(),
    start: DataFrame | None = None,
    folder: str | None = None,
) -> FactorModel:
    """Fit one model whose factor tables include ``n_ratings``. See :func:`train_factors` for ``start`` and ``folder``."""
    fit_spec = FitSpec(params.rank, params.reg_param)
    factors = train_factors(
        ratings.withColumn("part", lit(0)), [fit_spec], [params.max_iter], start, folder
    )
    return FactorModel.from_factors(factors.drop("fit", "round_no"), params.rank)


def train_factors(
    ratings: DataFrame,
    fit_specs: Sequence[FitSpec],
    output_iters: Collection[int],
    start: DataFrame | None = None,
    folder: str | None = None,
    stop_after: int | None = None,
    seed: int = defaults.SEED,
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Train multiple models in one run and return their factors after each iteration in ``output_iters``.

    ``ratings`` has an integer column ``part``, and each fit spec lists the parts it trains on. The output columns are
    ``fit, round_no, side, id, n_ratings, features``, where ``fit`` is an index into ``fit_specs``.

    Movie vectors are initialised from ``start``, which must cover every rated movie, or randomly from ``seed`` if it is
    omitted. Factors are checkpointed to ``folder`` every tenth iteration and at each output iteration. After a failure
    or an early stop requested with ``stop_after``, a call with the same ratings and arguments resumes from the last
    complete checkpoint.
    """
    spark = ratings.sparkSession
    folder = folder or new_scratch_path(spark, "training")
    last_iter = (
        max(output_iters) if stop_after is None else min(max(output_iters), stop_after)
    )
    with scratch_scope(spark):
        cells = materialize(_aggregate_duplicate_ratings(ratings), "cells")
        init_key = seed if start is None else _checksum(start)
        run_id = _fingerprint(
            _checksum(cells), init_key, tuple(fit_specs), sorted(output_iters)
        )
        checkpoints = Table(spark, f"{folder}/{run_id}", FACTOR_SCHEMA)
        completed_iters = int(latest.label) if (latest := checkpoints.latest()) else 0
        checkpoint_iters = {
            *range(0, last_iter, CHECKPOINT_INTERVAL),
            *output_iters,
            last_iter,
        }
        checkpoint_iters = sorted(
            i for i in checkpoint_iters if completed_iters < i <= last_iter
        )
        if (
            checkpoint_iters
            and (histories := UserHistories(cells, fit_specs, sizes)).is_small
        ):
            with histories:
                _train_by_user(
                    histories,
                    checkpoints,
                    completed_iters,
                    checkpoint_iters,
                    output_iters,
                    start,
                    seed,
                )
        elif checkpoint_iters:
            with BlockedRatings(cells, fit_specs, sizes) as blocked:
                _train_in_blocks(
                    blocked, checkpoints, completed_iters, checkpoint_iters, start, seed
                )
    return reduce(
        DataFrame.union,
        (checkpoints.written_by(str(iteration)) for iteration in output_iters),
    )


def _train_by_user(
    histories: UserHistories,
    checkpoints: Table,
    completed_iters: int,
    checkpoint_iters: Sequence[int],
    output_iters: Collection[int],
    start: DataFrame | None,
    seed: int,
) -> None:
    """Run ALS over user histories. Resuming needs only movie factors, so user factors are saved only at ``output_iters``."""
    if completed_iters:
        movies = (
            checkpoints.written_by(str(completed_iters))
            .filter(col("side") == MOVIE)
            .toArrow()
        )
    else:
        movies = histories.start(seed, start)
    with session_options(checkpoints.spark, HISTORY_OPTIONS):
        for iteration in range(completed_iters + 1, checkpoint_iters[-1] + 1):
            prev_movies, movies = movies, histories.next_movies(movies).toArrow()
            if iteration in checkpoint_iters:
                factors = histories.movie_factors(movies)
                if iteration in output_iters:
                    factors = histories.user_factors(prev_movies).union(factors)
                checkpoints.append(
                    factors.withColumn("round_no", lit(iteration)), str(iteration)
                )


def _train_in_blocks(
    blocked: BlockedRatings,
    checkpoints: Table,
    completed_iters: int,
    checkpoint_iters: Sequence[int],
    start: DataFrame | None,
    seed: int,
) -> None:
    for iteration in checkpoint_iters:
        if completed_iters:
            vectors = blocked.resume(checkpoints.written_by(str(completed_iters)))
        else:
            vectors = (
                blocked.random_start(seed)
                if start is None
                else blocked.given_start(start)
            )
        vectors = blocked.after_rounds(vectors, iteration - completed_iters)
        with session_options(checkpoints.spark, ROUND_OPTIONS):
            checkpoints.append(
                vectors.withColumn("round_no", lit(iteration)), str(iteration)
            )
        completed_iters = iteration


def _aggregate_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Collapse duplicate ratings into their mean, weighted by their count, which gives an equivalent loss."""
    cells = ratings.groupBy(*RATING_KEY, "part").agg(
        count("*").alias("n"), expr("float(avg(rating)) AS rating")
    )
    return cells.withColumn("weight", col("n"))


def _checksum(df: DataFrame) -> tuple[int, int | None]:
    return tuple(df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first())


def _fingerprint(*inputs) -> str:
    """Hash the inputs into a directory name, so a run never resumes from checkpoints of different data or models."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
