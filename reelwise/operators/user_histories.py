"""Alternating least squares (ALS) for catalogues whose movie factors are small enough to send to every task.

Ratings are cached once, in blocks of users. Each task solves for its user factors and immediately accumulates them into
the movies' normal equations, which Spark then groups by movie. User factors are never shuffled, regardless of the number
of users. Skew is limited: a hot movie produces one row per task, and a heavy user's cell count is bounded by the
catalogue size. For larger catalogues and ranks, :mod:`reelwise.operators.blocked_ratings` runs the same iterations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from reelwise.kernels import whole_round
from reelwise.kernels.arrays import to_matrix
from reelwise.operators.blocked_ratings import (
    MOVIE,
    USER,
    VALUES_PER_RATING,
    BlockSizes,
    FitSpec,
    with_initial_features,
    with_random_features,
)
from reelwise.operators.skew import strip_index_expr
from reelwise.session import cores, create_small_df
from reelwise.sources.storage import materialize

CELLS_PER_BLOCK = 250_000
# Maximum fraction of a task's value budget that the normal equations of all movies may use.
MAX_MOVIE_SHARE = 0.3


class UserHistories:
    """Context manager that caches user rating histories for several ALS fits. Enter it only if ``is_small`` is true.

    ``cells`` has the same format as for :class:`BlockedRatings`. With ``implicit``, factors may be negative, and every
    user-movie combination adds ``(u.v)^2`` to the loss.
    """

    def __init__(
        self,
        cells: DataFrame,
        fits: Sequence[FitSpec],
        sizes: BlockSizes = BlockSizes(),
        implicit: bool = False,
    ):
        self.spark = cells.sparkSession
        self.cells = cells
        self.fits = fits
        self.implicit = implicit
        self.parts = np.unique([part for fit in fits for part in fit.parts])
        self.rated = materialize(cells.groupBy("movie_id", "part").count(), "movies")
        n_movies, n_cells = self.rated.selectExpr(
            "count(DISTINCT movie_id)", "nvl(sum(count), 1)"
        ).first()
        n_movie_values = n_movies * sum(fit.rank * (fit.rank + 1) for fit in fits)
        self.is_small = n_movie_values <= MAX_MOVIE_SHARE * sizes.max_values
        n_cores = cores(self.spark)
        n_values = n_cells * (max(fit.rank for fit in fits) + VALUES_PER_RATING)
        n_task_waves = math.ceil(n_values / sizes.max_values / n_cores)
        self.width = min(math.ceil(n_values / sizes.min_values), n_task_waves * n_cores)
        self.n_blocks = self.width * math.ceil(n_cells / self.width / CELLS_PER_BLOCK)

    def __enter__(self) -> UserHistories:
        movie_ids = self.rated.selectExpr("bigint(movie_id) AS id").distinct().toArrow()
        self.catalog = catalog = np.sort(movie_ids["id"].to_numpy())
        typed_cells = self.cells.selectExpr(
            f"int({strip_index_expr('user_id', self.n_blocks)}) AS block",
            *(f"bigint({name}) AS {name}" for name in ("user_id", "movie_id", "n")),
            *(
                "int(part) AS part",
                "float(rating) AS rating",
                "double(weight) AS weight",
            ),
        )
        parts = self.parts
        max_rank = max(fit.rank for fit in self.fits)
        blocks = (
            typed_cells.filter(col("part").isin(parts.tolist()))
            .repartitionById(self.width, "block")
            .groupBy("block")
        )
        self.histories = blocks.applyInArrow(
            lambda cells: whole_round.pack_histories(cells, catalog, parts, max_rank),
            whole_round.HISTORY_SCHEMA,
        ).persist()
        return self

    def __exit__(self, *_exc_info) -> None:
        self.histories.unpersist()

    def start(self, seed: int, initial_factors: DataFrame | None = None) -> pa.Table:
        """Return the initial movie factors as ``fit, id, features``.

        Uses ``initial_factors`` (``movie_id, features``) if provided, and seeded random vectors otherwise.
        """
        rows = [
            (fit_index, fit.rank, part)
            for fit_index, fit in enumerate(self.fits)
            for part in fit.parts
        ]
        fit_parts = broadcast(
            create_small_df(self.spark, rows, "fit int, rank int, part int")
        )
        movies = (
            self.rated.join(fit_parts, "part")
            .selectExpr("fit", "rank", "movie_id AS id")
            .distinct()
        )
        movies = (
            with_random_features(movies, seed)
            if initial_factors is None
            else with_initial_features(movies, initial_factors)
        )
        return movies.select("fit", "id", "features").toArrow()

    def next_movies(self, movies: pa.Table) -> DataFrame:
        """Run one ALS iteration and return the updated movie factors as ``fit, id, n_ratings, features``."""
        implicit = self.implicit
        reg_params = [fit.reg_param for fit in self.fits]
        compute_sums = partial(
            whole_round.movie_sums,
            models=self._models(movies),
            implicit=implicit,
            catalog=self.catalog,
        )
        sums = self.histories.mapInArrow(compute_sums, whole_round.MOVIE_SUMS_SCHEMA)
        partitioned = sums.selectExpr(
            "*", f"int({strip_index_expr('id', self.width)}) AS strip"
        ).repartitionById(self.width, "strip")
        return partitioned.groupBy("strip", "fit").applyInArrow(
            lambda group: whole_round.solve_movie_vectors(group, reg_params, implicit),
            whole_round.VECTOR_SCHEMA,
        )

    def user_factors(self, movies: pa.Table) -> DataFrame:
        """Solve for the user factors with the movie factors fixed, and return ``fit, id, n_ratings, features, side``."""
        solve_users = partial(
            whole_round.user_vectors,
            models=self._models(movies),
            implicit=self.implicit,
        )
        user_histories = self.histories.select(whole_round.USER_COLUMNS)
        return user_histories.mapInArrow(
            solve_users, whole_round.VECTOR_SCHEMA
        ).withColumn("side", lit(USER))

    def movie_factors(self, movies: pa.Table) -> DataFrame:
        """Convert solved movie factors to a DataFrame with the same schema as :meth:`user_factors`."""
        return self.spark.createDataFrame(movies, whole_round.VECTOR_SCHEMA).withColumn(
            "side", lit(MOVIE)
        )

    def _models(self, movies: pa.Table) -> whole_round.Models:
        models = []
        for fit_index, fit in enumerate(self.fits):
            factor_matrix = np.zeros((len(self.catalog), fit.rank), np.float32)
            if len(fit_movies := movies.filter(movies["fit"].to_numpy() == fit_index)):
                factor_matrix[
                    np.searchsorted(self.catalog, fit_movies["id"].to_numpy())
                ] = to_matrix(fit_movies["features"])
            models.append(
                (fit.reg_param, np.isin(self.parts, fit.parts), factor_matrix)
            )
        return models
