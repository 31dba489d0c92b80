"""Ratings pre-partitioned for alternating least squares (ALS), so that iterations shuffle only factor vectors.

Rating lists are cached twice, by user and by movie, and hash-partitioned into blocks. Each half-iteration sends every
fixed-side vector to the blocks whose ratings reference it, then solves each block locally. A hot id's list is split
across several blocks, and an extra step sums the partial normal equations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.kernels.half_round import solve_block, solve_pieces
from reelwise.operators.skew import skew_aware_join
from reelwise.session import cores, create_small_df

USER, MOVIE = "user", "movie"
SIDES = (USER, MOVIE)
VALUES_PER_RATING = 10
BLOCKED_VECTOR_SCHEMA = (
    "fit int, side string, id bigint, home int, needed_by array<int>, n_ratings bigint, ridge double, "
    "features {features}, equations array<double>"
)


class FitSpec(NamedTuple):
    """Hyperparameters for one model, trained on the ratings whose ``part`` is in ``parts``."""

    rank: int
    reg_param: float
    parts: tuple[int, ...] = (0,)


class BlockSizes(NamedTuple):
    """Bounds on the target block size per task. Each rating counts as ``rank + VALUES_PER_RATING`` values per fit."""

    min_values: int = 400_000
    max_values: int = 40_000_000


class BlockedRatings:
    """Context manager that caches the blocked rating lists for multiple fits.

    ``cells`` is a materialized table of ``user_id, movie_id, part, rating``, plus the ``weight`` of the squared error
    and the rating count ``n`` that scales the regularization. Lost cache partitions are recomputed from it.
    """

    def __init__(
        self,
        cells: DataFrame,
        fits: Sequence[FitSpec],
        sizes: BlockSizes = BlockSizes(),
    ):
        spark = cells.sparkSession
        side_ids = cells.selectExpr(
            f"stack(2, '{USER}', user_id, '{MOVIE}', movie_id) AS (side, id)"
        )
        degrees = (
            side_ids.groupBy("side", "id")
            .count()
            .groupBy("side")
            .agg(F.sum("count"), F.max("count"))
            .collect()
        )
        n_cells = degrees[0][1] if degrees else 1
        block_counts = _choose_block_counts(fits, n_cells, cores(spark), sizes)
        # An id is hot if it has more ratings than an average block.
        hot_threshold = n_cells / max(block_counts)
        self.hot_sides = {
            side for side, _, max_degree in degrees if max_degree > hot_threshold
        }
        self.width = min(sum(block_counts), max(cores(spark), *block_counts))
        fit_rows = [
            (i, *fit, sum(block_counts[:i]), block_counts[i])
            for i, fit in enumerate(fits)
        ]
        schema = "fit int, rank int, reg_param double, parts array<int>, first_block int, n_blocks int"
        self.fits = broadcast(create_small_df(spark, fit_rows, schema))

        fit_cells = cells.join(self.fits.withColumn("part", explode("parts")), "part")
        for side in SIDES:
            n_splits = lit(1)
            if side in self.hot_sides:
                hot_ids = (
                    cells.groupBy(f"{side}_id")
                    .count()
                    .where(col("count") > hot_threshold)
                )
                fit_cells = skew_aware_join(fit_cells, hot_ids, f"{side}_id", "left")
                n_splits = expr(f"nvl(ceil(count / {n_cells} * n_blocks), 1)")
            fit_cells = fit_cells.withColumn(f"{side}_pieces", n_splits).drop("count")
        self.lists = {
            USER: self._rating_lists(fit_cells, USER, MOVIE),
            MOVIE: self._rating_lists(fit_cells, MOVIE, USER),
        }

    def __enter__(self) -> BlockedRatings:
        for lists in self.lists.values():
            lists.persist()
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        self.lists[USER].union(self.lists[MOVIE]).count()
        return self

    def __exit__(self, *_exc_info) -> None:
        for lists in self.lists.values():
            lists.unpersist()

    def random_start(self, seed: int) -> DataFrame:
        """Initialize blocked movie vectors as positive unit vectors that depend only on the id and seed."""
        return with_random_features(self._movies().join(self.fits, "fit"), seed)

    def given_start(self, movies: DataFrame) -> DataFrame:
        """Initialize every fit's blocked movie vectors from ``movie_id, features`` rows covering all rated movies."""
        return with_initial_features(self._movies().join(self.fits, "fit"), movies)

    def resume(self, factors: DataFrame) -> DataFrame:
        """Restore blocked vectors from the ``fit, side, id, features`` rows of a completed iteration."""
        routing = self._movies().select("fit", "side", "id", "needed_by")
        with_home_block = factors.join(self.fits, "fit").withColumn(
            "home", expr(_block_id_expr("id"))
        )
        return with_home_block.join(routing, ["fit", "side", "id"], "left")

    def after_rounds(self, vectors: DataFrame, rounds: int) -> DataFrame:
        """Run one or more full iterations and return the blocked vectors. Intermediate results are packed."""
        *earlier_sides, last_side = SIDES * rounds
        for side in earlier_sides:
            vectors = self.solve(side, vectors, packed=True)
        return self.solve(last_side, vectors)

    def solve(
        self,
        side: str,
        vectors: DataFrame,
        background: np.ndarray | None = None,
        packed: bool = False,
    ) -> DataFrame:
        """Solve for one side's vectors with the other side held fixed, and return the updated blocked vectors.

        A blocked vector carries its ``home`` block and the blocks that reference it (``needed_by``). Solutions are
        non-negative unless a ``background`` matrix is given, in which case it is added to every linear system. A
        ``packed`` result is cheaper to shuffle, but can only be used to solve the other side next.
        """
        schema = StructType.fromDDL(
            BLOCKED_VECTOR_SCHEMA.format(
                features="binary" if packed else "array<float>"
            )
        )
        routed = vectors.selectExpr(
            f"explode(IF(side = '{side}', array(home), needed_by)) AS block",
            f"struct(side != '{side}' AS is_fixed, fit, side, id, home, n_ratings, features) AS vector",
        ).repartitionById(self.width, "block")
        # The vectors derive from the lists, so re-alias the list columns to avoid an ambiguous self-join. Spark
        # re-analyzes the right side of such a cogroup, so keep the long plan from earlier iterations on the left.
        blocks = routed.groupBy("block").cogroup(
            self.lists[side].toDF("block", "list").groupBy("block")
        )
        arrow_schema = to_arrow_schema(schema)
        solved = blocks.applyInArrow(
            lambda factors, lists: solve_block(
                lists, factors, arrow_schema, background
            ),
            schema,
        )
        if side not in self.hot_sides:
            return solved
        by_home_block = solved.repartitionById(self.width, "home")
        return by_home_block.mapInArrow(
            partial(solve_pieces, background=background), schema
        )

    def _movies(self) -> DataFrame:
        movies = self.lists[MOVIE].select("list.*").drop("cells")
        return (
            movies.dropDuplicates(["fit", "id"]) if MOVIE in self.hot_sides else movies
        )

    def _rating_lists(
        self, fit_cells: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        blocked_cells = fit_cells.selectExpr(
            f"{_block_id_expr(f'{side}_id', f'pmod(xxhash64({other_side}_id), {side}_pieces)')} AS block",
            f"{_block_id_expr(f'{other_side}_id', f'pmod(xxhash64({side}_id), {other_side}_pieces)')} AS other_block",
            f"{side}_id AS id",
            f"{side}_pieces > 1 AS is_piece",
            f"struct({other_side}_id AS other_id, float(rating) AS rating, double(weight) AS weight) AS cell",
            *("fit", "n", "reg_param", "first_block", "n_blocks"),
        )
        lists = (
            blocked_cells.repartitionById(self.width, "block")
            .groupBy("block", "id", "is_piece", "fit", "first_block", "n_blocks")
            .agg(
                expr("sum(n) AS n_ratings"),
                expr("sum(n) * max(reg_param) AS ridge"),
                expr("sort_array(collect_list(cell)) AS cells"),
                expr("collect_set(other_block) AS needed_by"),
            )
            .withColumn("home", expr(_block_id_expr("id")))
        )
        all_blocks = "sequence(first_block, first_block + n_blocks - 1)"
        needed_by = f"IF(is_piece, {all_blocks}, array_union(needed_by, array(home)))"
        with_routing = lists.withColumns(
            {"side": lit(side), "needed_by": expr(needed_by)}
        )
        nested = with_routing.selectExpr(
            "block", "struct(* EXCEPT (block, first_block, n_blocks)) AS list"
        )
        return nested.sortWithinPartitions("block")


def with_random_features(movies: DataFrame, seed: int) -> DataFrame:
    """Add random positive unit-norm ``features`` to rows with an ``id`` and a ``rank``."""
    random_expr = f"transform(sequence(1, rank), i -> shiftrightunsigned(xxhash64(id, i, {seed}), 40) + 1D)"
    raw = movies.withColumn("features", expr(random_expr))
    with_norm = raw.selectExpr(
        "*",
        "explode(array(sqrt(aggregate(features, 0D, (sum, x) -> sum + x * x)))) AS size",
    )
    return with_norm.withColumn(
        "features", expr("transform(features, x -> float(x / size))")
    )


def with_initial_features(movies: DataFrame, initial_factors: DataFrame) -> DataFrame:
    """Join the initial ``features`` to rows with an ``id`` and a ``rank``. Missing or wrong-rank vectors raise."""
    features = initial_factors.selectExpr(
        "movie_id AS id", "CAST(features AS array<float>) AS features"
    )
    validated = "IF(size(features) = rank, features, raise_error('No start of the right rank for movie ' || id))"
    return movies.join(features, "id", "left").withColumn("features", expr(validated))


def _block_id_expr(id_column: str, salt: str = "0") -> str:
    return f"int(first_block + pmod(xxhash64(bigint({id_column})) % n_blocks + {salt}, n_blocks))"


def _choose_block_counts(
    fits: Sequence[FitSpec], n_cells: int, n_cores: int, sizes: BlockSizes
) -> list[int]:
    """Return the number of blocks for each fit.

    Each extra block increases vector replication, so use only as many as parallelism or memory requires. The total is
    at least two, because Spark would reshuffle a single-partition table.
    """
    values_per_fit = [n_cells * (fit.rank + VALUES_PER_RATING) for fit in fits]
    values_per_block = min(
        max(sum(values_per_fit) / n_cores, sizes.min_values), sizes.max_values
    )
    block_counts = [
        math.ceil(n_values / values_per_block) for n_values in values_per_fit
    ]
    return block_counts if sum(block_counts) > 1 else [2]
