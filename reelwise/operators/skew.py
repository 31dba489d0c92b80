"""Joins and repartitioning that keep partitions balanced under key skew."""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, xxhash64
from pyspark.sql.types import DataType

from reelwise.session import get_shuffle_partitions

TILE_SIDE = 256
TILES_PER_TASK = 16
RATINGS_PER_TASK = 250_000
USER_COUNT_BUCKETS = 1024


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left equi-join ``df`` to ``lookup`` so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed join only if both sides are shuffled for that join alone. It skips the optimization when a
    side is already partitioned by the key, or when the next operator would reuse the join's partitioning. Shuffling by
    a hash of the keys with a join-specific seed rules out both cases, and one integer sorts much faster than several
    columns. A lookup that turns out to be small is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    seed = zlib.crc32(repr((len(df.columns), lookup.columns, how)).encode())
    key_aliases = {key: f"lookup_{key}" for key in keys}
    # Equal values only hash equally if their types match, so widen each join key to the common type of both sides.
    left_keys = ", ".join(
        _widen_type_expr(key, lookup.schema[key].dataType) for key in keys
    )
    right_keys = ", ".join(
        _widen_type_expr(key_aliases[key], df.schema[key].dataType) for key in keys
    )
    hash_condition = f"xxhash64({seed}, {left_keys}) = xxhash64({seed}, {right_keys})"
    condition = " AND ".join(
        [
            hash_condition,
            *(_residual_equality_expr(*pair) for pair in key_aliases.items()),
        ]
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def repartition_by_user(ratings: DataFrame) -> DataFrame:
    """Repartition ratings by user, so they can be aggregated into cells and histories without another shuffle.

    If heavy users would overload a task, the ratings are returned unchanged, so that partial aggregation into cells
    collapses their duplicates before the shuffle. Counting rows per hash bucket detects this skew without shuffling a
    row per user.
    """
    bucket_counts = ratings.groupBy(
        pmod(xxhash64("user_id"), USER_COUNT_BUCKETS)
    ).count()
    n_ratings, max_bucket_size = bucket_counts.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    if max_bucket_size > n_ratings / USER_COUNT_BUCKETS + RATINGS_PER_TASK:
        return ratings
    return ratings.repartition(
        get_history_partition_count(ratings.sparkSession, n_ratings), "user_id"
    )


def get_history_partition_count(spark: SparkSession, n_ratings: int) -> int:
    """Return the partition count for user histories. Spark skips a second shuffle by user if it uses the same count."""
    return max(get_shuffle_partitions(spark), math.ceil(n_ratings / RATINGS_PER_TASK))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_item_col: str,
    right_item_col: str,
    sizes: DataFrame | None = None,
    tile_side: int = TILE_SIDE,
    width: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join on an integer ``key``, splitting each hot key into tiles across the tasks.

    ``sizes`` is the result of :func:`count_rows_per_key` for the two sides. It only affects load balancing, so
    estimates from cheaper tables are sufficient. The shuffle uses a fixed partition count, ``width``, because AQE sizes
    partitions by their input and cannot see the join's fan-out.
    """
    width = width or get_shuffle_partitions(left.sparkSession)
    # Once a key has enough tiles to balance all tasks, smaller tiles would only replicate its rows more.
    target_tiles = TILES_PER_TASK * width
    side = f"greatest({tile_side}, sqrt(n_left / {target_tiles} * n_right), greatest(n_left, n_right) / {target_tiles})"
    strip_counts = compute_strip_counts(
        count_rows_per_key(left, right, key) if sizes is None else sizes, key, side
    )
    tiled = assign_tiles(
        skew_aware_join(left, strip_counts, key, "left"),
        skew_aware_join(right, strip_counts, key, "left"),
        left_item_col,
        right_item_col,
    )

    key_hash = f"xxhash64(bigint({key}))"
    shuffle_cols = {
        "task": expr(f"int(pmod({key_hash} % {width} + tile, {width}))"),
        "tile": expr(f"{key_hash} ^ tile"),
    }
    left, right = (
        df.withColumns(shuffle_cols).repartitionById(width, "task") for df in tiled
    )
    joined = left.join(
        right.withColumnRenamed(key, "right_key").hint("merge"), ["tile", "task"]
    )
    return joined.filter(_residual_equality_expr(key, "right_key")).drop(
        "tile", "task", "right_key"
    )


def count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count each key's rows on both sides, as ``n_left`` and ``n_right``."""
    if left is right:
        return (
            left.groupBy(key)
            .count()
            .selectExpr(key, "count AS n_left", "count AS n_right")
        )
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    return tagged_keys.groupBy(key).agg(
        expr("count_if(is_left) AS n_left"), expr("count_if(NOT is_left) AS n_right")
    )


def compute_strip_counts(sizes: DataFrame, key: str, side: int | str) -> DataFrame:
    """Compute ``left_strips`` and ``right_strips``, the number of strips (hash buckets) of about ``side`` rows each.

    Only keys that need more than one strip are returned.
    """
    count_exprs = (
        f"greatest(ceil(n_{name} / {side}), 1) AS {name}_strips"
        for name in ("left", "right")
    )
    return sizes.filter(f"greatest(n_left, n_right) > {side}").selectExpr(
        key, *count_exprs
    )


def assign_tiles(
    left: DataFrame, right: DataFrame, left_item_col: str, right_item_col: str
) -> tuple[DataFrame, DataFrame]:
    """Replace the columns from :func:`compute_strip_counts` (null means 1) with a ``tile`` in the grid they define.

    Each row is assigned to a strip by the hash of its item column and replicated once per strip of the other side, so
    any left and right row of the same grid share exactly one tile.
    """
    height = "nvl(left_strips, 1L)"
    width = "nvl(right_strips, 1L)"
    row_start = f"{strip_index_expr(left_item_col, height)} * {width}"
    row_tiles = f"explode(sequence({row_start}, {row_start} + {width} - 1)) AS tile"
    column_tiles = f"explode(sequence({strip_index_expr(right_item_col, width)}, {height} * {width} - 1, {width})) AS tile"
    other_cols = "* EXCEPT (left_strips, right_strips)"
    return left.selectExpr(other_cols, row_tiles), right.selectExpr(
        other_cols, column_tiles
    )


def strip_index_expr(item_expr: str, n_strips: int | str) -> str:
    """Return the SQL expression that hashes an integer item to its strip index."""
    return f"pmod(xxhash64(bigint({item_expr})), {n_strips})"


def _widen_type_expr(column: str, other_type: DataType) -> str:
    return f"coalesce({column}, CAST(NULL AS {other_type.simpleString()}))"


def _residual_equality_expr(left: str, right: str) -> str:
    """Return an equality check that Spark evaluates as a residual predicate instead of adding it to the shuffle key."""
    return f"{left} <= {right} AND {left} >= {right}"
