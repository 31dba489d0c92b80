"""Exact movie-to-movie similarities from co-ratings.

A co-rating is one user's ratings of two different movies. Co-ratings are never materialized or shuffled: duplicate rows
are first aggregated to cells (one row per user and movie), the matrix of movie pairs is partitioned into tiles, and a
single task generates all co-ratings of a tile and aggregates them into per-pair sums.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    expr,
    struct,
    when,
)

from reelwise import defaults
from reelwise.functions.metrics import cosine
from reelwise.operators.cell_lists import SINGLE_RATING_DEFAULTS, encode_cells
from reelwise.operators.lookups import materialize_lookup
from reelwise.operators.ordering import top_k_per_group
from reelwise.operators.ratings import RATING_KEY, aggregate_rating_cells
from reelwise.operators.skew import (
    skew_aware_join,
    repartition_by_user,
    get_history_partition_count,
    strip_index_expr,
    tiled_join,
)
from reelwise.session import cores

MOVIE_PAIR_KEY = ["movie_a", "movie_b"]
ORDERED_PAIR_EXPRS = (
    "least(movie_a, movie_b) AS movie_a",
    "greatest(movie_a, movie_b) AS movie_b",
)
CELL_SUM_COLUMNS = ("n", "total", "total_sq")
ZERO_TOLERANCE = 1e-9
MOVIES_PER_STRIP = 1280

# A user's contribution to each pair sum is the product of these two cell columns, from movie_a and movie_b.
MOMENT_TERMS = {
    "sum_xx": ("total_sq", "n"),
    "sum_yy": ("n", "total_sq"),
    "sum_xy": ("total", "total"),
    "n_pairs": ("n", "n"),
}

# A rating's contribution to its cell before and after a change, in terms of the nullable columns old and new.
HISTORY_TERMS = {
    f"{version}_{name}": term
    for version in ("old", "new")
    for name, term in zip(
        CELL_SUM_COLUMNS,
        (
            f"bigint({version} IS NOT NULL)",
            f"nvl({version}, 0)",
            f"nvl({version} * {version}, 0)",
        ),
    )
}

# Most cells of a changed history hold a single rating that is either unchanged or newly added.
UNCHANGED_OR_ADDED_RATING_TERMS = {
    "new_n": "1L",
    "new_total_sq": "{new_total} * {new_total}",
    "old_n": "1L",
    "old_total": "{old_n} * {new_total}",
    "old_total_sq": "{old_total} * {old_total}",
}


def cosine_similarity(
    ratings: DataFrame, cut_from: DataFrame | None = None
) -> DataFrame:
    """Return ``movie_a, movie_b, similarity, n_pairs`` for every co-rated pair, with the lower id first.

    Norms are computed over the pair's co-raters only. No mean-centering or minimum support is applied.

    If the ratings come from :func:`limit_to_recent_ratings`, pass the original DataFrame as ``cut_from``. This skips
    pre-aggregation: short histories have too few duplicates to benefit, and it would make the ranking tasks build two
    hash tables of all their rows.
    """
    if cut_from is None:
        moments = co_rating_moments(ratings)
    else:
        cells = ratings.selectExpr(
            *RATING_KEY, "1L AS n", "rating AS total", "rating * rating AS total_sq"
        )
        moments = aggregate_by_pair(
            self_join_cells(cells, cut_from), moment_aggregates()
        )
    return with_cosine_similarity(moments).select(
        *MOVIE_PAIR_KEY, "similarity", "n_pairs"
    )


def co_rating_moments(
    ratings: DataFrame, tile_side: int = MOVIES_PER_STRIP
) -> DataFrame:
    """Compute ``sum_xx, sum_yy, sum_xy, n_pairs`` per co-rated pair. Sums are additive over disjoint sets of users."""
    return aggregate_by_pair(
        self_join_cells(
            aggregate_rating_cells(repartition_by_user(ratings)), ratings, tile_side
        ),
        moment_aggregates(),
    )


def compute_moments_from_cells(cells: DataFrame) -> DataFrame:
    """Compute :func:`co_rating_moments` from ratings that are already materialized as cells."""
    return aggregate_by_pair(self_join_cells(cells, cells), moment_aggregates())


def with_cosine_similarity(moments: DataFrame) -> DataFrame:
    """Add a cosine ``similarity`` column computed from each pair's sums."""
    return moments.withColumn("similarity", cosine("sum_xx", "sum_yy", "sum_xy"))


def moment_aggregates(weight_expr: str = "1") -> list[Column]:
    """Return the aggregate expressions that reduce the output of :func:`self_join_cells` to per-pair sums."""
    return [
        expr(f"sum({weight_expr} * {x}_a * {y}_b) AS {name}")
        for name, (x, y) in MOMENT_TERMS.items()
    ]


def self_join_cells(
    cells: DataFrame,
    ratings: DataFrame,
    tile_side: int = MOVIES_PER_STRIP,
    needs_one: str = "true",
    usual: Mapping[str, str] = SINGLE_RATING_DEFAULTS,
    with_user_mean: bool = False,
) -> DataFrame:
    """Self-join cells on the user, with ``movie_a < movie_b``. Aggregate the result with :func:`aggregate_by_pair`.

    A pair is generated only if at least one of its cells satisfies the SQL predicate ``needs_one``. Movies are hashed
    into strips (buckets) of about ``tile_side`` movies, and a user's cells are shuffled as one list per strip to the
    ``task`` for each pair of strips. As a result, a cell is replicated at most once per list, a heavy user is spread
    across all tasks, and each movie pair falls in a single task.

    The source ``ratings`` are only used to choose the number of strips and tasks. Values that match their default in
    ``usual`` are omitted from the shuffle (see :class:`CellListCodec`). Set ``with_user_mean`` to include
    ``user_mean``, the mean of all the user's ratings.
    """
    spark = cells.sparkSession
    n_ratings, n_movies = ratings.agg(
        count("*"), approx_count_distinct("movie_id")
    ).first()
    n_strips = math.ceil(max(n_movies / tile_side, math.sqrt(2 * cores(spark))))
    n_partitions = get_history_partition_count(spark, n_ratings)
    n_tasks = min(n_strips * (n_strips + 1) // 2, n_partitions)

    fields = [name for name in cells.columns if name != "user_id"]
    cells, codec = encode_cells(cells, usual)
    by_user = (
        cells.filter("user_id IS NOT NULL")
        .selectExpr("user_id", f"{needs_one} AS is_needed", *codec.thinned())
        .repartition(n_partitions, "user_id")
    )
    with_strip = by_user.withColumn(
        "strip", expr(strip_index_expr(codec.restored("movie_id"), n_strips))
    )
    user_aggs, list_aggs = {}, {}
    if with_user_mean:
        list_aggs = {
            f"list_{name}": f"sum({codec.restored(name)})" for name in ("n", "total")
        }
        user_aggs = {"user_mean": expr("sum(list_total) / sum(list_n) AS user_mean")}
    histories = (
        codec.gathered(with_strip, "user_id", "strip", "is_needed", **list_aggs)
        .groupBy("user_id")
        .agg(
            collect_list(struct("strip", "is_needed", *codec.fields)).alias("lists"),
            *user_aggs.values(),
        )
    )
    max_strip = "greatest(one.strip, other.strip)"
    min_strip = "least(one.strip, other.strip)"
    task_expr = f"int(({max_strip} * ({max_strip} + 1) DIV 2 + {min_strip}) % {n_tasks}) AS task"
    concat_exprs = (
        f"IF(i < j, {codec.chained(name, 'one', 'other')}, one.{name}) AS {name}"
        for name in codec.fields
    )
    required_field = codec.always_sent
    # The cut column is the offset of the second list in the concatenated arrays, or 0 for a list paired with itself.
    list_pairs = (
        histories.selectExpr("*", "posexplode(lists) AS (i, one)")
        .selectExpr("*", "posexplode(lists) AS (j, other)")
        .filter(
            f"(i < j OR i = j AND size(one.{required_field}) > 1) AND (one.is_needed OR other.is_needed)"
        )
        .selectExpr(
            task_expr,
            f"IF(i < j, size(one.{required_field}), 0) AS cut",
            *user_aggs,
            *concat_exprs,
        )
        .repartitionById(n_tasks, "task")
    )
    cell_pairs = (
        list_pairs.selectExpr(
            "*", f"sequence(cut, size({required_field}) - 1) AS seconds"
        )
        .selectExpr("*", "explode(IF(cut > 0, sequence(0, cut - 1), seconds)) AS i")
        .selectExpr("*", f"{codec.value('movie_id', 'i')} AS x")
        .selectExpr("*", "explode(seconds) AS j")
        .selectExpr("*", f"{codec.value('movie_id', 'j')} AS y")
        .filter("x < y OR x > y AND cut > 0")
        .selectExpr("*", "IF(x < y, i, j) AS a", "IF(x < y, j, i) AS b")
    )
    output_exprs = (
        f"{codec.value(name, side)} AS {alias}"
        for side in "ab"
        for name, alias in zip(
            fields, rename_for_join_side(cells.select(*fields), side).columns
        )
    )
    return cell_pairs.selectExpr("task", *user_aggs, *output_exprs)


def aggregate_by_pair(cell_pairs: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate the output of :func:`self_join_cells` by movie pair within each task, without a shuffle."""
    return cell_pairs.groupBy("task", *MOVIE_PAIR_KEY).agg(*aggregates).drop("task")


def rename_for_join_side(cells: DataFrame, side: str) -> DataFrame:
    """Rename the cell columns for side 'a' or 'b' of a self-join on ``user_id``."""
    key_names = {"user_id": "user_id", "movie_id": f"movie_{side}"}
    return cells.toDF(
        *(key_names.get(name, f"{name}_{side}") for name in cells.columns)
    )


def pearson_similarity(ratings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair with at least two co-ratings; null if either side is constant."""
    # Correlation is shift-invariant, so subtract each movie's rounded mean to avoid catastrophic cancellation below.
    rounded_means = materialize_lookup(
        ratings.groupBy("movie_id").agg(expr("rint(avg(rating)) AS level")), "levels"
    )
    by_user = repartition_by_user(ratings)
    cells = by_user.groupBy(*RATING_KEY).agg(
        expr("count(*) AS n"),
        expr("avg(rating) AS mean"),
        expr("var_pop(rating) AS variance"),
        expr("min(rating) AS low"),
        expr("max(rating) AS high"),
    )
    shifted = skew_aware_join(cells, rounded_means, "movie_id").selectExpr(
        *RATING_KEY,
        "n",
        "n * (mean - level) AS total",
        "n * (variance + pow(mean - level, 2)) AS total_sq",
        "low",
        "high",
    )
    aggregates = [
        *moment_aggregates(),
        expr("sum(total_a * n_b) AS sum_x"),
        expr("sum(total_b * n_a) AS sum_y"),
        expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS varies"),
    ]
    cell_pairs = self_join_cells(
        shifted, ratings, usual=SINGLE_RATING_DEFAULTS | {"high": "{low}"}
    )
    moments = aggregate_by_pair(cell_pairs, aggregates).filter("n_pairs >= 2")
    correlation = cosine(
        expr("greatest(n_pairs * sum_xx - sum_x * sum_x, 0)"),
        expr("greatest(n_pairs * sum_yy - sum_y * sum_y, 0)"),
        expr("n_pairs * sum_xy - sum_x * sum_y"),
    )
    return moments.select(
        *MOVIE_PAIR_KEY,
        when(col("varies"), _snap_to_zero(correlation)).alias("similarity"),
        "n_pairs",
    )


def adjusted_cosine_similarity(ratings: DataFrame) -> DataFrame:
    """Compute the cosine similarity after subtracting each user's mean from that user's ratings.

    Centered ratings have long fractional parts, so the cells are shuffled uncentered and centered after the self-join.
    """
    by_user = repartition_by_user(ratings)
    cells = by_user.groupBy(*RATING_KEY).agg(
        expr("count(*) AS n"),
        expr("sum(rating) AS total"),
        expr("var_pop(rating) AS variance"),
    )
    centered = self_join_cells(
        cells,
        ratings,
        usual={"n": "1L", "variance": "0 * {total}"},
        with_user_mean=True,
    )
    for side in "ab":
        offset = expr(f"total_{side} / n_{side} - user_mean")
        n = col(f"n_{side}")
        variance = col(f"variance_{side}")
        centered = centered.withColumns(
            {
                f"total_{side}": n * offset,
                f"total_sq_{side}": n * (variance + offset**2),
            }
        )
    moments = aggregate_by_pair(centered, moment_aggregates())
    return moments.select(
        *MOVIE_PAIR_KEY,
        _snap_to_zero(cosine("sum_xx", "sum_yy", "sum_xy")).alias("similarity"),
        "n_pairs",
    )


def limit_to_recent_ratings(ratings: DataFrame, max_per_user: int) -> DataFrame:
    """Keep each user's latest ``max_per_user`` rows, for callers that want to cap the influence of very heavy users."""
    latest_first = [desc_nulls_last("rated_at"), "movie_id", desc("rating")]
    return top_k_per_group(ratings, "user_id", latest_first, max_per_user).drop(
        "position"
    )


def build_history_changes(
    existing_cells: DataFrame, added_cells: DataFrame
) -> DataFrame:
    """Return the cell sums before (``old_``) and after (``new_``) merging ``added_cells`` into ``existing_cells``."""
    old_cells = existing_cells.selectExpr(
        *RATING_KEY, *(f"{name} AS old_{name}" for name in CELL_SUM_COLUMNS)
    )
    return old_cells.join(added_cells, RATING_KEY, "full").selectExpr(
        *RATING_KEY,
        *(f"nvl(old_{name}, 0) AS old_{name}" for name in CELL_SUM_COLUMNS),
        *(
            f"nvl(old_{name}, 0) + nvl({name}, 0) AS new_{name}"
            for name in CELL_SUM_COLUMNS
        ),
    )


def compute_moment_deltas(history_changes: DataFrame) -> DataFrame:
    """Compute the deltas of the pair sums from the materialized output of :func:`build_history_changes`.

    A retracted rating produces a negative delta. Only changed cells are paired with their users' histories, so
    unchanged co-ratings are never generated.
    """
    is_changed = " OR ".join(f"old_{name} <> new_{name}" for name in CELL_SUM_COLUMNS)
    delta_exprs = [
        f"sum(new_{x}_a * new_{y}_b - old_{x}_a * old_{y}_b) AS {name}"
        for name, (x, y) in MOMENT_TERMS.items()
    ]
    changed_pairs = self_join_cells(
        history_changes,
        history_changes,
        needs_one=is_changed,
        usual=UNCHANGED_OR_ADDED_RATING_TERMS,
    )
    return aggregate_by_pair(
        changed_pairs, [expr(delta_expr) for delta_expr in delta_exprs]
    )


def compute_moments_for_pairs(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the sums for the given distinct pairs only, by joining each pair to the raters of ``movie_a``."""
    cells_a = skew_aware_join(
        rename_for_join_side(cells, "a"),
        pairs.select("movie_a").distinct(),
        "movie_a",
        "left_semi",
    )
    pair_raters = tiled_join(
        pairs.select(*MOVIE_PAIR_KEY), cells_a, "movie_a", "movie_b", "user_id"
    )
    return (
        pair_raters.join(rename_for_join_side(cells, "b"), ["user_id", "movie_b"])
        .groupBy(*MOVIE_PAIR_KEY)
        .agg(*moment_aggregates())
    )


def to_similarity_edges(similarities: DataFrame, both_ways: bool = False) -> DataFrame:
    """Convert pairs to ``movie_id, neighbor_id`` edges, keeping the other columns.

    Edges point from the lower id to the higher, or in both directions if ``both_ways`` is set.
    """
    other_cols = [name for name in similarities.columns if name not in MOVIE_PAIR_KEY]
    directions = ["struct(movie_a AS movie_id, movie_b AS neighbor_id)"]
    if both_ways:
        directions.append("struct(movie_b AS movie_id, movie_a AS neighbor_id)")
    return similarities.selectExpr(
        f"inline(array({', '.join(directions)}))", *other_cols
    )


def find_nearest_movies(
    similarities: DataFrame,
    k: int = defaults.NUM_NEIGHBORS,
    min_pairs: int = defaults.MIN_SUPPORT,
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbors as edges with a ``position``.

    Only pairs with at least ``min_pairs`` co-ratings are considered. Ties go to the lower id.
    """
    edges = to_similarity_edges(
        similarities.filter(f"n_pairs >= {min_pairs}"), both_ways=True
    )
    return top_k_per_group(edges, "movie_id", [desc("similarity"), "neighbor_id"], k)


def _snap_to_zero(similarity: Column) -> Column:
    """Replace near-zero values with 0, since centered sums that should cancel leave floating-point error."""
    return when(F.abs(similarity) < ZERO_TOLERANCE, 0.0).otherwise(similarity)
