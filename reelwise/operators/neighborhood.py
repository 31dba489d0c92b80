"""Item-based collaborative filtering: predictions and recommendations from a user's ratings of similar movies."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    rank,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelwise import defaults
from reelwise.functions.predicates import is_liked
from reelwise.operators.cell_lists import CellListCodec, encode_cells
from reelwise.operators.lookups import can_broadcast, materialize_lookup
from reelwise.operators.ordering import rounded_score_order, top_k_per_group
from reelwise.operators.ratings import RATING_KEY, aggregate_rating_cells
from reelwise.operators.similarity import (
    CELL_SUM_COLUMNS,
    MOVIE_PAIR_KEY,
    compute_moments_from_cells,
    to_similarity_edges,
    with_cosine_similarity,
)
from reelwise.operators.skew import (
    TILE_SIDE,
    skew_aware_join,
    repartition_by_user,
    count_rows_per_key,
    strip_index_expr,
    tiled_join,
)
from reelwise.operators.splits import assign_split, get_train_and_test
from reelwise.session import get_shuffle_partitions
from reelwise.sources.storage import materialize

CANDIDATES_PER_TASK = 800_000
TARGETS_PER_EDGE_COPY = 2048
VOTING_RATINGS_PER_TASK = 125_000


def predict_from_neighbors(
    targets: DataFrame,
    ratings: DataFrame,
    similarities: DataFrame,
    k: int = defaults.NUM_NEIGHBORS,
    both_ways: bool = False,
) -> DataFrame:
    """Add ``cf_prediction`` and ``n_neighbors`` to ``user_id, movie_id`` rows. Both are null for unscored rows.

    The prediction is the similarity-weighted mean of the user's ``ratings`` of the ``k`` most similar movies, including
    ties. Only movies with a higher id count as neighbours, unless ``both_ways`` is set.
    """
    candidates = neighbor_candidates(targets, ratings, similarities, both_ways)
    return with_predictions(targets, nearest_candidates(candidates, k))


def with_predictions(targets: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Add ``cf_prediction`` and ``n_neighbors`` to the targets, computed from their :func:`nearest_candidates`."""
    return skew_aware_join(
        targets, weighted_means(neighbor_weight_sums(neighbors)), RATING_KEY, "left"
    )


def neighbor_candidates(
    targets: DataFrame,
    ratings: DataFrame,
    similarities: DataFrame,
    both_ways: bool = False,
) -> DataFrame:
    """Join each distinct target to its user's rating cells for movies (``neighbor_id``) that have a similarity with it.

    Additional ``similarities`` columns are preserved. Rows from :func:`compact_similarities` are weighted by ``copies``.
    """
    distinct_targets = materialize(targets.select(*RATING_KEY).distinct(), "targets")
    sizes = count_rows_per_key(distinct_targets, ratings, "user_id")
    return _candidates(
        distinct_targets,
        aggregate_rating_cells(ratings),
        sizes,
        similarities,
        both_ways,
    )


def held_out_candidates(history: DataFrame) -> DataFrame:
    """Return :func:`neighbor_candidates` for the test pairs from the train rows, using similarities from all rows.

    The history is read and split once, and targets, user histories and similarities all derive from its materialized
    cells. The cells are ordered by user, which improves compression of the files and of downstream shuffles. Users with
    a single movie produce no co-ratings or candidates, so they are filtered out before materializing.
    """
    n_movies = count("*").over(Window.partitionBy("user_id"))
    cells = (
        aggregate_rating_cells(repartition_by_user(history))
        .withColumn("n_movies", n_movies)
        .filter("n_movies > 1")
    )
    cells = materialize(assign_split(cells).drop("fold", "n_movies"), "cells")
    train, test = get_train_and_test(cells)
    similarities = with_cosine_similarity(
        compute_moments_from_cells(cells.drop("split"))
    ).select(*MOVIE_PAIR_KEY, "similarity")
    return _candidates(
        test.select(*RATING_KEY),
        train,
        count_rows_per_key(test, train, "user_id"),
        similarities,
        both_ways=False,
    )


def _candidates(
    targets: DataFrame,
    cells: DataFrame,
    sizes: DataFrame,
    similarities: DataFrame,
    both_ways: bool,
) -> DataFrame:
    """Join targets to ratings and then to similarities, as a user has far fewer ratings than a movie has neighbours.

    Each target's ratings are shuffled once, as a packed list, to its movie's ``home`` partition. There they are
    exploded, joined to the movie's edges and later ranked without another shuffle. Heavy users' lists are chunked.

    A movie with many targets is salted by user across several partitions, and its edges are replicated to each.
    The partition count scales with the number of candidates so that each task can sort in memory.
    """
    sizes = materialize(sizes, "sizes")
    (n_candidates,) = sizes.selectExpr(
        f"nvl(sum(double(n_left) * n_right), 0) / {1 if both_ways else 2}"
    ).first()
    num_partitions = max(
        get_shuffle_partitions(targets.sparkSession),
        math.ceil(n_candidates / CANDIDATES_PER_TASK),
    )
    num_salts = expr(
        f"int(least(ceil(count(*) / {TARGETS_PER_EDGE_COPY}), {num_partitions})) AS n_tasks"
    )
    salt_counts = materialize_lookup(
        targets.groupBy("movie_id").agg(num_salts), "target-movies"
    )
    partition_id = expr(
        f"int(pmod(xxhash64(bigint(movie_id)) % {num_partitions} + salt, {num_partitions}))"
    )

    salted = skew_aware_join(targets, salt_counts, "movie_id").withColumn(
        "salt", expr("pmod(xxhash64(user_id), n_tasks)")
    )
    assigned_targets = salted.select(
        "user_id", col("movie_id").alias("target_id"), partition_id.alias("home")
    )
    heavy_users = materialize_lookup(
        sizes.filter(f"greatest(n_left, n_right) > {TILE_SIDE}"), "heavy-users"
    )
    cells, codec = encode_cells(cells)
    chunk_expr = strip_index_expr(
        "movie_id", f"greatest(ceil(n_right / {TILE_SIDE}), 1)"
    )
    chunked_cells = skew_aware_join(cells, heavy_users, "user_id", "left").selectExpr(
        "user_id", f"{chunk_expr} AS piece", *codec.thinned()
    )
    rating_lists = codec.gathered(
        chunked_cells.repartition(num_partitions, "user_id", "piece"),
        "user_id",
        "piece",
    )
    pairs = tiled_join(
        assigned_targets,
        rating_lists,
        "user_id",
        "target_id",
        "piece",
        heavy_users,
        width=num_partitions,
    ).drop("piece")
    pairs = pairs if both_ways else _filter_above_target(pairs, codec)
    edges = skew_aware_join(
        to_similarity_edges(similarities, both_ways), salt_counts, "movie_id"
    )
    edges = edges.withColumn(
        "salt", expr("explode(sequence(0, n_tasks - 1))")
    ).withColumn("home", partition_id)

    pairs, edges = (
        df.drop("salt", "n_tasks").repartitionById(num_partitions, "home")
        for df in (pairs, edges)
    )
    sum_exprs = (f"{codec.value(name, 'pos')} AS {name}" for name in CELL_SUM_COLUMNS)
    pairs = (
        pairs.selectExpr("*", f"posexplode({codec.always_sent})")
        .selectExpr(
            "user_id",
            "target_id AS movie_id",
            "home",
            f"{codec.value('movie_id', 'pos')} neighbor_id",
            *sum_exprs,
        )
        .filter("movie_id <> neighbor_id")
    )

    # Prefix the join key with a hash so the sort can usually distinguish edges by the first column alone.
    edge_hash = expr("xxhash64(bigint(movie_id), bigint(neighbor_id))")
    pairs, edges = (df.withColumn("edge", edge_hash) for df in (pairs, edges))
    candidates = pairs.join(edges, ["edge", "movie_id", "neighbor_id", "home"]).drop(
        "edge"
    )
    if "copies" in similarities.columns:
        return candidates.withColumns(
            {"n": expr("n * copies"), "total": expr("total * copies")}
        )
    return candidates


def _filter_above_target(pairs: DataFrame, codec: CellListCodec) -> DataFrame:
    """Filter each list to movies with an id greater than ``target_id``, dropping rows whose list becomes empty."""
    is_above_target = (
        f"(value, place) -> {codec.value('movie_id', 'place')} > target_id"
    )
    filtered_cols = {
        name: expr(f"filter({name}, {is_above_target})") for name in codec.fields
    }
    return pairs.withColumns(filtered_cols).filter(f"size({codec.always_sent}) > 0")


def compact_similarities(
    similarities: DataFrame, k: int = defaults.NUM_NEIGHBORS
) -> DataFrame:
    """Deduplicate similarities to each pair's top ``k`` distinct values, with the duplicate count in ``copies``.

    Each duplicate counts as a separate neighbour. A value outside its pair's top ``k`` can never be among the ``k``
    nearest, so dropping it leaves predictions unchanged and limits join fan-out for heavily duplicated pairs.
    """
    value_counts = similarities.groupBy(*MOVIE_PAIR_KEY, "similarity").agg(
        count("*").alias("copies")
    )
    return top_k_per_group(value_counts, MOVIE_PAIR_KEY, [desc("similarity")], k).drop(
        "position"
    )


def nearest_candidates(
    candidates: DataFrame,
    k: int = defaults.NUM_NEIGHBORS,
    variant_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each target's top ``k`` candidates by similarity, including ties, with their ``rank``.

    A candidate represents ``n`` ratings, so it occupies ``n`` positions in the ranking, capped at ``k`` because more
    would not change the result. Each combination of ``variant_cols`` is ranked separately.
    """
    # A target has at most one candidate per movie, and its candidates are already colocated in one partition.
    exploded = candidates.withColumn(
        "place", expr(f"explode(sequence(1, least(n, {k})))")
    )
    target_key = [*RATING_KEY, *variant_cols]
    similarity_window = Window.partitionBy(
        xxhash64(*target_key), "home", *target_key
    ).orderBy(desc("similarity"))
    return (
        exploded.withColumn("rank", rank().over(similarity_window))
        .filter(f"rank <= {k} AND place = 1")
        .drop("place")
    )


def neighbor_weight_sums(
    neighbors: DataFrame, variant_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``sum_weight`` (similarity), ``sum_weighted`` (similarity * rating) and ``n_neighbors`` per target."""
    weight_sums = neighbors.groupBy(*RATING_KEY, *variant_cols, "home").agg(
        expr("sum(similarity * n) AS sum_weight"),
        expr("sum(similarity * total) AS sum_weighted"),
        expr("sum(n) AS n_neighbors"),
    )
    return weight_sums.drop("home")


def weighted_means(weight_sums: DataFrame) -> DataFrame:
    """Compute ``cf_prediction`` from :func:`neighbor_weight_sums`, dropping targets whose weights sum to 0."""
    scored = weight_sums.filter("sum_weight <> 0").withColumn(
        "cf_prediction", try_divide("sum_weighted", "sum_weight")
    )
    return scored.drop("sum_weight", "sum_weighted")


def expand_neighbor_ratings(neighbors: DataFrame, ratings: DataFrame) -> DataFrame:
    """Expand :func:`nearest_candidates` to one row per rating, with ``neighbor_rating`` and its ``weighted`` value.

    For a neighbour rated once, ``total`` is the rating itself, so only the others are joined back to ``ratings``.
    """
    neighbors = materialize(
        neighbors.select(
            *RATING_KEY, "neighbor_id", "similarity", "rank", "n", "total"
        ),
        "neighbors",
    )
    neighbor_ratings = ratings.selectExpr(
        "user_id", "movie_id AS neighbor_id", "rating AS neighbor_rating"
    )
    single_rating = col("total").cast(ratings.schema["rating"].dataType)
    rated_once = neighbors.filter("n = 1").withColumn("neighbor_rating", single_rating)
    rated_repeatedly = skew_aware_join(
        neighbor_ratings, neighbors.filter("n > 1"), ["user_id", "neighbor_id"]
    )
    return rated_once.unionByName(rated_repeatedly).selectExpr(
        *RATING_KEY,
        "neighbor_id",
        "similarity",
        "neighbor_rating",
        "similarity * neighbor_rating AS weighted",
        "rank",
    )


def recommend_from_neighbors(
    ratings: DataFrame,
    neighbors: DataFrame,
    k: int = defaults.PAGE_SIZE,
    like_threshold: float = defaults.LIKE_THRESHOLD,
) -> DataFrame:
    """Return each user's top ``k`` unseen movies. Each like adds similarity * rating to its ``neighbors``' scores.

    Score contributions are generated and summed within the user's partition, so they are never shuffled. Neighbour
    lists are broadcast if small enough, and otherwise joined to the cells before repartitioning by user.
    """
    liked_rating = when(is_liked("rating", like_threshold), col("rating"))
    cells = ratings.groupBy(*RATING_KEY).agg(
        count(liked_rating).alias("n"), F.sum(liked_rating).alias("total")
    )
    neighbor_lists = neighbors.groupBy("movie_id").agg(
        collect_list(struct("neighbor_id", "similarity")).alias("nearest")
    )
    neighbor_lists = neighbor_lists.selectExpr(
        "movie_id", "nearest.neighbor_id AS neighbors", "nearest.similarity AS weights"
    )
    num_partitions = max(
        get_shuffle_partitions(ratings.sparkSession),
        math.ceil(ratings.count() / VOTING_RATINGS_PER_TASK),
    )
    null_unless_liked = {
        name: expr(f"IF(n > 0, {name}, NULL)") for name in ("neighbors", "weights")
    }
    if can_broadcast(neighbor_lists := materialize(neighbor_lists, "neighbors")):
        joined = skew_aware_join(
            cells.repartition(num_partitions, "user_id"),
            broadcast(neighbor_lists),
            "movie_id",
            "left",
        )
        joined = joined.withColumns(null_unless_liked)
    else:
        joined = (
            skew_aware_join(cells, neighbor_lists, "movie_id", "left")
            .withColumns(null_unless_liked)
            .repartition(num_partitions, "user_id")
        )
    # Prepend the rated movie itself so that position 0 marks it as seen.
    unseen = (
        joined.selectExpr(
            "*",
            "posexplode(concat(array(movie_id), nvl(neighbors, array()))) AS (place, voted_id)",
        )
        .groupBy("user_id", col("voted_id").alias("movie_id"))
        .agg(
            expr("sum(get(weights, place - 1) * total) AS score"),
            expr("sum(n) AS n_votes"),
            expr("min(place) = 0 AS is_seen"),
        )
        .filter("NOT is_seen")
    )
    top_k = top_k_per_group(
        unseen, "user_id", rounded_score_order("score", "movie_id"), k
    )
    return top_k.select("user_id", "position", "movie_id", "score", "n_votes")


def explain_recommendations(
    recommendations: DataFrame, liked: DataFrame, similarities: DataFrame
) -> DataFrame:
    """Add the user's most similar liked movie as ``reason_id``, with its ``similarity``. Rows without one are dropped."""
    movie_ids = similarities.selectExpr(
        "explode(array(movie_a, movie_b)) AS movie_id"
    ).distinct()
    recommendations, liked = (
        skew_aware_join(df, movie_ids, "movie_id", "left_semi")
        for df in (recommendations, liked)
    )
    candidates = neighbor_candidates(
        recommendations, liked, similarities, both_ways=True
    )
    reasons = top_k_per_group(
        candidates, [*RATING_KEY, "home"], [desc("similarity"), "neighbor_id"], 1
    )
    return skew_aware_join(
        recommendations,
        reasons.selectExpr(*RATING_KEY, "neighbor_id AS reason_id", "similarity"),
        RATING_KEY,
    )
