"""Association rule mining over the movies that users liked."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from reelwise import defaults
from reelwise.kernels.fan_bitmaps import (
    BITMAP_SCHEMA,
    SUPPORT_SCHEMA,
    count_supports,
    fan_bitmaps,
)
from reelwise.operators.ratings import get_liked_pairs
from reelwise.operators.skew import skew_aware_join, strip_index_expr
from reelwise.session import cores
from reelwise.sources.storage import materialize

LIKES_PER_BLOCK = 2_000_000
BITS_PER_BLOCK = 1 << 27
ITEMSETS_PER_TASK = 250_000


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = defaults.MIN_SUPPORT,
    min_user_fraction: Fraction = Fraction(1, 200),
    min_confidence: float = 0.5,
    like_threshold: float = defaults.LIKE_THRESHOLD,
) -> DataFrame:
    """Return ``liked_ids, movie_id, n_users, confidence, lift`` for every association rule.

    The antecedent ``liked_ids`` is an ascending array of any length. All of a rule's movies must be liked by at least
    ``min_users`` users, and by at least ``min_user_fraction`` of the users who like any movie. The counts are exact.
    """
    likes = materialize(get_liked_pairs(ratings, like_threshold), "likes")
    n_users = likes.select("user_id").distinct().count()
    min_support = max(min_users, math.ceil(min_user_fraction * n_users))
    itemsets = materialize(
        _find_frequent_itemsets(likes, n_users, min_support), "frequent-sets"
    )
    rules = itemsets.filter("size(movies) > 1").selectExpr(
        "movies", "support AS n_users", "explode(movies) AS movie_id"
    )
    rules = rules.withColumn("liked_ids", expr("array_remove(movies, movie_id)"))
    rules = skew_aware_join(rules, itemsets.toDF("liked_ids", "n_premise"), "liked_ids")
    rules = skew_aware_join(
        rules,
        itemsets.filter("size(movies) = 1").selectExpr(
            "movies[0] AS movie_id", "support"
        ),
        "movie_id",
    )
    confidence = expr("n_users / n_premise")
    return rules.filter(confidence >= min_confidence).select(
        *("liked_ids", "movie_id", "n_users"),
        confidence.alias("confidence"),
        (confidence * n_users / col("support")).alias("lift"),
    )


def _find_frequent_itemsets(
    likes: DataFrame, n_users: int, min_support: int
) -> DataFrame:
    """Return the frequent itemsets as ``movies, support``, found level by level with Apriori.

    See Agrawal and Srikant, "Fast Algorithms for Mining Association Rules".

    The likes are encoded once, as a bitmap per user block and frequent movie. Counting a candidate then costs one bit
    per user and movie, regardless of how many movies the most active users like.
    """
    likes = likes.selectExpr("user_id", "bigint(movie_id) AS movie_id")
    is_frequent = col("support") >= min_support
    frequent_movies = materialize(
        likes.groupBy("movie_id").agg(count("*").alias("support")).filter(is_frequent),
        "movies",
    )
    n_movies, n_likes = frequent_movies.selectExpr(
        "count(*)", "nvl(sum(support), 1)"
    ).first()
    n_blocks = math.ceil(
        max(n_likes / LIKES_PER_BLOCK, n_movies * n_users / BITS_PER_BLOCK)
    )
    frequent_likes = skew_aware_join(
        likes, frequent_movies, "movie_id", "left_semi"
    ).selectExpr("*", f"int(pmod(hash(user_id), {n_blocks})) block")
    bitmaps = (
        frequent_likes.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(fan_bitmaps, BITMAP_SCHEMA)
    )
    bitmaps = materialize(bitmaps, "bitmaps")

    levels = [frequent_movies.selectExpr("array(movie_id) AS movies", "support")]
    while n_candidates := (
        candidates := materialize(
            _generate_candidate_itemsets(levels[-1]), "candidates"
        )
    ).count():
        n_strips = math.ceil(
            max(n_candidates / ITEMSETS_PER_TASK, cores(likes.sparkSession) / n_blocks)
        )
        levels.append(
            materialize(
                _count_support(candidates, bitmaps, n_strips, n_blocks).filter(
                    is_frequent
                ),
                "sets",
            )
        )
    return reduce(DataFrame.union, levels)


def _generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate the sorted (k + 1)-itemsets whose k-subsets all appear in ``itemsets``, which must all have size k."""
    left, right = (
        itemsets.selectExpr(
            "slice(movies, 1, size(movies) - 1) AS stem",
            f"element_at(movies, -1) AS {name}",
        )
        for name in ("low", "high")
    )
    joined = (
        left.join(right, "stem")
        .filter("low < high")
        .selectExpr("concat(stem, array(low, high)) AS larger")
    )
    subsets = joined.selectExpr(
        "larger",
        "explode(transform(larger, movie -> array_remove(larger, movie))) AS movies",
    )
    subset_counts = (
        skew_aware_join(subsets, itemsets.select("movies"), "movies", "left_semi")
        .groupBy("larger")
        .count()
    )
    return subset_counts.filter("count = size(larger)").selectExpr("larger AS movies")


def _count_support(
    candidates: DataFrame, bitmaps: DataFrame, n_strips: int, n_blocks: int
) -> DataFrame:
    """Count support in one task per candidate strip (hash bucket) and user block, then sum across the blocks."""
    first_tile = f"int({strip_index_expr('xxhash64(movies)', n_strips)})"
    sides = (
        candidates.selectExpr(
            "*",
            f"explode(sequence({first_tile}, {n_blocks * n_strips - 1}, {n_strips})) AS tile",
        ),
        bitmaps.selectExpr(
            "*",
            f"explode(sequence(block * {n_strips}, (block + 1) * {n_strips} - 1)) AS tile",
        ),
    )
    left, right = (
        side.repartitionById(n_blocks * n_strips, "tile").groupBy("tile")
        for side in sides
    )
    partial_counts = left.cogroup(right).applyInArrow(count_supports, SUPPORT_SCHEMA)
    return partial_counts.groupBy("movies").agg(F.sum("support").alias("support"))
