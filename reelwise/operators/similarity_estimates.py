"""Approximate movie similarity search using sampling and MinHash LSH, without enumerating every co-rating."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, expr, lit, xxhash64

from reelwise import defaults
from reelwise.operators.ratings import RATING_KEY, aggregate_rating_cells
from reelwise.operators.similarity import (
    CELL_SUM_COLUMNS,
    MOVIE_PAIR_KEY,
    ORDERED_PAIR_EXPRS,
    self_join_cells,
    moment_aggregates,
    compute_moments_for_pairs,
    aggregate_by_pair,
    with_cosine_similarity,
)
from reelwise.operators.skew import skew_aware_join, count_rows_per_key, tiled_join
from reelwise.session import get_shuffle_partitions
from reelwise.sources.storage import materialize

# The standard error of a cosine over n co-ratings is this value / sqrt(n) if ratings are pure noise, otherwise less.
SINGLE_CO_RATING_ERROR = 0.19


def sampled_cosine_similarity(
    ratings: DataFrame,
    min_pairs: int = 20,
    tolerance: float = 0.02,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Estimate ``similarity`` and ``n_pairs`` for the pairs with roughly ``min_pairs`` co-ratings or more.

    A pair of popular movies is estimated from a sample of the less popular movie's raters, with inverse probability
    weighting. The sample is just large enough for 99% of such estimates to fall within ``tolerance``, so the cost of a
    pair stops growing with the number of users, while pairs with a rarely rated movie stay exact. User histories are
    not truncated.

    Two cells are paired only if at least one was sampled. Each movie pair is fully aggregated in one task, so the many
    low-support pairs are never shuffled.
    """
    sample_size = (
        NormalDist().inv_cdf(0.995) * SINGLE_CO_RATING_ERROR / tolerance
    ) ** 2
    # Two movies with independent audiences share about raters_a * raters_b / n_users raters.
    sampling_rate = (
        sample_size
        * ratings.selectExpr("approx_count_distinct(user_id)").scalar()
        / F.pow("raters", 2)
    )
    rater_counts = ratings.groupBy("movie_id").agg(
        approx_count_distinct("user_id", 0.1).alias("raters")
    )
    popular_movies = materialize(
        rater_counts.select("movie_id", sampling_rate.alias("rate")).filter("rate < 1"),
        "rates",
    )

    # Duplicate rows multiply a cell's contribution to its pairs, so its sampling probability is scaled up to match.
    is_sampled = f"shiftrightunsigned(xxhash64(user_id, movie_id, {seed}), 11) / pow(2, 53) < chance"
    cells = (
        skew_aware_join(
            aggregate_rating_cells(ratings), popular_movies, "movie_id", "left"
        )
        .withColumn(
            "chance", expr("least(rate * n * max(n) OVER (PARTITION BY user_id), 1)")
        )
        .withColumn("popularity", expr("-nvl(rate, 1)"))
        .selectExpr(
            *RATING_KEY,
            *CELL_SUM_COLUMNS,
            "popularity",
            f"IF({is_sampled}, 1 / chance, 0) AS weight",
        )
    )
    pair_weight = expr("IF(popularity_a <= popularity_b, weight_a, weight_b)")
    sampled_pairs = self_join_cells(cells, ratings, needs_one="weight > 0").withColumn(
        "weight", pair_weight
    )
    moments = aggregate_by_pair(
        sampled_pairs.filter("weight > 0"), moment_aggregates("weight")
    ).filter(col("n_pairs") >= min_pairs / 2)
    return with_cosine_similarity(moments).selectExpr(
        *MOVIE_PAIR_KEY, "similarity", "bigint(rint(n_pairs)) AS n_pairs"
    )


def find_audience_overlaps(
    ratings: DataFrame,
    min_jaccard: float = 0.3,
    min_audience: int = defaults.MIN_SUPPORT,
    miss_probability: float = 0.005,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Find the pairs whose sets of raters have a Jaccard index of at least ``min_jaccard``, with its exact value.

    Two movies are candidates if both MinHash values match in any band, which has probability ``jaccard ** 2`` per band.
    The number of bands is chosen so that a pair exactly at ``min_jaccard`` is missed with at most ``miss_probability``,
    regardless of audience size, and more similar pairs less often. Every candidate is then verified against the
    ratings, so there are no false positives.
    """
    n_bands = (
        1
        if min_jaccard >= 1
        else math.ceil(math.log(miss_probability) / math.log(1 - min_jaccard**2))
    )
    audiences = materialize(ratings.select(*RATING_KEY).distinct(), "audiences")
    min_hashes = (expr(f"min(xxhash64(user_id, band, {seed + i}))") for i in range(2))
    signatures = (
        audiences.withColumn("band", expr(f"explode(sequence(1, {n_bands}))"))
        .groupBy("movie_id", "band")
        .agg(count("*").alias("size"), xxhash64(*min_hashes).alias("signature"))
    )
    signatures = materialize(
        signatures.filter(f"size >= {min_audience}").drop("band"), "signatures"
    )

    left, right = (
        signatures.toDF(f"movie_{side}", f"size_{side}", "signature") for side in "ab"
    )
    candidates = (
        tiled_join(
            left,
            right,
            "signature",
            *MOVIE_PAIR_KEY,
            count_rows_per_key(signatures, signatures, "signature"),
        )
        .filter("size_a < size_b OR size_a = size_b AND movie_a < movie_b")
        .filter(expr("size_a / size_b") >= min_jaccard)
        .drop("signature")
        .repartition(get_shuffle_partitions(ratings.sparkSession), *MOVIE_PAIR_KEY)
    )
    candidates = materialize(candidates.distinct(), "candidates")
    overlap_counts = compute_moments_for_pairs(
        audiences.withColumns(dict.fromkeys(CELL_SUM_COLUMNS, lit(1))), candidates
    )
    return (
        candidates.join(overlap_counts, MOVIE_PAIR_KEY)
        .selectExpr(
            *ORDERED_PAIR_EXPRS,
            "n_pairs AS n_common",
            "n_pairs / (size_a + size_b - n_pairs) AS jaccard",
        )
        .filter(col("jaccard") >= min_jaccard)
    )
