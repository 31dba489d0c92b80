"""Transformations and ranking metrics for recommendation lists.

A recommendation list DataFrame has a ``user_id`` and ``recommendations``, an array of ``movie_id, score`` in display
order. The ground truth, called ``relevant`` here, is a DataFrame of distinct ``user_id, movie_id``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    sort_array,
)

from reelwise import defaults
from reelwise.functions.predicates import is_liked
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.ratings import RATING_KEY, get_liked_pairs
from reelwise.operators.skew import skew_aware_join
from reelwise.operators.vector_search import normalize_vectors
from reelwise.session import create_small_df
from reelwise.sources.storage import materialize

DISTINCT_MOVIES_EXPR = "array_distinct(recommendations.movie_id) AS movies"
AVERAGE_PRECISION_EXPR = "aggregate(transform(hits, (position, i) -> (i + 1) / position), 0D, (a, b) -> a + b) / n_relevant"


def explode_recommendations(rec_lists: DataFrame) -> DataFrame:
    """Return one row per entry with its 1-based ``position``, ``movie_id`` and ``score``, keeping other columns."""
    other_cols = [name for name in rec_lists.columns if name != "recommendations"]
    return rec_lists.selectExpr(*other_cols, "posexplode(recommendations)").selectExpr(
        *other_cols, "pos + 1 AS position", "col.movie_id", "double(col.score) AS score"
    )


def filter_entries_by_score(
    rec_lists: DataFrame, threshold: float = defaults.LIKE_THRESHOLD
) -> DataFrame:
    """Return entries with a movie id and a finite score strictly above ``threshold``, at their original positions."""
    return explode_recommendations(rec_lists).filter(
        isnotnull("movie_id") & is_liked("score", threshold)
    )


def filter_lists_by_score(
    rec_lists: DataFrame, threshold: float = defaults.LIKE_THRESHOLD
) -> DataFrame:
    """Filter each list by the same criteria as :func:`filter_entries_by_score`, dropping lists that end up empty."""
    filtered = F.filter(
        "recommendations",
        lambda entry: entry["movie_id"].isNotNull()
        & is_liked(entry["score"], threshold),
    )
    return rec_lists.withColumn("recommendations", filtered).filter(
        "size(recommendations) > 0"
    )


def collect_relevant_movies(relevant: DataFrame) -> DataFrame:
    """Return ``user_id, relevant, n_relevant`` for export. The metrics here join the pairs and don't use the arrays."""
    return relevant.groupBy("user_id").agg(
        sort_array(collect_list("movie_id")).alias("relevant"),
        count("*").alias("n_relevant"),
    )


def average_precision(rec_lists: DataFrame, relevant: DataFrame) -> DataFrame:
    """Return ``list_id, n_recommended, n_relevant, n_hits, average_precision`` per list.

    Only lists whose user has a relevant movie are scored. Each list is deduplicated and its positions renumbered. The
    precision at each hit is summed and divided by the number of relevant movies, even if the list is shorter than that.
    """
    return _find_hit_positions(
        rec_lists.selectExpr("*", DISTINCT_MOVIES_EXPR), relevant
    ).selectExpr(
        "list_id",
        "n_recommended",
        "n_relevant",
        "bigint(size(hits)) AS n_hits",
        f"{AVERAGE_PRECISION_EXPR} AS average_precision",
    )


def mean_average_precision(rec_lists: DataFrame, relevant: DataFrame) -> DataFrame:
    """Return a single row ``mean_ap, n_users``, given one list per user.

    Users missing from either input are excluded rather than scored 0. With a single list per user, each relevant movie
    can be looked up in that list, which avoids exploding the lists.
    """
    user_hits = (
        skew_aware_join(
            relevant, rec_lists.selectExpr("user_id", DISTINCT_MOVIES_EXPR), "user_id"
        )
        .selectExpr(
            "user_id", "nullif(array_position(movies, movie_id), 0) AS position"
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("n_relevant"),
            sort_array(collect_list("position")).alias("hits"),
        )
    )
    return user_hits.selectExpr(
        f"avg({AVERAGE_PRECISION_EXPR}) AS mean_ap", "count(*) AS n_users"
    )


def evaluate_model_map(
    model: FactorModel,
    test_ratings: DataFrame,
    k: int = defaults.NUM_RECOMMENDATIONS,
    threshold: float = defaults.LIKE_THRESHOLD,
) -> DataFrame:
    """Compute the :func:`mean_average_precision` of a model's score-filtered top ``k`` against liked test movies."""
    relevant = materialize(get_liked_pairs(test_ratings, threshold), "relevant")
    return mean_average_precision(
        filter_lists_by_score(model.for_users(relevant).recommend(k), threshold),
        relevant,
    )


def metrics_at_k(
    rec_lists: DataFrame,
    relevant: DataFrame,
    k_values: Sequence[int] = (5, 10, 20, 100),
) -> DataFrame:
    """Compute mean precision, recall, hit rate and NDCG at each ``k``, over lists whose user has a relevant movie."""
    list_metrics = (
        _find_hit_positions(
            rec_lists.withColumn("movies", col("recommendations.movie_id")), relevant
        )
        .select("n_relevant", "hits", explode(lit(list(k_values))).alias("k"))
        .withColumn("hits", expr("filter(hits, position -> position <= k)"))
        .selectExpr(
            "k",
            "size(hits) / k AS precision_at_k",
            "size(hits) / n_relevant AS recall_at_k",
            "double(size(hits) > 0) AS hit_rate",
            f"{_dcg_expr('hits')} / {_dcg_expr('sequence(1, least(k, n_relevant))')} AS ndcg",
        )
    )
    means = (avg(name).alias(name) for name in list_metrics.columns[1:])
    return (
        _add_placeholder_rows(list_metrics, k_values)
        .groupBy("k")
        .agg(count("ndcg").alias("n_lists"), *means)
    )


def catalog_coverage(
    rec_lists: DataFrame, catalog: DataFrame, k_values: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Count recommended movies in and outside the catalog at each ``k``, with coverage and the Gini of exposure."""
    entries = rec_lists.selectExpr(
        "list_id", f"posexplode(slice(recommendations.movie_id, 1, {max(k_values)}))"
    )
    exposures = (
        entries.filter("col IS NOT NULL")
        .groupBy("list_id", col("col").alias("movie_id"))
        .agg(F.min("pos").alias("pos"))
        .withColumn("k", explode(lit(list(k_values))))
        .filter("pos < k")
        .groupBy("movie_id", "k")
        .count()
    )
    catalog_by_k = catalog.select(
        "movie_id",
        explode(lit(list(k_values))).alias("k"),
        lit(True).alias("is_listed"),
    )
    # Movies with equal exposure have consecutive ranks, so a histogram of exposures avoids sorting all movies.
    histogram = (
        catalog_by_k.join(exposures, ["movie_id", "k"], "full")
        .groupBy("k", expr("nvl(count, 0) AS exposure"))
        .agg(
            count("is_listed").alias("n"),
            expr("count_if(is_listed IS NULL) AS n_unlisted"),
        )
    )
    ranked = _add_placeholder_rows(histogram, k_values).withColumn(
        "last_rank", F.sum("n").over(Window.partitionBy("k").orderBy("exposure"))
    )
    bin_exposure = "double(exposure) * n"
    return ranked.groupBy("k").agg(
        expr("sum(IF(exposure > 0, n, 0)) AS n_covered"),
        expr("nvl(sum(n_unlisted), 0) AS n_unknown"),
        expr("try_divide(sum(IF(exposure > 0, n, 0)), sum(n)) AS coverage"),
        expr(
            f"try_divide(sum({bin_exposure} * (2 * last_rank - n)), sum(n) * sum({bin_exposure})) - 1 AS gini"
        ),
    )


def list_diversity(rec_lists: DataFrame, movie_vectors: DataFrame) -> DataFrame:
    """Compute each list's ``diversity``: 1 minus the mean pairwise cosine of its distinct ``n_movies`` with a vector.

    The sum of all pairwise cosines equals the squared norm of the summed unit vectors minus the number of movies, so no
    self-join is needed. Lists with fewer than two such movies are omitted.
    """
    entries = rec_lists.selectExpr(
        "list_id", "explode(array_distinct(recommendations.movie_id)) AS id"
    )
    vector_sums = (
        skew_aware_join(entries, normalize_vectors(movie_vectors), "id")
        .selectExpr("list_id", "posexplode(features)")
        .groupBy("list_id", "pos")
        .agg(count("*").alias("n_movies"), F.sum("col").alias("total"))
        .filter("n_movies > 1")
    )
    mean_cosine = "(sum(total * total) - n_movies) / (n_movies * (n_movies - 1))"
    return vector_sums.groupBy("list_id", "n_movies").agg(
        expr(f"1 - {mean_cosine} AS diversity")
    )


def list_churn(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the ``n_users`` whose new list drops ``n_replaced`` of their old movies, given one list per user.

    Every user with an old list is counted. If a user has no new list, all their movies count as replaced.
    """
    old_lists, new_lists = (
        rec_lists.selectExpr("user_id", f"recommendations.movie_id AS {name}")
        for name, rec_lists in (("old", before), ("new", after))
    )
    n_replaced = size(array_except("old", coalesce("new", array()))).alias("n_replaced")
    return (
        old_lists.join(new_lists, "user_id", "left")
        .groupBy(n_replaced)
        .agg(count("*").alias("n_users"))
    )


def compute_hit_rates(
    entries_by_recommender: Mapping[str, DataFrame], held_out: DataFrame
) -> DataFrame:
    """Compute ``recommender, n_users, hit_rate, mean_reciprocal_rank`` against one held-out movie per user.

    ``entries_by_recommender`` maps each recommender's name to its rows of ``user_id, position, movie_id``. A user
    without a list counts as a miss.
    """
    held_out_pairs = held_out.select(*RATING_KEY).distinct()
    reports = (
        held_out_pairs.join(entries, RATING_KEY, "left").select(
            lit(name).alias("recommender"),
            expr("count(*) AS n_users"),
            expr("try_divide(count(position), count(*)) AS hit_rate"),
            expr("avg(nvl(1 / position, 0)) AS mean_reciprocal_rank"),
        )
        for name, entries in entries_by_recommender.items()
    )
    return reduce(DataFrame.union, reports)


def _find_hit_positions(rec_lists: DataFrame, relevant: DataFrame) -> DataFrame:
    """Return each ``movies`` list's length, ``n_relevant`` and ``hits``, the first position of each relevant movie."""
    relevant_counts = relevant.groupBy("user_id").agg(count("*").alias("n_relevant"))
    entries = skew_aware_join(rec_lists, relevant_counts, "user_id").selectExpr(
        "list_id",
        "user_id",
        "n_relevant",
        "posexplode_outer(movies) AS (pos, movie_id)",
    )
    flagged = skew_aware_join(
        entries, relevant.selectExpr(*RATING_KEY, "true AS is_hit"), RATING_KEY, "left"
    )
    return (
        flagged.groupBy(
            "list_id", "n_relevant", expr("IF(is_hit, movie_id, NULL) AS hit_id")
        )
        .agg(expr("min(pos) + 1 AS position"), count("pos").alias("n"))
        .groupBy("list_id", "n_relevant")
        .agg(
            F.sum("n").alias("n_recommended"),
            expr(
                "sort_array(collect_list(IF(hit_id IS NULL, NULL, position))) AS hits"
            ),
        )
    )


def _dcg_expr(positions: str) -> str:
    return f"aggregate({positions}, 0D, (total, position) -> total + 1 / log2(position + 1))"


def _add_placeholder_rows(df: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Add a row of nulls for each ``k``, so that every ``k`` is reported even when there is nothing to evaluate."""
    return df.unionByName(
        create_small_df(df.sparkSession, [(k,) for k in k_values], "k int"),
        allowMissingColumns=True,
    )
