"""Queries for item-item similarity and analysis of the similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import similarity
from reelwise.operators.graph import connected_components, find_mutual_edges, page_rank
from reelwise.operators.ratings import deduplicate_rate_events
from reelwise.operators.similarity import (
    MOVIE_PAIR_KEY,
    cosine_similarity,
    find_nearest_movies,
)
from reelwise.operators.similarity_estimates import (
    find_audience_overlaps,
    sampled_cosine_similarity,
)
from reelwise.operators.skew import skew_aware_join
from reelwise.plans.stores import MomentStore, SimilarityStore
from reelwise.queries import inputs
from reelwise.sources.storage import new_scratch_path


def item_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity and co-rating count of every co-rated movie pair in the history."""
    return cosine_similarity(inputs.history(spark, data_dir))


def similarity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the imported similarities to weighted edges from the lower movie ID to the higher."""
    return similarity.to_similarity_edges(
        inputs.read_stored_similarities(spark, data_dir)
    ).drop("n_pairs")


def pair_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the stored table of co-rating sums and cosine similarity for each movie pair."""
    store = MomentStore(spark, new_scratch_path(spark, "moments"))
    store.rebuild(inputs.history(spark, data_dir))
    return store.read()


def similar_movies_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbors among pairs with at least five co-ratings, with both titles."""
    titles = inputs.catalog(spark, data_dir)
    neighbors = find_nearest_movies(item_cosine_similarity(spark, data_dir)).join(
        titles, "movie_id", "left"
    )
    return skew_aware_join(
        neighbors, titles.toDF("neighbor_id", "neighbor_title"), "neighbor_id", "left"
    ).select(
        "movie_id",
        "position",
        "neighbor_id",
        "similarity",
        "n_pairs",
        "title",
        "neighbor_title",
    )


def similarity_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's ratings to the stored sums and return the updated pairs with their old and new similarity."""
    store = MomentStore(spark, new_scratch_path(spark, "moments"))
    store.rebuild(inputs.history(spark, data_dir))
    updated_pairs = store.add_ratings(
        deduplicate_rate_events(inputs.feed(spark, data_dir)), "feed"
    )
    return updated_pairs.select(
        *MOVIE_PAIR_KEY, "old_similarity", "similarity", "n_pairs", "n_added"
    )


def similarity_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed similarities into the imported ones and return each pair with its merge outcome."""
    store = SimilarityStore(spark, new_scratch_path(spark, "similarities"))
    store.merge(inputs.read_stored_similarities(spark, data_dir), "import")
    return store.merge(item_cosine_similarity(spark, data_dir), "history")


def pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair's co-ratings, which removes per-movie rating bias."""
    return similarity.pearson_similarity(inputs.history(spark, data_dir))


def adjusted_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity on ratings centered on each user's mean, which removes per-user rating bias."""
    return similarity.adjusted_cosine_similarity(inputs.history(spark, data_dir))


def similarity_capped_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity from each user's 100 latest ratings, to limit the influence of very active users."""
    history = inputs.history(spark, data_dir)
    return cosine_similarity(
        similarity.limit_to_recent_ratings(history, 100), cut_from=history
    )


def similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cosine similarity by sampling, for pairs with roughly 20 or more co-ratings."""
    return sampled_cosine_similarity(inputs.history(spark, data_dir))


def audience_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs rated by largely the same users, such as sequels."""
    return find_audience_overlaps(inputs.history(spark, data_dir))


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual k-nearest-neighbor graph of movies, with k = 3."""
    return connected_components(
        find_mutual_edges(
            find_nearest_movies(item_cosine_similarity(spark, data_dir), k=3)
        )
    )


def similarity_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the graph that links each movie to its ten nearest neighbors."""
    return page_rank(find_nearest_movies(item_cosine_similarity(spark, data_dir)))
