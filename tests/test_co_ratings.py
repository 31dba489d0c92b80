from reelwise.operators import skew
from reelwise.operators.ratings import aggregate_rating_cells
from reelwise.operators.similarity import (
    MOMENT_TERMS,
    adjusted_cosine_similarity,
    build_history_changes,
    co_rating_moments,
    cosine_similarity,
    compute_moment_deltas,
    pearson_similarity,
)
from tests.comparison import rows
from tests.plans import get_shuffle_columns
from tests.random_ratings import make_random_ratings


def test_pair_aggregation_does_not_shuffle_movie_pairs(spark):
    for measure in (
        co_rating_moments,
        cosine_similarity,
        pearson_similarity,
        adjusted_cosine_similarity,
    ):
        assert not any(
            {"movie_a", "movie_b"} <= columns
            for columns in get_shuffle_columns(measure(make_random_ratings(spark)))
        )


def test_incremental_update_matches_full_recompute_without_shuffling_pairs(spark):
    ratings_df = make_random_ratings(spark)
    old_df = ratings_df.filter("rating <> 3")
    new_df = ratings_df.filter("rating = 3")
    deltas_df = compute_moment_deltas(
        build_history_changes(
            aggregate_rating_cells(old_df), aggregate_rating_cells(new_df)
        )
    )
    updated_df = (
        co_rating_moments(old_df)
        .union(deltas_df)
        .groupBy("movie_a", "movie_b")
        .sum(*MOMENT_TERMS)
    )
    assert rows(updated_df) == rows(co_rating_moments(ratings_df))
    assert not any(
        {"movie_a", "movie_b"} <= columns for columns in get_shuffle_columns(deltas_df)
    )


def test_cells_and_histories_share_one_shuffle(spark):
    for measure in (
        co_rating_moments,
        cosine_similarity,
        pearson_similarity,
        adjusted_cosine_similarity,
    ):
        assert (
            sum(
                "user_id" in columns
                for columns in get_shuffle_columns(measure(make_random_ratings(spark)))
            )
            == 1
        )


def test_duplicate_ratings_of_skewed_user_are_aggregated_before_shuffle(
    spark, monkeypatch
):
    expected = rows(cosine_similarity(make_random_ratings(spark)))
    monkeypatch.setattr(skew, "RATINGS_PER_TASK", 20)
    actual_df = cosine_similarity(make_random_ratings(spark))
    assert not any("rating" in columns for columns in get_shuffle_columns(actual_df))
    assert rows(actual_df) == expected
