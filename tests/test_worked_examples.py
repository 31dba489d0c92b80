"""Hand-computed test cases for definitions that the implementation and the reference SQL could both get wrong."""

from datetime import date, datetime
from math import log2

import pytest

from reelwise.operators.baselines import predict_from_biases
from reelwise.operators.graph import page_rank
from reelwise.operators.ranking import (
    average_precision,
    catalog_coverage,
    list_diversity,
    metrics_at_k,
)
from reelwise.operators.rules import mine_association_rules
from reelwise.operators.screening import filter_k_core, detect_rating_bursts
from reelwise.session import create_small_df
from tests.comparison import rows

PAIRS_SCHEMA = "user_id bigint, movie_id bigint"
RATINGS_SCHEMA = f"{PAIRS_SCHEMA}, rating double"


def assert_rows_approx_equal(df, expected):
    assert rows(df) == [pytest.approx(row) for row in expected]


def create_vectors_df(spark, entity, records):
    return create_small_df(spark, records, f"{entity}_id bigint, features array<float>")


@pytest.fixture
def lists(spark):
    """Return recommendations where user 1 gets movie 10 twice, user 2 has no hits, and user 3 has no relevant movies."""
    movies_by_user = {1: [10, 10, 20, 30], 2: [10, 99], 3: [20]}
    records = [
        (user, user, [{"movie_id": movie} for movie in movies])
        for user, movies in movies_by_user.items()
    ]
    schema = "list_id bigint, user_id bigint, recommendations array<struct<movie_id: bigint>>"
    return create_small_df(spark, records, schema)


@pytest.fixture
def relevant(spark):
    return create_small_df(spark, [(1, 10), (1, 30), (1, 40), (2, 20)], PAIRS_SCHEMA)


def test_average_precision_deduplicates_before_ranking(lists, relevant):
    assert_rows_approx_equal(
        average_precision(lists, relevant),
        [(1, 3, 3, 2, (1 / 1 + 2 / 3) / 3), (2, 2, 1, 0, 0)],
    )


def test_metrics_at_k_keep_original_positions_with_duplicates(lists, relevant):
    metrics_at_2 = (1 / 2, 1 / 3, 1, 1 / (1 + 1 / log2(3)))
    metrics_at_5 = (2 / 5, 2 / 3, 1, (1 + 1 / log2(5)) / (1 + 1 / log2(3) + 1 / 2))
    expected = [
        (k, 2, *(value / 2 for value in first_list_metrics))
        for k, first_list_metrics in ((2, metrics_at_2), (5, metrics_at_5))
    ]
    assert_rows_approx_equal(metrics_at_k(lists, relevant, (2, 5)), expected)


def test_coverage_counts_each_movie_once_per_list(spark, lists):
    catalog_df = create_small_df(spark, [(10,), (20,), (30,), (40,)], "movie_id bigint")
    # Exposure counts are 2, 1, 0, 0 and 2, 2, 1, 0. In both cases the pairwise differences (Gini numerator) sum to 7.
    expected = [(1, 2, 0, 2 / 4, 7 / (4 * 3)), (9, 3, 1, 3 / 4, 7 / (4 * 5))]
    assert_rows_approx_equal(catalog_coverage(lists, catalog_df, (1, 9)), expected)


def test_diversity_is_one_minus_mean_cosine_similarity(spark, lists):
    movie_factors_df = create_vectors_df(
        spark, "movie", [(10, [2, 0]), (20, [0, 1]), (30, [3, 4])]
    )
    assert_rows_approx_equal(
        list_diversity(lists, movie_factors_df), [(1, 3, 1 - (0 + 3 / 5 + 4 / 5) / 3)]
    )


def test_page_rank_after_two_iterations(spark):
    edges_df = create_small_df(
        spark, [(1, 2), (1, 3), (2, 1), (3, 1)], "movie_id bigint, neighbor_id bigint"
    )
    # Starting from uniform ranks of 1/3, the first iteration gives 1/2, 1/4 and 1/4.
    expected = [(1, 1 / 6 + 1 / 4, 2), (2, 1 / 6 + 1 / 8, 1), (3, 1 / 6 + 1 / 8, 1)]
    assert_rows_approx_equal(page_rank(edges_df, rounds=2, damping=0.5), expected)


def test_bias_baseline_fits_movie_biases_before_user_biases(spark):
    train_df = create_small_df(
        spark, [(1, 10, 5), (1, 20, 3), (2, 10, 1)], RATINGS_SCHEMA
    )
    targets_df = create_small_df(spark, [(1, 20), (2, 20), (3, 30)], PAIRS_SCHEMA)
    # The global mean is 3 and both movie biases are 0, so the user biases are 2 / (2 + 1) and -2 / (1 + 1).
    assert_rows_approx_equal(
        predict_from_biases(train_df, targets_df, rounds=1, damping=1),
        [(1, 20, 3 + 2 / 3), (2, 20, 2), (3, 30, 3)],
    )


def test_k_core_filter_iteratively_prunes_chain(spark):
    core_edges = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 2)]
    chain_edges = [(user, user + offset) for user in range(3, 8) for offset in (-1, 0)]
    assert (
        rows(
            filter_k_core(
                create_small_df(spark, core_edges + chain_edges, PAIRS_SCHEMA), 2, 2
            )
        )
        == core_edges
    )


def test_burst_detection_uses_previous_28_days_as_baseline(spark):
    counts_by_timestamp = {
        datetime(2023, 1, 1): 28,
        datetime(2023, 1, 29, 23, 59): 5,
        datetime(2023, 1, 30): 5,
    }
    records = [
        (user, 7, rated_at.day, rated_at)
        for rated_at, count in counts_by_timestamp.items()
        for user in range(count)
    ]
    records += [records[-1], (0, 8, 1, None)]
    bursts_df = detect_rating_bursts(
        create_small_df(spark, records, f"{RATINGS_SCHEMA}, rated_at timestamp_ntz")
    )
    assert rows(bursts_df) == [
        (7, date(2023, 1, 1), 28, 27, 0, 1, None),
        (7, date(2023, 1, 30), 5, 4, 5, 30, 29),
    ]


def test_mines_rules_with_two_movie_antecedents(spark):
    baskets = [[2, 10, 30]] * 2 + [[2]] * 3 + [[10]] * 3 + [[30]] * 3
    likes = [
        (user, movie, 4) for user, basket in enumerate(baskets) for movie in basket
    ]
    actual = rows(
        mine_association_rules(
            create_small_df(spark, [*likes, likes[0], (99, 2, 2)], RATINGS_SCHEMA),
            min_users=2,
        )
    )
    assert actual == [
        (*rule, 2, 1, 11 / 5) for rule in (([2, 10], 30), ([2, 30], 10), ([10, 30], 2))
    ]
