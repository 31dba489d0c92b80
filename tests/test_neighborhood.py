"""Small, hand-checkable test cases for the similarity, neighborhood and blending logic."""

import pytest
from pyspark.sql.functions import expr
from reelwise.operators.graph import connected_components
from reelwise.operators.neighborhood import compact_similarities, predict_from_neighbors
from reelwise.operators.similarity import (
    adjusted_cosine_similarity,
    cosine_similarity,
    pearson_similarity,
)
from reelwise.queries import inputs
from reelwise.session import create_small_df
from tests.comparison import assert_same_table, rows

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
SIMILARITIES_SCHEMA = "movie_a bigint, movie_b bigint, similarity double"
TRAIN_ROWS = [
    (1, 20, 3),
    (1, 30, 4),
    (2, 10, 4),
    (2, 30, 5),
    (2, 40, 1),
    (3, 10, 1),
    (3, 20, 5),
    (4, 30, 2.5),
    (4, 40, 3.5),
]
TEST_ROWS = [(1, 10, 5), (2, 20, 2), (3, 40, 4), (5, 50, 3)]


def predict(spark, **options):
    train_df, test_df = (
        create_small_df(spark, split_rows, RATINGS_SCHEMA)
        for split_rows in (TRAIN_ROWS, TEST_ROWS)
    )
    return predict_from_neighbors(
        test_df, train_df, cosine_similarity(train_df.union(test_df)), **options
    )


def predict_one(spark, history, similarities, k):
    ratings_df = create_small_df(
        spark, [(1, movie, rating) for movie, rating in history], RATINGS_SCHEMA
    )
    compacted_df = compact_similarities(
        create_small_df(
            spark, [(0, *row) for row in similarities], SIMILARITIES_SCHEMA
        ),
        k,
    )
    target_df = create_small_df(spark, [(1, 0)], "user_id bigint, movie_id bigint")
    return rows(
        predict_from_neighbors(target_df, ratings_df, compacted_df, k),
        "cf_prediction",
        "n_neighbors",
    )[0]


def test_cosine_is_neither_clamped_nor_deduplicated(spark):
    ratings = [
        *[(1, 1, 1), (1, 2, 1), (2, 1, 5), (2, 2, 5)],
        *[(3, 3, 0), (3, 4, 4)],
        *[(4, 5, 4), (4, 5, 2), (4, 6, 3)],
        *[(5, 7, 1), (5, 8, 5)],
    ]
    assert rows(cosine_similarity(create_small_df(spark, ratings, RATINGS_SCHEMA))) == [
        (1, 2, 1.0000000000000002, 2),
        (3, 4, 0.0, 1),
        (5, 6, pytest.approx(0.948683), 2),
        (7, 8, 1.0, 1),
    ]


@pytest.mark.parametrize(
    ("similarity", "shift"),
    [(pearson_similarity, "movie_id = 7"), (adjusted_cosine_similarity, "user_id = 3")],
)
def test_mean_centered_similarities_are_shift_invariant(
    spark, odd_dir, similarity, shift
):
    ratings_df = inputs.history(spark, odd_dir)
    shifted_df = ratings_df.withColumn("rating", expr(f"rating + IF({shift}, 4096, 0)"))
    assert_same_table(
        similarity(shifted_df).toArrow(), similarity(ratings_df).toArrow()
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [3.581937, 2.960999, None, None]),
        ({"k": 1}, [4.0, 1.0, None, None]),
        ({"both_ways": True}, [3.581937, 3.236353, 3.711968, None]),
    ],
)
def test_prediction_is_weighted_mean_of_nearest_neighbors(spark, options, expected):
    assert [
        row[1] for row in rows(predict(spark, **options), "user_id", "cf_prediction")
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("history", "similarities", "expected"),
    [
        pytest.param(
            [(1, 5), (2, 1), (3, 1), (4, 5)],
            [(1, 1), (2, 0.5), (3, 0.5), (4, 0.25)],
            (3.0, 3),
            id="ties",
        ),
        pytest.param(
            [(1, 5), (1, 3), (2, 1)],
            [(1, 1), (2, 0.5)],
            (4.0, 2),
            id="repeated ratings take places",
        ),
        pytest.param(
            [(1, 5), (2, 1)],
            [(1, 1), (1, 1), (1, 1), (2, 0.5)],
            (5.0, 3),
            id="repeated pairs take places",
        ),
        pytest.param(
            [(1, 5), (2, 2)],
            [(1, 1), (1, 0.25), (1, 0.125), (2, 0.5)],
            (4.0, 2),
            id="values of one pair",
        ),
        pytest.param(
            [(1, 5), (2, 1)], [(1, 0.5), (2, -0.5)], (None, None), id="zero divisor"
        ),
    ],
)
def test_top_k_neighbor_cutoff_edge_cases(spark, history, similarities, expected):
    assert predict_one(spark, history, similarities, k=2) == expected


def test_long_chain_is_one_connected_component(spark):
    chain = [(i * 37) % 211 for i in range(211)]
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(501, 500)]
    components_df = connected_components(
        create_small_df(spark, edges, "high bigint, low bigint")
    )
    assert rows(components_df) == [
        *((movie, 0, 211) for movie in range(211)),
        (500, 500, 2),
        (501, 500, 2),
    ]
