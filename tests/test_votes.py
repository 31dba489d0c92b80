from reelwise.operators.neighborhood import recommend_from_neighbors
from reelwise.session import create_small_df
from tests.comparison import rows
from tests.plans import get_shuffle_columns


def test_neighbor_scores_are_aggregated_without_being_shuffled(spark):
    ratings = [
        (1, 1, 4.0),
        (1, 1, 3.0),
        (1, 1, 1.0),
        (1, 2, 5.0),
        (1, 3, 1.0),
        (2, 3, 2.0),
        (3, 9, 5.0),
    ]
    edges = [
        (1, 3, 1.0),
        (1, 4, 0.5),
        (2, 4, 0.25),
        (2, 5, 0.5),
        (2, 1, 1.0),
        (3, 6, 1.0),
    ]
    recommendations_df = recommend_from_neighbors(
        create_small_df(
            spark, ratings, "user_id bigint, movie_id bigint, rating double"
        ),
        create_small_df(
            spark, edges, "movie_id bigint, neighbor_id bigint, similarity double"
        ),
    )
    assert rows(recommendations_df) == [(1, 1, 4, 4.75, 3), (1, 2, 5, 2.5, 1)]
    assert not any(
        "score" in columns or "voted_id" in columns
        for columns in get_shuffle_columns(recommendations_df)
    )
