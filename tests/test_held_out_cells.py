import pytest

from reelwise.operators import neighborhood, skew
from reelwise.operators.similarity import cosine_similarity
from reelwise.operators.splits import assign_split, get_train_and_test
from reelwise.sources.storage import materialize
from tests.comparison import rows
from tests.plans import get_shuffle_columns
from tests.random_ratings import make_random_ratings

CANDIDATE_COLUMNS = "user_id", "movie_id", "neighbor_id", "n", "total", "similarity"


@pytest.mark.parametrize(
    "ratings_per_task, is_condensed_first", [(1_000, False), (20, True)]
)
def test_materialized_cells_are_partitioned_by_user_and_yield_all_candidates(
    spark, monkeypatch, ratings_per_task, is_condensed_first
):
    ratings_df = make_random_ratings(spark)
    shuffles = {}
    materialized = {}
    train_df, test_df = get_train_and_test(assign_split(ratings_df))
    expected = rows(
        neighborhood.neighbor_candidates(
            test_df, train_df, cosine_similarity(ratings_df)
        ),
        *CANDIDATE_COLUMNS,
    )

    def spy_materialize(df, purpose):
        shuffles[purpose], materialized[purpose] = get_shuffle_columns(df), materialize(
            df, purpose
        )
        return materialized[purpose]

    monkeypatch.setattr(neighborhood, "materialize", spy_materialize)
    monkeypatch.setattr(skew, "RATINGS_PER_TASK", ratings_per_task)
    assert (
        rows(neighborhood.held_out_candidates(ratings_df), *CANDIDATE_COLUMNS)
        == expected
    )
    assert (
        all("rating" not in columns for columns in shuffles["cells"])
        == is_condensed_first
    )

    user_files_df = materialized["cells"].selectExpr(
        "user_id", "input_file_name() AS file"
    )
    counts_per_file = rows(
        user_files_df.groupBy("user_id", "file").count(), "user_id", "count"
    )
    assert counts_per_file == rows(
        ratings_df.drop("rating")
        .distinct()
        .groupBy("user_id")
        .count()
        .filter("count > 1")
    )
