import numpy as np
import pytest
from pyspark.sql.functions import expr

from reelwise.kernels import whole_round
from reelwise.operators import user_histories
from reelwise.operators.blocked_ratings import BlockedRatings, BlockSizes, FitSpec
from reelwise.operators.factorization import Setting, fit_model, train_factors
from tests.comparison import rows
from tests.random_ratings import make_random_ratings

NO_ROOM_FOR_MOVIES = BlockSizes(1_000, 1_000)
ROOM_FOR_MOVIES = BlockSizes(2_000, 20_000)


def test_small_catalog_yields_same_factors_without_shuffling_users(spark, monkeypatch):
    ratings_df = make_random_ratings(spark).withColumn(
        "part", expr("int((user_id + movie_id) % 3)")
    )
    fit_specs = [FitSpec(3, 0.1, (0,)), FitSpec(2, 0.05, (0, 1)), FitSpec(2, 0.1, (7,))]
    expected_df = train_factors(ratings_df, fit_specs, [1, 2], sizes=NO_ROOM_FOR_MOVIES)
    monkeypatch.delattr(BlockedRatings, "solve")
    monkeypatch.setattr(user_histories, "CELLS_PER_BLOCK", 50)
    actual_df = train_factors(ratings_df, fit_specs, [1, 2], sizes=ROOM_FOR_MOVIES)

    for actual_row, expected_row in zip(
        sorted(actual_df.collect()), sorted(expected_df.collect()), strict=True
    ):
        assert actual_row[:-1] == expected_row[:-1]
        assert actual_row.features == pytest.approx(expected_row.features, abs=1e-5)


def test_factor_initialization_does_not_rescan_ratings(spark):
    ratings_df = make_random_ratings(spark).selectExpr(
        "*", "0 AS part", "1 AS n", "1 AS weight"
    )
    histories = user_histories.UserHistories(ratings_df, [FitSpec(2, 0.1)])
    del histories.cells
    assert sorted(histories.start(seed=1)["id"].to_pylist()) == list(range(30))


@pytest.fixture
def watched_ratings(spark, monkeypatch):
    """Return ratings that form two blocks in one task. An ALS iteration fails if both arrive in the same Arrow batch."""
    original_movie_sums = whole_round.movie_sums

    def checked_movie_sums(batches, **kwargs):
        batches = list(batches)
        if any(len(batch) > 1 for batch in batches):
            raise MemoryError("Several blocks arrived at once.")
        return original_movie_sums(batches, **kwargs)

    monkeypatch.setattr(whole_round, "movie_sums", checked_movie_sums)
    monkeypatch.setattr(user_histories, "cores", lambda _: 1)
    return spark.range(300_000).selectExpr(
        "id DIV 30 AS user_id", "id % 30 AS movie_id", "id % 7 / 2D AS rating"
    )


def test_worker_loads_one_history_block_at_a_time(watched_ratings):
    assert fit_model(watched_ratings, Setting(1, 0.1, 2)).users.count() == 10_000


def test_warm_start_loads_one_history_block_at_a_time(spark, watched_ratings):
    initial_factors_df = spark.range(30).selectExpr(
        "id AS movie_id", "array(1F, float(id / 30)) AS features"
    )
    assert (
        fit_model(watched_ratings, Setting(2, 0.1, 2), initial_factors_df).users.count()
        == 10_000
    )
