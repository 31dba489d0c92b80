from reelwise.operators.blocked_ratings import BlockedRatings
from reelwise.operators.factorization import Setting
from reelwise.operators.implicit import fit_implicit_model
from tests.brute_force import collect_vectors
from tests.random_ratings import make_random_ratings
from tests.test_factorization import assert_same_vectors
from tests.test_user_histories import NO_ROOM_FOR_MOVIES, ROOM_FOR_MOVIES


def test_small_catalog_fits_same_implicit_model_without_shuffling_users(
    spark, monkeypatch
):
    ratings_df = make_random_ratings(spark)
    hyperparams = Setting(2, 0.1, 3)
    expected = fit_implicit_model(ratings_df, hyperparams, sizes=NO_ROOM_FOR_MOVIES)
    monkeypatch.delattr(BlockedRatings, "solve")
    actual = fit_implicit_model(ratings_df, hyperparams, sizes=ROOM_FOR_MOVIES)
    assert_same_vectors(actual.users, collect_vectors(expected.users))
    assert_same_vectors(actual.movies, collect_vectors(expected.movies))
