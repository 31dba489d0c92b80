"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from reelwise.operators.similarity import cosine_similarity
from reelwise.operators.similarity_estimates import (
    find_audience_overlaps,
    sampled_cosine_similarity,
)
from reelwise.operators.vector_search import (
    flatten_matches,
    find_approx_cosine_neighbors,
    find_approx_top_k_matches,
    find_top_k_matches,
)
from reelwise.queries import (
    evaluation,
    evaluation_sql,
    inputs,
    scoring,
    similarity,
    similarity_sql,
)
from reelwise.session import create_small_df
from tests.brute_force import collect_vectors
from tests.comparison import rows, run_sql

MOVIE_PAIR_KEY = ["movie_a", "movie_b"]


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def vectors_to_pandas(vectors):
    return pd.DataFrame.from_dict(vectors, orient="index")


def assert_close_estimates(estimates, exact):
    joined = exact.merge(
        estimates,
        on=MOVIE_PAIR_KEY,
        how="left",
        suffixes=("", "_found"),
        validate="1:1",
    )
    matched = joined.dropna()
    high_support = joined[joined.n_pairs >= 20]
    is_close = (
        (high_support.similarity_found - high_support.similarity).abs() <= 0.02
    ) & ((high_support.n_pairs_found / high_support.n_pairs - 1).abs() <= 0.25)
    assert len(matched) == len(estimates)
    assert is_close.mean() >= 0.95
    assert (matched.n_pairs < 5).mean() <= 0.05


def check_and_compute_recall(matches, scores, k=10):
    """Validate ``query, position, item, score`` rows against the full score matrix and return recall@k."""
    query, position, item, score = (
        matches.sort_values(list(matches.columns[:2]))[name] for name in matches.columns
    )
    exact_scores = scores.to_numpy()[
        scores.index.get_indexer(query), scores.columns.get_indexer(item)
    ]
    assert list(position) == list(range(1, k + 1)) * len(scores)
    assert len(set(zip(query, item))) == len(matches)
    assert np.abs(score - exact_scores).max() < 1e-9
    assert (np.diff(exact_scores.reshape(-1, k)) <= 1e-9).all()
    return np.mean(
        exact_scores
        >= np.sort(scores.to_numpy())[scores.index.get_indexer(query), -k] - 1e-9
    )


def pairwise_cosines(vectors):
    vectors = vectors[vectors.any(axis=1)]
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    return unit_vectors @ unit_vectors.T - 10 * np.eye(len(unit_vectors))


def test_approx_similarities_are_close_to_exact(spark, data_dir):
    exact = run_sql(similarity_sql.COSINE_SIMILARITIES, data_dir).to_pandas()
    assert_close_estimates(
        similarity.similarity_approx(spark, data_dir).toPandas(), exact
    )


def test_popular_pairs_are_estimated_from_a_sample(spark):
    rating_expr = "double(pmod(hash(id), 5) + 1) AS rating"
    ratings_df = spark.range(60_000).selectExpr(
        "id DIV 6 AS user_id", "id % 6 AS movie_id", rating_expr
    )
    estimates = sampled_cosine_similarity(ratings_df).toPandas()
    assert_close_estimates(estimates, cosine_similarity(ratings_df).toPandas())
    assert (estimates.n_pairs != 10_000).any()


def test_looser_tolerance_samples_popular_pairs_in_medium_dataset(spark, medium_dir):
    exact = run_sql(similarity_sql.COSINE_SIMILARITIES, medium_dir).to_pandas()
    estimates = sampled_cosine_similarity(
        inputs.history(spark, medium_dir), tolerance=0.1
    ).toPandas()
    sampled = exact.merge(estimates, on=MOVIE_PAIR_KEY).query("n_pairs_x != n_pairs_y")
    assert (
        len(sampled) > 0
        and (sampled.similarity_x - sampled.similarity_y).abs().max() < 0.1
    )


def test_audience_overlaps_are_exact_with_high_recall(spark, data_dir):
    exact = {
        tuple(row.values())
        for row in run_sql(similarity_sql.ALL_AUDIENCE_OVERLAPS, data_dir).to_pylist()
    }
    actual = rows(similarity.audience_overlap_approx(spark, data_dir))
    assert set(actual) <= exact
    assert len(actual) == len(set(actual)) >= 0.97 * len(exact) > 0


def test_large_audience_overlaps_near_threshold_are_exact(spark):
    audiences = {
        1: range(6500),
        2: range(3500, 10_000),
        3: range(6600, 13_000),
        4: range(1950),
        5: range(1900),
    }
    records = [
        (user, movie, 3.0) for movie, users in audiences.items() for user in users
    ]
    ratings_df = create_small_df(
        spark, records + records[:99], "user_id bigint, movie_id bigint, rating double"
    )
    assert rows(find_audience_overlaps(ratings_df)) == [
        (1, 2, 3000, 0.3),
        (1, 4, 1950, 0.3),
        (2, 3, 3400, 3400 / 9500),
        (4, 5, 1900, 1900 / 1950),
    ]


def test_blocked_top_k_search_matches_full_sort(spark):
    rng = np.random.default_rng(2)
    queries, items = (
        rng.integers(-1, 3, (count, 3)).astype(float) for count in (30, 50)
    )
    excluded = {
        (int(query), int(item)) for query, item in rng.integers(0, 55, (400, 2))
    }
    excluded |= {(0, item) for item in range(50)} | {(1, item) for item in range(47)}

    top_k_df = find_top_k_matches(
        create_small_df(
            spark, enumerate(queries.tolist()), "query_id bigint, features array<float>"
        ),
        create_small_df(
            spark, enumerate(items.tolist()), "item_id bigint, features array<float>"
        ),
        5,
        create_small_df(
            spark, [*excluded, *excluded], "query_id bigint, item_id bigint"
        ),
        block_rows=8,
    )

    expected = []
    for query, scores in enumerate(queries @ items.T):
        candidates = sorted(
            (-score, item)
            for item, score in enumerate(scores)
            if (query, item) not in excluded
        )
        expected += [
            (query, position, item, -score)
            for position, (score, item) in enumerate(candidates[:5], start=1)
        ]
    assert rows(flatten_matches(top_k_df)) == expected


def test_approx_recommendations_have_high_recall(spark, data_dir):
    model = inputs.stored_model(spark, data_dir)
    scores = (
        vectors_to_pandas(collect_vectors(model.users))
        @ vectors_to_pandas(collect_vectors(model.movies)).T
    )
    assert (
        check_and_compute_recall(
            scoring.model_top_n_approx(spark, data_dir).toPandas(), scores
        )
        >= 0.95
    )


def test_approx_top_k_has_full_recall_for_outlier_users(spark):
    rng = np.random.default_rng(3)
    users = (
        np.vstack(
            [
                rng.integers(1, 64, (5000, 4)) * [1, 1, 0, 0],
                [[0, 0, 9, 40], [1, 0, 50, 3]],
            ]
        )
        / 64
    )
    movies = (
        np.vstack(
            [
                rng.integers(1, 64, (600, 4)) * mask
                for mask in ([1, 1, 0, 0], [0, 0, 1, 1])
            ]
        )
        / 64
    )
    queries_df, items_df = (
        create_small_df(
            spark,
            enumerate(vectors.tolist()),
            f"{name}_id bigint, features array<float>",
        )
        for name, vectors in (("query", users), ("item", movies))
    )
    outlier_matches = (
        flatten_matches(find_approx_top_k_matches(queries_df, items_df, 10))
        .where("query_id >= 5000")
        .toPandas()
    )
    assert (
        check_and_compute_recall(
            outlier_matches, pd.DataFrame(users[5000:] @ movies.T, index=[5000, 5001])
        )
        == 1
    )


def test_approx_similar_users_have_high_recall(spark, data_dir):
    cosines = pairwise_cosines(
        vectors_to_pandas(collect_vectors(inputs.stored_model(spark, data_dir).users))
    )
    assert (
        check_and_compute_recall(
            scoring.similar_users_approx(spark, data_dir).toPandas(), cosines
        )
        >= 0.9
    )


def test_approx_neighbors_handle_many_collinear_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (
        np.vstack(
            [
                rng.integers(0, 64, (200, 4)),
                np.outer(rng.integers(1, 9, 400), [1, 2, 3, 5]),
            ]
        )
        / 64
    )
    vectors_df = create_small_df(
        spark, enumerate(vectors.tolist()), "id bigint, features array<float>"
    )
    neighbors = find_approx_cosine_neighbors(vectors_df, 10, block_rows=64).toPandas()
    assert (
        check_and_compute_recall(neighbors, pairwise_cosines(pd.DataFrame(vectors)))
        >= 0.9
    )


def test_rmse_interval_matches_user_level_bootstrap(spark, medium_dir):
    errors = run_sql(evaluation_sql.PREDICTION_ERRORS, medium_dir).to_pandas()
    squared_sums, counts = (
        (errors.error**2).groupby(errors.user_id).agg(["sum", "size"]).to_numpy().T
    )
    resamples = np.random.default_rng(0).integers(0, len(counts), (3000, len(counts)))
    low, high = np.percentile(
        np.sqrt(squared_sums[resamples].sum(axis=1) / counts[resamples].sum(axis=1)),
        [2.5, 97.5],
    )

    report = evaluation.rmse_confidence_interval(spark, medium_dir).first()

    assert report[:3] == pytest.approx(
        (len(errors), len(counts), np.sqrt(squared_sums.sum() / len(errors)))
    )
    assert report[3:] == pytest.approx((low, high), abs=0.1 * (high - low))


def test_rmse_interval_handles_empty_input(spark, empty_dir):
    assert rows(evaluation.rmse_confidence_interval(spark, empty_dir)) == [
        (0, 0, None, None, None)
    ]


def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    errors = run_sql(evaluation_sql.PREDICTION_ERRORS, data_dir).to_pandas()
    errors_by_stars = dict(
        list(errors.error.abs().groupby(np.floor(errors.rating).clip(0, 5)))
    )
    report = rows(evaluation.error_quantiles_approx(spark, data_dir))

    assert [row[:2] for row in report] == [
        (stars, len(abs_errors)) for stars, abs_errors in errors_by_stars.items()
    ]
    for stars, _, *estimates in report:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                (errors_by_stars[stars] < estimate).mean() - 0.005
                <= quantile
                <= (errors_by_stars[stars] <= estimate).mean() + 0.005
            )
