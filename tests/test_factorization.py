import json
import random
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from reelwise.operators.blocked_ratings import (
    SIDES,
    BlockedRatings,
    BlockSizes,
    FitSpec,
)
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.factorization import Setting, train_factors
from reelwise.operators.fold_in import solve_vectors
from reelwise.operators.implicit import fit_implicit_model
from reelwise.queries import history, inputs
from reelwise.session import ADAPTIVE_EXECUTION_OPTION, session_options, create_small_df
from reelwise.sources.storage import materialize
from tests.brute_force import (
    run_als,
    solve_nonnegative_ridge,
    compute_errors,
    collect_vectors,
)
from tests.comparison import rows

RATING_COLUMNS = ("user_id", "movie_id", "rating")
TINY_BLOCKS = BlockSizes(min_values=500, max_values=2_000)


def assert_same_vectors(vectors_df, expected, tolerance=1e-4):
    actual = collect_vectors(vectors_df)
    assert actual.keys() == expected.keys()
    assert (
        max(np.abs(actual[key] - expected[key]).max() for key in expected) < tolerance
    )


def compute_model_errors(model, ratings_df):
    return compute_errors(
        rows(ratings_df, *RATING_COLUMNS),
        collect_vectors(model.users),
        collect_vectors(model.movies),
    )


def test_blocked_als_matches_reference_with_skewed_users_and_movies(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(60), rng.randrange(40)) for _ in range(400)]
    pairs += (
        [(user, 0) for user in range(200)]
        + [(2**40, movie) for movie in range(120)]
        + [(1, 1)] * 50
    )
    triples = [(user, movie, rng.randrange(-2, 11) / 2) for user, movie in pairs]
    initial_vectors = {
        movie: np.array([rng.randrange(1, 64) / 64 for _ in range(3)])
        for movie in range(120)
    }

    factors_df = train_factors(
        create_small_df(
            spark, triples, "user_id bigint, movie_id bigint, rating double"
        ).withColumn("part", lit(0)),
        [FitSpec(3, 0.05)],
        [3],
        start=create_small_df(
            spark,
            [(key, list(initial_vectors[key])) for key in initial_vectors],
            "movie_id bigint, features array<float>",
        ),
        sizes=TINY_BLOCKS,
    )

    model = FactorModel.from_factors(
        factors_df.select("side", "id", "n_ratings", "features")
    )
    expected_users, expected_movies = run_als(triples, initial_vectors, 0.05, 3)
    assert_same_vectors(model.users, expected_users)
    assert_same_vectors(model.movies, expected_movies)
    assert rows(model.factors().groupBy("side").sum("n_ratings")) == [
        ("movie", len(triples)),
        ("user", len(triples)),
    ]


def test_random_initialization_is_independent_of_block_size(spark, odd_dir):
    ratings_df = inputs.history(spark, odd_dir).withColumn("part", lit(0))
    default_blocks_df, tiny_blocks_df = (
        train_factors(ratings_df, [FitSpec(4, 0.1)], [2], sizes=sizes)
        .filter("side = 'user'")
        .select("id", "features")
        for sizes in (BlockSizes(), TINY_BLOCKS)
    )
    assert_same_vectors(tiny_blocks_df, collect_vectors(default_blocks_df))


def test_training_resumes_from_last_complete_checkpoint(spark, odd_dir, tmp_path):
    ratings_df = inputs.history(spark, odd_dir).withColumn("part", lit(0))

    def train_user_factors(df, **options):
        return (
            train_factors(df, [FitSpec(4, 0.1)], [4], **options)
            .filter("side = 'user'")
            .select("id", "features")
        )

    train_user_factors(ratings_df, folder=str(tmp_path), stop_after=2)
    train_user_factors(ratings_df, folder=str(tmp_path), stop_after=3)
    (last_commit_file,) = tmp_path.glob("*/_log/0*1.json")
    last_commit_file.unlink()
    resumed_df = train_user_factors(ratings_df, folder=str(tmp_path), sizes=TINY_BLOCKS)

    assert sorted(
        json.loads(entry.read_text())["label"]
        for entry in tmp_path.glob("*/_log/*.json")
    ) == ["2", "4"]
    assert_same_vectors(
        resumed_df, collect_vectors(train_user_factors(ratings_df)), tolerance=1e-6
    )
    assert (
        train_user_factors(
            ratings_df.filter("user_id = 3"), folder=str(tmp_path)
        ).count()
        == 1
    )


def test_solve_vectors_regularizes_toward_anchor(spark):
    movie_vectors = [[1.0, 0.5], [0.25, 1.0]]
    ratings = [4.0, 0.5]
    anchor = [0.0, 2.0]
    ratings_df = create_small_df(
        spark,
        zip([1, 1], ratings, movie_vectors),
        "user_id bigint, rating double, features array<float>",
    )
    anchors_df = create_small_df(
        spark, [(1, anchor)], "user_id bigint, features array<float>"
    )
    expected = solve_nonnegative_ridge(
        np.array(movie_vectors), np.array(ratings), 3.0, np.array(anchor)
    )
    assert_same_vectors(
        solve_vectors(ratings_df.repartition(2), "user_id", 0.1, anchors_df, 3.0),
        {1: expected},
    )


def test_als_iterations_shuffle_vectors_but_not_ratings(spark, odd_dir):
    ratings_df = inputs.history(spark, odd_dir).dropDuplicates(["user_id", "movie_id"])
    cells_df = materialize(
        ratings_df.selectExpr(*RATING_COLUMNS, "0 AS part", "1L AS n", "1L AS weight"),
        "cells",
    )
    with BlockedRatings(cells_df, [FitSpec(3, 0.1)], TINY_BLOCKS) as blocked:
        vectors_df = materialize(blocked.random_start(1), "start")
        for side in SIDES * 2:
            vectors_df = blocked.solve(side, vectors_df)
        with session_options(spark, {ADAPTIVE_EXECUTION_OPTION: "false"}):
            stack, shuffle_schemas = [
                vectors_df._jdf.queryExecution().executedPlan()
            ], []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        shuffle_schemas += (
            [node.schema().simpleString()] if node.nodeName() == "Exchange" else []
        )

    assert len(shuffle_schemas) == 4 + 2 * len(blocked.hot_sides)
    assert all(
        "features" in schema and not re.search(r"cells|\brating\b", schema)
        for schema in shuffle_schemas
    )


def test_score_raises_on_wrong_vector_length(spark):
    users_df, movies_df = (
        create_small_df(
            spark, [(1, [1.0] * 3)], f"{side}_id bigint, features array<float>"
        )
        for side in SIDES
    )
    pair_df = create_small_df(spark, [(1, 1)], "user_id bigint, movie_id bigint")
    with pytest.raises(PySparkException, match="wrong length"):
        FactorModel(users_df, movies_df, rank=2).score(pair_df).collect()


def test_implicit_movie_vectors_minimize_loss_over_all_user_movie_pairs(spark):
    rng = random.Random(8)
    triples = [
        (rng.randrange(40), rng.randrange(25), rng.randrange(1, 11) / 2)
        for _ in range(300)
    ]
    triples += [(2**40 + user, 0, 4.0) for user in range(150)]
    ratings_df = create_small_df(
        spark, triples, "user_id bigint, movie_id bigint, rating double"
    )
    model = fit_implicit_model(ratings_df, Setting(2, 0.1, 3), sizes=TINY_BLOCKS)

    positive_ratings = {
        (user, movie): rating for user, movie, rating in sorted(triples) if rating > 2
    }
    user_vectors = collect_vectors(model.users)
    expected = {}
    user_matrix = np.array(list(user_vectors.values()))
    for movie in {movie for _, movie in positive_ratings}:
        max_ratings = np.array(
            [positive_ratings.get((user, movie), 0) for user in user_vectors]
        )
        normal_matrix = user_matrix.T * (
            1 + max_ratings
        ) @ user_matrix + 0.1 * np.count_nonzero(max_ratings) * np.eye(3)
        expected[movie] = np.linalg.solve(
            normal_matrix, user_matrix.T @ ((1 + max_ratings) * (max_ratings > 0))
        )
    assert user_vectors.keys() == {user for user, _ in positive_ratings}
    assert_same_vectors(model.movies, expected)
