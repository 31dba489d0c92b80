import numpy as np
import pytest
from pyspark.ml.evaluation import RankingEvaluator
from reelwise.operators.ranking import mean_average_precision
from reelwise.queries import evaluation, history_sql, inputs, neighborhood_sql
from reelwise.session import create_small_df
from tests.brute_force import collect_vectors
from tests.comparison import rows, run_sql
from tests.odd_data import write_tables


def get_expected_top_ten(model):
    user_factors = collect_vectors(model.users)
    movie_factors = collect_vectors(model.movies)
    return {
        user: set(
            sorted(
                movie_factors,
                key=lambda movie: (-user_factors[user] @ movie_factors[movie], movie),
            )[:10]
        )
        for user in user_factors
    }


def test_mean_average_precision_matches_mllib(spark):
    cases = [([3, 9, 4, 8], [3, 4, 5]), ([7, 2], [2, 6, 8, 9]), ([5], [6])]
    recommendations = [
        (user, [{"movie_id": movie} for movie in predicted])
        for user, (predicted, _) in enumerate([*cases, ([1], [])])
    ]
    relevant = [
        (user, movie) for user, (_, liked) in enumerate(cases) for movie in liked
    ]

    metrics_df = mean_average_precision(
        create_small_df(
            spark,
            recommendations,
            "user_id bigint, recommendations array<struct<movie_id: bigint>>",
        ),
        create_small_df(spark, [*relevant, (9, 1)], "user_id bigint, movie_id bigint"),
    )

    expected = RankingEvaluator().evaluate(
        create_small_df(spark, cases, "prediction array<double>, label array<double>")
    )
    assert rows(metrics_df) == [(pytest.approx(expected), 3)]


def test_next_movie_hit_rate_does_not_leak_held_out_movie(spark, odd_dir, tmp_path):
    split_rows = run_sql(history_sql.LEAVE_LAST_OUT_SPLIT, odd_dir).to_pylist()
    held_out = {
        (row["user_id"], row["movie_id"])
        for row in split_rows
        if row["split"] == "test"
    }
    train_dir = write_tables(
        tmp_path,
        {
            "ratings": [
                tuple(row.values()) for row in split_rows if row["split"] == "train"
            ]
        },
    )

    metrics = {
        name: values
        for name, *values in evaluation.next_movie_hit_rate(spark, odd_dir).collect()
    }

    reference_queries = {
        "popular": neighborhood_sql.POPULAR_UNSEEN,
        "neighbors": neighborhood_sql.ITEM_BASED_RECOMMENDATIONS,
    }
    for name, query in reference_queries.items():
        recommendations = run_sql(query, train_dir).to_pylist()
        hit_ranks = np.array(
            [
                row["position"]
                for row in recommendations
                if (row["user_id"], row["movie_id"]) in held_out
            ]
        )
        assert metrics[name] == pytest.approx(
            [
                len(held_out),
                len(hit_ranks) / len(held_out),
                np.sum(1 / hit_ranks) / len(held_out),
            ]
        )
    n_users, hit_rate, reciprocal_rank = metrics["factors"]
    assert n_users == len(held_out) and 0 < hit_rate / 10 <= reciprocal_rank <= hit_rate
