"""End-to-end tests that run the jobs on files through the CLI."""

import json
import shutil
from pathlib import Path

import numpy as np
import pytest

from reelwise.cli import main
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.factorization import Setting
from reelwise.plans import release_job
from reelwise.queries import history_sql, inputs, streams_sql
from tests.brute_force import compute_errors, collect_vectors
from tests.comparison import rows, run_sql

SINGLE_CONFIG_ARGS = ["--rounds", "2", "--reg-params", "0.1", "--ranks", "3"]
RATING_COLUMNS = ("user_id", "movie_id", "rating")


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture(scope="module")
def ratings_path(spark, odd_dir):
    return inputs.rating_folder(spark, odd_dir)


def load_vectors(spark, path):
    model = FactorModel.load(spark, str(path))
    return collect_vectors(model.users), collect_vectors(model.movies)


def test_similarity_job_rejects_existing_output_dir(run, ratings_path, tmp_path):
    with pytest.raises(FileExistsError):
        run("similarity", ratings_path, tmp_path)


def test_restart_skips_completed_stages_and_ignores_partial_output(
    run, ratings_path, tmp_path
):
    (interrupted,) = run(
        "run-all",
        ratings_path,
        tmp_path,
        *SINGLE_CONFIG_ARGS,
        "--last-stage",
        "similarity",
    )
    # Simulate a crash mid-write: the stage has no commit log entry and its output contains a truncated line.
    next(tmp_path.glob("stages/_log/*.json")).unlink()
    Path(interrupted["output"], "part-99999.txt").write_text("((1, 2), (0.")

    (retried,) = run(
        "run-all",
        ratings_path,
        tmp_path,
        *SINGLE_CONFIG_ARGS,
        "--last-stage",
        "similarity",
    )
    stages = {
        row["stage"]: row
        for row in run("run-all", ratings_path, tmp_path, *SINGLE_CONFIG_ARGS)
    }

    assert (
        retried["n_rows"] == interrupted["n_rows"]
        and retried["output"] != interrupted["output"]
    )
    assert stages["similarity"] == retried
    assert 0 < stages["hybrid"]["n_rows"] < stages["als"]["n_rows"]
    assert len(list(tmp_path.glob("similarity-*"))) == 2
    assert len(run("run-all", "no such folder", tmp_path)) == 3


def test_load_commands(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("user,movie,rating\n1,2,3.0\n1,2\n")
    (tmp_path / "movies.txt").write_text("1|One\n2|Two\n1|One again\n")
    (totals,) = run("load-ratings", tmp_path / "in", tmp_path / "ratings")

    assert (totals["n_files"], totals["n_loaded"], totals["n_bad_rating"]) == (1, 1, 1)
    assert run("load-movies", tmp_path / "movies.txt", tmp_path / "catalog") == [
        {"n_movies": 2}
    ]


def test_follow_command_processes_available_events(run, odd_dir, tmp_path):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{odd_dir}/rating_events.parquet", tmp_path / "feed")
    command = ("follow", tmp_path / "feed", tmp_path / "errors", "--job", "errors")

    assert run(*command, "--model", odd_dir) == [
        {"n_rows": len(run_sql(streams_sql.DAILY_ERRORS, odd_dir))}
    ]
    with pytest.raises(SystemExit, match="--model"):
        run(*command)


def test_blank_first_line_is_treated_as_header(run, tmp_path):
    (tmp_path / "ratings.csv").write_text("\n1,10,4.0\n1,20,3.0\n1,30,5.0\n")
    assert run("similarity", tmp_path / "ratings.csv", tmp_path / "out") == [
        {"n_pairs": 3}
    ]


def test_release_publishes_better_model_and_its_recommendations(
    spark, run, small_dir, tmp_path
):
    paths = [f"{small_dir}/{table}.parquet" for table in ("ratings", "rating_events")]
    (decision,) = run(
        "release",
        *paths,
        small_dir,
        inputs.restore_catalog_file(spark, small_dir),
        tmp_path,
    )
    user_factors, movie_factors = load_vectors(spark, f"{decision['folder']}/model")
    merged_ratings = run_sql(history_sql.MERGED_RATINGS, small_dir).to_pandas()
    titles = dict(rows(inputs.catalog(spark, small_dir)))

    expected = []
    like_counts = (
        merged_ratings[merged_ratings.rating > 2].movie_id.value_counts().to_dict()
    )
    for user, user_ratings in merged_ratings.groupby("user_id"):
        scores = (
            {
                movie: user_factors[user] @ vector
                for movie, vector in movie_factors.items()
            }
            if user in user_factors
            else like_counts
        )
        ranked = sorted(
            scores.keys() & titles.keys() - set(user_ratings.movie_id),
            key=lambda movie: (-scores[movie], movie),
        )
        source = "candidate" if user in user_factors else "popular"
        expected += [
            (user, position, movie, titles[movie], source)
            for position, movie in enumerate(ranked[:10], start=1)
        ]
    published = rows(release_job.ReleaseRegistry(spark, str(tmp_path)).live_lists())
    assert (
        decision["live"] == "candidate"
        and decision["candidate_rmse"] < decision["stored_rmse"]
    )
    assert [row[:5] for row in published] == expected
    assert {row[6:] for row in published} == {
        (decision["candidate_rmse"], decision["stored_rmse"])
    }


def test_worse_candidate_is_not_promoted_and_failed_run_keeps_live_release(
    spark, small_dir, tmp_path, monkeypatch
):
    release_inputs = [
        read(spark, small_dir)
        for read in (inputs.history, inputs.feed, inputs.stored_model, inputs.catalog)
    ]
    registry = release_job.ReleaseRegistry(spark, str(tmp_path))
    underfit_params = Setting(1, 1000.0, 1)
    registry.release(*release_inputs, underfit_params)
    live_path = registry.live_folder()
    assert rows(registry.live_lists().select("source").distinct()) == [
        ("popular",),
        ("stored",),
    ]

    monkeypatch.delattr(release_job, "_titled_lists")
    with pytest.raises(NameError):
        registry.release(*release_inputs, underfit_params)
    assert registry.live_folder() == live_path
