"""Tests for the text file loaders. All malformed lines are synthetic."""

import pytest

from reelwise.plans.loads import RatingFileLoader, load_catalog, load_similarities
from reelwise.queries import inputs
from reelwise.session import create_small_df
from reelwise.sources.tables import read_published
from tests.comparison import rows

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "0",
}


def test_rerun_loads_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    loader = RatingFileLoader(spark, f"{tmp_path}/out")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "user,movie,rating\n1,2,3.0\n\nx,y,z\n1,y,3\n1,2,z\n"
    )
    loader.load(str(input_dir))
    (input_dir / "b.csv").write_text("\n1,2,4.5\n")
    loader.load(str(input_dir))

    assert rows(loader.load(str(input_dir))) == [
        ("a.csv", 6, 2, 1, 1, 1, 1, 3.0),
        ("b.csv", 2, 1, 1, 0, 0, 0, 4.5),
    ]
    assert rows(loader.ratings.read()) == [("a.csv", 1, 2, 3.0), ("b.csv", 1, 2, 4.5)]
    assert rows(loader.quarantine.read()) == [
        ("a.csv", "1,2,z", "bad_rating"),
        ("a.csv", "1,y,3", "bad_movie"),
        ("a.csv", "x,y,z", "bad_user"),
    ]


def test_load_catalog_drops_undecodable_bytes_and_quarantines_invalid_lines(
    spark, tmp_path
):
    (tmp_path / "movies.txt").write_bytes(
        "1;Zoé (1999);Drama\nno separator\nx;Bad id\n".encode("latin-1")
    )
    assert rows(
        load_catalog(spark, f"{tmp_path}/movies.txt", f"{tmp_path}/out", separator=";")
    ) == [(1, "Zo (1999)")]
    quarantine_df = read_published(spark, f"{tmp_path}/out/quarantine")
    assert rows(quarantine_df) == [
        ("no separator", "no_separator"),
        ("x;Bad id", "bad_id"),
    ]


def test_invalid_similarity_lines_are_quarantined_with_reason(spark, tmp_path):
    rejected = [
        ("((1, 2), (1e999, 1))", "out_of_range"),
        ("((2, 1), (0.5, 1))", "ids_not_ascending"),
        ("(1", "malformed"),
    ]
    lines_df = create_small_df(
        spark, [*rejected, ("((1,2),(0,1))", None)], "line string, reason string"
    ).drop("reason")
    assert rows(load_similarities(lines_df, str(tmp_path))) == [(1, 2, 0.0, 1)]
    assert rows(read_published(spark, f"{tmp_path}/quarantine")) == rejected
