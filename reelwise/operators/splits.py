"""Deterministic train/test splits that do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from reelwise import defaults
from reelwise.operators.ratings import RATING_KEY
from reelwise.operators.skew import skew_aware_join

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def assign_split(
    ratings: DataFrame,
    train_percent: int = defaults.TRAIN_PERCENT,
    n_folds: int = defaults.FOLDS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``fold`` columns, derived from a seeded hash of the user and movie ids.

    Unlike random sampling, this assigns all rows of a user-movie pair to the same split and is stable across task retries.
    """
    return ratings.selectExpr(
        "*", f"md5(concat_ws(':', '{seed}', user_id, movie_id)) AS digest"
    ).selectExpr(
        *ratings.columns,
        f"IF(bigint(conv(substr(digest, 1, 8), 16, 10)) % 100 < {train_percent}, 'train', 'test') AS split",
        f"int(bigint(conv(substr(digest, 9, 8), 16, 10)) % {n_folds}) AS fold",
    )


def get_train_and_test(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of ratings that have a ``split`` column."""
    return ratings.filter(IS_TRAIN).drop("split"), ratings.filter(IS_TEST).drop("split")


def leave_last_out(ratings: DataFrame) -> DataFrame:
    """Add a ``split`` column that holds out each user's most recently rated movie, unless they rated only one movie."""
    held_out = (
        ratings.groupBy("user_id")
        .agg(
            F.max(struct("rated_at", "movie_id")).alias("last"),
            expr("min(movie_id) < max(movie_id) AS several"),
        )
        .filter("several")
        .selectExpr("user_id", "last.movie_id", "'test' AS split")
    )
    return skew_aware_join(ratings, held_out, RATING_KEY, "left").selectExpr(
        *ratings.columns, "nvl(split, 'train') AS split"
    )


def with_cold_start_status(train: DataFrame, test: DataFrame) -> DataFrame:
    """Add a ``status`` to the test rows: 'warm' if both ids are in train, else 'cold_user', 'cold_movie' or 'cold_both'."""
    flagged = test
    for entity in ("user", "movie"):
        train_ids = train.selectExpr(
            f"{entity}_id", f"true AS knows_{entity}"
        ).distinct()
        flagged = skew_aware_join(flagged, train_ids, f"{entity}_id", "left")
    return flagged.selectExpr(
        *test.columns,
        """CASE WHEN knows_user AND knows_movie THEN 'warm' WHEN knows_movie THEN 'cold_user'
                WHEN knows_user THEN 'cold_movie' ELSE 'cold_both' END AS status""",
    )
