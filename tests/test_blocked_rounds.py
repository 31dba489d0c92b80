import pytest

from reelwise.operators.blocked_ratings import (
    SIDES,
    BlockedRatings,
    BlockSizes,
    FitSpec,
)
from reelwise.sources.storage import materialize
from tests.random_ratings import make_random_ratings


@pytest.mark.parametrize(
    "sizes, has_hot_ids", [(BlockSizes(), False), (BlockSizes(1_000, 1_000), True)]
)
def test_packed_and_unpacked_iterations_produce_identical_vectors(
    spark, sizes, has_hot_ids
):
    cells_df = materialize(
        make_random_ratings(spark).selectExpr(
            "*", "0 AS part", "1L AS n", "1L AS weight"
        ),
        "cells",
    )
    with BlockedRatings(
        cells_df, [FitSpec(11, 0.01), FitSpec(2, 0.1)], sizes
    ) as blocked:
        assert bool(blocked.hot_sides) == has_hot_ids
        initial_df = unpacked_df = materialize(blocked.random_start(1), "start")
        for side in SIDES * 2:
            unpacked_df = blocked.solve(side, unpacked_df)
        actual, expected = (
            sorted(
                vectors_df.select(
                    "fit", "side", "id", "n_ratings", "features"
                ).collect()
            )
            for vectors_df in (blocked.after_rounds(initial_df, 2), unpacked_df)
        )
        assert actual == expected

        half_step_df = blocked.solve("user", initial_df, packed=True).filter("fit = 0")
        assert set(half_step_df.selectExpr("side", "length(features)").collect()) == {
            ("user", 44),
            ("movie", 2),
        }
