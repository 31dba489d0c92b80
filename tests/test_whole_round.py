import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelwise.kernels import nnls, whole_round
from tests.brute_force import run_als

MOVIE_IDS = np.arange(12)
INITIAL_FACTORS = (np.random.default_rng(2).integers(1, 64, (12, 3)) / 64).astype(
    np.float32
)


@pytest.fixture
def cells():
    rng = np.random.default_rng(4)
    counts = rng.choice([1, 1, 1, 3], 150)
    id_columns = {
        "user_id": 2**40 + rng.integers(0, 40, 150),
        "movie_id": np.arange(150) % 12,
    }
    value_columns = {
        "part": rng.integers(0, 2, 150),
        "rating": rng.integers(0, 11, 150) / 2,
        "n": counts,
        "weight": counts,
    }
    return pa.table(id_columns | value_columns)


def pack_history_batches(ratings):
    return whole_round.pack_histories(ratings, MOVIE_IDS, np.arange(2), 3).to_batches()


def movie_sums(blocks, is_used):
    return pa.Table.from_batches(
        whole_round.movie_sums(
            blocks, [(0.1, np.array(is_used), INITIAL_FACTORS)], False, MOVIE_IDS
        )
    )


@pytest.mark.parametrize("is_used", [(True, True), (False, True)])
def test_als_iteration_matches_reference_without_repacking_ratings(
    cells, is_used, monkeypatch
):
    blocks = pack_history_batches(cells)
    for module in (nnls, whole_round):
        monkeypatch.delattr(module, "stack_cells")
    actual = whole_round.solve_movie_vectors(
        movie_sums(blocks, is_used), [0.1], False
    ).to_pydict()

    train_rows = [
        row
        for row in cells.to_pylist()
        if is_used[row["part"]]
        for _ in range(row["n"])
    ]
    triples = [(row["user_id"], row["movie_id"], row["rating"]) for row in train_rows]
    _, expected = run_als(
        triples, dict(enumerate(INITIAL_FACTORS.astype(float))), 0.1, 1
    )
    assert sum(actual["n_ratings"]) == len(triples)
    assert np.array(actual["features"]) == pytest.approx(
        np.array([expected[movie] for movie in MOVIE_IDS]), abs=1e-4
    )


def test_normal_equations_emit_only_one_triangle_of_gram_matrix(cells):
    assert {
        len(values)
        for values in movie_sums(pack_history_batches(cells), (True, True))["equations"]
    } == {3 + 2 + 1 + 3}


def test_user_factors_are_solved_from_user_columns_only(cells):
    (block,), models = pack_history_batches(cells), [
        (0.1, np.ones(2, bool), INITIAL_FACTORS)
    ]
    expected = list(whole_round.user_vectors([block], models, False))
    user_only_block = block.select(
        [name for name in block.schema.names if name.startswith("user_")]
    )
    assert list(whole_round.user_vectors([user_only_block], models, False)) == expected


def test_als_iteration_does_not_copy_input_blocks():
    indices = np.arange(600_000)
    ones = np.ones(600_000)
    value_columns = {
        "part": indices % 2,
        "rating": indices % 7 / 2,
        "n": ones,
        "weight": ones,
    }
    (block,) = pack_history_batches(
        pa.table({"user_id": indices // 12, "movie_id": indices % 12} | value_columns)
    )
    tracemalloc.start()
    try:
        sums = movie_sums([block] * 4, (True, True))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(sums["n_ratings"].to_pylist()) == 4 * len(indices)
    assert peak_bytes < 1.5 * block.nbytes
