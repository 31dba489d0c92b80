import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.kernels import nnls
from reelwise.kernels.nnls import (
    RATING_DTYPE,
    normal_equations,
    solve_equations,
    solve_from_ratings,
)
from tests.brute_force import solve_nonnegative_ridge


def random_cells(rng, n_owners, n_others):
    owner_indices = np.repeat(np.arange(n_owners), rng.integers(0, 12, n_owners))
    size = len(owner_indices)
    ratings = rng.integers(-4, 11, size) / 2
    weights = rng.integers(1, 4, size)
    return np.rec.fromarrays(
        [owner_indices, rng.integers(0, n_others, size), ratings, weights], RATING_DTYPE
    )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    rank=st.integers(1, 7),
    reg_param=st.sampled_from([0.001, 0.01, 0.5]),
)
def test_solver_finds_exact_minimum_from_any_initial_guess(seed, rank, reg_param):
    rng = np.random.default_rng(seed)
    vectors = rng.random((9, rank)) * (rng.random((9, rank)) < 0.7)
    ratings = random_cells(rng, 12, 9)
    ridge = reg_param * np.bincount(ratings.owner, ratings.weight, 12)

    solution = solve_from_ratings(ratings, vectors, ridge, rng.random((12, rank)) < 0.5)

    for owner in range(12):
        owner_ratings = ratings[ratings.owner == owner]
        expanded = np.repeat(owner_ratings, owner_ratings.weight.astype(int))
        expected = (
            solve_nonnegative_ridge(
                vectors[expanded.other], expanded.rating, ridge[owner]
            )
            if len(owner_ratings)
            else np.zeros(rank)
        )
        assert solution[owner] == pytest.approx(expected, abs=1e-5)


def test_normal_equations_are_additive_across_partitions():
    rng = np.random.default_rng(1)
    vectors = rng.random((9, 4))
    ratings = random_cells(rng, 12, 9)
    summed_equations = np.zeros((12, 4, 5))
    for partition in (ratings[::2], ratings[1::2]):
        for owners, equations in normal_equations(partition, vectors):
            summed_equations[owners] += equations

    ridge = np.full(12, 0.3)
    expected = solve_from_ratings(ratings, vectors, ridge, np.ones((12, 4), bool))
    assert solve_equations(summed_equations, ridge) == pytest.approx(expected, abs=1e-6)


def test_large_identical_vectors_do_not_make_system_singular():
    ratings = np.rec.fromarrays([[0, 0], [0, 1], [1e30, 1e30], [1, 1]], RATING_DTYPE)
    solution = solve_from_ratings(
        ratings, np.full((2, 3), 1e15), np.array([0.2]), np.ones((1, 3), bool)
    )
    assert solution.sum() * 1e15 == pytest.approx(1e30, rel=1e-3)


def test_solver_raises_when_it_does_not_converge(monkeypatch):
    monkeypatch.setattr(nnls, "SIGN_TOLERANCE", -10.0)
    with pytest.raises(ArithmeticError, match="did not settle"):
        solve_equations(
            np.array([[[1.0, 0.0, 1.0], [0.0, 1.0, -1.0]]]), np.array([0.1])
        )


def test_float32_vectors_are_solved_in_float64_without_upcasting_full_matrix():
    vectors = np.random.default_rng(3).random((20_000, 20), np.float32)
    indices = np.arange(55)
    ratings = np.rec.fromarrays(
        [indices // 50, indices * 300, indices % 5 + 1, indices % 2 + 1], RATING_DTYPE
    )
    ridge = np.array([0.5, 0.05])
    initial_guess = np.ones((2, 20), bool)
    expected = solve_from_ratings(
        ratings, vectors.astype(np.float64), ridge, initial_guess
    )

    tracemalloc.start()
    try:
        solution = solve_from_ratings(ratings, vectors, ridge, initial_guess)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(solution, expected)
    assert peak_bytes < 1.5 * vectors.nbytes
