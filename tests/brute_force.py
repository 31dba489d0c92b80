"""Brute-force reference implementations used to verify the numerical methods."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np


def solve_nonnegative_ridge(
    factors: np.ndarray,
    ratings: np.ndarray,
    ridge: float,
    prior: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Minimise ``|ratings - factors x|² + ridge |x - prior|²`` over ``x >= 0`` by enumerating all supports."""
    rank = factors.shape[1]
    gram = factors.T @ factors + ridge * np.eye(rank)
    rhs = factors.T @ ratings + ridge * prior
    supports = np.array(list(product([0.0, 1.0], repeat=rank)))
    systems = gram * supports[:, :, None] * supports[:, None, :] + np.eye(rank) * (
        1 - supports[:, None, :]
    )
    candidates = np.linalg.solve(systems, (rhs * supports)[:, :, None])[:, :, 0]
    return min(
        candidates[(candidates >= 0).all(axis=1)],
        key=lambda x: x @ gram @ x - 2 * rhs @ x,
    )


def solve_side(triples, fixed_factors: dict, reg_param: float) -> dict:
    """Run one ALS half-step, returning a factor vector per ``entity_id`` in ``(entity_id, other_id, rating)``."""
    observations = defaultdict(list)
    for entity_id, other_id, rating in triples:
        observations[entity_id].append((fixed_factors[other_id], rating))
    return {
        entity_id: solve_nonnegative_ridge(
            *map(np.array, zip(*rows)), reg_param * len(rows)
        )
        for entity_id, rows in observations.items()
    }


def run_als(
    triples, movie_factors: dict, reg_param: float, n_iterations: int
) -> tuple[dict, dict]:
    """Run alternating least squares on ``(user, movie, rating)`` triples and return the user and movie factors."""
    for _ in range(n_iterations):
        user_factors = solve_side(triples, movie_factors, reg_param)
        movie_factors = solve_side(
            [(movie, user, rating) for user, movie, rating in triples],
            user_factors,
            reg_param,
        )
    return user_factors, movie_factors


def compute_errors(triples, user_factors: dict, movie_factors: dict) -> np.ndarray:
    """Return prediction minus rating for each triple whose user and movie both have factors."""
    return np.array(
        [
            user_factors[u] @ movie_factors[m] - rating
            for u, m, rating in triples
            if u in user_factors and m in movie_factors
        ]
    )


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def compute_loss(
    triples, user_factors: dict, movie_factors: dict, reg_param: float
) -> float:
    penalty = np.mean(
        [
            user_factors[u] @ user_factors[u] + movie_factors[m] @ movie_factors[m]
            for u, m, _ in triples
        ]
    )
    return (
        rms(compute_errors(triples, user_factors, movie_factors)) ** 2
        + reg_param * penalty
    )


def collect_vectors(factors_df) -> dict:
    """Collect a factor DataFrame into a dict of vectors keyed by its first column, the id."""
    return {row[0]: np.array(row.features) for row in factors_df.collect()}
