"""Batched non-negative ridge regression, used to solve for user and movie factors.

Each problem minimises ``sum(weight * (rating - x . v)^2) + ridge * |x|^2`` over ``x >= 0``. The solver uses block
principal pivoting (Kim and Park, "Fast Nonnegative Matrix Factorization", 2011): choose a set of free (positive)
components, solve the linear system for them, and exchange the components that violate the optimality conditions. When
warm-started with the free set from the previous training iteration, it usually converges in one or two solves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

# Rating entries for many problems, sorted by ``owner``, the index of the user or movie being solved for.
# ``other`` is a row index into the fixed factor matrix.
RATING_DTYPE = np.dtype(
    [("owner", "i4"), ("other", "i4"), ("rating", "f4"), ("weight", "f8")]
)

SIGN_TOLERANCE = 1e-9
MIN_RELATIVE_RIDGE = 1e-12
FULL_EXCHANGE_RETRIES = 3
MAX_PIVOTS_PER_COMPONENT = 50
VALUES_PER_BATCH = 1 << 18
MAX_PADDING_RATIO = 1.4


def solve_from_ratings(
    entries: np.ndarray, factors: np.ndarray, ridge: np.ndarray, warm_start: np.ndarray
) -> np.ndarray:
    """Solve for the factor vector of every owner in ``entries``.

    ``ridge`` and ``warm_start`` (the initial mask of free components) have one row per owner. Owners without ratings
    get a zero vector.
    """
    return solve_batches(_iter_padded_batches(entries, factors), ridge, warm_start)


def solve_batches(
    batches: Iterable[tuple], ridge: np.ndarray, warm_start: np.ndarray
) -> np.ndarray:
    """Like :func:`solve_from_ratings`, for batches of owners with factors and ratings scaled by ``sqrt(weight)``."""
    solutions = np.zeros(warm_start.shape, np.float32)
    for owners, fixed, rating in batches:
        if fixed.shape[1] < fixed.shape[2]:
            solutions[owners] = _solve_dual(
                fixed, rating, ridge[owners], warm_start[owners]
            )
        else:
            solutions[owners] = _solve_primal(
                *compute_gram_and_rhs(fixed, rating), ridge[owners], warm_start[owners]
            )
    return solutions


def normal_equations(
    entries: np.ndarray, factors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of owners with their augmented matrices ``[sum(v v') | sum(rating * v)]``.

    The matrices are additive, so partial results from separate sets of ratings can be summed.
    """
    for owners, fixed, rating in _iter_padded_batches(entries, factors):
        yield owners, np.dstack(compute_gram_and_rhs(fixed, rating))


def solve_equations(
    equations: np.ndarray, ridge: np.ndarray, warm_start: np.ndarray | None = None
) -> np.ndarray:
    """Return the non-negative solutions for a batch of aggregated :func:`normal_equations`."""
    gram = equations[:, :, :-1]
    rhs = equations[:, :, -1]
    return _solve_primal(
        gram, rhs, ridge, np.ones(rhs.shape, bool) if warm_start is None else warm_start
    )


def compute_gram_and_rhs(
    fixed: np.ndarray, rating: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix ``sum(v v')`` and right-hand side ``sum(rating * v)`` for each owner in a batch."""
    return fixed.mT @ fixed, (rating[:, None, :] @ fixed)[:, 0]


def stack_cells(
    owner_idx: np.ndarray, rank: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of owners with similar rating counts, with each owner's positions in the sorted ``owner_idx``.

    Positions are padded with -1 to a common length, so NumPy can process a whole batch in one vectorized call.
    """
    counts = np.bincount(owner_idx)
    starts = np.cumsum(counts) - counts
    sorted_owners = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]
    sorted_counts, pos = counts[sorted_owners], 0
    while pos < len(sorted_owners):
        max_width = int(sorted_counts[pos] * MAX_PADDING_RATIO)
        end = min(
            np.searchsorted(sorted_counts, max_width, side="right"),
            pos + max(1, VALUES_PER_BATCH // (max_width * rank)),
        )
        owners = sorted_owners[pos:end]
        offsets = np.arange(sorted_counts[end - 1])
        yield owners, np.where(
            offsets < counts[owners, None], starts[owners, None] + offsets, -1
        )
        pos = end


def _solve_primal(
    gram: np.ndarray, rhs: np.ndarray, ridge: np.ndarray, warm_start: np.ndarray
) -> np.ndarray:
    hessian_diag = _diagonal(gram) + ridge[:, None]

    def solve_subproblem(rows, free):
        batch_gram, active = gram[rows], np.nonzero(~free)
        lhs = batch_gram.copy()
        lhs[active] = lhs.mT[active] = 0
        x = _solve_ridge(lhs, ridge[rows], rhs[rows] * free)
        x[active] = (
            rhs[rows][active] - np.vecdot(batch_gram[active], x[active[0]])
        ) / hessian_diag[rows][active]
        return x

    return _run_block_pivoting(solve_subproblem, warm_start)


def _solve_dual(
    fixed: np.ndarray, rating: np.ndarray, ridge: np.ndarray, warm_start: np.ndarray
) -> np.ndarray:
    """Solve the dual form, which has one unknown per rating and is smaller for owners with few ratings."""

    def solve_subproblem(rows, free):
        batch_factors = fixed[rows]
        masked = batch_factors.copy()
        masked.mT[np.divmod(np.flatnonzero(~free), free.shape[1])] = 0
        return (
            _solve_ridge(masked @ batch_factors.mT, ridge[rows], rating[rows])[
                :, None, :
            ]
            @ batch_factors
        )[:, 0]

    return _run_block_pivoting(solve_subproblem, warm_start)


def _run_block_pivoting(
    solve_subproblem: Callable[..., np.ndarray], warm_start: np.ndarray
) -> np.ndarray:
    """Update each problem's free set until the optimality (KKT) conditions hold.

    ``solve_subproblem`` returns the value of each free component and the scaled negative gradient of each component
    constrained to zero.
    """
    n_problems, rank = warm_start.shape
    solutions = solve_subproblem(slice(None), warm_start)
    rows = np.arange(n_problems)
    free = warm_start
    candidate = solutions
    min_infeasible = np.full(n_problems, rank + 1)
    retries = np.zeros(n_problems, int)
    for _ in range(MAX_PIVOTS_PER_COMPONENT * rank):
        tolerance = SIGN_TOLERANCE * np.maximum(candidate.max(axis=1, keepdims=True), 1)
        infeasible = free & (candidate < -tolerance) | ~free & (candidate > tolerance)
        if not infeasible.any():
            return np.maximum(solutions, 0, out=solutions)
        unconverged = np.flatnonzero(infeasible.any(axis=1))
        rows = rows[unconverged]
        infeasible = infeasible[unconverged]
        n_infeasible = infeasible.sum(axis=1)
        retries = np.where(
            n_infeasible < min_infeasible[unconverged], 0, retries[unconverged] + 1
        )
        min_infeasible = np.minimum(min_infeasible[unconverged], n_infeasible)
        # Exchanging all infeasible components at once can cycle; exchanging only the first cannot.
        cycling = retries > FULL_EXCHANGE_RETRIES
        infeasible[cycling] &= infeasible[cycling].cumsum(axis=1) == 1
        free = free[unconverged] ^ infeasible
        solutions[rows] = candidate = solve_subproblem(rows, free)
    raise ArithmeticError(
        f"{len(rows)} non-negative least-squares problems did not settle. Raise the regularisation."
    )


def _solve_ridge(lhs: np.ndarray, ridge: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Add the ridge penalty to the diagonal in place and solve.

    The relative term keeps the system non-singular when very large ratings make the penalty negligible.
    """
    diagonal = _diagonal(lhs)
    diagonal += ridge[:, None] + MIN_RELATIVE_RIDGE * diagonal
    if lhs.shape[1] == 1:
        return rhs / diagonal
    return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]


def _diagonal(matrices: np.ndarray) -> np.ndarray:
    return np.einsum("nii->ni", matrices)


def _iter_padded_batches(
    entries: np.ndarray, factors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of owners with their fixed factors and ratings, scaled by ``sqrt(weight)`` and zero-padded.

    Factors are cast to float64 one batch at a time to avoid allocating and randomly accessing a full float64 copy.
    """
    rank = factors.shape[1]
    padded = np.vstack([factors, np.zeros(rank, factors.dtype)])
    other_idx = np.append(entries["other"], len(factors))
    scale = np.sqrt(np.append(entries["weight"], 1.0))
    rating = np.append(entries["rating"], 0.0) * scale
    for owners, entry_idx in stack_cells(entries["owner"], rank):
        fixed = np.asarray(padded.take(other_idx[entry_idx], axis=0), np.float64)
        weighted = np.nonzero(scale[entry_idx] != 1)
        fixed[weighted] *= scale[entry_idx[weighted], None]
        yield owners, fixed, rating[entry_idx]
