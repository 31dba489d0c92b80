"""One alternating least squares (ALS) iteration over user blocks, with all movie factors available to every task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import from_matrix, to_matrix
from reelwise.kernels.half_round import solve_aggregated_equations
from reelwise.kernels.nnls import solve_batches, stack_cells, compute_gram_and_rhs

# Arrays that store a block's ratings in solve order for one side (user or movie). Each is cached as raw bytes, which
# Spark passes to Python in a single copy. ``counts`` has one row per data split (``part``), and ``scale`` is stored
# only for the indices listed in ``weighted``.
LAYOUT_DTYPES = {
    "owners": np.int32,
    "shapes": np.int64,
    "counts": np.int64,
    "other": np.int32,
    "part": np.uint16,
    "rating": np.float32,
    "weighted": np.int32,
    "scale": np.float64,
}
HISTORY_SCHEMA = ", ".join(
    [
        "user_id binary",
        *(
            f"{side}_{name} binary"
            for side in ("user", "movie")
            for name in LAYOUT_DTYPES
        ),
    ]
)
USER_COLUMNS = ["user_id", *(f"user_{name}" for name in LAYOUT_DTYPES)]
MOVIE_SUMS_SCHEMA = "fit int, id bigint, n_ratings bigint, equations array<double>"
VECTOR_SCHEMA = "fit int, id bigint, n_ratings bigint, features array<float>"

# One tuple per fit: regularisation parameter, mask of the splits it trains on, and movie factors in catalog order.
Models = Sequence[tuple[float, np.ndarray, np.ndarray]]


def pack_histories(
    ratings: pa.Table, catalog: np.ndarray, parts: np.ndarray, rank: int
) -> pa.Table:
    """Pack a block's ratings into one row with the ``LAYOUT_DTYPES`` arrays of both sides, for reuse across iterations.

    Movie ids and splits are encoded as indices into the ascending ``catalog`` and ``parts`` arrays.
    """
    # A block arrives as many chunks, which Arrow would sort separately and then merge at several times the cost.
    ratings = ratings.combine_chunks()
    ratings = ratings.sort_by(
        [(name, "ascending") for name in ("user_id", "movie_id", "rating", "weight")]
    )
    ids, user_idx = np.unique(ratings["user_id"].to_numpy(), return_inverse=True)
    movie_idx = pc.index_in(ratings["movie_id"], pa.array(catalog)).to_numpy()
    part_idx = np.searchsorted(parts, ratings["part"].to_numpy())
    columns = {"user_id": ids}
    for side, owner_idx, other_idx, size in (
        ("user", user_idx, movie_idx, len(ids)),
        ("movie", movie_idx, user_idx, len(catalog)),
    ):
        order = np.argsort(owner_idx.astype(np.min_scalar_type(size)), kind="stable")
        owners, batch_indices = zip(*stack_cells(owner_idx[order], rank))
        rating_idx = np.append(order, -1)[np.concatenate(batch_indices, axis=None)]
        weight = np.append(ratings["weight"].to_numpy(), 1)[rating_idx]
        layout = {
            "owners": np.concatenate(owners),
            "shapes": [batch.shape for batch in batch_indices],
            "counts": np.bincount(
                part_idx * size + owner_idx, ratings["n"].to_numpy(), len(parts) * size
            ),
            "other": np.append(other_idx, -1)[rating_idx],
            "part": part_idx[rating_idx],
            "rating": np.append(ratings["rating"].to_numpy(), 0)[rating_idx],
            "weighted": np.flatnonzero(weight != 1),
            "scale": np.sqrt(weight[weight != 1]),
        }
        columns |= {
            f"{side}_{name}": np.asarray(layout[name], dtype)
            for name, dtype in LAYOUT_DTYPES.items()
        }
    return pa.table(
        {
            name: pa.array([values.tobytes()], pa.binary())
            for name, values in columns.items()
        }
    )


def user_vectors(
    batches: Iterable[pa.RecordBatch], models: Models, implicit: bool
) -> Iterator[pa.RecordBatch]:
    """Solve for the user factors of each block, yielding one record batch per block and fit."""
    for ids, user_layout in _iter_blocks(batches, "user"):
        for fit, model in enumerate(models):
            n_ratings, user_factors = _solve_users(user_layout, *model, implicit)
            yield _to_record_batch(fit, ids, n_ratings, features=user_factors).filter(
                n_ratings > 0
            )


def movie_sums(
    batches: Iterable[pa.RecordBatch],
    models: Models,
    implicit: bool,
    catalog: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of each movie's normal equations (upper triangle) from the blocks' :func:`user_vectors`."""
    partial_sums = [
        np.zeros((*movies.shape, movies.shape[1] + 1)) for *_, movies in models
    ]
    counts = np.zeros((len(models), len(catalog)))
    for _, user_layout, movie_layout in _iter_blocks(batches, "user", "movie"):
        for fit, (reg_param, train_mask, movies) in enumerate(models):
            _, user_factors = _solve_users(
                user_layout, reg_param, train_mask, movies, implicit
            )
            counts[fit] += _count_ratings(movie_layout, train_mask)
            for rows, fixed_factors, ratings in _iter_padded_batches(
                movie_layout, train_mask, user_factors
            ):
                partial_sums[fit][rows] += np.dstack(
                    compute_gram_and_rhs(fixed_factors, ratings)
                )
            if implicit:
                partial_sums[fit][:, :, :-1] += user_factors.T @ user_factors.astype(
                    np.float64
                )
    for fit, (equations, n_ratings) in enumerate(zip(partial_sums, counts)):
        if n_ratings.any():
            row, column = np.triu_indices(equations.shape[1], m=equations.shape[2])
            rows = _to_record_batch(
                fit, catalog, n_ratings, equations=equations[:, row, column]
            )
            yield rows if implicit else rows.filter(n_ratings > 0)


def solve_movie_vectors(
    partial_sums: pa.Table, reg_params: Sequence[float], implicit: bool
) -> pa.Table:
    """Aggregate all :func:`movie_sums` for a subset of one fit's movies and solve for their factors."""
    fit = partial_sums["fit"][0].as_py()
    partial_sums = partial_sums.sort_by("id")
    ids, starts = np.unique(partial_sums["id"].to_numpy(), return_index=True)
    n_ratings = np.add.reduceat(partial_sums["n_ratings"].to_numpy(), starts)
    upper = np.add.reduceat(to_matrix(partial_sums["equations"]), starts)
    # The upper triangle and the right-hand side together have rank * (rank + 3) / 2 values.
    rank = (math.isqrt(8 * upper.shape[1] + 9) - 3) // 2
    row, column = np.triu_indices(rank, m=rank + 1)
    symmetric = np.zeros((len(ids), rank + 1, rank + 1))
    symmetric[:, row, column] = symmetric[:, column, row] = upper
    # For implicit feedback, the partial sums already include the global Gram matrix.
    global_gram = np.zeros((rank, rank)) if implicit else None
    factors = solve_aggregated_equations(
        symmetric[:, :rank], n_ratings * reg_params[fit], global_gram
    )
    return pa.Table.from_batches(
        [_to_record_batch(fit, ids, n_ratings, features=factors.astype(np.float32))]
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch], *sides: str) -> Iterator[tuple]:
    """Yield each block's user ids and its layout for each of ``sides``, as zero-copy views of the batch."""
    for batch, row in ((batch, row) for batch in batches for row in range(len(batch))):
        layouts = [
            {
                name: np.frombuffer(batch[f"{side}_{name}"][row].as_buffer(), dtype)
                for name, dtype in LAYOUT_DTYPES.items()
            }
            for side in sides
        ]
        yield np.frombuffer(batch["user_id"][row].as_buffer(), np.int64), *layouts


def _solve_users(
    layout: dict,
    reg_param: float,
    train_mask: np.ndarray,
    movies: np.ndarray,
    implicit: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each user's rating count and factor vector for one fit. Users without ratings get a zero vector."""
    n_ratings = _count_ratings(layout, train_mask)
    batches = _iter_padded_batches(layout, train_mask, movies)
    shape = (len(n_ratings), movies.shape[1])
    ridge = np.maximum(n_ratings, 1) * reg_param
    if not implicit:
        return n_ratings, solve_batches(batches, ridge, np.ones(shape, bool))
    user_factors = np.zeros(shape, np.float32)
    global_gram = movies.T @ movies.astype(np.float64)
    for rows, fixed_factors, ratings in batches:
        user_factors[rows] = solve_aggregated_equations(
            np.dstack(compute_gram_and_rhs(fixed_factors, ratings)),
            ridge[rows],
            global_gram,
        )
    return n_ratings, user_factors


def _count_ratings(layout: dict, train_mask: np.ndarray) -> np.ndarray:
    return layout["counts"].reshape(len(train_mask), -1)[train_mask].sum(axis=0)


def _iter_padded_batches(
    layout: dict, train_mask: np.ndarray, factors: np.ndarray
) -> Iterator[tuple]:
    """Yield each batch's owner indices, fixed factors and ratings. Padding and held-out entries get a zero vector."""
    padded = np.vstack([factors, np.zeros(factors.shape[1])])
    weighted_idx = layout["weighted"]
    other_idx = (
        layout["other"]
        if train_mask.all()
        else np.where(train_mask.take(layout["part"]), layout["other"], -1)
    )
    owner_start, start = 0, 0
    for count, width in layout["shapes"].reshape(-1, 2):
        end = start + count * width
        fixed_factors = padded.take(other_idx[start:end], axis=0)
        weight_slice = slice(*np.searchsorted(weighted_idx, np.int32([start, end])))
        fixed_factors[weighted_idx[weight_slice] - start] *= layout["scale"][
            weight_slice, None
        ]
        owners = layout["owners"][owner_start : owner_start + count]
        ratings = layout["rating"][start:end].astype(np.float64)
        ratings[weighted_idx[weight_slice] - start] *= layout["scale"][weight_slice]
        yield owners, fixed_factors.reshape(count, width, -1), ratings.reshape(
            count, width
        )
        owner_start, start = owner_start + count, end


def _to_record_batch(
    fit: int, ids: np.ndarray, n_ratings: np.ndarray, **matrices: np.ndarray
) -> pa.RecordBatch:
    scalar_columns = {
        "fit": np.full(len(ids), fit, np.int32),
        "id": ids,
        "n_ratings": n_ratings.astype(np.int64),
    }
    return pa.record_batch(
        scalar_columns
        | {name: from_matrix(matrix) for name, matrix in matrices.items()}
    )
