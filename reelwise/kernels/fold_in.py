"""Per-task kernels for fold-in, which solves for vectors against fixed factors.

A Spark group-by aggregates the partial sums between the two steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelwise.kernels.arrays import from_matrix, to_matrix
from reelwise.kernels.nnls import RATING_DTYPE, normal_equations, solve_equations

PARTIAL_SUMS_SCHEMA = (
    "id bigint, n_ratings bigint, total_sq double, equations array<double>"
)
SOLUTION_SCHEMA = "id bigint, n_ratings bigint, features array<double>, loss double"


def sum_equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute partial normal equations per id for each batch of ``id, rating, features`` rows sorted by id."""
    for batch in batches:
        ids, owner_idx, counts = np.unique(
            batch["id"].to_numpy(), return_inverse=True, return_counts=True
        )
        ratings = batch["rating"].to_numpy()
        n_rows = len(batch)
        entries = np.rec.fromarrays(
            [owner_idx, np.arange(n_rows), ratings, np.ones(n_rows)], RATING_DTYPE
        )
        total_sq = np.bincount(owner_idx, ratings**2)
        for rows, equations in normal_equations(entries, to_matrix(batch["features"])):
            partial_sums = {
                "total_sq": total_sq[rows],
                "equations": from_matrix(equations.reshape(len(rows), -1)),
            }
            yield pa.record_batch(
                {"id": ids[rows], "n_ratings": counts[rows], **partial_sums}
            )


def solve_anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve aggregated normal equations with penalty ``ridge * |x - anchor|^2`` and report the minimum mean loss."""
    for batch in batches:
        anchor = to_matrix(batch["anchor"])
        ridge = batch["ridge"].to_numpy()
        equations = to_matrix(batch["equations"]).reshape(*anchor.shape, -1)
        equations[:, :, -1] += ridge[:, None] * anchor
        vectors = solve_equations(equations, ridge)
        loss_at_zero = batch["total_sq"].to_numpy() + ridge * np.vecdot(anchor, anchor)
        loss = (loss_at_zero - np.vecdot(vectors, equations[:, :, -1])) / batch[
            "n_ratings"
        ].to_numpy()
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_ratings": batch["n_ratings"],
                "features": from_matrix(vectors),
                "loss": loss,
            }
        )
