"""One half-iteration of alternating least squares (ALS) for a block of users or movies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import from_matrix, pack_rows, to_matrix, unpack_rows
from reelwise.kernels.nnls import (
    RATING_DTYPE,
    normal_equations,
    solve_equations,
    solve_from_ratings,
)

METADATA_COLUMNS = ["fit", "side", "id", "home", "needed_by", "n_ratings", "ridge"]
GRAM_ENTRY_SCHEMA = "place int, value double"


def solve_block(
    rating_lists: pa.Table,
    factors: pa.Table,
    schema: pa.Schema,
    background: np.ndarray | None,
) -> pa.Table:
    """Solve for the factors of ``rating_lists`` and pass through the fixed ``factors`` whose ``home`` is this block.

    A list that holds only part of an id's ratings yields partial normal ``equations`` instead. The previous factors
    are only used to warm-start the solver's active set. See :func:`solve_aggregated_equations` for ``background``.

    Binary ``features`` are only meant for the next half-iteration: updated factors are stored as raw bytes, and fixed
    factors as a bitmask of their positive components.
    """
    rating_lists = _flatten_structs(rating_lists)
    factors = _flatten_structs(factors)
    fixed = factors.filter(factors["is_fixed"])
    previous = factors.filter(pc.invert(factors["is_fixed"]))
    if not len(fixed):
        return schema.empty_table()
    matrix = (
        unpack_rows(fixed["features"], np.float32)
        if _is_packed(fixed.schema)
        else to_matrix(fixed["features"])
    )
    is_local = pc.equal(fixed["home"], fixed["block"]).to_numpy()
    local_features = (
        pack_rows(np.packbits(matrix[is_local] > 0, axis=1))
        if _is_packed(schema)
        else from_matrix(matrix[is_local])
    )
    passthrough = (
        fixed.drop_columns("features")
        .filter(is_local)
        .append_column("features", local_features)
    )
    if not len(rating_lists):
        return _conform_to_schema(passthrough, schema)
    ridge = rating_lists["ridge"].to_numpy()
    is_partial = rating_lists["is_piece"].to_numpy()
    other_id, rating, weight = pc.list_flatten(rating_lists["cells"]).flatten()
    owner_idx = np.repeat(
        np.arange(len(rating_lists)),
        pc.list_value_length(rating_lists["cells"]).to_numpy(),
    )
    other_idx = pc.index_in(other_id, fixed["id"].combine_chunks())
    entries = np.rec.fromarrays(
        [owner_idx, *(column.to_numpy() for column in (other_idx, rating, weight))],
        RATING_DTYPE,
    )
    complete_entries = entries.compress(~is_partial[owner_idx])
    partial_entries = entries.compress(is_partial[owner_idx])

    if background is None:
        was_positive = _positive_mask(previous, matrix.shape[1])
        warm_start = was_positive[
            pc.index_in(rating_lists["id"], previous["id"].combine_chunks())
            .fill_null(0)
            .to_numpy()
        ]
        solutions = solve_from_ratings(complete_entries, matrix, ridge, warm_start)
    else:
        solutions = np.zeros((len(rating_lists), matrix.shape[1]), np.float32)
        for rows, equations in normal_equations(complete_entries, matrix):
            solutions[rows] = solve_aggregated_equations(
                equations, ridge[rows], background
            )

    metadata = rating_lists.select(METADATA_COLUMNS)
    features = pack_rows(solutions) if _is_packed(schema) else from_matrix(solutions)
    results = [
        passthrough,
        metadata.append_column("features", features).filter(~is_partial),
    ]
    for rows, equations in normal_equations(partial_entries, matrix):
        results.append(
            metadata.take(rows).append_column(
                "equations", from_matrix(equations.reshape(len(rows), -1))
            )
        )
    return pa.concat_tables(_conform_to_schema(table, schema) for table in results)


def solve_pieces(
    batches: Iterable[pa.RecordBatch], background: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Incrementally sum the partial ``equations`` of each hot key, then solve them. Solved rows pass through."""
    totals = {}
    for batch in batches:
        yield batch.filter(batch["equations"].is_null())
        for row in batch.filter(batch["equations"].is_valid()).to_pylist():
            total = totals.setdefault(
                (row["fit"], row["id"]),
                row | {"n_ratings": 0, "ridge": 0, "equations": 0},
            )
            for name in ("n_ratings", "ridge", "equations"):
                total[name] = np.add(total[name], row[name])
    for total in totals.values():
        equations = total.pop("equations")
        augmented = equations.reshape(1, int(len(equations) ** 0.5), -1)
        vector = solve_aggregated_equations(
            augmented, np.array([total["ridge"]]), background
        )[0].astype(np.float32)
        total["features"] = vector.tobytes() if _is_packed(batch.schema) else vector
        yield pa.RecordBatch.from_pylist([total], batch.schema)


def solve_aggregated_equations(
    equations: np.ndarray, ridge: np.ndarray, background: np.ndarray | None
) -> np.ndarray:
    """Solve a batch of aggregated normal equations.

    Solutions are non-negative by default. If ``background``, the Gram matrix term added by implicit feedback, is
    given, they are unconstrained.
    """
    if background is None:
        return solve_equations(equations, ridge)
    lhs = (
        equations[:, :, :-1]
        + background
        + ridge[:, None, None] * np.eye(len(background))
    )
    return np.linalg.solve(lhs, equations[:, :, -1:])[:, :, 0]


def gram_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix ``sum(v v')`` of each batch's ``features``, flattened to one row per entry."""
    for batch in batches:
        matrix = to_matrix(batch["features"])
        values = (matrix.T @ matrix).ravel()
        yield pa.record_batch(
            {"place": np.arange(len(values), dtype=np.int32), "value": values}
        )


def _is_packed(schema: pa.Schema) -> bool:
    return not pa.types.is_nested(schema.field("features").type)


def _positive_mask(factors: pa.Table, rank: int) -> np.ndarray:
    if not len(factors):
        return np.ones((1, rank), bool)
    if _is_packed(factors.schema):
        return np.unpackbits(
            unpack_rows(factors["features"], np.uint8), axis=1, count=rank
        ).view(bool)
    return to_matrix(factors["features"]) > 0


def _flatten_structs(table: pa.Table) -> pa.Table:
    flattened = table.flatten()
    return flattened.rename_columns(
        [name.rpartition(".")[2] for name in flattened.column_names]
    )


def _conform_to_schema(table: pa.Table, schema: pa.Schema) -> pa.Table:
    columns = [
        table[f.name] if f.name in table.column_names else pa.nulls(len(table), f.type)
        for f in schema
    ]
    return pa.table(columns, schema=schema)
