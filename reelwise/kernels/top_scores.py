"""Top-k item selection per query within one tile of the query-by-item score matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import to_matrix

QUERY, ITEM, EXCLUDED = 0, 1, 2
SCORES_PER_BATCH = 1 << 18
MIN_GROUPS, GROUPS_PER_MATCH = 256, 8
MATCH_TYPE = pa.struct([("item_id", pa.int64()), ("score", pa.float64())])
TOP_K_SCHEMA = pa.schema([("query_id", pa.int64()), ("matches", pa.list_(MATCH_TYPE))])


def top_k_in_tile(k: int, decimals: int | None, tile: pa.Table) -> pa.Table:
    """Return the top ``k`` items per query by descending dot product, breaking ties by lowest id.

    ``tile`` has columns ``role, id, features, excluded``. Each row is a query, an item, or a query's exclusion list.
    If ``decimals`` is set, scores are rounded for ranking but returned unrounded.
    """
    role = tile["role"].to_numpy()
    queries = tile.filter(role == QUERY).sort_by("id")
    items = tile.filter(role == ITEM).sort_by("id")
    if not len(queries) or not len(items):
        return TOP_K_SCHEMA.empty_table()
    query_ids = queries["id"].to_numpy()
    item_ids = items["id"].to_numpy()
    excluded = _excluded_flat_indices(
        tile.filter(role == EXCLUDED), query_ids, item_ids
    )
    batches = _iter_top_k_batches(
        to_matrix(queries["features"]),
        to_matrix(items["features"]),
        excluded,
        k,
        decimals,
    )
    columns, scores = map(np.concatenate, zip(*batches))
    is_valid = scores > -np.inf
    matches = pa.StructArray.from_arrays(
        [item_ids[columns[is_valid]], scores[is_valid]], fields=list(MATCH_TYPE)
    )
    offsets = np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32)
    return pa.table(
        [query_ids, pa.ListArray.from_arrays(offsets, matches)], schema=TOP_K_SCHEMA
    )


def _excluded_flat_indices(
    exclusions: pa.Table, query_ids: np.ndarray, item_ids: np.ndarray
) -> np.ndarray:
    """Return the sorted indices of excluded pairs in the flattened score matrix, ignoring unknown ids."""
    queries = np.repeat(
        exclusions["id"].to_numpy(),
        pc.list_value_length(exclusions["excluded"]).to_numpy(),
    )
    items = pc.list_flatten(exclusions["excluded"]).to_numpy()
    in_tile = np.isin(queries, query_ids) & np.isin(items, item_ids)
    return np.sort(
        np.searchsorted(query_ids, queries[in_tile]) * len(item_ids)
        + np.searchsorted(item_ids, items[in_tile])
    )


def _iter_top_k_batches(
    queries, items, excluded, k, decimals
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield top-k column indices and scores, scoring queries in small batches that fit in the CPU cache."""
    n_items = len(items)
    items_t = np.ascontiguousarray(items.T)
    batch_size = max(1, SCORES_PER_BATCH // n_items)
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ items_t
        lo, hi = np.searchsorted(
            excluded, [start * n_items, (start + batch_size) * n_items]
        )
        scores.ravel()[excluded[lo:hi] - start * n_items] = -np.inf
        sort_keys = (
            scores if decimals is None else np.floor(scores * 10.0**decimals + 0.5)
        )
        columns = _top_k_indices(sort_keys, min(k, n_items))
        yield columns, np.take_along_axis(scores, columns, axis=1)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` largest values, largest first, breaking ties by lowest index."""
    rows, columns = np.divmod(
        np.flatnonzero(values >= _top_k_threshold(values, k)), values.shape[1]
    )
    order = np.lexsort((-values[rows, columns], rows))
    starts = np.searchsorted(rows, np.arange(len(values)))
    return columns[order[starts[:, None] + np.arange(k)]]


def _top_k_threshold(values: np.ndarray, k: int) -> np.ndarray:
    """Return a per-row threshold that ``k`` or slightly more values reach.

    A lower bound on the k-th largest value is sufficient, so only the maximum of each group of columns is ranked.
    """
    n_groups = max(MIN_GROUPS, GROUPS_PER_MATCH * k)
    if (group_size := values.shape[1] // n_groups) > 1:
        values = (
            values[:, : group_size * n_groups]
            .reshape(len(values), group_size, n_groups)
            .max(axis=1)
        )
    return np.partition(values, -k, axis=1)[:, -k, None]
