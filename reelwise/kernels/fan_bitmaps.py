"""Itemset support counting within one block of users, using a bitmap of the users who like each movie."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import from_matrix

WORDS_PER_BATCH = 1 << 16
BITMAP_SCHEMA = "block int, movie_id bigint, fans array<bigint>"
SUPPORT_SCHEMA = "movies array<bigint>, support bigint"


def fan_bitmaps(likes: pa.Table) -> pa.Table:
    """Build one bitmap per movie, with one bit per user, from the ``user_id, movie_id`` rows of a ``block``."""
    user_ids, user_idx = np.unique(likes["user_id"].to_numpy(), return_inverse=True)
    movie_ids, movie_idx = np.unique(likes["movie_id"].to_numpy(), return_inverse=True)
    words = np.zeros((len(movie_ids), len(user_ids) // 64 + 1), np.int64)
    np.bitwise_or.at(words, (movie_idx, user_idx // 64), 1 << user_idx % 64)
    return pa.table(
        {
            "block": likes["block"][: len(movie_ids)],
            "movie_id": movie_ids,
            "fans": from_matrix(words),
        }
    )


def count_supports(candidates: pa.Table, bitmaps: pa.Table) -> pa.Table:
    """Count the ``support`` of each equal-length itemset in ``movies``, omitting itemsets with zero support."""
    itemsets = candidates["movies"].combine_chunks()
    support = np.zeros(len(itemsets), np.int64)
    if len(itemsets) and len(bitmaps):
        words = (
            pc.list_flatten(bitmaps["fans"])
            .to_numpy()
            .view(np.uint64)
            .reshape(len(bitmaps), -1)
        )
        words = np.vstack([words, np.zeros_like(words[0])])
        rows = pc.index_in(
            itemsets.flatten(), bitmaps["movie_id"].combine_chunks()
        ).fill_null(len(bitmaps))
        rows = rows.to_numpy().reshape(len(itemsets), -1)
        batch_size = max(1, WORDS_PER_BATCH // words.shape[1])
        for start in range(0, len(itemsets), batch_size):
            intersection = np.bitwise_and.reduce(
                words[rows[start : start + batch_size].T]
            )
            support[start : start + batch_size] = np.bitwise_count(intersection).sum(
                axis=1
            )
    return pa.table({"movies": itemsets, "support": support}).filter(support > 0)
