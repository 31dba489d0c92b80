"""Shingle sets stored as sorted hash arrays, their bitmap signatures, and the Jaccard similarity join within a tile."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.words import (
    CASE_FOLDED_TABLE,
    SpanHasher,
    TokenizedTexts,
    expand_group_indices,
)

FREQUENCY_BUCKETS = 1 << 20
BITS_PER_SHINGLE = 2
SHINGLES_PER_EXTRA_PREFIX_ITEM = 50


def shingle_sets(texts: Sequence[bytes | None], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text shorter than ``width`` words produces a single shingle, and a text with no words produces an empty set.
    """
    words = TokenizedTexts(texts, CASE_FOLDED_TABLE)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    row, offset = expand_group_indices(counts)
    first = words.bounds[row] + offset
    shingles = SpanHasher(words.hashes()).of(
        first, np.minimum(first + width, words.bounds[row + 1])
    )
    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        shingles[start:end].sort()
    distinct_idx = np.flatnonzero((offset == 0) | (shingles != np.roll(shingles, 1)))
    return np.split(shingles[distinct_idx], np.searchsorted(distinct_idx, ends[:-1]))


def repeated_shingles(block: pa.RecordBatch, width: int) -> dict[str, np.ndarray]:
    """Count shingle repeats across the distinct texts in a block, grouped into a fixed number of hash buckets."""
    shingles = np.sort(
        np.concatenate(shingle_sets(block["text"].unique().to_pylist(), width))
    )
    buckets, counts = np.unique(
        shingles[1:][shingles[1:] == shingles[:-1]] % FREQUENCY_BUCKETS,
        return_counts=True,
    )
    return {"slot": buckets, "repeats": counts}


def profiles(
    block: pa.RecordBatch, width: int, threshold: Fraction, frequencies: np.ndarray
) -> dict[str, Sequence]:
    """Compute each shingle set's size, digest, bitmap and prefix (its rarest shingles, for prefix filtering).

    The prefix is long enough to contain the first shingle that the set shares with any similar set, plus one more
    shared shingle for every ``SHINGLES_PER_EXTRA_PREFIX_ITEM`` shingles in the set.
    """
    sets = shingle_sets(block["text"].to_pylist(), width)
    rarest_first = (
        hashes[np.argsort(frequencies[hashes & (FREQUENCY_BUCKETS - 1)], kind="stable")]
        for hashes in sets
    )
    return {
        "doc_id": block["doc_id"],
        "n_shingles": [len(hashes) for hashes in sets],
        "digest": [hashlib.blake2b(hashes, digest_size=16).digest() for hashes in sets],
        "bitmap": [bitmap(hashes) for hashes in sets],
        "prefix": [
            hashes[: _prefix_length(len(hashes), threshold)] for hashes in rarest_first
        ],
    }


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature of power-of-two length in which each shingle toggles one bit.

    Shared shingles cancel out when two bitmaps are XORed.
    """
    n_bits = max(64, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    return np.packbits(
        np.bincount((shingles >> 20) & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def find_candidate_pairs(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with the candidate rows that pass the size and bitmap filters, closest bitmap first.

    Each bit that differs between two bitmaps implies a shingle that is in only one of the sets, so the Hamming
    distance gives an upper bound on their overlap.
    """
    sizes = tile["n_shingles"].to_numpy()
    is_home = tile["is_home"].to_numpy()
    is_probe = tile["is_row"].to_numpy()
    is_self_join = tile["meets_own"].to_numpy()
    bitmaps = [np.frombuffer(raw, np.uint64) for raw in tile["bitmap"].to_pylist()]
    min_length = min(map(len, bitmaps))
    folded = np.array(
        [np.bitwise_xor.reduce(bits.reshape(-1, min_length)) for bits in bitmaps]
    )
    indices = np.arange(len(sizes))
    for row in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            (~is_probe | is_self_join & (indices > row)) & (is_home | is_home[row])
        )
        size_sum = sizes[row] + sizes[candidates]
        distances = np.bitwise_count(folded[candidates] ^ folded[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sum - distances) // 2, np.minimum(sizes[row], sizes[candidates])
        )
        passing_idx = np.flatnonzero(_meets_threshold(max_overlap, size_sum, threshold))
        if len(passing_idx):
            yield row, candidates[passing_idx[np.argsort(distances[passing_idx])]]


def rows_with_partners(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Filter a tile to the rows that appear in a candidate pair, since only their texts need to be fetched."""
    is_candidate = np.zeros(len(tile), bool)
    for row, candidates in find_candidate_pairs(tile, threshold):
        is_candidate[row] = is_candidate[candidates] = True
    return tile.filter(is_candidate)


def all_links(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return an edge for every pair assigned to this tile that meets the Jaccard similarity threshold."""
    sets = shingle_sets(tile["text"].to_pylist(), width)
    ids = tile["doc_id"].to_pylist()
    edges = []
    for row, candidates in find_candidate_pairs(tile, threshold):
        for candidate in candidates:
            overlap, size_sum = _overlap(sets[row], sets[candidate])
            if _meets_threshold(overlap, size_sum, threshold):
                low, high = sorted((ids[row], ids[candidate]))
                edges.append(
                    {
                        "low": low,
                        "high": high,
                        "jaccard": overlap / (size_sum - overlap),
                    }
                )
    return pa.Table.from_pylist(
        edges,
        pa.schema({"low": pa.int64(), "high": pa.int64(), "jaccard": pa.float64()}),
    )


def spanning_links(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return an edge from each row to the minimum id of its connected component in the tile, omitting self-loops.

    Rows that are already in the same component are not compared.
    """
    sets = shingle_sets(tile["text"].to_pylist(), width)
    ids = tile["doc_id"].to_numpy()
    component_ids = ids.copy()
    for row, candidates in find_candidate_pairs(tile, threshold):
        for candidate in candidates[component_ids[candidates] != component_ids[row]]:
            low, high = sorted((component_ids[row], component_ids[candidate]))
            if low != high and _meets_threshold(
                *_overlap(sets[row], sets[candidate]), threshold
            ):
                component_ids[component_ids == high] = low
    return pa.table({"high": ids, "low": component_ids}).filter(ids != component_ids)


def _prefix_length(size: int, threshold: Fraction) -> int:
    return (
        size - math.ceil(threshold * size) + 1 + size // SHINGLES_PER_EXTRA_PREFIX_ITEM
    )


def _overlap(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Return the exact intersection size of two sorted arrays and the sum of their sizes."""
    return np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    ), len(left) + len(right)


def _meets_threshold(overlap, size_sum, threshold: Fraction):
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)
