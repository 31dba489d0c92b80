"""Split a corpus into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Rows are sorted by text hash, then by id hash. This randomizes the corpus order while keeping identical texts adjacent,
so they are split across shards only when balancing requires it. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from reelwise.llm.expressions import bisect_right_column, long_array
from reelwise.session import get_shuffle_partitions
from reelwise.sources.storage import materialize, require_path_not_exists, scratch_scope

ROW_OVERHEAD_BYTES = 8
TOLERANCE = 0.001
TEXT_BITS, ID_BITS, PROBE_BITS = 42, 18, 6


class Boundary(NamedTuple):
    """A sort key with the exact cumulative byte size and row count of all smaller keys."""

    key: int
    size: int
    rows: int


class HistogramBin(NamedTuple):
    """The key range between two adjacent probes. It can be subdivided if it contains more than one distinct key."""

    low: Boundary
    high: Boundary
    is_divisible: bool


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = TOLERANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's ``size`` in bytes, zero-based ``shard``, and ``slot``, a gapless zero-based index in the shard.

    Each shard boundary is within ``tolerance`` (a fraction of the shard size) of its ideal position, or as close as
    whole rows allow. Rows are shuffled once. Each shard is subdivided into ranges with precomputed row offsets, so no
    task has to hold an entire shard. The result is independent of the input partitioning.

    Null text is treated as empty, and a null id sorts like any other id. Rows with the same id and text get the same
    shard but different slots. Some shards are empty if there are fewer rows than shards, and empty input returns an
    empty result. Existing columns with the output names are overwritten; all other columns pass through.
    """
    if n_shards < 1:
        raise ValueError("At least one shard is needed.")
    size = coalesce(octet_length(text_col), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    key = _sort_key(col(id_col), col(text_col))
    ranges_per_shard = -(-get_shuffle_partitions(docs.sparkSession) // n_shards)
    n_ranges = n_shards * ranges_per_shard
    # Boundaries inside a shard only balance the tasks, so a tolerance of a quarter of a range is enough.
    tolerances = [
        tolerance / n_shards if i % ranges_per_shard == 0 else 0.25 / n_ranges
        for i in range(n_ranges)
    ]
    with scratch_scope(docs.sparkSession):
        key_sizes = materialize(
            docs.select(key.alias("key"), size.alias("size")), "shard-keys"
        )
        starts = _clamp_to_shard_bounds(
            find_splitters(key_sizes, tolerances), ranges_per_shard
        )
    row_offsets = [
        start.rows - starts[i - i % ranges_per_shard].rows
        for i, start in enumerate(starts)
    ]

    # To avoid column name collisions, slot temporarily holds the sort key and shard holds the range index.
    keyed = docs.withColumns({"size": size, "shard": lit(0), "slot": key})
    with_range = keyed.withColumn(
        "shard", bisect_right_column([start.key for start in starts[1:]], col("slot"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard").orderBy("slot", id_col, "size")
    )
    numbered = with_range.repartitionById(n_ranges, "shard").withColumn(
        "slot", row_number - 1
    )
    slot = long_array(row_offsets)[col("shard")] + col("slot")
    return numbered.withColumns(
        {"slot": slot, "shard": expr(f"int(shard div {ranges_per_shard})")}
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by shard."""
    require_path_not_exists(docs.sparkSession, path)
    sharded = assign_shards(docs, n_shards, id_col=id_col, text_col=text_col)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(key_sizes: DataFrame, tolerances: Sequence[float]) -> list[Boundary]:
    """Return the start boundaries of ``len(tolerances)`` ranges of equal byte size.

    Each tolerance is the allowed error of one boundary, as a fraction of the total bytes. Every pass splits the bins
    that contain an unresolved boundary into 64 sub-bins and sums their bytes. Only these aggregates are collected, so
    driver memory scales with the number of ranges, not with the data size.
    """
    origin = Boundary(0, 0, 0)
    bits = TEXT_BITS + ID_BITS - PROBE_BITS
    bins = _compute_histogram(key_sizes, {0: origin}, bits)
    starts = [origin] * len(tolerances)
    total_bytes = bins[-1].high.size if bins else 0
    pending = list(range(1, len(tolerances))) if bins else []
    while pending:
        cumulative_sizes = [hist_bin.high.size for hist_bin in bins]
        parents = {}
        still_pending = []
        for i in pending:
            target = total_bytes * i / len(tolerances)
            hist_bin = bins[bisect_right(cumulative_sizes, target)]
            starts[i] = (
                hist_bin.low
                if target - hist_bin.low.size <= hist_bin.high.size - target
                else hist_bin.high
            )
            if (
                hist_bin.is_divisible
                and abs(starts[i].size - target) > tolerances[i] * total_bytes
            ):
                parents[hist_bin.low.key >> bits] = hist_bin.low
                still_pending.append(i)
        pending, bits = still_pending, bits - PROBE_BITS
        bins = _compute_histogram(key_sizes, parents, bits) if parents else []
    return starts


def _compute_histogram(
    key_sizes: DataFrame, parents: Mapping[int, Boundary], bits: int
) -> list[HistogramBin]:
    """Return the non-empty bins of width ``2 ** bits`` within ``parents``, a map of bin id to lower boundary."""
    binned = key_sizes.withColumn("cell", shiftright("key", bits))
    in_parents = binned.filter(
        f"shiftright(cell, {PROBE_BITS}) IN ({', '.join(map(str, parents))})"
    )
    bin_stats = in_parents.groupBy("cell").agg(
        F.sum("size"), count("*"), F.min("key") < F.max("key")
    )
    cumulative, bins = dict(parents), []
    for bin_id, size, n_rows, is_divisible in sorted(bin_stats.collect()):
        low = cumulative[bin_id >> PROBE_BITS]._replace(key=bin_id << bits)
        high = cumulative[bin_id >> PROBE_BITS] = Boundary(
            (bin_id + 1) << bits, low.size + size, low.rows + n_rows
        )
        bins.append(HistogramBin(low, high, is_divisible))
    return bins


def _clamp_to_shard_bounds(
    starts: Sequence[Boundary], ranges_per_shard: int
) -> list[Boundary]:
    """Sort the range starts, clamping the less precise intra-shard ones to the bounds of their shard."""
    shard_bounds = [*sorted(starts[::ranges_per_shard]), max(starts)]
    sorted_starts = []
    for shard, (low, high) in enumerate(zip(shard_bounds, shard_bounds[1:])):
        inner_starts = starts[
            shard * ranges_per_shard + 1 : (shard + 1) * ranges_per_shard
        ]
        sorted_starts += [
            low,
            *sorted(min(max(start, low), high) for start in inner_starts),
        ]
    return sorted_starts


def _sort_key(doc_id: Column, text: Column) -> Column:
    text_hash = shiftrightunsigned(xxhash64(coalesce(text, lit(""))), 64 - TEXT_BITS)
    return shiftleft(text_hash, ID_BITS) + shiftrightunsigned(
        xxhash64(doc_id), 64 - ID_BITS
    )
