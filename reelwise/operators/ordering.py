"""Top-k ranking within groups and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, row_number

from reelwise.sources.storage import materialize

ROW_BITS = 33
SCORE_DECIMALS = 6


def top_k_per_group(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Spark applies the limit map-side, so hot groups are reduced before the shuffle.
    """
    return df.withColumn(
        "position", row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    ).filter(f"position <= {k}")


def rounded_score_order(score_col: str, tie_break_col: str) -> list[Column | str]:
    """Return sort keys for descending score. Rounding stops floating-point summation order from deciding ties."""
    return [F.round(score_col, SCORE_DECIMALS).desc(), tie_break_col]


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order without moving all rows to a single partition.

    Each sorted range partition is numbered locally, then offset by the row counts of the preceding partitions. The
    partitions are materialized first because Spark resamples the range boundaries on every recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("row_id", monotonically_increasing_id()), "numbering"
    )
    partition_id_expr = f"shiftright(row_id, {ROW_BITS})"
    local_index_expr = f"(row_id & {(1 << ROW_BITS) - 1})"
    row_counts = dict(indexed_df.groupBy(expr(partition_id_expr)).count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=start,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return indexed_df.withColumn(
        output_col,
        expr(f"array({offsets_sql})[{partition_id_expr}] + {local_index_expr}"),
    ).drop("row_id")
