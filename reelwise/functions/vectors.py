"""Double-precision vector arithmetic on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt

MAX_UNROLLED_RANK = 32


def dot(left: str, right: str, rank: int | None = None) -> Column:
    """Compute the dot product of two array columns, or null if either is null. A length other than ``rank`` raises.

    When the rank is known and small, the sum is unrolled to keep it inside whole-stage code generation.
    """
    if rank and rank <= MAX_UNROLLED_RANK:
        dot_expr = " + ".join(
            f"double({left}[{i}]) * {right}[{i}]" for i in range(rank)
        )
    else:
        dot_expr = f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"
    lengths = [
        f"array_size({left})",
        f"array_size({right})",
        *([str(rank)] if rank else []),
    ]
    length_mismatch = f"least({', '.join(lengths)}) < greatest({', '.join(lengths)})"
    return expr(
        f"IF({length_mismatch}, raise_error('A vector has the wrong length.'), {dot_expr})"
    )


def norm(vector: str) -> Column:
    """Compute the Euclidean (L2) norm of an array column."""
    return sqrt(dot(vector, vector))


def distance(left: str, right: str) -> Column:
    """Compute the Euclidean distance between two array columns."""
    diffs = f"zip_with({left}, {right}, (x, y) -> double(x) - y)"
    return expr(f"sqrt(aggregate({diffs}, 0D, (total, gap) -> total + gap * gap))")
