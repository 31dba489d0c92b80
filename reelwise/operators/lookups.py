"""Broadcast lookup tables when a size check shows they are small enough.

Adaptive query execution only learns the size of a computed table after it starts shuffling the other side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelwise.session import BROADCAST_THRESHOLD_OPTION
from reelwise.sources.storage import materialize

MAX_BROADCAST_BYTES = 32 << 20
BYTES_PER_ROW = 64


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it passes :func:`can_broadcast`."""
    materialized = materialize(df, label)
    return broadcast(materialized) if can_broadcast(materialized) else materialized


def can_broadcast(materialized: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the table's size, estimated from its JSON, is within the limit."""
    if materialized.sparkSession.conf.get(BROADCAST_THRESHOLD_OPTION).startswith("-"):
        return False
    if materialized.count() * BYTES_PER_ROW > MAX_BROADCAST_BYTES:
        return False
    (size_bytes,) = materialized.selectExpr(
        f"nvl(sum(octet_length(to_json(struct(*))) + {BYTES_PER_ROW}), 0)"
    ).first()
    return size_bytes <= MAX_BROADCAST_BYTES
