"""Filter predicates for ratings and scores."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelwise import defaults


def is_finite(value: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(value) < math.inf


def is_liked(value: Column | str, threshold: float = defaults.LIKE_THRESHOLD) -> Column:
    """Check that a rating or score is finite and strictly above the threshold."""
    value = col(value) if isinstance(value, str) else value
    return (value > threshold) & (value < math.inf)


def has_ids() -> Column:
    """Check that both ``user_id`` and ``movie_id`` are non-null."""
    return expr("user_id IS NOT NULL AND movie_id IS NOT NULL")
