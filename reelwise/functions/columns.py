"""Helpers that prevent repeated evaluation of column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def select_without_inlining(*columns: Column) -> Column:
    """Project named columns so that downstream operators reuse the computed values.

    Spark otherwise inlines a column's expression into every filter and lambda that references it, which multiplies
    the cost of a scan for expensive expressions such as regex matches or vector norms.
    """
    return inline(array(struct(*columns)))
