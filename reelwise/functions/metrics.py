"""Column expressions for similarity, score blending and prediction error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, try_divide

from reelwise import defaults


def cosine(sum_xx: Column | str, sum_yy: Column | str, sum_xy: Column | str) -> Column:
    """Compute cosine similarity from pre-aggregated sums, returning 0 when the denominator is zero.

    The square roots are taken separately and the result is not clamped, because even a last-bit rounding difference
    changes which neighbours tie.
    """
    return coalesce(try_divide(sum_xy, sqrt(sum_xx) * sqrt(sum_yy)), lit(0.0))


def blend(als_col: str, cf_col: str, als_weight: float = defaults.ALS_WEIGHT) -> Column:
    """Return the weighted mean of the factor model and neighbourhood predictions, or null if either is null."""
    return col(als_col) * als_weight + col(cf_col) * (1 - als_weight)


def rmse(error: Column | str) -> Column:
    """Compute the root mean squared error of a group, ignoring nulls. Return null if there are no values."""
    return sqrt(avg(F.pow(error, 2)))


def mae(error: Column | str) -> Column:
    """Compute the mean absolute error of a group, ignoring nulls. Return null if there are no values."""
    return avg(F.abs(error))


def error_metrics(error: Column | str) -> list[Column]:
    """Return the ``n_scored``, ``rmse`` and ``mae`` aggregates. Rows with a null error count as unscored."""
    return [
        count(error).alias("n_scored"),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
    ]
