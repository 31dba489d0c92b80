"""Error analysis for factor models: metrics by activity level, RMSE confidence intervals and error quantiles."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from reelwise.operators.factor_model import FactorModel
from reelwise.operators.skew import skew_aware_join
from reelwise.session import create_small_df


def prediction_errors(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return the ratings the model can score, with an ``error`` column (prediction minus rating)."""
    return model.score(ratings).withColumn("error", expr("als_prediction - rating"))


def errors_by_activity(
    ratings: DataFrame,
    model: FactorModel,
    medium_threshold: int = 10,
    heavy_threshold: int = 100,
) -> DataFrame:
    """Compute RMSE and MAE by ``user_band`` and ``movie_band`` (rating count buckets), with totals labeled 'all'."""
    errors = prediction_errors(ratings, model)
    band = f"IF(count(*) >= {heavy_threshold}, 'heavy', IF(count(*) >= {medium_threshold}, 'medium', 'light'))"
    for side in ("user", "movie"):
        errors = skew_aware_join(
            errors,
            ratings.groupBy(f"{side}_id").agg(expr(f"{band} AS {side}_band")),
            f"{side}_id",
        )
    error_sums = errors.groupBy("user_band", "movie_band").agg(
        count("*").alias("n"),
        expr("sum(error * error) AS squared"),
        expr("sum(abs(error)) AS absolute"),
    )
    # A cube over empty input has no grand total row, so always include a zero-count placeholder.
    return (
        error_sums.unionByName(
            create_small_df(ratings.sparkSession, [(0,)], "n bigint"),
            allowMissingColumns=True,
        )
        .cube("user_band", "movie_band")
        .agg(
            expr("sum(n) AS n_scored"),
            expr("sqrt(try_divide(sum(squared), sum(n))) AS rmse"),
            expr("try_divide(sum(absolute), sum(n)) AS mae"),
            expr("grouping_id() = 3 AS is_total"),
        )
        .filter("n_scored > 0 OR is_total")
        .drop("is_total")
        .fillna("all")
    )


def rmse_interval(errors: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Return one row of ``n_scored, n_users, rmse, ci_low, ci_high``, treating users as the independent units.

    A cluster bootstrap over users converges to this confidence interval. The delta method gives it in closed form from
    per-user sums, so it needs a single pass and no resampling. The approximation is rough with only a few users.
    """
    user_stats = errors.groupBy("user_id").agg(
        count("*").alias("n"), expr("sum(error * error) AS s")
    )
    totals = user_stats.selectExpr(
        "nvl(sum(n), 0) AS n_scored",
        "count(*) AS n_users",
        "sum(s) / sum(n) AS mse",
        "sum(s * s) AS ss",
        "sum(s * n) AS sn",
        "sum(double(n) * n) AS nn",
    )
    residual_norm = "sqrt(greatest(ss - 2 * mse * sn + mse * mse * nn, 0))"
    standard_error = f"nvl(try_divide({residual_norm}, 2 * n_scored * sqrt(mse)), 0)"
    half_width = f"{NormalDist().inv_cdf((1 + confidence) / 2)}D * {standard_error}"
    return totals.selectExpr(
        "n_scored",
        "n_users",
        "sqrt(mse) AS rmse",
        f"sqrt(mse) - least({half_width}, sqrt(mse)) AS ci_low",
        f"sqrt(mse) + {half_width} AS ci_high",
    )


def error_quantiles(errors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate the p50, p90 and p99 absolute error per whole-star rating, with rank error up to ``1 / accuracy``."""
    return (
        errors.groupBy(expr("int(least(greatest(rating, 0), 5)) AS stars"))
        .agg(
            count("*").alias("n_scored"),
            percentile_approx(F.abs("error"), [0.5, 0.9, 0.99], accuracy).alias(
                "percentiles"
            ),
        )
        .selectExpr(
            "stars",
            "n_scored",
            "percentiles[0] AS p50",
            "percentiles[1] AS p90",
            "percentiles[2] AS p99",
        )
    )
