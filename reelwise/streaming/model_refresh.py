"""Incremental updates to a factor model from the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from reelwise.functions.metrics import rmse
from reelwise.operators.blocked_ratings import MOVIE, SIDES, USER
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.factorization import Setting
from reelwise.operators.fold_in import solve_vectors
from reelwise.operators.skew import skew_aware_join
from reelwise.plans.stores import RatingStore
from reelwise.sources.bucketed import UpsertTable
from reelwise.sources.storage import materialize
from reelwise.sources.tables import Table
from reelwise.streaming.job import StreamingJob

FACTOR_SCHEMA = "side string, id bigint, features array<float>, anchor array<float>"
VERSION_SCHEMA = (
    "version string, n_users_updated bigint, n_movies_updated bigint, n_ratings bigint, "
    "n_scored_before bigint, rmse_before double, n_scored_after bigint, rmse_after double"
)


class ModelRefresh(StreamingJob):
    """Refits the factor vectors of each batch's users, then of its movies, and publishes a new model version.

    Each vector is solved from its current feed ratings. ``base_model`` is stored on the first batch and represents all
    historical ratings: a vector present in it is regularized toward its base value with ``anchor_weight``, and reverts
    to that value if its feed ratings are retracted. New users and movies are folded in as in training.

    Ratings are stored both by user and by movie. A batch reads only the ratings and vectors it needs, and a version
    stores only the changed vectors.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        base_model: FactorModel,
        anchor_weight: float = 5.0,
        reg_param: float = Setting().reg_param,
    ):
        super().__init__(spark, output_path)
        self.base = base_model
        self.anchor_weight = anchor_weight
        self.reg_param = reg_param
        self.ratings = {
            side: RatingStore(spark, f"{output_path}/ratings-by-{side}", f"{side}_id")
            for side in SIDES
        }
        self.factors = UpsertTable(
            spark, f"{output_path}/factors", FACTOR_SCHEMA, ["side", "id"]
        )
        self.versions = Table(spark, f"{output_path}/versions", VERSION_SCHEMA)

    def model(self, before: str | None = None) -> FactorModel:
        """Return the latest published model, or the one preceding version ``before``."""
        return self._as_model(self.factors.read(before))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.factors.start_with(
            self.base.factors().withColumn("anchor", col("features"))
        )
        for store in self.ratings.values():
            store.apply_events(batch_df, label)
        changes = self.ratings[USER].table.written_by(label)
        by_user, by_movie = (
            self.ratings[side].current(among=changes).withColumn("of", lit(side))
            for side in SIDES
        )
        ratings = materialize(by_user.union(by_movie), "rated")
        ids = ratings.unionByName(changes, allowMissingColumns=True).selectExpr(
            f"stack(2, '{USER}', user_id, '{MOVIE}', movie_id) AS (side, id)"
        )
        previous = materialize(self.factors.read(before=label, among=ids), "earlier")
        if not self.factors.has(label):
            users = materialize(
                self._refit(
                    USER, changes, ratings, previous, self._as_model(previous).movies
                ),
                "users",
            )
            movies = self._refit(
                MOVIE,
                changes,
                ratings,
                previous,
                self._as_model(_upsert_factors(previous, users)).users,
            )
            self.factors.upsert(users.union(movies), label)
        self.versions.append(
            self._describe(changes.filter("rating IS NOT NULL"), previous, label), label
        )

    def result(self) -> DataFrame:
        """Return one row per model version, with its update counts and its batch's RMSE before and after the refit."""
        return self.versions.read()

    def _as_model(self, factors: DataFrame) -> FactorModel:
        return FactorModel.from_factors(
            factors.filter("features IS NOT NULL").drop("anchor"), self.base.rank
        )

    def _refit(
        self,
        side: str,
        changes: DataFrame,
        ratings: DataFrame,
        previous_factors: DataFrame,
        fixed_factors: DataFrame,
    ) -> DataFrame:
        """Return new factor rows for one side's changed IDs. An ID with no ratings and no anchor gets null features."""
        key = f"{side}_id"
        join_key = fixed_factors.columns[0]
        anchors = previous_factors.filter(col("side") == side).selectExpr(
            f"id AS {key}", "anchor AS features"
        )
        ratings_with_factors = skew_aware_join(
            ratings.filter(col("of") == side), fixed_factors, join_key
        )
        solved = solve_vectors(
            ratings_with_factors, key, self.reg_param, anchors, self.anchor_weight
        )
        return (
            changes.select(key)
            .distinct()
            .join(
                solved.selectExpr(key, "CAST(features AS array<float>) AS solved"),
                key,
                "left",
            )
            .join(anchors, key, "left")
            .selectExpr(
                f"'{side}' AS side",
                f"{key} AS id",
                "nvl(solved, features) AS features",
                "features AS anchor",
            )
        )

    def _describe(
        self, ratings: DataFrame, previous_factors: DataFrame, label: str
    ) -> DataFrame:
        updates = self.factors.written_by(label)
        scored = ratings
        for phase, factors in (
            ("before", previous_factors),
            ("after", _upsert_factors(previous_factors, updates)),
        ):
            scored = (
                self._as_model(factors)
                .score(scored, keep_cold=True)
                .withColumnRenamed("als_prediction", phase)
            )
        return scored.unionByName(updates.select("side"), allowMissingColumns=True).agg(
            lit(label).alias("version"),
            *(
                expr(f"count_if(side = '{side}') AS n_{side}s_updated")
                for side in SIDES
            ),
            count("rating").alias("n_ratings"),
            *(count(phase).alias(f"n_scored_{phase}") for phase in ("before", "after")),
            *(
                rmse(expr(f"{phase} - rating")).alias(f"rmse_{phase}")
                for phase in ("before", "after")
            ),
        )


def _upsert_factors(factors: DataFrame, updates: DataFrame) -> DataFrame:
    return factors.join(updates, ["side", "id"], "left_anti").unionByName(updates)
