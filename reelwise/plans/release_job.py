"""Release job: retrain on the current ratings, then publish the candidate or stored model with its recommendations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, expr, lit

from reelwise import defaults
from reelwise.functions.metrics import rmse
from reelwise.operators.charts import recommend_popular
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.factorization import Setting, fit_model
from reelwise.operators.lookups import materialize_lookup
from reelwise.operators.ranking import explode_recommendations
from reelwise.operators.ratings import RATING_KEY
from reelwise.operators.skew import skew_aware_join
from reelwise.operators.splits import get_train_and_test
from reelwise.plans.steps import write_split
from reelwise.plans.stores import RatingStore
from reelwise.session import create_small_df
from reelwise.sources.storage import new_scratch_path, scratch_scope, write_parquet
from reelwise.sources.tables import Table

DECISION_SCHEMA = (
    "live string, n_compared bigint, candidate_rmse double, stored_rmse double"
)
LIST_SCHEMA = "user_id bigint, position int, movie_id bigint, title string, source string, score double"


class ReleaseRegistry:
    """Manages the releases under one path. Each has its own directory containing ``model``, ``lists`` and ``decision``.

    A release goes live when the ``current`` table is updated to point to it, which is the final step. Readers therefore
    get the model and lists from the same release, and an interrupted run leaves the previous release live.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.ratings = RatingStore(spark, f"{path}/ratings")
        self.current = Table(spark, f"{path}/current", "name string")

    def live_folder(self) -> str:
        """Return the directory of the live release."""
        current = self.current.read().first()
        if current is None:
            raise FileNotFoundError(f"Nothing has been released to {self.path}.")
        return f"{self.path}/{current.name}"

    def live_lists(self) -> DataFrame:
        """Return the published recommendation lists, with the candidate and stored RMSEs used for model selection."""
        schema = f"{LIST_SCHEMA}, candidate_rmse double, stored_rmse double"
        return self.spark.read.schema(schema).parquet(f"{self.live_folder()}/lists")

    def release(
        self,
        history: DataFrame,
        feed: DataFrame,
        stored: FactorModel,
        catalog: DataFrame,
        hyperparams: Setting = Setting(),
        length: int = defaults.PAGE_SIZE,
    ) -> None:
        """Merge the feed into the ratings, fit a candidate model on the train split, and publish a release.

        The candidate is promoted only if its RMSE is strictly lower on the test rows that both models can score. The
        history is loaded on the first run only, and merging the same events again is idempotent.
        """
        release_name = f"release-{uuid.uuid4().hex}"
        release_dir = f"{self.path}/{release_name}"
        self.ratings.add_history(history)
        self.ratings.apply_events(feed, release_name)
        with scratch_scope(self.spark):
            ratings = write_split(
                self.ratings.current().select(*RATING_KEY, "rating"),
                new_scratch_path(self.spark, "split"),
            )
            train, test = get_train_and_test(ratings)
            candidate = fit_model(
                train, hyperparams, folder=f"{self.path}/checkpoints"
            ).save(f"{release_dir}/candidate")
            decision = _make_release_decision(candidate, stored, test)
            write_parquet(
                create_small_df(self.spark, [decision], DECISION_SCHEMA),
                f"{release_dir}/decision",
            )
            live_model = {"candidate": candidate, "stored": stored}[decision.live].save(
                f"{release_dir}/model"
            )
            rmse_columns = {
                column: lit(decision[column]).cast("double")
                for column in ("candidate_rmse", "stored_rmse")
            }
            recommendations = _titled_lists(
                live_model, decision.live, ratings, catalog, length
            )
            write_parquet(
                recommendations.withColumns(rmse_columns), f"{release_dir}/lists"
            )
        self.current.replace(
            create_small_df(self.spark, [(release_name,)], "name string")
        )


def _make_release_decision(
    candidate: FactorModel, stored: FactorModel, test: DataFrame
) -> Row:
    scored = stored.score(
        candidate.score(test).withColumnRenamed("als_prediction", "candidate")
    )
    rmse_exprs = (
        rmse(expr(f"{prediction} - rating"))
        for prediction in ("candidate", "als_prediction")
    )
    n_compared, candidate_rmse, stored_rmse = scored.agg(
        count("*"), *rmse_exprs
    ).first()
    selected = "candidate" if n_compared and candidate_rmse < stored_rmse else "stored"
    return Row(
        live=selected,
        n_compared=n_compared,
        candidate_rmse=candidate_rmse,
        stored_rmse=stored_rmse,
    )


def _titled_lists(
    model: FactorModel, source: str, ratings: DataFrame, catalog: DataFrame, length: int
) -> DataFrame:
    """Recommend unrated catalogue movies to every user in ``ratings``, falling back to popularity for cold-start users."""
    catalog = materialize_lookup(catalog, "catalog")
    catalog_model = FactorModel(
        model.users, model.movies.join(catalog, "movie_id", "left_semi"), model.rank
    )
    personalized = explode_recommendations(
        catalog_model.for_users(ratings).recommend(length, seen=ratings)
    )
    popular = recommend_popular(
        ratings, length, catalog=catalog, except_users=model.users
    ).drop("n_fans")
    recommendations = personalized.withColumn("source", lit(source)).unionByName(
        popular.withColumn("source", lit("popular")), allowMissingColumns=True
    )
    return skew_aware_join(recommendations, catalog, "movie_id")
