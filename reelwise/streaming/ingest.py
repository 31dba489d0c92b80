"""Streaming jobs that keep rating tables up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from reelwise.functions.predicates import is_liked
from reelwise.plans.stores import RatingStore
from reelwise.sources.bucketed import AggregatingTable
from reelwise.sources.tables import Table
from reelwise.streaming.job import StreamingJob


class RatingFileTotalsJob(StreamingJob):
    """Appends a stream of ``user_id, movie_id, rating`` rows to a table and keeps running totals per movie."""

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.ratings = Table(
            spark,
            f"{output_path}/ratings",
            "user_id bigint, movie_id bigint, rating double",
        )
        totals_schema = (
            "movie_id bigint, n_ratings bigint, n_liked bigint, total double"
        )
        self.totals = AggregatingTable(
            spark, f"{output_path}/totals", totals_schema, ["movie_id"]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.ratings.append(batch_df, label)
        totals_df = batch_df.groupBy("movie_id").agg(
            count("*").alias("n_ratings"),
            count_if(is_liked("rating")).alias("n_liked"),
            F.sum("rating").alias("total"),
        )
        self.totals.upsert(totals_df, label)

    def result(self) -> DataFrame:
        """Return the per-movie totals as ``movie_id, n_ratings, n_liked, mean_rating``."""
        return self.totals.read().selectExpr(
            "movie_id", "n_ratings", "n_liked", "total / n_ratings AS mean_rating"
        )


class CurrentRatings(StreamingJob):
    """Applies the feed's ratings and retractions to a table with one current rating per user and movie."""

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.ratings = RatingStore(spark, f"{output_path}/ratings")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.ratings.apply_events(batch_df, label)

    def result(self) -> DataFrame:
        """Return the current ratings as ``user_id, movie_id, rating, rated_at, event_id``."""
        return self.ratings.current()
