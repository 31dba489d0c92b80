"""Streaming jobs that monitor the event stream: trending movies, distinct raters per movie and model error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from reelwise import defaults
from reelwise.functions.distinct_counts import hll_estimate, hll_rho, hll_register_index
from reelwise.functions.predicates import is_liked
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.ordering import top_k_per_group
from reelwise.operators.ratings import filter_rate_events
from reelwise.sources.bucketed import UpsertTable, AggregatingTable, VersionedTable
from reelwise.sources.tables import Table
from reelwise.streaming.deliveries import EVENT_SCHEMA, EventDeduplicator
from reelwise.streaming.job import StreamingJob


class TrendingMovies(StreamingJob):
    """Maintain a ranking of the most liked movies for each sliding event-time window.

    An event is late if the service logged it more than ``late_after`` after its event time. Lateness does not depend
    on micro-batch boundaries, so a replay produces the same rankings. Late events are written to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        window: str = "24 hours",
        slide: str = "6 hours",
        late_after: str = "24 hours",
        length: int = defaults.PAGE_SIZE,
    ):
        super().__init__(spark, output_path)
        self.window = window
        self.slide = slide
        self.late_after = late_after
        self.length = length
        counts_schema = "window_start timestamp_ntz, movie_id bigint, n_liked bigint"
        window_key = ["window_start"]
        self.events = EventDeduplicator(spark, f"{output_path}/events")
        self.late = Table(spark, f"{output_path}/late", EVENT_SCHEMA)
        self.likes = AggregatingTable(
            spark,
            f"{output_path}/likes",
            counts_schema,
            [*window_key, "movie_id"],
            window_key,
        )
        # Counts only increase, so a ranking never shrinks and upserting by position leaves no stale rows.
        self.charts = UpsertTable(
            spark,
            f"{output_path}/charts",
            f"{counts_schema}, position int",
            [*window_key, "position"],
            window_key,
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_rate_events(events.filter("rated_at IS NOT NULL"))

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        is_late = expr(f"logged_at > rated_at + INTERVAL {self.late_after}")
        events = self.events.admit(batch, batch_id)
        self.late.append(events.filter(is_late), batch_id)
        likes = events.filter(~is_late & is_liked("rating"))
        counts = likes.groupBy(
            F.window("rated_at", self.window, self.slide), "movie_id"
        ).count()
        self.likes.upsert(
            counts.selectExpr(
                "window.start AS window_start", "movie_id", "count AS n_liked"
            ),
            batch_id,
        )
        totals = self.likes.read(among=self.likes.written_by(batch_id))
        self.charts.upsert(
            top_k_per_group(
                totals, "window_start", [desc("n_liked"), "movie_id"], self.length
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return ``window_start, position, movie_id, n_liked``, including windows that are still open."""
        return self.charts.read().select(
            "window_start", "position", "movie_id", "n_liked"
        )


class AudienceSizes(StreamingJob):
    """Estimate distinct raters per movie with about 1% error, using at most 16,384 HyperLogLog registers each."""

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        schema = "movie_id bigint, register int, level int"
        key_cols = ["movie_id", "register"]
        self.registers = VersionedTable(
            spark, f"{output_path}/registers", schema, key_cols, ["level"], ["movie_id"]
        )
        self.sizes = UpsertTable(
            spark,
            f"{output_path}/sizes",
            "movie_id bigint, n_users bigint",
            ["movie_id"],
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_rate_events(events).select("movie_id", "user_id")

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        by_register = batch.groupBy(
            "movie_id", hll_register_index("user_id").alias("register")
        )
        self.registers.upsert(
            by_register.agg(F.max(hll_rho("user_id")).alias("level")), batch_id
        )
        estimates = (
            self.registers.read(among=batch)
            .groupBy("movie_id")
            .agg(hll_estimate("level").alias("n_users"))
        )
        self.sizes.upsert(estimates, batch_id)

    def result(self) -> DataFrame:
        """Return the estimated audience sizes as ``movie_id, n_users``."""
        return self.sizes.read()


class DailyModelError(StreamingJob):
    """Score incoming ratings with a model and aggregate prediction errors and cold starts by event date."""

    def __init__(self, spark: SparkSession, output_path: str, model: FactorModel):
        super().__init__(spark, output_path)
        self.model = model
        self.events = EventDeduplicator(spark, f"{output_path}/events")
        schema = "rated_on date, n_events bigint, n_scored bigint, squared double, absolute double"
        self.sums = AggregatingTable(spark, f"{output_path}/sums", schema, ["rated_on"])

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_rate_events(events.filter("rated_at IS NOT NULL"))

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        scored = self.model.score(self.events.admit(batch, batch_id), keep_cold=True)
        daily_totals = scored.groupBy(expr("date(rated_at) AS rated_on")).agg(
            expr("count(*) AS n_events"),
            expr("count(als_prediction) AS n_scored"),
            expr("sum(pow(als_prediction - rating, 2)) AS squared"),
            expr("sum(abs(als_prediction - rating)) AS absolute"),
        )
        self.sums.upsert(daily_totals, batch_id)

    def result(self) -> DataFrame:
        """Return the daily metrics as ``rated_on, n_events, n_scored, n_cold, rmse, mae``."""
        return self.sums.read().selectExpr(
            "rated_on",
            "n_events",
            "n_scored",
            "n_events - n_scored AS n_cold",
            "sqrt(try_divide(squared, n_scored)) AS rmse",
            "try_divide(absolute, n_scored) AS mae",
        )
