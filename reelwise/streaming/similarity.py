"""Movie similarities updated incrementally from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from reelwise.operators.ratings import RATING_KEY, aggregate_rating_cells
from reelwise.operators.similarity import (
    HISTORY_TERMS,
    MOVIE_PAIR_KEY,
    compute_moment_deltas,
    compute_moments_for_pairs,
    with_cosine_similarity,
)
from reelwise.plans.stores import MOMENT_SCHEMA, RatingStore, apply_moment_deltas
from reelwise.sources.bucketed import UpsertTable
from reelwise.sources.storage import materialize
from reelwise.streaming.job import StreamingJob

MAX_CANCELLATION_RATIO = 1e4


class LiveSimilarities(StreamingJob):
    """Maintain the co-rating moments of the current ratings by applying each batch's deltas.

    A batch reads the buckets of its users and of the movie pairs it changes. Subtraction leaves floating-point error,
    which becomes significant once a sum falls below its peak divided by ``MAX_CANCELLATION_RATIO``. Only those pairs
    are recomputed from all current ratings, so that deleted ratings do not affect the result.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.ratings = RatingStore(spark, f"{output_path}/ratings")
        self.pairs = UpsertTable(
            spark,
            f"{output_path}/pairs",
            f"{MOMENT_SCHEMA}, peak double",
            MOVIE_PAIR_KEY,
        )

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        self.ratings.apply_events(batch, batch_id)
        if self.pairs.has(batch_id):
            return
        deltas = materialize(self._changes(batch_id), "changes")
        moments = apply_moment_deltas(
            self.pairs.read(among=deltas).filter("n_pairs > 0"), deltas
        ).selectExpr(
            *self.pairs.schema.names[:-1],
            "greatest(old_peak, sum_xx, sum_yy) AS peak",
            f"n_pairs > 0 AND nvl(old_peak, 0) > {MAX_CANCELLATION_RATIO} * least(sum_xx, sum_yy) AS is_worn",
        )
        moments = materialize(moments, "sums")
        imprecise_pairs = moments.filter("is_worn")
        if not imprecise_pairs.isEmpty():
            recomputed = with_cosine_similarity(
                compute_moments_for_pairs(
                    aggregate_rating_cells(self.ratings.current()), imprecise_pairs
                )
            )
            recomputed = recomputed.withColumn("peak", greatest("sum_xx", "sum_yy"))
            moments = (
                moments.filter("NOT is_worn").drop("is_worn").unionByName(recomputed)
            )
        self.pairs.upsert(moments, batch_id)

    def result(self) -> DataFrame:
        """Return ``movie_a, movie_b, similarity, n_pairs`` for pairs with at least one current co-rating."""
        return (
            self.pairs.read()
            .filter("n_pairs > 0")
            .select(*MOVIE_PAIR_KEY, "similarity", "n_pairs")
        )

    def _changes(self, batch_id: str) -> DataFrame:
        """Compute a batch's moment deltas from its users' ratings before and after the batch."""
        affected_users = self.ratings.table.written_by(batch_id)
        before = self.ratings.current(before=batch_id, among=affected_users).selectExpr(
            *RATING_KEY, "rating AS old"
        )
        after = self.ratings.current(among=affected_users).selectExpr(
            *RATING_KEY, "rating AS new"
        )
        term_exprs = (f"{term} AS {name}" for name, term in HISTORY_TERMS.items())
        return compute_moment_deltas(
            materialize(
                before.join(after, RATING_KEY, "full").selectExpr(
                    *RATING_KEY, *term_exprs
                ),
                "histories",
            )
        )
