"""Persistent tables maintained by the jobs: current ratings, id indices, movie-pair moments and similarities.

Writes are tagged with a batch id and are idempotent: applying the same batch id again is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from reelwise.operators.ordering import add_row_numbers
from reelwise.operators.ratings import (
    RATING_KEY,
    get_latest_ratings,
    aggregate_rating_cells,
    get_latest_rating_changes,
)
from reelwise.operators.similarity import (
    MOMENT_TERMS,
    MOVIE_PAIR_KEY,
    compute_moments_from_cells,
    build_history_changes,
    compute_moment_deltas,
    with_cosine_similarity,
)
from reelwise.sources.bucketed import UpsertTable, AggregatingTable, VersionedTable
from reelwise.sources.storage import materialize
from reelwise.sources.tables import Table

MAX_LOOKUP_PAIRS = 1_000_000
MOMENT_SCHEMA = "movie_a bigint, movie_b bigint, sum_xx double, sum_yy double, sum_xy double, n_pairs bigint, similarity double"


class RatingStore:
    """Stores the current rating for each user and movie.

    The row with the latest ``rated_at`` wins regardless of arrival order, so batches are written without reading the
    table. A retraction is stored as a tombstone (a null rating), which prevents a late-arriving older rating from
    restoring the pair. Ratings can be looked up by the ``bucket_by`` column.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_by: str = "user_id"):
        schema = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, event_id bigint"
        self.table = VersionedTable(
            spark,
            path,
            schema,
            RATING_KEY,
            ["rated_at", "event_id", "rating"],
            [bucket_by],
        )

    def add_history(self, ratings: DataFrame, batch_id: str = "history") -> None:
        """Upsert valid rows of the rating history. A feed event with the same timestamp takes precedence."""
        self.table.upsert(get_latest_ratings(ratings), batch_id)

    def apply_events(self, events: DataFrame, batch_id: str) -> None:
        """Apply a batch of feed events as inserts, updates and deletes."""
        self.table.upsert(get_latest_rating_changes(events), batch_id)

    def current(
        self, before: str | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the active ratings, optionally as of just before batch ``before`` or only for the ids in ``among``."""
        return self.table.read(before, among).filter("rating IS NOT NULL")


class IdIndex:
    """Maps 64-bit user and movie ids to dense 32-bit indices. An index never changes once assigned."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, "side string, id bigint, idx int, batch string")

    def extend(self, df: DataFrame, batch_id: str) -> None:
        """Assign the next available indices to the new ids in ``df``, in ascending id order. Fails on 32-bit overflow."""
        if self.table.has(batch_id):
            return
        existing = self.table.read()
        ids = (
            df.selectExpr("stack(2, 'user', user_id, 'movie', movie_id) AS (side, id)")
            .dropna()
            .distinct()
        )
        new_ids = add_row_numbers(
            ids.join(existing, ["side", "id"], "left_anti"), ["side", "id"], "number"
        )
        by_side = (
            existing.select("side", "idx")
            .unionByName(new_ids, allowMissingColumns=True)
            .groupBy("side")
        )
        offsets = by_side.agg(expr("count(idx) - min(number) AS shift"))
        idx = expr(
            "nvl(try_cast(number + shift AS int), raise_error('Too many ids for a 32-bit index.'))"
        )
        # Safe to broadcast: there are at most two offsets, one for users and one for movies.
        with_offsets = new_ids.join(broadcast(offsets), "side")
        self.table.append(
            with_offsets.withColumns({"idx": idx, "batch": lit(batch_id)}), batch_id
        )


class MomentStore:
    """Stores each movie pair's co-rating sums and cosine similarity, plus the underlying rating cells bucketed by user.

    An incremental update reads only the buckets of the affected users and movie pairs.
    """

    def __init__(self, spark: SparkSession, path: str):
        pair_schema = f"{MOMENT_SCHEMA}, old_similarity double, n_added bigint"
        cell_schema = (
            "user_id bigint, movie_id bigint, n bigint, total double, total_sq double"
        )
        self.table = UpsertTable(spark, f"{path}/pairs", pair_schema, MOVIE_PAIR_KEY)
        self.cells = AggregatingTable(
            spark, f"{path}/cells", cell_schema, RATING_KEY, ["user_id"]
        )

    def rebuild(self, ratings: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the store with sums computed from ``ratings``. Rerun an interrupted rebuild before adding ratings."""
        self.cells.replace(aggregate_rating_cells(ratings), batch_id)
        self.table.replace_unshuffled(
            with_cosine_similarity(compute_moments_from_cells(self.cells.read())),
            batch_id,
        )

    def add_ratings(self, new_ratings: DataFrame, batch_id: str) -> DataFrame:
        """Incrementally update the sums with new ratings.

        Returns the affected pairs, with their ``old_similarity`` and the number of new co-ratings in ``n_added``.
        """
        self.cells.upsert(aggregate_rating_cells(new_ratings), batch_id)
        if not self.table.has(batch_id):
            added_cells = self.cells.written_by(batch_id)
            histories = materialize(
                build_history_changes(
                    self.cells.read(batch_id, among=added_cells), added_cells
                ),
                "histories",
            )
            deltas = materialize(compute_moment_deltas(histories), "changes")
            # A large change set touches every bucket, and pre-filtering to its pairs would shuffle both sides twice.
            stored = self.read(
                among=deltas if deltas.count() <= MAX_LOOKUP_PAIRS else None
            )
            self.table.upsert(apply_moment_deltas(stored, deltas), batch_id)
        return self.table.written_by(batch_id)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current sums and similarity of all pairs, or only of the pairs in ``among``."""
        return self.table.read(among=among).drop("old_similarity", "n_added")


class SimilarityStore:
    """Stores one similarity per movie pair, with the ``change`` type and ``old_similarity`` from the last merge."""

    def __init__(self, spark: SparkSession, path: str):
        value_fields = (
            "similarity double, n_pairs bigint, old_similarity double, change string"
        )
        self.table = Table(
            spark, path, f"movie_a bigint, movie_b bigint, {value_fields}"
        )

    def merge(self, updates: DataFrame, batch_id: str) -> DataFrame:
        """Upsert similarities (one row per pair) and return the table, with pairs marked 'inserted', 'replaced' or 'kept'.

        A recomputation affects nearly every pair, so the table is fully rewritten rather than updated incrementally.
        """
        stored = self.table.read().selectExpr(
            *MOVIE_PAIR_KEY, "similarity AS old_similarity", "n_pairs AS old_n_pairs"
        )
        merged = updates.join(stored, MOVIE_PAIR_KEY, "full").selectExpr(
            *MOVIE_PAIR_KEY,
            "nvl(similarity, old_similarity) AS similarity",
            "nvl(n_pairs, old_n_pairs) AS n_pairs",
            "old_similarity",
            "CASE WHEN old_n_pairs IS NULL THEN 'inserted' WHEN n_pairs IS NULL THEN 'kept' ELSE 'replaced' END change",
        )
        self.table.replace(merged, batch_id)
        return self.table.read()


def apply_moment_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the updated sums and similarity of the changed pairs, with their previous values in ``old_``-prefixed columns."""
    previous = stored.toDF(
        *(name if name in MOVIE_PAIR_KEY else f"old_{name}" for name in stored.columns)
    )
    updated_sums = {name: expr(f"nvl(old_{name}, 0) + {name}") for name in MOMENT_TERMS}
    joined = deltas.join(previous, MOVIE_PAIR_KEY, "left")
    return with_cosine_similarity(
        joined.withColumns({"n_added": col("n_pairs"), **updated_sums})
    )
