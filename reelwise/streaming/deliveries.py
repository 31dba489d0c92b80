"""Event deduplication across micro-batches, regardless of how often or how late an event is delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, floor, lit

from reelwise.functions.times import epoch_seconds
from reelwise.sources.bucketed import BucketedTable

EVENT_SCHEMA = "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, logged_at timestamp_ntz"


class EventDeduplicator:
    """Deduplicates rating events against a table of previously seen events.

    The table is bucketed by ``stretch``, the index of the tumbling window of length ``seconds`` that contains
    ``time_col``. Duplicates are identical in every column, so a batch only needs to check the windows of its events.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_col: str = "logged_at",
        seconds: int = 3600,
    ):
        self.table = BucketedTable(
            spark, path, f"{EVENT_SCHEMA}, stretch bigint", ["stretch"]
        )
        self.stretch = coalesce(floor(epoch_seconds(time_col) / seconds), lit(0))

    def admit(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Store and return the batch's distinct, previously unseen events. A retry returns the same rows."""
        if not self.table.has(label):
            events_df = batch_df.withColumn("stretch", self.stretch)
            seen_df = self.table.read(among=events_df).select("event_id")
            self.table.append(
                events_df.dropDuplicates(["event_id"]).join(
                    seen_df, "event_id", "left_anti"
                ),
                label,
            )
        return self.table.written_by(label)
