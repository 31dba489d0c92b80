"""Shared streaming job support: size-limited micro-batches, checkpoints in the output path and idempotent retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelwise.session import ADAPTIVE_EXECUTION_OPTION, session_options
from reelwise.sources.storage import scratch_scope

BATCH_SIZE_OPTION = "spark.reelwise.stream.maxBatchBytes"
DEFAULT_BATCH_BYTES = 16 << 30


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that splits a file backlog into batches of ``spark.reelwise.stream.maxBatchBytes``."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_SIZE_OPTION, str(DEFAULT_BATCH_BYTES)),
    )


class StreamingJob:
    """Base class for streaming jobs whose micro-batches update tables under ``output_path``.

    After a failure, Spark replays the last batch with the same label and the tables skip labels they have already
    committed, which gives exactly-once results. Late events are never dropped, so state is stored in bucketed tables
    rather than in executor memory, and each batch reads only the buckets it needs.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark, self.output_path = spark, output_path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the input stream."""
        return stream_df

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Return the cumulative result of all batches processed so far."""
        raise NotImplementedError

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.prepare(*streams).writeStream.foreachBatch(self._run_batch)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.option(
            "checkpointLocation", f"{self.output_path}/checkpoint"
        ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark may disable AQE in a streaming session, but the batch's joins need it to handle skewed keys.
        with session_options(
            batch_df.sparkSession, {ADAPTIVE_EXECUTION_OPTION: "true"}
        ), scratch_scope(self.spark):
            batch_df.persist()
            try:
                self.apply(batch_df, f"batch-{batch_id}")
            finally:
                batch_df.unpersist()
