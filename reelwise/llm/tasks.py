"""Helpers for running kernels in Spark tasks on size-bounded blocks of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from reelwise.llm.kernels.words import BLOCK_BYTES, block_slices

ARROW_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

Built = TypeVar("Built")


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to the UTF-8 bytes that kernels expect."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def map_blocks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each block of rows and emit the columns it returns, if any. Requires a ``text`` column."""
    limit_arrow_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"]):
                if result := kernel(batch[block]):
                    yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def make_block_udf(
    spark: SparkSession,
    kernel: Callable[..., Sequence],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that takes blocks of columns (text first) and returns one value per row."""
    limit_arrow_batches(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(*columns: pa.Array) -> pa.Array:
        blocks = block_slices(columns[0], block_bytes)
        return pa.concat_arrays(
            [
                pa.array(kernel(*(col[block] for col in columns)), arrow_type)
                for block in blocks
            ]
        )

    # Marked nondeterministic only to stop the optimizer from copying the UDF into filters and running the kernel twice.
    return arrow_udf(run, result_type).asNondeterministic()


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[..., Built], source: object
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter that computes and caches ``factory(source)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch byte limit unless the session already sets it. Spark's default is sized for short rows."""
    if spark.conf.get(ARROW_BATCH_OPTION, None) is None:
        spark.conf.set(ARROW_BATCH_OPTION, str(ARROW_BATCH_BYTES))
