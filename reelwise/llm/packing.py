"""Pack documents into training sequences in which every source has its target share of the tokens.

Each source is a queue of documents in pseudorandom hash order. Deficit round-robin serves all queues once per sequence.
Texts are tokenized once. Token ids are shuffled once, by queue segment, so a skewed source is spread across all tasks.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    make_valid_utf8,
    rpad,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from reelwise.llm.corpus import read_tokenizer
from reelwise.llm.kernels.round_robin import RoundRobinScheduler, cut_pieces
from reelwise.llm.kernels.token_ids import Encoder, id_type
from reelwise.llm.tasks import (
    ARROW_BATCH_BYTES,
    make_block_udf,
    broadcast_with_worker_cache,
    to_utf8_bytes,
)
from reelwise.session import get_shuffle_partitions
from reelwise.sources.storage import materialize

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 0
MAX_SOURCES = 64
PIECE_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    mixture: Mapping[str | None, float] | None = None,
    window: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_id: int = EOS_TOKEN_ID,
    max_sources: int = MAX_SOURCES,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens and return one row per document piece.

    Each row has the piece's ``start`` and ``length`` within the document, its ``sequence_id`` and ``offset``, its
    ``ids`` as little-endian 32-bit integers, and the document's ``doc_id``, ``source`` and ``doc_tokens``.

    A document is encoded as its token ids followed by ``eos_id``, and each token belongs to exactly one piece. Every
    sequence except the last has exactly ``window`` tokens. The result does not depend on the partitioning.

    ``mixture`` maps sources to positive weights. Rows with an unlisted or null source share a default queue, weighted
    by the ``None`` entry or else by the lowest weight given. When a queue is exhausted, the others keep their ratios.
    Without a mixture, the ``max_sources`` largest sources each get a queue, and queues are weighted by token count.

    A null or empty text is encoded as just ``eos_id``. Duplicate rows and null ids are packed like any other row.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if window < 1 or mixture is not None and min(mixture.values(), default=0) <= 0:
        raise ValueError("The window and all weights of a mixture must be positive.")
    tokenizer_json = read_tokenizer(tokenizer_path)
    config = json.loads(tokenizer_json)
    id_dtype = id_type(
        max(
            eos_id,
            *config["model"]["vocab"].values(),
            *(token["id"] for token in config["added_tokens"]),
        )
    )
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, partial(Encoder, id_type=id_dtype), tokenizer_json
    )
    encode_udf = make_block_udf(
        docs.sparkSession,
        lambda texts: get_encoder().encode(texts.to_pylist(), eos_id),
        "binary",
        2 * ARROW_BATCH_BYTES,
    )
    tokenized_df = docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        col(source_col).cast("string").alias("source"),
        shiftrightunsigned(xxhash64(id_col, text_col), 1).alias("ticket"),
        encode_udf(to_utf8_bytes(make_valid_utf8(text_col))).alias("ids"),
    )
    counted_df = tokenized_df.withColumn(
        "doc_tokens", expr(f"length(ids) div {id_dtype.itemsize}")
    )
    queued_df, scheduler = _assign_queues(
        materialize(counted_df, "tokens"), mixture, window, max_sources
    )
    return _with_queue_positions(queued_df).mapInArrow(
        partial(cut_pieces, service=scheduler, id_type=id_dtype), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = SEQUENCE_TOKENS, pad_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Concatenate each sequence's pieces and pad to ``window``. Return ``sequence_id, n_tokens, ids, piece_offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    return sequences_df.withColumns(
        {"ids": padded_ids, "piece_offsets": col("pieces.offset")}
    ).drop("pieces")


def _assign_queues(
    tokenized_df: DataFrame,
    mixture: Mapping[str | None, float] | None,
    window: int,
    max_sources: int,
) -> tuple[DataFrame, RoundRobinScheduler]:
    """Return the rows with a ``queue`` column and a scheduler for those queues. Queue 0 is the shared default."""
    if mixture is None:
        source_sizes_df = (
            tokenized_df.filter("source IS NOT NULL")
            .groupBy("source")
            .agg(F.sum("doc_tokens").alias("tokens"))
        )
        sources = sorted(
            row.source
            for row in source_sizes_df.orderBy(desc("tokens"), "source").take(
                max_sources
            )
        )
    else:
        sources = sorted(source for source in mixture if source is not None)
    queue_id = array_position(lit(sources).cast("array<string>"), col("source"))
    queued_df = tokenized_df.withColumn("queue", coalesce(queue_id, lit(0)).cast("int"))
    tokens_by_queue = dict(queued_df.groupBy("queue").sum("doc_tokens").collect())
    totals = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    weights = (
        totals
        if mixture is None
        else [mixture.get(source, min(mixture.values())) for source in (None, *sources)]
    )
    return queued_df, RoundRobinScheduler(totals, weights, window)


def _with_queue_positions(queued_df: DataFrame) -> DataFrame:
    """Add a ``position`` column with the number of tokens that precede each row in its queue.

    Each task processes one segment (``stretch``) of every queue. The broadcast table has one row per queue and shuffle
    partition.
    """
    n_partitions = get_shuffle_partitions(queued_df.sparkSession)
    segmented_df = queued_df.withColumn(
        "stretch", expr(f"int(shiftright(shiftright(ticket, 32) * {n_partitions}, 31))")
    )
    segment_sizes_df = segmented_df.groupBy("queue", "stretch").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    segment_start = F.sum("tokens").over(
        Window.partitionBy("queue").orderBy("stretch")
    ) - col("tokens")
    segment_starts_df = segment_sizes_df.select(
        "queue", "stretch", segment_start.alias("before")
    )
    segment_window = Window.partitionBy("stretch", "queue").orderBy(
        "ticket", "doc_id", "source"
    )
    offset_in_segment = F.sum("doc_tokens").over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("doc_tokens")
    partitioned_df = segmented_df.join(
        broadcast(segment_starts_df), ["queue", "stretch"]
    ).repartitionById(n_partitions, "stretch")
    return partitioned_df.withColumn("position", col("before") + offset_in_segment)
