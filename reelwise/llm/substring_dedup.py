"""Substring deduplication: use recompression to remove passages that already appear in an earlier document.

1. Recompression assigns each word window an anchor: a high-level symbol shared by all identical windows. Consecutive
   windows with the same anchor are merged into a span, so only about one row per twenty words is shuffled.
2. Spans whose anchor occurs in multiple documents are duplicate candidates. All other spans are discarded.
3. A span whose fingerprint (the ``name`` column) also occurs in an earlier document is a confirmed duplicate in full.
   This resolves exact copies and the interior of long passages.
4. Spans that share an anchor but differ lie at the edges of duplicates. Only their windows are verified individually.

Each step pre-aggregates within tasks and joins back with a skew-aware join that splits hot keys, so a passage may occur
in any fraction of the documents. Two spans are considered equal if their 64-bit anchors and fingerprints both match.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, struct

from reelwise.llm.kernels import recompression
from reelwise.llm.tasks import make_block_udf, map_blocks, to_utf8_bytes
from reelwise.operators.skew import skew_aware_join
from reelwise.sources.storage import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_parquet,
)

WINDOW_WORDS = 50
SPAN_SCHEMA = "doc_id bigint, start int, length int, anchor bigint, name bigint"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also appears in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and duplicates within a single document are kept. Whitespace outside the removed spans is preserved. Adds or
    overwrites ``n_words`` (the count before removal) and ``n_removed``. All other columns pass through.

    Null and empty texts are returned unchanged with a word count of 0. Rows with a null id are excluded from matching.
    Rows with the same id are processed independently and never compared with each other. Empty input returns an empty
    result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    other_cols = [name for name in docs.columns if name != text_col]
    input_df = docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
        *(
            col(f"`{name}`").alias(f"other_{i}")
            for i, name in enumerate(other_cols)
            if name != id_col
        ),
    )
    duplicate_spans = _find_repeated_spans(input_df.select("doc_id", "text"), window)
    cut_udf = make_block_udf(
        docs.sparkSession,
        recompression.cut_spans,
        "text binary, n_words bigint, n_removed bigint",
    )
    deduped = _join_spans_to_texts(input_df, duplicate_spans, "left").withColumn(
        "cut", cut_udf("text", "spans")
    )
    col_exprs = {name: col(f"other_{i}") for i, name in enumerate(other_cols)}
    col_exprs |= {
        id_col: col("doc_id").cast(docs.schema[id_col].dataType),
        text_col: col("cut.text").cast("string"),
    }
    output_cols = [
        col_exprs[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("n_words", "n_removed")
    ]
    return deduped.select(*output_cols, "cut.n_words", "cut.n_removed")


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return spans that also occur in an earlier document. Together they cover every duplicate window."""
    spans = _find_shared_anchor_spans(texts, window)
    edge_spans = _filter_shared_spans(
        spans.filter("doc_id = first_doc").drop("first_doc"), "anchor"
    )
    windows = map_blocks(
        _join_spans_to_texts(texts, edge_spans, "inner"),
        partial(recompression.single_windows, window=window),
        SPAN_SCHEMA,
    )
    return spans.unionByName(_filter_shared_spans(windows, "anchor", "name")).filter(
        "doc_id > first_doc"
    )


def _find_shared_anchor_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return spans whose anchor occurs in multiple documents. ``first_doc`` is the lowest id with an identical span."""
    path = new_scratch_path(texts.sparkSession, "shared-stretches")
    with scratch_scope(texts.sparkSession):
        extract_spans = partial(recompression.anchored_stretches, window=window)
        spans = materialize(
            map_blocks(texts.filter("doc_id IS NOT NULL"), extract_spans, SPAN_SCHEMA),
            "stretches",
        )
        candidates = materialize(
            _filter_shared_spans(spans, "anchor").drop("first_doc"), "revealed"
        )
        first_docs = candidates.groupBy("anchor", "name").agg(
            F.min("doc_id").alias("first_doc")
        )
        return write_parquet(
            skew_aware_join(candidates, first_docs, ["anchor", "name"]), path
        )


def _filter_shared_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Keep spans whose keys occur in multiple documents, adding the lowest such document id as ``first_doc``."""
    doc_id_ranges = spans.groupBy(*keys).agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    return skew_aware_join(
        spans, doc_id_ranges.filter("first_doc < last_doc").drop("last_doc"), keys
    )


def _join_spans_to_texts(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each text to an array of its ``spans``, whose size is bounded by the text's word count.

    The null-safe equality stops Spark from adding a not-null filter on the texts for the inner join, so the inner and
    left joins can reuse the same shuffle.
    """
    span_set = collect_set(struct("start", "length", "anchor", "name")).alias("spans")
    spans_by_doc = spans.groupBy(col("doc_id").alias("owner")).agg(span_set)
    return texts.join(spans_by_doc, expr("doc_id <=> owner"), how).drop("owner")
