"""Scaled MinHash sketches, which keep every shingle hash below a fixed fraction of the hash range (Broder, 1997).

All documents use the same hash threshold. As a result, sketch size grows with text length, the sketch of a collection
is the union of its documents' sketches, and the containment of a short text in a very long one can be estimated.
Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelwise.llm.expressions import (
    WHITESPACE_WORD_PATTERN,
    bind,
    ngram_hashes,
    extract_words,
)
from reelwise.operators.skew import skew_aware_join

SHINGLE_WORDS = 5
SCALE = 8


def scaled_sketch(
    text: Column, scale: int = SCALE, width: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct hashes of lower-cased word shingles in the lowest ``1 / scale`` of the hash range.

    A text with fewer than ``width`` words forms a single shingle. Null, empty and blank texts have an empty sketch.
    """
    if scale < 1 or width < 1:
        raise ValueError("The scale and the shingle width must be at least 1.")
    max_hash = (1 << 64) // scale - (1 << 63) - 1

    def hash_shingles(words: Column) -> Column:
        is_short = size(words).between(1, width - 1)
        return when(is_short, array(xxhash64(words))).otherwise(
            ngram_hashes(words, width)
        )

    sampled_hashes = F.filter(
        bind(extract_words(lower(text), WHITESPACE_WORD_PATTERN), hash_shingles),
        lambda shingle: shingle <= max_hash,
    )
    return sort_array(array_distinct(sampled_hashes))


def fingerprint(text: Column, sketch: Column) -> Column:
    """Serialize a sketch to a string, prefixed with a full-text hash to distinguish short texts with empty sketches."""
    text_hash = F.hex(xxhash64(coalesce(text, lit(""))))
    return concat(
        text_hash,
        lit(":"),
        array_join(transform(sketch, lambda shingle: F.hex(shingle)), ","),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Returns null if both sketches are empty."""
    return try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``. Returns null if the query sketch is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sketch of the union of both texts' shingles."""
    return sort_array(array_union(left, right))


def fingerprint_documents(
    docs: DataFrame,
    scale: int = SCALE,
    width: int = SHINGLE_WORDS,
    text_col: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add ``<prefix>sketch`` and ``<prefix>fingerprint`` columns without a shuffle.

    Identical texts, including duplicate rows, get identical fingerprints, and null is treated as empty. Only
    ``text_col`` is read. Existing columns with the output names are overwritten, and empty input returns no rows.
    """
    text = col(text_col)
    sketch_col = f"{prefix}sketch"
    sketched = docs.withColumn(sketch_col, scaled_sketch(text, scale, width))
    return sketched.withColumn(
        f"{prefix}fingerprint", fingerprint(text, col(sketch_col))
    )


def document_similarity(left_prefix: str, right_prefix: str) -> Column:
    """Estimate the Jaccard similarity of two :func:`fingerprint_documents` outputs in one row, given their prefixes.

    Returns 1 for identical texts, and 0 for different texts that are too short to have a sketch.
    """
    estimate = coalesce(
        estimate_jaccard(col(f"{left_prefix}sketch"), col(f"{right_prefix}sketch")),
        lit(0.0),
    )
    return when(
        col(f"{left_prefix}fingerprint") == col(f"{right_prefix}fingerprint"), 1.0
    ).otherwise(estimate)


def containment_in_collection(
    sketched: DataFrame, collection: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id, containment``: the estimated fraction of each document already present in ``collection``.

    Both inputs need a ``sketch`` column built with the same scale. The collection's merged sketch stays distributed as
    a table of hashes. Rows with the same id, including null, are aggregated together, and an empty sketch yields null.
    """
    collection_shingles = (
        collection.select(explode("sketch").alias("shingle"))
        .distinct()
        .withColumn("is_known", lit(True))
    )
    doc_shingles = sketched.select(
        col(id_col).alias("doc_id"), explode_outer("sketch").alias("shingle")
    )
    containment = try_divide(count("is_known"), count("shingle")).alias("containment")
    return (
        skew_aware_join(doc_shingles, collection_shingles, "shingle", "left")
        .groupBy("doc_id")
        .agg(containment)
    )
