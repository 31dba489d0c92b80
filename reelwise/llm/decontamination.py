"""Benchmark contamination detection in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are both fingerprinted by the minimum k-gram hash of each sliding span of words. A shared
span selects the same k-gram on both sides, so joining on fingerprints has no false negatives. Each hit is then extended
word by word, which also rules out hash collisions. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    inline,
    least,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelwise.functions.columns import select_without_inlining
from reelwise.llm.expressions import (
    ALPHANUMERIC_WORD_PATTERN,
    bind,
    lowercase_ascii,
    ngram_hashes,
    extract_words,
)
from reelwise.operators.skew import skew_aware_join
from reelwise.sources.storage import materialize

WINDOW_WORDS = 13
MIN_OVERLAP_PERCENT = 5
MAX_BROADCAST_BYTES = 32 << 20
JOIN_KEYS = ["fingerprint", "span"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_OVERLAP_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` per row, given an ``item_id, text`` benchmark.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A word counts as a hit if it is
    part of a sequence that matches ``window`` consecutive words of an item, or all of a shorter item. ``spans`` lists
    the verified matches as ``item_id, start, end`` in word offsets, and they may overlap. A document is contaminated
    if it has hits and they make up at least ``min_percent`` of its words.

    Null and empty texts have no words, in either input. Each row is evaluated on its own text, even if its id is null
    or duplicated. ``item_ids`` is deduplicated, and items with a null id produce hits but are omitted from it. Other
    columns are ignored. Empty ``docs`` returns no rows, and an empty ``benchmark`` produces no hits.
    """
    n_words = (
        size(extract_words(col(text_col), ALPHANUMERIC_WORD_PATTERN))
        .cast("bigint")
        .alias("n_words")
    )
    keyed_docs = docs.select(
        _row_key(id_col, text_col), col(id_col).alias("doc_id"), n_words
    )
    matched = _find_matched_rows(docs, benchmark, window, min_percent, id_col, text_col)
    return skew_aware_join(keyed_docs, matched, "row_key", "left").selectExpr(
        "doc_id",
        "n_words",
        "nvl(n_hit, 0) AS n_hit",
        "nvl(sort_array(array_distinct(array_compact(spans.item_id))), array()) AS item_ids",
        "nvl(spans, array()) AS spans",
        "nvl(contaminated, false) AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_OVERLAP_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    matched = _find_matched_rows(docs, benchmark, window, min_percent, id_col, text_col)
    contaminated_keys = materialize(
        matched.filter("contaminated").select("row_key"), "leaks"
    )
    keyed_docs = docs.select(_row_key(id_col, text_col), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "row_key", "left_anti").select("row.*")


def winnow(texts: DataFrame, span: int) -> DataFrame:
    """Return a ``fingerprint`` and ``position`` row for the rightmost minimum k-gram hash in each ``span`` of ``words``.

    k is half the span, rounded up. Each position is emitted once, by the first span that selects it.
    """
    gram_size = (span + 1) // 2
    max_offset = span - gram_size
    hashed = texts.withColumn(
        "grams", bind(col("words"), lambda words: ngram_hashes(words, gram_size))
    )
    starts = f"explode(IF(size(grams) > {max_offset}, sequence(0, size(grams) - {max_offset + 1}), NULL)) AS first"
    grams = [col("grams")[col("first") + offset] for offset in range(max_offset + 1)]
    spans = hashed.selectExpr("*", starts).withColumn(
        "fingerprint", least(*grams) if max_offset else grams[0]
    )
    is_new = f"first = 0 OR grams[first + {max_offset}] = fingerprint OR get(grams, first - 1) < fingerprint"
    rightmost_argmin = coalesce(
        *(
            when(grams[offset] == col("fingerprint"), offset)
            for offset in range(max_offset, -1, -1)
        )
    )
    return (
        spans.filter(is_new)
        .withColumn("position", col("first") + rightmost_argmin)
        .drop("grams", "first")
    )


def _find_matched_rows(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``row_key, spans, n_hit, contaminated`` for rows with a verified match."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = docs.select(_row_key(id_col, text_col), col(text_col).alias("text"))
    spans = sort_array(collect_set(struct("item_id", "start", "end"))).alias("spans")
    matched = (
        _extend_hits(_find_fingerprint_hits(texts, benchmark, window), window)
        .groupBy("row_key", "text_length")
        .agg(spans)
    )
    hit_positions = "array_distinct(flatten(transform(spans, span -> sequence(span.start, span.end - 1))))"
    hit_counts = matched.withColumn("n_hit", expr(f"bigint(size({hit_positions}))"))
    return hit_counts.withColumn(
        "contaminated", expr(f"100 * n_hit >= {min_percent} * text_length")
    ).drop("text_length")


def _find_fingerprint_hits(
    texts: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Join texts to the benchmark index on fingerprint, returning index rows with ``row_key``, ``position`` and context.

    Texts are winnowed once per span length in the index, which is only ``window`` unless some items are shorter.
    An index within ``MAX_BROADCAST_BYTES`` is broadcast, so no text is shuffled. A larger index is joined against the
    fingerprints alone, and the hits are then joined back to their texts.
    """
    index = materialize(
        _build_benchmark_index(benchmark, window).drop("position"), "benchmark-index"
    )
    row_bytes = octet_length(concat_ws("", "item_before", "item_onward")) + 32 * window
    bytes_by_span = dict(index.groupBy("span").agg(F.sum(row_bytes)).collect())
    words = _normalized_words(col("text")).alias("words")
    tokenized = texts.select("row_key", words)
    winnowed = [
        winnow(tokenized.withColumn("span", lit(span)), span)
        for span in bytes_by_span or [window]
    ]
    if sum(bytes_by_span.values()) <= MAX_BROADCAST_BYTES:
        joined = (df.join(broadcast(index), JOIN_KEYS) for df in winnowed)
        return reduce(
            DataFrame.union, (_extract_context(df, "text", window) for df in joined)
        )
    joined = skew_aware_join(
        reduce(DataFrame.union, (df.drop("words") for df in winnowed)), index, JOIN_KEYS
    )
    hits_by_row = joined.groupBy("row_key").agg(
        collect_set(struct("position", *index.columns)).alias("hits")
    )
    hits = (
        skew_aware_join(texts, hits_by_row, "row_key")
        .select("*", words)
        .select("row_key", "words", inline("hits"))
    )
    return _extract_context(hits, "text", window)


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Build an index of item fingerprints, each with the ``span`` length that selected it and its context words.

    An item shorter than the window is winnowed with the largest power-of-two span that fits its length.
    """
    spans = [window, *(1 << bit for bit in reversed(range((window - 1).bit_length())))]
    items = benchmark.select("item_id", _normalized_words(col("text")).alias("words"))
    items = items.withColumn(
        "span", coalesce(*(when(size("words") >= span, span) for span in spans))
    )
    winnowed = (winnow(items.filter(col("span") == span), span) for span in spans)
    return reduce(
        DataFrame.union, (_extract_context(df, "item", window) for df in winnowed)
    )


def _extend_hits(hits: DataFrame, window: int) -> DataFrame:
    """Extend each hit in both directions while the words match, and keep ``start, end`` ranges that are long enough.

    Every matching window contains its own hit, so no hit needs to be extended by more than one window.
    """

    def match_length_sql(direction: str) -> str:
        word_matches = f"zip_with(text_{direction}, item_{direction}, (own, other) -> own <=> other)"
        return f"int(array_position(array_append({word_matches}, false), false) - 1)"

    bounds = expr(f"position - {match_length_sql('before')} AS start"), expr(
        f"position + {match_length_sql('onward')} AS end"
    )
    return hits.select("*", select_without_inlining(*bounds)).filter(
        f"end - start >= least(item_length, {window})"
    )


def _extract_context(df: DataFrame, prefix: str, window: int) -> DataFrame:
    """Replace ``words`` with ``<prefix>_length`` and the context words ``_before`` (nearest first) and ``_onward``.

    Call this directly after the step that explodes a text into many rows, so they never carry copies of ``words``.
    """
    n_before = f"least(position, {window - 1})"
    context_cols = select_without_inlining(
        expr(f"size(words) AS {prefix}_length"),
        expr(
            f"reverse(slice(words, position + 1 - {n_before}, {n_before})) AS {prefix}_before"
        ),
        expr(f"slice(words, position + 1, {window}) AS {prefix}_onward"),
    )
    return df.select("*", context_cols).drop("words")


def _row_key(id_col: str, text_col: str) -> Column:
    """Hash the id and text into a join key that distinguishes rows even if their ids are null or duplicated."""
    return xxhash64(id_col, text_col).alias("row_key")


def _normalized_words(text: Column) -> Column:
    return extract_words(lowercase_ascii(text), ALPHANUMERIC_WORD_PATTERN)
