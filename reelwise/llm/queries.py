"""Predefined queries that run each operator on a whole corpus. Each takes a SparkSession and the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from reelwise.llm.corpus import read_corpus_table
from reelwise.llm.decontamination import find_contamination
from reelwise.llm.html_extraction import extract_main_text
from reelwise.llm.jaccard_join import similarity_components
from reelwise.llm.kernels.window_classifier import Classifier
from reelwise.llm.licenses import scan_licenses
from reelwise.llm.packing import SEQUENCE_TOKENS, pack_documents
from reelwise.llm.sharding import assign_shards
from reelwise.llm.substring_dedup import remove_repeated_passages
from reelwise.llm.token_counts import count_tokens
from reelwise.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity

N_SHARDS = 24


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents. Report word counts and a hash of each remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(_text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents as the connected components of pairs with Jaccard similarity of at least 0.8."""
    return similarity_components(read_corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents longer than a training sequence."""
    counts_df = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram word overlap with the benchmark, and a hash of the matched item ids."""
    contamination_df = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_cols = size("item_ids").cast("bigint").alias("n_items"), sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's best-matching license notice, its byte offsets, and all licenses detected."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.selectExpr(
        "doc_id",
        "license",
        "coverage",
        "get(matches, 0).start AS start_byte",
        "get(matches, 0).end AS end_byte",
        "size(matches) AS n_notices",
        "array_join(sort_array(array_distinct(matches.license)), ',') AS licenses",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and prediction, and whether its label was held out from training."""
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        fit_corpus_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences with the corpus's source mixture, and report each piece's position."""
    return with_checksums(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    ).drop("ids")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards of nearly equal byte size."""
    sharded_df = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS
    )
    return sharded_df.select(
        "doc_id",
        "size",
        crc32(_text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Fit a toxicity model on the corpus, holding out 20% of the labels for evaluation."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of each packed piece's token ids, so that downstream readers can verify the sequences."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
