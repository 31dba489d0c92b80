"""Pipeline that turns raw documents into packed training sequences in five stages, each materialized as Parquet.

Every stage takes the Spark session, the previous stage's output, and the corpus directory, which also contains the
labels and benchmark tables. All stages except the last preserve the input columns. Rows with null or empty text pass
every filter and are packed as a single end token. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from reelwise.llm.corpus import read_corpus_table
from reelwise.llm.decontamination import drop_contaminated
from reelwise.llm.jaccard_join import drop_near_duplicates
from reelwise.llm.memory import after_releasing_memory
from reelwise.llm.packing import assemble_sequences, pack_documents
from reelwise.llm.queries import fit_corpus_toxicity_model, with_checksums
from reelwise.llm.substring_dedup import remove_repeated_passages
from reelwise.llm.toxicity import drop_toxic
from reelwise.sources.storage import (
    require_path_not_exists,
    new_scratch_path,
    scratch_scope,
    write_parquet,
)


@after_releasing_memory
def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the corpus labels."""
    return drop_toxic(docs, fit_corpus_toxicity_model(spark, sf_dir))


@after_releasing_memory
def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


@after_releasing_memory
def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and update ``n_chars``. Drop documents that lose every word."""
    metadata = struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    ).alias("others")
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", metadata)
    ).filter("n_removed = 0 OR n_removed < n_words")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(
        col("others.n_chars")
    )
    updated_cols = {"text": col("text"), "n_chars": n_chars}
    return deduped_df.select(
        *(
            updated_cols.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


@after_releasing_memory
def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@after_releasing_memory
def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Their results are written under ``spark.checkpoint.dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a corpus into a folder of training sequences of 1,024 token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("reelwise-corpus").getOrCreate()
    require_path_not_exists(spark, args.output)
    with scratch_scope(spark):
        write_parquet(assemble_sequences(run(spark, args.corpus)), args.output)


if __name__ == "__main__":
    main()
