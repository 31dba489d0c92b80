"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwise.session import create_small_df

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "ÄÖ ü 字 🙂 x\x00y\x1cz", "<|endoftext|>"]


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new, unique words."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows, n_partitions: int = 2) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: lit("mine") for name in names})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_runs_in_jvm(df: DataFrame) -> None:
    assert not any(
        node in get_physical_plan(df)
        for node in ("Python", "MapInArrow", "InPandas", "Cartesian")
    )
