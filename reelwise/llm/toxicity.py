"""Toxicity scoring with a bidirectional gated recurrent network and attention pooling, implemented in NumPy.

The network is trained in a single task on a bounded sample of labeled rows. Its weights have a fixed size of about
10 MB and are broadcast. Tasks then score all overlapping windows of each text without a shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from reelwise.llm.kernels.window_classifier import (
    WEIGHTS_SCHEMA,
    Classifier,
    classifier_from_rows,
    fit_sample,
    score_texts,
)
from reelwise.llm.tasks import make_block_udf, to_utf8_bytes
from reelwise.session import create_small_df
from reelwise.sources.storage import materialize, scratch_scope

MAX_ROWS_PER_CLASS = 2000
MAX_BYTES_PER_CLASS = 8 << 20
THRESHOLD = 0.5


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    max_bytes_per_class: int = MAX_BYTES_PER_CLASS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Classifier:
    """Train the classifier on the full texts of documents labeled 0 or 1 in ``labels``.

    Up to ``max_rows_per_class`` ids per class are sampled by seeded hash. Their texts are added in that order, skipping
    any that would exceed ``max_bytes_per_class``. The model is independent of the input partitioning.

    Rows with a null id, text or label are ignored. An id with both labels is treated as toxic, and an id with multiple
    texts uses the lexicographically greatest. If one class is missing, the model predicts the other for every text that
    contains words. If both are missing, it predicts non-toxic.
    """
    label_df = labels.select(
        col(id_col).cast("bigint").alias("doc_id"),
        col(label_col).cast("int").alias("label"),
    )
    per_id = (
        label_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    ordered = per_id.orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
    candidates = [
        row
        for label in (0, 1)
        for row in ordered.filter(col("label") == label).take(max_rows_per_class)
    ]

    ids = broadcast(
        create_small_df(docs.sparkSession, candidates, "doc_id bigint, label int")
    )
    texts = docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
    ).dropna()
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            texts.join(ids, "doc_id")
            .groupBy("doc_id")
            .agg(F.max("text").alias("text")),
            "sample",
        )
        sizes = dict(sample.select("doc_id", length("text")).collect())
        remaining_bytes = [max_bytes_per_class] * 2
        selected = []
        for doc_id, label in candidates:
            if doc_id in sizes and sizes[doc_id] <= remaining_bytes[label]:
                remaining_bytes[label] -= sizes[doc_id]
                selected.append((doc_id, label, len(selected)))
        train_ids = broadcast(
            create_small_df(
                docs.sparkSession, selected, "doc_id bigint, label int, place int"
            )
        )
        weights = (
            sample.join(train_ids, "doc_id")
            .repartition(1)
            .mapInArrow(partial(fit_sample, seed=seed), WEIGHTS_SCHEMA)
        )
        return classifier_from_rows(weights.collect(), seed)


def score_toxicity(
    docs: DataFrame, model: Classifier, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1: the maximum over all windows of the text.

    Texts that are null, empty or contain no words score 0. Only the text column is read, an existing ``score`` column
    is overwritten, and empty input returns an empty result. Identical texts get the same score up to rounding error.
    """
    return docs.withColumn("score", _score_column(docs, model, text_col))


def drop_toxic(
    docs: DataFrame,
    model: Classifier,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows whose :func:`score_toxicity` score is below ``threshold``, leaving the columns unchanged."""
    return docs.filter(_score_column(docs, model, text_col) < threshold)


def _score_column(docs: DataFrame, model: Classifier, text_col: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    score_udf = make_block_udf(
        docs.sparkSession,
        lambda texts: score_texts(
            Classifier(*broadcast_model.value), texts.to_pylist()
        ),
        "double",
    )
    return score_udf(to_utf8_bytes(text_col))
