import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from reelwise.llm.corpus import read_corpus_table
from reelwise.llm.kernels.recurrent import ForwardPass, init_weights
from reelwise.llm.kernels.window_classifier import WindowedTexts, score_texts
from reelwise.llm.queries import fit_corpus_toxicity_model, toxicity
from reelwise.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from reelwise.session import create_small_df
from tests.comparison import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)


def insulting(seed, n_words, endings=("er", "ing", "ish", "ed")):
    """Generate prose with two made-up insults inserted at random positions."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["grumbl", "snarfl"]) + rng.choice(endings),
        )
    return " ".join(words)


def make_labels(spark, records):
    return create_small_df(spark, records, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    corpus = [
        (doc_id, (prose if doc_id % 4 else insulting)(doc_id, 20 + doc_id % 150))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    edge_case_docs = [corpus[0], (None, "x"), (500, None), (501, "")]
    edge_case_labels = [(0, 1), (None, 1), (500, 0), (501, None)]
    docs_df = with_conflicting_columns(
        make_documents(spark, corpus + edge_case_docs), "label", "toxic"
    )
    return fit_toxicity_model(docs_df, make_labels(spark, labels + edge_case_labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(weights, inputs).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs).logits @ logit_grads
            values[index] += 1e-6
            assert (
                ForwardPass(weights, inputs).logits @ logit_grads - baseline
            ) / 1e-6 == pytest.approx(gradient[index], abs=1e-4)
            values[index] -= 1e-6


@pytest.mark.parametrize("n_words", [1, 31, 32, 33, 56, 57, 1000])
def test_windows_overlap_and_cover_every_word(n_words):
    windows = WindowedTexts([" ".join(map(str, range(n_words))).encode()]).windows
    assert set(windows.ravel()) - {-1} == set(range(n_words))
    assert all(
        len(set(previous) & set(current)) >= 8
        for previous, current in zip(windows, windows[1:])
    )


def test_generalizes_to_held_out_texts_and_unseen_word_forms(model):
    def predict_toxic(texts):
        return score_texts(model, [text.encode() for text in texts]) >= 0.5

    assert not predict_toxic([prose(seed, 200) for seed in range(1000, 1100)]).any()
    assert predict_toxic([insulting(seed, 200) for seed in range(1000, 1100)]).all()
    assert (
        predict_toxic(
            [insulting(seed, 200, endings=["ous", "y"]) for seed in range(1000, 1100)]
        ).mean()
        > 0.9
    )


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark, model):
    long_text = prose(1, 100_000)
    corpus = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (8, f"{long_text} {insulting(1, 5)}"),
        *[(None, insulting(2, 9))] * 2,
    ]
    docs_df = with_conflicting_columns(make_documents(spark, corpus), "score")
    scores = [
        score for _, score in rows(score_toxicity(docs_df, model), "doc_id", "score")
    ]
    assert (
        scores[:3] == [0, 0, 0]
        and [score >= 0.5 for score in scores] == [False] * 7 + [True] * 3
    )
    assert rows(drop_toxic(docs_df, model)) == rows(docs_df)[:7]
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_predicts_constant_label_when_a_class_is_missing(spark, labels, is_toxic):
    fitted_model = fit_toxicity_model(
        make_documents(spark, [(1, "some words")]), make_labels(spark, labels)
    )
    assert (score_texts(fitted_model, [b"some words", b"others"]) >= 0.5).tolist() == [
        is_toxic
    ] * 2


def test_toxicity_report_is_accurate_on_held_out_labels(spark, large_dir):
    scored_rows = (
        toxicity(spark, large_dir)
        .join(read_corpus_table(spark, large_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    positive_rates = [
        np.mean(
            [
                row.predicted
                for row in scored_rows
                if row.held_out and row.toxic == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_label = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df, docs_df = (
        read_corpus_table(spark, small_dir, name) for name in ("labels", "documents")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    original_model, flipped_model = (
        fit_corpus_toxicity_model(spark, data_dir)
        for data_dir in (small_dir, str(tmp_path))
    )
    np.testing.assert_equal(tuple(original_model), tuple(flipped_model))
