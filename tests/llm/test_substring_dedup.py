import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm.kernels.recompression import anchored_stretches, window_anchors
from reelwise.llm.kernels.words import (
    CASE_SENSITIVE_TABLE,
    SpanHasher,
    TokenizedTexts,
    mix64,
)
from reelwise.llm.substring_dedup import remove_repeated_passages
from tests.comparison import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    prose,
    with_conflicting_columns,
)


def brute_force_dedup(corpus, window):
    tokenized_docs = [
        (doc_id, (text or "").encode().split()) for doc_id, text in corpus
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for i in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[i : i + window]), doc_id)
    expected = []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        removed = {
            i + offset
            for i in starts
            if first_doc_ids[tuple(words[i : i + window])] < doc_id
            for offset in range(window)
        }
        expected.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed],
                len(words),
                len(removed),
            )
        )
    return sorted(expected, key=repr)


def make_adversarial_corpus():
    rng = random.Random(1)
    passage = prose(1, 60)
    long_text = prose(2, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 3, 900),
        prose(4, 300),
        prose(4, 300),
    ]
    texts += [
        f"{prose(seed, seed % 40)} {passage}\n{prose(-seed, seed % 7)}"
        for seed in range(100, 160)
    ]
    texts += [f"x{size} {prose(5, size)} y{size}" for size in (49, 49, 50, 51, 52)]
    texts += [
        unit * count for unit in ("a ", "a b ", "a a b ") for count in (17, 49, 50, 400)
    ]
    texts += [prose(seed, 200, vocabulary=2) for seed in range(10)]
    texts += [
        " ".join("ab"[(i.bit_count() + flip) % 2] for i in range(4096))
        for flip in (0, 1)
    ]
    doc_ids = rng.sample(range(-(2**40), 2**40), len(texts))
    return [
        *zip(doc_ids, texts),
        (None, passage),
        (2**41, passage),
        (2**41, passage),
        (2**41, prose(9, 80)),
    ]


@pytest.mark.parametrize("window", [50, 7])
def test_matches_brute_force_dedup(spark, window):
    corpus = make_adversarial_corpus()
    actual = remove_repeated_passages(
        make_documents(spark, corpus, 3), window
    ).collect()
    actual = [
        (row.doc_id, (row.text or "").encode().split(), row.n_words, row.n_removed)
        for row in actual
    ]
    assert sorted(actual, key=repr) == brute_force_dedup(corpus, window)


def test_preserves_whitespace_nulls_and_other_columns(spark):
    corpus = [
        (1, "a b  c"),
        (2, " x\ta b c\ny  z\n"),
        (3, "q\n\na b c "),
        (4, None),
        (5, "r s t r s t"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, corpus),
        "spans",
        "cut",
        "owner",
        "other_1",
        "a.b",
        "n_words",
    )
    result_df = remove_repeated_passages(docs_df, window=3)
    assert result_df.columns == [*docs_df.columns[:-1], "n_words", "n_removed"]
    assert {row[2:7] for row in rows(result_df)} == {("mine",) * 5}
    assert [row[1] for row in rows(result_df)] == [
        "a b  c",
        " x\ty  z\n",
        "q",
        None,
        "r s t r s t",
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


@settings(max_examples=150)
@given(
    *(
        st.lists(st.integers(0, 2), min_size=min_size, max_size=60)
        for min_size in (1, 0, 0)
    )
)
def test_window_anchor_is_independent_of_surrounding_words(
    window_words, prefix, suffix
):
    def get_anchor(words, start):
        hashes = mix64(np.array(words, np.uint64) + np.uint64(1))
        return window_anchors(hashes, SpanHasher(hashes), len(window_words))[start]

    assert get_anchor(window_words, 0) == get_anchor(
        prefix + window_words + suffix, len(prefix)
    )


@pytest.mark.parametrize(
    "text", [prose(1, 20_000), "same " * 20_000], ids=["prose", "one run"]
)
def test_few_anchored_spans_cover_all_windows(text):
    spans = anchored_stretches(
        pa.record_batch({"doc_id": [1], "text": [text.encode()]}), 50
    )
    assert (spans["length"] - 49).sum() == 20_000 - 49
    assert len(spans["name"]) < 20_000 / 15


def test_word_hashes_depend_on_every_byte_and_its_position():
    words = [
        b"a" * 30,
        b"a" * 29 + b"b",
        b"a" * 8 + b"b" * 8 + b"c" * 8,
        b"a" * 8 + b"c" * 8 + b"b" * 8,
        b"a",
        b"a\0",
    ]
    assert len(
        set(TokenizedTexts(words + words, CASE_SENSITIVE_TABLE).hashes())
    ) == len(words)
