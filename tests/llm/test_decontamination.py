import re

import pytest
from pyspark.sql.functions import split

from reelwise.llm import decontamination
from reelwise.llm.decontamination import drop_contaminated, find_contamination, winnow
from reelwise.session import create_small_df
from tests.comparison import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_runs_in_jvm,
    make_documents,
    prose,
    with_conflicting_columns,
)

BENCHMARK_WORDS = prose(1, 40).split()


def items(spark, records):
    return create_small_df(spark, records, "item_id bigint, text string")


def brute_force_contamination(text, benchmark):
    def tokenize(raw_text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
            )
        )

    doc_words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in benchmark
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for start in (
            i for i in range(len(doc_words)) if doc_words[i : i + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("broadcast_bytes", [decontamination.MAX_BROADCAST_BYTES, 0])
def test_find_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    benchmark = [
        (1, " ".join(BENCHMARK_WORDS)),
        (1, " ".join(BENCHMARK_WORDS)),
        (2, " ".join(BENCHMARK_WORDS[20:])),
        (3, None),
        (4, "?!"),
    ]
    benchmark += [
        (5, "la " * 30),
        (6, prose(2, 300, vocabulary=2)),
        (None, prose(3, 20)),
        (7, "Ärger"),
    ]
    benchmark += [(10 + size, prose(10 + size, size)) for size in range(1, 13)]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 12,
        "LA, " * 100,
        "ÄRGER",
        "ärger",
        prose(3, 20),
        f"{prose(4, 20_000)} {prose(1, 13)}",
    ]
    texts += [
        f"x {'-'.join(BENCHMARK_WORDS[start : start + size]).upper()} y"
        for start in range(28)
        for size in (12, 13)
    ]
    texts += [prose(seed, 200, vocabulary=2) for seed in range(5, 10)]
    texts += [
        prose(10 + size, size - n_missing)
        for size in range(1, 13)
        for n_missing in (0, 1)
    ]
    texts += [f"{prose(1, 13)} {'pad ' * padding}" for padding in (247, 248)]
    corpus = [
        *enumerate(texts),
        (None, prose(1, 15)),
        (900, prose(1, 15)),
        (900, prose(1, 15)),
        (900, "other"),
    ]

    result = find_contamination(
        make_documents(spark, corpus), items(spark, benchmark)
    ).drop("spans")
    expected = [
        (doc_id, *brute_force_contamination(text, benchmark)) for doc_id, text in corpus
    ]
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)
    assert_runs_in_jvm(result)


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    corpus = [(1, " ".join(BENCHMARK_WORDS)), (2, prose(2, 30)), (3, None)]
    docs = with_conflicting_columns(
        make_documents(spark, corpus), "row", "row_key", "hits", "words", "contaminated"
    )
    assert (
        rows(
            drop_contaminated(
                docs, with_conflicting_columns(items(spark, corpus[:1]), "span")
            )
        )
        == rows(docs)[1:]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    records = [(1, " ".join(BENCHMARK_WORDS))]
    assert (
        find_contamination(make_documents(spark, []), items(spark, records)).collect()
        == []
    )
    assert rows(
        find_contamination(make_documents(spark, records), items(spark, []))
    ) == [(1, 40, 0, [], [], False)]


def test_winnowing_covers_every_span_with_low_fingerprint_density(spark):
    winnowed = winnow(
        make_documents(spark, [(1, prose(1, 5000))]).select(
            split("text", " ").alias("words")
        ),
        13,
    )
    positions = [position for (position,) in rows(winnowed, "position")]
    assert all(
        1 <= current - previous <= 7
        for previous, current in zip([-1, *positions], [*positions, 4994])
    )
    assert len(positions) < 0.3 * 5000
    assert_runs_in_jvm(winnowed)
