import pytest
from pyspark.sql.functions import col, lit

from reelwise.llm.fingerprints import (
    estimate_containment,
    containment_in_collection,
    fingerprint_documents,
    document_similarity,
    merge_sketches,
    estimate_jaccard,
    scaled_sketch,
)
from reelwise.session import create_small_df
from tests.comparison import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_runs_in_jvm,
    make_documents,
    prose,
    with_conflicting_columns,
)


def compare_pairs(spark, pairs):
    df = create_small_df(spark, pairs, "left string, right string")
    for side in ("left", "right"):
        df = fingerprint_documents(df, text_col=side, prefix=f"{side}_")
    return df


def test_sketch_contains_all_distinct_hashes_below_threshold(spark):
    text = f"{prose(1, 4000)} {prose(1, 500)}"
    words = text.split()
    all_hashes, sampled_hashes = (
        make_documents(spark, [(1, text)])
        .select(*(scaled_sketch(col("text"), scale) for scale in (1, 8)))
        .first()
    )
    assert len(all_hashes) == len(
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    )
    assert sampled_hashes == [
        shingle_hash for shingle_hash in all_hashes if shingle_hash + 2**63 < 2**64 // 8
    ]


def test_containment_detects_short_text_within_long_text(spark):
    long_text = prose(1, 100_000)
    short_texts = [prose(1, 2000), f"{prose(1, 2000)} {prose(2, 2000)}", prose(2, 2000)]
    sketches = col("left_sketch"), col("right_sketch")
    result = compare_pairs(spark, [(text, long_text) for text in short_texts]).select(
        estimate_containment(*sketches), estimate_jaccard(*sketches)
    )
    containment, jaccard = zip(*result.collect())
    assert containment == (1, pytest.approx(0.5, abs=0.07), 0)
    assert jaccard == pytest.approx((0.02, 0.02, 0), abs=0.005)


def test_merged_sketches_equal_sketch_of_full_text(spark):
    words = prose(1, 1000).split()
    halves = compare_pairs(spark, [(" ".join(words[:504]), " ".join(words[500:]))])
    merged = merge_sketches(col("left_sketch"), col("right_sketch"))
    assert halves.select(merged == scaled_sketch(lit(" ".join(words)))).first()[0]


def test_short_and_empty_texts_are_similar_only_if_equal(spark):
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    for left, right, similarity in (
        compare_pairs(spark, pairs)
        .select("left", "right", document_similarity("left_", "right_"))
        .collect()
    ):
        assert similarity == ((left or "") == (right or ""))


def test_containment_in_collection(spark):
    collection = fingerprint_documents(
        make_documents(
            spark, [(1, prose(1, 900)), (2, prose(2, 900)), (2, prose(2, 900))]
        )
    )
    new_records = [
        (1, prose(2, 300)),
        (2, f"{prose(1, 900)} {prose(3, 900)}"),
        (3, prose(4, 300)),
        (4, None),
    ]
    result = containment_in_collection(
        fingerprint_documents(make_documents(spark, new_records)), collection
    )
    assert rows(result) == [(1, 1), (2, pytest.approx(0.5, abs=0.1)), (3, 0), (4, None)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    corpus = [(1, prose(1, 99)), (1, prose(1, 99)), (None, prose(1, 99))]
    result = fingerprint_documents(
        with_conflicting_columns(
            make_documents(spark, corpus), "sketch", "fingerprint", "words"
        )
    )
    assert (
        len(rows(result)) == 3
        and result.select("fingerprint", "words").distinct().count() == 1
    )
    assert fingerprint_documents(make_documents(spark, [])).collect() == []
    assert_runs_in_jvm(result)
