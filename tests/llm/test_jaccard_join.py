import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwise.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from reelwise.llm.kernels.shingle_sets import bitmap, find_candidate_pairs
from reelwise.llm.kernels.words import mix64
from tests.comparison import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    prose,
    with_conflicting_columns,
)


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets):
    overlaps = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, n_common / n_union)
        for a, b, n_common, n_union in overlaps
        if n_common and 100 * n_common >= 80 * n_union
    ]


@pytest.fixture(scope="module")
def corpus():
    base_text = prose(1, 150)
    long_text = prose(2, 20_000)
    chain_words = prose(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two  WORDS",
        "Ä b",
        "ä b",
        long_text,
        replace_words(long_text, 1, 100),
    ]
    texts += [base_text] * 5 + [
        replace_words(base_text, seed, 1 + seed % 5) for seed in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    # These pairs share 80 and 79 of 100 shingles: exactly at the threshold and just below it.
    texts += [prose(4, 104), prose(4, 84), prose(5, 104), prose(5, 83)]
    texts += [f"{prose(6, 60)} {prose(seed, seed % 20)}" for seed in range(100, 140)]
    return list(zip(random.Random(1).sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize("strip_rows", [256, 3])
def test_components_match_brute_force(spark, corpus, strip_rows):
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in corpus}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets):
        low, high = sorted((components[a], components[b]))
        components = {
            doc_id: low if component_id == high else component_id
            for doc_id, component_id in components.items()
        }
    result = similarity_components(
        make_documents(spark, corpus, 3), strip_rows=strip_rows
    )
    assert rows(result) == sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, corpus):
    representatives = {}
    for doc_id, text in sorted(corpus):
        representatives.setdefault(get_shingles(text), doc_id)
    pairs, members = find_similar_pairs(make_documents(spark, corpus), strip_rows=8)
    assert rows(pairs) == brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in representatives.items()}
    )
    expected = [
        (doc_id, representatives[get_shingles(text)] if get_shingles(text) else None)
        for doc_id, text in sorted(corpus)
    ]
    assert rows(members, "doc_id", "representative") == expected


def test_drop_near_duplicates_preserves_columns_null_ids_and_repeated_rows(spark):
    text, other_text = prose(1, 50), prose(2, 50)
    corpus = [
        (1, text),
        (1, text),
        (2, text),
        (2, other_text),
        (3, other_text),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, corpus), "component_id", "n_shingles", "leader"
    )
    assert rows(drop_near_duplicates(docs)) == [
        row for row in rows(docs) if row[0] not in (2, 3)
    ]


def test_handles_empty_input(spark):
    assert similarity_components(make_documents(spark, [])).isEmpty()


def is_candidate_pair(left, right):
    hash_sets = [
        mix64(np.array(values, np.uint64)).view(np.int64) for values in (left, right)
    ]
    flags = dict.fromkeys(("is_home", "is_row", "meets_own"), [True, True])
    tile = pa.table(
        {
            "n_shingles": list(map(len, hash_sets)),
            "bitmap": list(map(bitmap, hash_sets)),
            **flags,
        }
    )
    return bool(list(find_candidate_pairs(tile, Fraction(4, 5))))


@given(st.integers(1, 600), st.integers(0, 80), st.integers(0, 80))
def test_bitmap_filter_has_no_false_negatives(n_common, n_left_only, n_right_only):
    if 5 * n_common >= 4 * (n_common + n_left_only + n_right_only):
        assert is_candidate_pair(
            range(n_left_only + n_common),
            range(n_left_only, n_left_only + n_common + n_right_only),
        )


def test_bitmap_filter_prunes_dissimilar_sets_of_equal_size():
    assert not is_candidate_pair(range(500), range(100, 600))
