from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwise.llm.corpus import read_corpus_table
from reelwise.llm.kernels.patience import (
    LicenseScanner,
    align,
    longest_increasing_subsequence,
)
from reelwise.llm.license_templates import (
    LICENSE_NOTICES,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from reelwise.llm.licenses import MIN_COVERAGE, scan_licenses
from reelwise.llm.queries import license_scan
from tests.comparison import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)

SCANNER = LicenseScanner(TEMPLATES, MIN_COVERAGE)
MIT_GRANT = dict(LICENSE_NOTICES)["MIT"]
SEQUENCES = st.lists(st.integers(0, 6), max_size=14)


def scan(text):
    return SCANNER.scan([text.encode()])[0]


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    result = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        list(subseq)
        for size in range(9)
        for subseq in combinations(values, size)
        if list(subseq) == sorted(subseq)
    ]
    assert result in increasing and len(result) == len(increasing[-1])


@given(SEQUENCES, SEQUENCES)
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(align(text, text)) == len(text)


def test_align_matches_words_unique_only_within_a_gap():
    assert align(
        "x the y ANCHOR z the w".split(), "a the b ANCHOR c the d".split()
    ) == [(1, 1), (3, 3), (5, 5)]


def test_each_template_matches_only_its_own_license():
    for name, template_text in TEMPLATES:
        text = f"é {prose(1, 30)} {template_text.upper()}\n{prose(2, 30)}"
        (match,) = scan(text)
        assert (match.license, match.coverage) == (name, 1)
        assert text.encode()[
            match.start : match.end
        ].decode() == template_text.upper().rstrip(".")


def test_coverage_decreases_with_mismatched_words():
    # The grant is deliberately altered for the test.
    altered = MIT_GRANT.replace("free of charge", "gratis").replace(
        "any person", "any natural or legal person"
    )
    (match,) = scan(altered)
    assert (match.license, match.coverage) == (
        "MIT",
        pytest.approx(1 - 3 / scan(MIT_GRANT)[0].n_aligned),
    )


def test_no_match_when_words_are_reordered_far_apart_or_split_across_texts():
    assert scan(" ".join(reversed(MIT_GRANT.split()))) == []
    assert scan(f"All {prose(1, 5)} rights {prose(2, 5)} reserved") == []
    assert SCANNER.scan([b"all rights", b"reserved"]) == [[], []]


def test_detects_notice_after_many_repeats_of_a_template_word():
    assert [
        match.license
        for match in scan("the " * 300_000 + "Released under the MIT License")
    ] == ["MIT"]


def test_detects_multiple_notices_in_one_text():
    matches = scan(
        "All rights reserved. All rights reserved.\nReleased under the MIT License. Licensed under CC BY 4.0"
    )
    assert sorted(match.license for match in matches) == [
        "CC-BY-4.0",
        ALL_RIGHTS_RESERVED,
        ALL_RIGHTS_RESERVED,
        "MIT",
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    corpus = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, f"{prose(1, 200_000)} {MIT_GRANT}"),
        (9, MIT_GRANT),
        (9, MIT_GRANT),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*corpus, (None, MIT_GRANT)]),
        "license",
        "matches",
        "extra",
    )
    result = rows(scan_licenses(docs), "doc_id", "license", "coverage", "extra")
    assert [row[1:] for row in result] == [(None, 0, "mine")] * len(EDGE_CASE_TEXTS) + [
        ("MIT", 1, "mine")
    ] * 4
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_query_finds_exactly_the_license_notices_in_corpus(spark, medium_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    texts = rows(read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, ",".join(name for name, notice in notices.items() if notice in text))
        for doc_id, text in texts
    ]
    assert rows(license_scan(spark, medium_dir), "doc_id", "licenses") == expected
    assert any(names for _, names in expected)
