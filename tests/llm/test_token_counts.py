import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm.corpus import read_corpus_table, read_tokenizer
from reelwise.llm.kernels.token_ids import Encoder
from reelwise.llm.kernels.transducer import Transducer, compose_maps
from reelwise.llm.queries import token_counts
from reelwise.llm.token_counts import count_tokens
from tests.comparison import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

TOKENIZER_JSON = read_tokenizer()
LIBRARY = Tokenizer.from_str(TOKENIZER_JSON)
TRANSDUCER = Transducer(TOKENIZER_JSON)
ENCODER = Encoder(TOKENIZER_JSON, np.dtype("<u2"))
FRAGMENTS = [
    *" \n\t\r'srevltmdS1٣.,!é字🙂 \u0085 \x1ć<|>",
    "  ",
    "'re",
    "the",
    "<|endoftext|>",
    "<|end",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=200).map("".join) | st.text(),
    min_size=1,
)


def ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300)
@given(TRICKY_TEXTS)
def test_transducer_counts_match_reference_tokenizer(texts):
    assert TRANSDUCER.count_tokens([text.encode() for text in texts]).tolist() == [
        len(ids(text)) for text in texts
    ]


@settings(max_examples=300)
@given(TRICKY_TEXTS)
def test_caching_encoder_ids_match_reference_tokenizer(texts):
    encoded = ENCODER.encode([text.encode() for text in texts], end_id=0)
    assert [np.frombuffer(buffer, "<u2").tolist() for buffer in encoded] == [
        ids(text) + [0] for text in texts
    ]


def test_counts_match_for_all_short_strings_of_pretokenizer_characters():
    texts = [""]
    for _ in range(5):
        texts += [
            text + char
            for text in texts
            if len(text) == len(texts[-1])
            for char in " \n'rel1!"
        ]
    expected = [
        len(encoding)
        for encoding in LIBRARY.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        TRANSDUCER.count_tokens([text.encode() for text in texts]).tolist() == expected
    )


@pytest.mark.parametrize(
    "unit",
    ["a", "-", "=", " ", "\n", "0", "ab", "字", "🙂", "'ll", "<|endoftext|>", "ÃÂ"],
)
def test_counts_pretoken_spanning_multiple_chunks(unit):
    texts = [prefix + unit * 1500 for prefix in ("", "x", "xy ")]
    assert TRANSDUCER.count_tokens([text.encode() for text in texts]).tolist() == [
        len(ids(text)) for text in texts
    ]


def test_clearing_state_table_does_not_change_counts():
    bounded_transducer = Transducer(TOKENIZER_JSON, max_states=50)
    for text in (prose(seed, 200) for seed in range(3)):
        assert bounded_transducer.count_tokens([text.encode()]).tolist() == [
            len(ids(text))
        ]


def test_compose_maps_accumulates_counts_to_end_of_text():
    assert compose_maps(
        np.array([3, 2, -1, 2]), np.array([1, 10, 100, 1000])
    ).tolist() == [1101, 110, 100, 1100]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    corpus = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000)]),
        (9, "twice"),
        (9, "twice"),
        (None, "no id"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(
            make_documents(spark, corpus), "n_tokens", "n_bytes", "extra"
        )
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids(text)), "mine")
        for doc_id, text in corpus
    ]
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens", "extra") == expected
    assert count_tokens(make_documents(spark, [])).collect() == []


def test_token_counts_report_matches_reference_without_shuffle(spark, small_dir):
    texts = rows(read_corpus_table(spark, small_dir, "documents"), "doc_id", "text")
    report_df = token_counts(spark, small_dir)
    expected_counts = [
        (doc_id, len(text.encode()), len(ids(text))) for doc_id, text in texts
    ]
    assert rows(report_df) == [(*row, row[2] > 1024) for row in expected_counts]
    assert "Exchange" not in get_physical_plan(report_df)


def test_rejects_unsupported_tokenizer(tmp_path):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(json.loads(TOKENIZER_JSON) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(str(path))
