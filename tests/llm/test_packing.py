import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm.corpus import read_corpus_table, read_tokenizer
from reelwise.llm.kernels.round_robin import RoundRobinScheduler
from reelwise.llm.kernels.token_ids import PLAIN_WORD_PATTERN, Encoder
from reelwise.llm.packing import assemble_sequences, pack_documents
from reelwise.llm.queries import packing
from reelwise.session import SHUFFLE_PARTITIONS_OPTION, session_options, create_small_df
from tests.comparison import rows
from tests.llm.samples import EDGE_CASE_TEXTS, prose, with_conflicting_columns

REFERENCE_TOKENIZER = Tokenizer.from_str(read_tokenizer())
ENCODER = Encoder(read_tokenizer(), np.dtype("<u2"))
FRAGMENTS = [
    *"  \n\n\t\r\xa0\x85\u3000.,'!|<_7sTéÿ×я漢\u0301",
    "the",
    "ll",
    "<|endoftext|>",
]


def ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]


def make_documents_with_source(spark, corpus):
    return create_small_df(
        spark, corpus, "doc_id bigint, text string, source string"
    ).coalesce(2)


def group_by_sequence(segments, window):
    """Group segments by sequence, asserting that the sequences have no gaps and all but the last are full."""
    sequences = defaultdict(list)
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert segment.length > 0 and segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    sizes = [
        sum(segment.length for segment in sequence) for sequence in sequences.values()
    ]
    assert (
        list(sequences) == list(range(len(sizes)))
        and set(sizes[:-1]) <= {window}
        and sizes[-1] <= window
    )
    return list(sequences.values())


def count_tokens_by_source(segments):
    return sum(
        (Counter({segment.source: segment.length}) for segment in segments), Counter()
    )


def test_packing_preserves_all_tokens_and_source_mixture_per_sequence(spark, small_dir):
    expected = {
        row.doc_id: ids(row.text)
        for row in read_corpus_table(spark, small_dir, "documents").collect()
    }
    segments = packing(spark, small_dir).collect()
    tokens_seen = Counter()
    for segment in sorted(segments):
        token_ids = expected[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            tokens_seen[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(token_ids[segment.start :][: segment.length], "<u4")
        )
        tokens_seen[segment.doc_id] += segment.length
    assert tokens_seen == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }

    totals = count_tokens_by_source(segments)
    for sequence in group_by_sequence(segments, 1024)[:-1]:
        counts = count_tokens_by_source(sequence)
        assert all(
            abs(counts[source] - 1024 * total / totals.total()) <= len(totals)
            for source, total in totals.items()
        )


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    corpus = [
        (doc_id, text, "ab"[doc_id % 2])
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)])
    ]
    corpus += [
        (7, "twice", None),
        (7, "twice", None),
        (None, "no id", "rare"),
        (8, "x", "rarer"),
    ]
    docs = with_conflicting_columns(
        make_documents_with_source(spark, corpus), "ids", "queue", "position", "start"
    )
    segments = pack_documents(docs, window=64, max_sources=2)
    group_by_sequence(segments.collect(), 64)
    packed_tokens = Counter(
        (segment.doc_id, segment.start + i, token)
        for segment in segments.collect()
        for i, token in enumerate(np.frombuffer(segment.ids, "<u4").tolist())
    )
    assert packed_tokens == Counter(
        (doc_id, *entry) for doc_id, text, _ in corpus for entry in enumerate(ids(text))
    )
    with session_options(spark, {SHUFFLE_PARTITIONS_OPTION: "3"}):
        repartitioned_rows = rows(
            pack_documents(docs.repartition(3), window=64, max_sources=2)
        )
    assert repartitioned_rows == rows(segments)


def test_mixture_weights_apply_until_a_source_is_exhausted(spark):
    corpus = [(doc_id, prose(doc_id, 40), "ab"[doc_id % 2]) for doc_id in range(60)]
    segments = pack_documents(
        make_documents_with_source(spark, corpus), {"a": 3, "b": 1}, window=32
    )
    sequences = group_by_sequence(segments.collect(), 32)
    mixtures = [count_tokens_by_source(sequence) for sequence in sequences]
    n_mixed = sum(mixture["a"] for mixture in mixtures) // 24
    assert mixtures[:n_mixed] == [{"a": 24, "b": 8}] * n_mixed
    assert all(set(mixture) == {"b"} for mixture in mixtures[n_mixed + 1 :])

    for (_, n_tokens, padded_ids, offsets), sequence in zip(
        rows(assemble_sequences(segments, 32)), sequences
    ):
        assert padded_ids == b"".join(segment.ids for segment in sequence) + bytes(
            4 * (32 - n_tokens)
        )
        assert offsets == [segment.offset for segment in sequence]


def test_handles_empty_input(spark):
    assert pack_documents(make_documents_with_source(spark, [])).collect() == []


def test_closed_form_matches_iterative_deficit_round_robin():
    weights = [5, 2, 1]
    deficits = [0.0] * 3
    sent = [0] * 3
    scheduler = RoundRobinScheduler([10_000] * 3, weights, window=10)
    for round_index in range(200):
        assert [
            scheduler.sent_before(queue, np.array([round_index]))[0]
            for queue in range(3)
        ] == sent
        for queue, weight in enumerate(weights):
            n_tokens, deficits[queue] = divmod(deficits[queue] + 10 * weight / 8, 1)
            sent[queue] += n_tokens


@settings(max_examples=150)
@given(
    st.lists(
        st.tuples(st.integers(1, 300), st.floats(0.001, 10)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_scheduler_assigns_each_token_a_unique_position(queues, window):
    totals, weights = zip(*queues)
    scheduler = RoundRobinScheduler(totals, weights, window)
    positions = []
    for queue, total in enumerate(totals):
        queue_offsets, stream_offsets = scheduler.place(queue, np.array([0]), total)
        for start, length in zip(stream_offsets, np.diff(queue_offsets, append=total)):
            assert start % window + length <= window
            positions += range(start, start + length)
    assert sorted(positions) == list(range(sum(totals)))


def test_plain_words_are_merged_without_resplitting(monkeypatch):
    encoder = Encoder(read_tokenizer(), np.dtype("<u2"))
    resplit_words = []
    split_and_merge = encoder._split_and_merge
    monkeypatch.setattr(
        encoder,
        "_split_and_merge",
        lambda words: resplit_words.extend(words.tolist()) or split_and_merge(words),
    )
    text = "Unheard élan größer!!\nIn Москва 42"
    assert np.frombuffer(encoder.encode([text.encode()], 0)[0], "<u2").tolist() == ids(
        text
    )
    assert resplit_words == ["!!", "\n", " 42"]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_word_level_encoding_matches_reference_tokenizer(texts):
    encoded = ENCODER.encode([text.encode() for text in texts], 0)
    assert [np.frombuffer(id_bytes, "<u2").tolist() for id_bytes in encoded] == [
        ids(text) for text in texts
    ]


def test_pre_tokenizer_treats_all_plain_word_characters_as_letters():
    characters = pa.array(map(chr, range(33, 0xD800)))
    letters = "".join(
        characters.filter(
            pc.match_substring_regex(characters, PLAIN_WORD_PATTERN)
        ).to_pylist()
    )
    assert len(REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(letters)) == 1
