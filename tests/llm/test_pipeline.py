import numpy as np
import pytest

import corpus_pipeline
from reelwise.llm.corpus import SCHEMAS, read_corpus_table
from reelwise.session import create_small_df
from reelwise.sources.storage import materialize
from tests.comparison import rows
from tests.llm.samples import replace_words, prose, with_conflicting_columns
from tests.llm.test_toxicity import insulting

PASSAGE = prose(7001, 60)
QUESTION = prose(7002, 30)
SEEDED_DOCUMENTS = {
    1000: insulting(1000, 80),
    1001: prose(1001, 300),
    1002: prose(1001, 300),
    1003: replace_words(prose(1001, 300), 1, 2),
    1004: f"{prose(1004, 100)} {PASSAGE}",
    1005: f"{PASSAGE}\n{prose(1005, 100)}",
    1006: PASSAGE,
    1007: f"{prose(1007, 100)} {QUESTION}",
    1008: f"{prose(1008, 20_000)} {QUESTION}",
    1009: None,
    1010: "",
}


def write_corpus(spark, output_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_small_df(spark, tables.get(name, []), schema).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    texts = {
        doc_id: (prose if doc_id % 4 else insulting)(doc_id, 40)
        for doc_id in range(300)
    } | SEEDED_DOCUMENTS
    docs = [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs += [
        (None, "no id", None, None, None),
        *[(2000, "twice", None, None, None)] * 2,
    ]
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(300)]
    output_dir = tmp_path_factory.mktemp("planted")
    return write_corpus(
        spark, output_dir, documents=docs, labels=labels, benchmark=[(1, QUESTION)]
    )


def test_each_stage_removes_exactly_its_seeded_cases(spark, planted_dir):
    conflicting_cols = (
        "score",
        "component_id",
        "n_words",
        "n_removed",
        "others",
        "contaminated",
        "ids",
    )
    docs = with_conflicting_columns(
        read_corpus_table(spark, planted_dir, "documents"), *conflicting_cols
    )
    removed_ids_by_stage = [{*range(0, 300, 4), 1000}, {1002, 1003}, {1006}, {1007}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        expected = [row for row in rows(docs) if row[0] not in removed_ids]
        if name == "substring_dedup":
            deduped_text = prose(1005, 100)
            expected = [
                (
                    (1005, deduped_text, *row[2:4], len(deduped_text), *row[5:])
                    if row[0] == 1005
                    else row
                )
                for row in expected
            ]
        result = materialize(stage(spark, docs, planted_dir), name)
        assert result.dtypes == docs.dtypes and rows(result) == expected, name
        docs = result
    first_segments = corpus_pipeline.packed_into_sequences(
        spark, docs, planted_dir
    ).filter("start = 0")
    assert rows(first_segments, "doc_id") == rows(docs, "doc_id")


def test_cli_packs_most_of_corpus_into_full_sequences(spark, small_dir, tmp_path):
    corpus_pipeline.main([small_dir, f"{tmp_path}/sequences"])
    sequences = rows(
        spark.read.parquet(f"{tmp_path}/sequences"), "sequence_id", "n_tokens", "ids"
    )
    token_ids = np.concatenate(
        [
            np.frombuffer(padded_ids, "<u4")[:n_tokens]
            for _, n_tokens, padded_ids in sequences
        ]
    )

    assert {len(padded_ids) for *_, padded_ids in sequences} == {4 * 1024} and len(
        token_ids
    ) > 1024 * (len(sequences) - 1)
    assert (
        0.6
        < np.count_nonzero(token_ids == 0)
        / read_corpus_table(spark, small_dir, "documents").count()
        < 0.95
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
