import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import count_distinct

from reelwise.llm.corpus import read_corpus_table
from reelwise.llm.queries import sharding
from reelwise.llm.sharding import assign_shards, write_shards
from reelwise.session import SHUFFLE_PARTITIONS_OPTION, session_options
from tests.comparison import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_runs_in_jvm,
    make_documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def get_shard_sizes(sharded_df):
    """Return the size of each shard in bytes, asserting that its slots are consecutive from zero."""
    shards = defaultdict(list)
    for shard, slot, size in rows(sharded_df, "shard", "slot", "size"):
        assert slot == len(shards[shard])
        shards[shard].append(size)
    return {shard: sum(sizes) for shard, sizes in shards.items()}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed corpus where a third of the rows share one text and every other text appears twice."""
    text_expr = "IF(id % 3 = 0, 'the hot text', repeat(string(id div 3), int(id div 3 % 9) + 1)) AS text"
    return spark.range(60_000).selectExpr("id AS doc_id", text_expr)


def test_shard_sizes_are_balanced_despite_skew(skewed):
    sharded_df = assign_shards(skewed, 10)
    sizes = get_shard_sizes(sharded_df)
    assert sorted(sizes) == list(range(10))
    assert list(sizes.values()) == pytest.approx(
        [sum(sizes.values()) / 10] * 10, rel=0.002
    )
    multi_shard_texts_df = (
        sharded_df.groupBy("text")
        .agg(count_distinct("shard").alias("n"))
        .filter("n > 1")
    )
    assert multi_shard_texts_df.count() < 10


def test_shard_assignment_is_independent_of_partitioning(spark, skewed):
    with session_options(spark, {SHUFFLE_PARTITIONS_OPTION: "19"}):
        repartitioned_rows = rows(
            assign_shards(skewed.repartition(5), 3), "doc_id", "shard", "slot"
        )
    assert repartitioned_rows == rows(
        assign_shards(skewed, 3), "doc_id", "shard", "slot"
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    corpus = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000)]),
        (9, "twice"),
        (9, "twice"),
        (None, "no id"),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(
            make_documents(spark, corpus), "key", "size", "shard", "slot"
        ),
        24,
    )
    assert set(get_shard_sizes(sharded_df)) <= set(range(24))
    expected = [
        (doc_id, len((text or "").encode()) + 8, "mine") for doc_id, text in corpus
    ]
    assert rows(sharded_df, "doc_id", "size", "key") == expected
    assert assign_shards(make_documents(spark, []), 24).collect() == []


def test_sharding_report_shuffles_once(spark, medium_dir):
    report_df = sharding(spark, medium_dir)
    texts = rows(read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text")
    sizes = get_shard_sizes(report_df)
    max_doc_size = max(len(text.encode()) for _, text in texts) + 8
    assert rows(report_df, "doc_id", "text_crc32") == [
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in texts
    ]
    assert list(sizes.values()) == pytest.approx(
        [sum(sizes.values()) / 24] * 24, abs=max_doc_size
    )
    assert get_physical_plan(report_df).count("Exchange") == 1
    assert_runs_in_jvm(report_df)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = make_documents(
        spark, [(doc_id, prose(doc_id, 9)) for doc_id in range(50)]
    )
    path = str(tmp_path / "shards")
    write_shards(docs_df, path, 4)
    assert rows(spark.read.parquet(path), "doc_id", "text") == rows(docs_df)
    assert len(get_shard_sizes(spark.read.parquet(path))) == 4
    with pytest.raises(FileExistsError):
        write_shards(docs_df, path, 4)
