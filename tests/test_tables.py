import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from reelwise.operators.ratings import deduplicate_rate_events
from reelwise.operators.similarity import co_rating_moments, with_cosine_similarity
from reelwise.plans.stores import MomentStore, RatingStore
from reelwise.queries import history_sql, inputs
from reelwise.session import create_small_df
from reelwise.sources import bucketed, tables
from reelwise.sources.bucketed import UpsertTable, AggregatingTable, VersionedTable
from reelwise.sources.storage import materialize, scratch_scope, get_scratch_root
from reelwise.sources.tables import Table
from tests.comparison import assert_matches_sql, assert_same_table, rows

SCHEMA = "key bigint, value bigint"
BATCHES = [[(1, 5), (2, 5)], [(1, 9), (3, 1)], [(1, 2)], [(2, 7)], [(1, 3), (4, 4)]]


def test_failed_write_preserves_previous_data_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert rows(table.read()) == []
    table.replace(create_small_df(spark, [(1, 1)], SCHEMA))

    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr(
                "id AS key", "IF(id = 7, raise_error('lost'), id) AS value"
            ),
            "second",
        )
    assert rows(table.read()) == [(1, 1)]

    table.replace(create_small_df(spark, [(2, 2)], SCHEMA), "second")
    assert rows(table.read()) == [(2, 2)]


def test_rejects_label_with_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path), SCHEMA).append(
            create_small_df(spark, [], SCHEMA), "../elsewhere"
        )


@pytest.mark.parametrize(
    ("kind", "options", "expected", "earlier_value"),
    [
        (UpsertTable, {}, [(1, 3), (2, 7), (3, 1), (4, 4)], 2),
        (VersionedTable, {"version": ["value"]}, [(1, 9), (2, 7), (3, 1), (4, 4)], 9),
        (AggregatingTable, {}, [(1, 19), (2, 12), (3, 1), (4, 4)], 16),
    ],
)
def test_replayed_batches_and_compaction_do_not_change_results(
    spark, tmp_path, monkeypatch, kind, options, expected, earlier_value
):
    monkeypatch.setattr(bucketed, "FOLD_AT", 2)
    table = kind(spark, str(tmp_path), SCHEMA, ["key"], **options)
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        table.upsert(
            create_small_df(spark, BATCHES[batch_id], SCHEMA), f"batch-{batch_id}"
        )

    assert list(tmp_path.glob("fold-*"))
    assert rows(table.read()) == expected
    lookup_keys_df = create_small_df(spark, [(1,)], "key bigint")
    assert rows(table.read(before="batch-4", among=lookup_keys_df)) == [
        (1, earlier_value)
    ]


def test_event_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    events_df = inputs.feed(spark, odd_dir)
    store.apply_events(events_df.filter("event_kind = 'retract'"), "retractions")
    store.add_history(inputs.history(spark, odd_dir))
    store.apply_events(events_df.filter("event_id >= 400"), "later")
    store.apply_events(events_df.filter("event_id < 600"), "earlier")
    assert_matches_sql(store.current(), history_sql.MERGED_RATINGS, odd_dir)


def test_incremental_moments_match_full_recomputation(spark, odd_dir, tmp_path):
    store = MomentStore(spark, str(tmp_path))
    history_df = inputs.history(spark, odd_dir)
    new_ratings_df = deduplicate_rate_events(inputs.feed(spark, odd_dir)).select(
        *history_df.columns
    )
    store.rebuild(history_df)
    store.add_ratings(new_ratings_df, "feed")
    store.add_ratings(new_ratings_df, "feed")
    assert_same_table(
        store.read().toArrow(),
        with_cosine_similarity(
            co_rating_moments(history_df.union(new_ratings_df))
        ).toArrow(),
    )


def test_scratch_scope_removes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        scoped_file = Path(
            urlparse(materialize(spark.range(3), "dropped").inputFiles()[0]).path
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_only_frequently_updated_buckets_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed, "FOLD_AT", 2)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(spark.range(100).selectExpr("id AS key", "0L AS value"), "all")
    for batch_id in range(4):
        table.upsert(
            create_small_df(spark, [(7, batch_id)], SCHEMA), f"batch-{batch_id}"
        )

    assert rows(
        spark.read.parquet(*map(str, tmp_path.glob("fold-*/*"))), "key", "value"
    ) == [(7, 1)]
    assert sorted(Path(folder).name for folder in table.unused_folders()) == [
        "batch-0",
        "batch-1",
    ]
    assert rows(table.read()) == [(key, 3 * (key == 7)) for key in range(100)]


def test_append_does_not_scan_full_commit_log(spark, tmp_path, monkeypatch):
    (tmp_path / "_log").mkdir()
    for version in range(3000):
        commit = tables.Commit(
            version, tables.DELTA, f"batch-{version}", f"batch-{version}/{version}.0"
        )
        (tmp_path / f"_log/{version:010d}.json").write_text(
            json.dumps(commit._asdict())
        )
    spies = {
        name: Mock(wraps=getattr(tables, name))
        for name in ("exists", "read_text", "child_names")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(tables, name, spy)

    Table(spark, str(tmp_path), SCHEMA).append(
        create_small_df(spark, [(1, 1)], SCHEMA), "new"
    )

    assert (tmp_path / "_log/0000003000.json").exists()
    assert sum(spy.call_count for spy in spies.values()) < 50
    assert [call.args[1] for call in spies["child_names"].call_args_list] == [
        f"{tmp_path}/new"
    ]
