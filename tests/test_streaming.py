"""Tests that streaming jobs match the batch results regardless of event order or where a run is interrupted."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelwise.queries import inputs
from reelwise.session import session_options, create_small_df
from reelwise.sources import bucketed, tables
from reelwise.sources.dataset import SCHEMAS
from reelwise.sources.tables import Table
from reelwise.streaming.model_refresh import ModelRefresh
from reelwise.streaming.monitors import AudienceSizes, TrendingMovies
from reelwise.streaming.similarity import LiveSimilarities
from tests.brute_force import collect_vectors
from tests.comparison import rows

EVENTS_SCHEMA = SCHEMAS["rating_events"]
START_TIME = datetime(2024, 1, 1)


def process_events(job, events_df):
    input_path = f"{job.output_path}/inbox"
    events_df.coalesce(1).write.mode("append").parquet(input_path)
    job.catch_up(job.spark.readStream.schema(EVENTS_SCHEMA).parquet(input_path))


@contextmanager
def crash_after_the_first_write():
    def append_then_crash(table, batch, label, original_append=Table.append):
        original_append(table, batch, label)
        raise ConnectionError("cut off for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut off"
    ):
        patch.setattr(Table, "append", append_then_crash)
        yield


def process_rating_changes(job, *changes):
    """Process ``(event_id, user, movie, rating)`` changes. IDs set the event order; a ``None`` rating is a retraction."""
    events = [
        (
            event_id,
            user,
            movie,
            "retract" if rating is None else "rate",
            rating,
            START_TIME + timedelta(seconds=event_id),
            START_TIME,
        )
        for event_id, user, movie, rating in changes
    ]
    process_events(job, create_small_df(job.spark, events, EVENTS_SCHEMA))


def test_only_events_logged_over_one_day_late_go_to_late_table(spark, tmp_path):
    delays = [timedelta(days=-3), timedelta(days=1), timedelta(days=1, microseconds=1)]
    job = TrendingMovies(spark, str(tmp_path))
    events = [
        (i, i, 5, "rate", 4, START_TIME, START_TIME + delay)
        for i, delay in enumerate(delays)
    ]
    process_events(job, create_small_df(spark, events, EVENTS_SCHEMA))

    assert rows(job.late.read(), "event_id") == [(2,)]
    assert rows(job.result()) == [
        (START_TIME - timedelta(hours=hours), 1, 5, 2) for hours in (18, 12, 6, 0)
    ]


def test_retracted_extreme_rating_does_not_affect_similarities(spark, tmp_path):
    job = LiveSimilarities(spark, str(tmp_path))
    process_rating_changes(
        job,
        (1, 1, 10, 0.5),
        (2, 1, 20, 3),
        (3, 2, 10, 1e15),
        (4, 2, 20, 0.1),
        (5, 2, 30, 1),
    )
    process_rating_changes(job, (6, 2, 10, None))
    assert rows(job.result()) == [(10, 20, 1.0, 1), (20, 30, 1.0, 1)]


def test_retracted_extreme_rating_does_not_affect_pair_created_in_same_batch(
    spark, tmp_path
):
    job = LiveSimilarities(spark, str(tmp_path))
    process_rating_changes(job, (1, 0, 10, 1e15))
    other_changes = [
        (10 * user + movie, user, 10 * movie, 1)
        for user in range(1, 65)
        for movie in (1, 2)
    ]
    process_rating_changes(job, (2, 0, 10, None), (3, 0, 20, 4), *other_changes)
    assert rows(job.pairs.read(), "sum_xx", "sum_yy", "sum_xy", "n_pairs") == [
        (64, 64, 64, 64)
    ]


def test_refreshed_factors_revert_to_base_model_when_ratings_are_retracted(
    spark, odd_dir, tmp_path
):
    base_model = inputs.stored_model(spark, odd_dir)
    job = ModelRefresh(spark, str(tmp_path), base_model)
    process_rating_changes(job, (1, 10, 10, 5), (2, 777, 10, 1))
    with crash_after_the_first_write():
        process_rating_changes(job, (3, 10, 10, None), (4, 777, 10, None))
    job.catch_up(spark.readStream.schema(EVENTS_SCHEMA).parquet(f"{tmp_path}/inbox"))

    refreshed_factors = collect_vectors(job.model(before="batch-1").users)
    base_factors = collect_vectors(base_model.users)
    assert {
        user
        for user in refreshed_factors
        if user not in base_factors
        or (refreshed_factors[user] != base_factors[user]).any()
    } == {10, 777}
    assert rows(job.model().factors()) == rows(base_model.factors())


def test_audience_sizes_are_unaffected_by_batching_redelivery_and_crashes(
    spark, tmp_path
):
    id_exprs = ("id AS event_id", "id AS user_id", "bigint(log(4, id + 1)) AS movie_id")
    events_df = spark.range(120_000).selectExpr(
        *id_exprs, "'rate' AS event_kind", "3F AS rating"
    )
    single_batch_job, multi_batch_job = (
        AudienceSizes(spark, f"{tmp_path}/{name}") for name in ("once", "parts")
    )
    process_events(single_batch_job, events_df)
    process_events(multi_batch_job, events_df.filter("event_id % 3 = 0"))
    with crash_after_the_first_write():
        process_events(multi_batch_job, events_df.filter("event_id % 3 > 0"))
    process_events(multi_batch_job, events_df.filter("event_id % 2 = 0"))

    assert rows(multi_batch_job.result()) == rows(single_batch_job.result())
    assert dict(rows(single_batch_job.result())) == pytest.approx(
        dict(rows(events_df.groupBy("movie_id").count())), rel=0.03
    )


def test_base_model_is_not_republished_after_cleanup(
    spark, odd_dir, tmp_path, monkeypatch
):
    job = ModelRefresh(spark, str(tmp_path), inputs.stored_model(spark, odd_dir))
    process_rating_changes(job, (1, 777, 10, 5))

    def list_batch_dirs_only(session, folder, original_child_names=tables.child_names):
        return (
            original_child_names(session, folder)
            if Path(folder).name.startswith("batch")
            else []
        )

    monkeypatch.setattr(tables, "child_names", list_batch_dirs_only)
    process_rating_changes(job, (2, 778, 10, 1))
    assert {777, 778} <= collect_vectors(job.model().users).keys()


def test_single_event_batch_scans_only_affected_buckets(spark, tmp_path, monkeypatch):
    def spy_scan(table, folders, schema=None, original_scan=Table._scan):
        scanned.update(
            (Path(table.path).name, folder)
            for folder in folders
            if folder.startswith("batch-0")
        )
        return original_scan(table, folders, schema)

    job = LiveSimilarities(spark, str(tmp_path))
    scanned = set()
    with session_options(spark, {bucketed.BUCKETS_OPTION: "8"}):
        process_rating_changes(
            job, *((movie, movie // 2, movie, 1) for movie in range(200))
        )
    monkeypatch.setattr(Table, "_scan", spy_scan)
    process_rating_changes(job, (200, 0, 1, 5))

    assert len(list(tmp_path.glob("*/batch-0/*/bucket=*"))) == 16
    assert (
        sorted(table for table, folder in scanned if "bucket=" in folder)
        == ["pairs", "ratings"]
        and len(scanned) == 2
    )
