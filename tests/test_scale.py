"""Tests for the properties that query plans need in order to scale to large, skewed data."""

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql.functions import avg, desc, expr, spark_partition_id

from reelwise.operators.ordering import add_row_numbers
from reelwise.operators.similarity import co_rating_moments, with_cosine_similarity
from reelwise.operators.skew import skew_aware_join, tiled_join
from reelwise.queries import evaluation, history, inputs, similarity, similarity_sql
from reelwise.session import session_options, create_small_df
from tests.comparison import assert_matches_sql, assert_same_table, rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_equi_join(spark, how):
    records = [(1, "a", 1), (1, "a", 2), (1, "b", 3), (None, "a", 4), (2, None, 5)]
    left_df = create_small_df(spark, records, "k bigint, s string, x int")
    right_df = create_small_df(
        spark,
        [(1, "a", 6), (1, "a", 7), (None, "a", 8), (2, None, 9)],
        "k int, s string, y int",
    )
    assert rows(skew_aware_join(left_df, right_df, ["k", "s"], how)) == rows(
        left_df.join(right_df, ["k", "s"], how)
    )


def test_skew_aware_join_lets_aqe_split_hot_key_between_aggregations(spark, plan_of):
    skewed_key = "IF(id % 3 = 0, 0, id % 5000) AS key"
    ratings_df = spark.range(200_000, numPartitions=8).selectExpr(
        skewed_key, "rand(1) AS value"
    )
    means_df = ratings_df.groupBy("key").agg(avg("value").alias("mean"))
    with session_options(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        deviations_df = (
            skew_aware_join(ratings_df, means_df, "key")
            .groupBy("key")
            .agg(expr("sum(abs(value - mean))"))
        )
        deviations_df.collect()
    assert "skew=true" in plan_of(deviations_df)


def test_tiled_join_distributes_hot_key_evenly_across_partitions(spark):
    left_df, right_df = (
        spark.range(1500).selectExpr("1L AS key", f"id AS {name}") for name in "ab"
    )
    joined_df = tiled_join(left_df, right_df, "key", "a", "b", tile_side=16)
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1500**2
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_tiling_does_not_change_co_rating_moments(spark, odd_dir):
    moments_df = co_rating_moments(
        inputs.history(spark, odd_dir).repartition(5), tile_side=3
    )
    with session_options(spark, NO_BROADCAST_CONF):
        assert_matches_sql(
            with_cosine_similarity(moments_df), similarity_sql.PAIR_MOMENTS, odd_dir
        )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with session_options(spark, SMALL_PARTITIONS_CONF):
        numbered_df = add_row_numbers(
            spark.range(1000).repartition(7), [desc("id")], "place", start=1
        )
    assert len(numbered_df.inputFiles()) > 8
    assert rows(numbered_df) == [(i, 1000 - i) for i in range(1000)]


@pytest.mark.parametrize(
    "query",
    [
        history.movie_rating_summary,
        history.user_rating_profiles,
        similarity.similar_movies_titled,
        similarity.pearson_similarity,
        evaluation.ranking_metrics_at_k,
        evaluation.recommendation_coverage,
    ],
)
def test_plans_have_no_python_udfs_forced_broadcasts_or_cross_joins(
    spark, small_dir, plan_of, query
):
    with session_options(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|Broadcast", plan_of(query(spark, small_dir))
        )


def test_similarity_prunes_columns_and_pushes_down_filters(spark, small_dir, plan_of):
    plan = plan_of(similarity.item_cosine_similarity(spark, small_dir))
    assert "rated_at" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(user_id\)", plan)


def test_long_history_is_capped_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(similarity.similarity_capped_history(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


@pytest.mark.parametrize("query", [history.dense_id_index])
def test_results_are_unchanged_after_losing_all_shuffle_output(spark, small_dir, query):
    """Simulate executor loss by unregistering the shuffle output from Spark's map output tracker."""
    expected = query(spark, small_dir).toArrow()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: query(spark, small_dir).toArrow())
        for _ in range(3):
            wait([future], timeout=0.8)
            map_output_tracker.removeOutputsOnHost(spark.conf.get("spark.driver.host"))
        assert_same_table(future.result(), expected)


def test_capping_histories_avoids_hash_aggregate_by_user(spark, odd_dir, plan_of):
    plan = plan_of(similarity.similarity_capped_history(spark, odd_dir))
    assert not re.search(r"\bHashAggregate\(keys=\[user_id", plan)
