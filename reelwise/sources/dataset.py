"""Schemas and reader for the rating service's dataset, stored as one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating float, rated_at timestamp_ntz",
    "rating_events": (
        "event_id bigint, user_id bigint, movie_id bigint, event_kind string, rating float, "
        "rated_at timestamp_ntz, logged_at timestamp_ntz"
    ),
    "rating_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "movie_lines": "line_no bigint, line string",
    "similarity_lines": "line_id bigint, line string",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "shown_lists": (
        "list_id bigint, user_id bigint, shown_at timestamp_ntz, "
        "recommendations array<struct<movie_id: bigint, score: float>>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table of the dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
