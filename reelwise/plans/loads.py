"""Ingest raw text into typed tables. Invalid lines are quarantined with a reason and never fail the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from reelwise.sources.catalog import (
    get_latest_titles,
    parse_catalog_lines,
    read_catalog_lines,
)
from reelwise.sources.rating_files import read_rating_lines
from reelwise.sources.similarity_text import parse_similarity_lines
from reelwise.sources.tables import Table, publish
from reelwise.streaming.job import StreamingJob, create_stream_reader

REJECT_REASON_COLUMNS = {
    "bad_user": "user_id",
    "bad_movie": "movie_id",
    "bad_rating": "rating",
}
LEDGER_COUNT_COLUMNS = (
    "n_lines",
    "n_skipped",
    "n_loaded",
    *(f"n_{reason}" for reason in REJECT_REASON_COLUMNS),
)


class RatingFileLoader(StreamingJob):
    """Loads each rating file exactly once into the ``ratings``, ``quarantine`` and ``ledger`` tables.

    The input directory is read as a stream that stops once all available files are processed. The checkpoint tracks
    loaded files, so a rerun does not reopen them.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        count_fields = ", ".join(f"{name} bigint" for name in LEDGER_COUNT_COLUMNS)
        self.ratings = Table(
            spark,
            f"{output_path}/ratings",
            "file_name string, user_id bigint, movie_id bigint, rating double",
        )
        self.quarantine = Table(
            spark,
            f"{output_path}/quarantine",
            "file_name string, line string, reason string",
        )
        self.ledger = Table(
            spark,
            f"{output_path}/ledger",
            f"file_name string, {count_fields}, rating_sum double",
        )

    def load(self, ratings_path: str) -> DataFrame:
        """Load any new files in ``ratings_path`` and return the ledger."""
        self.catch_up(read_rating_lines(create_stream_reader(self.spark), ratings_path))
        return self.result()

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        reject_clauses = " ".join(
            f"WHEN {field} IS NULL THEN '{reason}'"
            for reason, field in REJECT_REASON_COLUMNS.items()
        )
        line_status = expr(
            f"CASE WHEN is_skipped THEN 'skipped' {reject_clauses} ELSE 'loaded' END"
        )
        lines = batch.withColumn("reason", line_status)
        self.ratings.append(lines.filter("reason = 'loaded'"), batch_id)
        self.quarantine.append(
            lines.filter(col("reason").isin(*REJECT_REASON_COLUMNS)), batch_id
        )
        file_stats = lines.groupBy("file_name").agg(
            count("*").alias("n_lines"),
            *(
                expr(f"count_if(reason = '{name}') AS n_{name}")
                for name in ("skipped", "loaded", *REJECT_REASON_COLUMNS)
            ),
            expr("sum(IF(reason = 'loaded', rating, 0)) AS rating_sum"),
        )
        self.ledger.append(file_stats, batch_id)

    def result(self) -> DataFrame:
        """Return the ledger: one row per loaded file, with counts of its loaded, skipped and rejected lines."""
        return self.ledger.read()


def load_catalog(
    spark: SparkSession, catalog_path: str, output_path: str, separator: str = "|"
) -> DataFrame:
    """Overwrite the ``movies`` and ``quarantine`` tables under ``output_path``, and return ``movies``."""
    parsed = parse_catalog_lines(read_catalog_lines(spark, catalog_path), separator)
    publish(
        parsed.filter("reason IS NOT NULL").select("line", "reason"),
        f"{output_path}/quarantine",
    )
    return publish(get_latest_titles(parsed), f"{output_path}/movies")


def load_similarities(lines: DataFrame, output_path: str) -> DataFrame:
    """Parse the ``line`` column, overwrite the ``similarities`` and ``quarantine`` tables, and return ``similarities``."""
    parsed = parse_similarity_lines(lines)
    publish(
        parsed.filter("reason IS NOT NULL").select(*lines.columns, "reason"),
        f"{output_path}/quarantine",
    )
    return publish(
        parsed.filter("reason IS NULL").drop("line", "reason"),
        f"{output_path}/similarities",
    )
