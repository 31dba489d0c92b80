"""Reader for the movie catalog: ``id|title|...`` lines with no header or quoting."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, max_by, regexp_replace, split, trim

from reelwise.functions.parsing import parse_id


def read_catalog(
    spark: SparkSession, path: str, separator: str = "|", ascii_only: bool = True
) -> DataFrame:
    """Read the catalog at ``path`` as ``movie_id, title``."""
    return get_latest_titles(
        parse_catalog_lines(read_catalog_lines(spark, path), separator, ascii_only)
    )


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines at ``path`` with a ``line_no`` that sorts by file path, then by position in the file."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS place) AS line_no",
        "value AS line",
    )


def parse_catalog_lines(
    lines_df: DataFrame, separator: str = "|", ascii_only: bool = True
) -> DataFrame:
    """Parse ``line_no, line`` rows, adding ``movie_id``, ``title`` and a rejection ``reason`` for invalid lines.

    With ``ascii_only``, non-ASCII characters are stripped first, which also removes byte order marks.
    """
    text = regexp_replace("line", r"[^\x00-\x7F]", "") if ascii_only else col("line")
    fields = split(text, re.escape(separator), 3)
    parsed_df = lines_df.withColumns(
        {"movie_id": parse_id(trim(fields[0])), "title": get(fields, 1)}
    )
    reason = expr(
        "CASE WHEN title IS NULL THEN 'no_separator' WHEN movie_id IS NULL THEN 'bad_id' END"
    )
    return parsed_df.withColumn("reason", reason)


def get_latest_titles(parsed_df: DataFrame) -> DataFrame:
    """Return ``movie_id, title`` from the last valid line for each movie."""
    return (
        parsed_df.filter("reason IS NULL")
        .groupBy("movie_id")
        .agg(max_by("title", "line_no").alias("title"))
    )
