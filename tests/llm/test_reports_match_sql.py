import duckdb
import pyarrow as pa
import pytest

from reelwise.llm import queries, queries_sql
from reelwise.llm.corpus import SCHEMAS
from tests.comparison import assert_same_table

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.WORDS_KEPT_AFTER_DEDUP,
    queries.jaccard_join: queries_sql.SIMILARITY_COMPONENTS,
    queries.decontamination: queries_sql.BENCHMARK_HITS,
}


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_table(
        query(spark, medium_dir).toArrow(),
        run_corpus_sql(SQL_BY_QUERY[query], medium_dir),
    )
