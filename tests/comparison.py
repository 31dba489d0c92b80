"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelwise.sources.dataset import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that rows, column names and types match the query result, within floating-point tolerance."""
    assert_same_table(actual.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, f"{getattr(field.type, 'value_type', '')}:{field.type.id}")
        for field in table.schema
    ]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, sorting by non-float scalar columns first so that rounding error cannot misalign rows."""
    exact_cols = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_list(f.type)
    ]
    rounded_floats = {
        f.name: pc.round(table[f.name], 7)
        for f in table.schema
        if pa.types.is_floating(f.type)
    }
    sort_keys = pa.table(
        {**{name: table[name] for name in exact_cols}, **rounded_floats}
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    ordered = table.take(indices)
    return pa.table(
        {
            name: (
                ordered[name].cast(pa.string()) if name in exact_cols else ordered[name]
            )
            for name in table.column_names
        }
    ).to_pandas()
