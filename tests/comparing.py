"""Helpers to collect results as Python values and compare them with the SQL specs on DuckDB."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from cratebook.sources.schemas import INPUT_SCHEMAS
from cratebook.sql_specs import load_spec


def _sort_key(row: tuple) -> str:
    return repr(
        [round(value, 4) + 0.0 if isinstance(value, float) else value for value in row]
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    try:
        return sorted(rows)
    except TypeError:
        return sorted(rows, key=_sort_key)


def to_mapping(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns as a dict, asserting that the keys are unique."""
    pairs = df.select(key_col, value_col).collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def run_sql(data_dir: str, spec_name: str) -> list[dict]:
    """Run the named SQL spec on the tables in `data_dir` and return its rows."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if files := sorted(path.glob("*.parquet")) if path.is_dir() else [path]:
                conn.read_parquet(list(map(str, files))).create_view(table)
        result = conn.sql(load_spec(spec_name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_matches_sql(result: DataFrame, data_dir: str, spec_name: str) -> None:
    """Assert that a job's result is non-empty and matches the columns and rows of its SQL spec."""
    spec_rows = run_sql(data_dir, spec_name)
    assert spec_rows and list(spec_rows[0]) == result.columns
    expected = sorted((tuple(row.values()) for row in spec_rows), key=_sort_key)
    actual = sorted(
        (tuple(row.values()) for row in result.toArrow().to_pylist()), key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)
