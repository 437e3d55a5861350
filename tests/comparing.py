"""Helpers for comparing results as multisets of rows and running the reference SQL queries."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from itertools import zip_longest
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from crosstally import sql_twins

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def query_reference_sql(
    data_dir: str, name: str, query: str = "SELECT * FROM result"
) -> list[tuple]:
    """Return the rows of ``query``, with the named reference SQL exposed as the CTE ``result``."""
    with connect(data_dir) as connection:
        return connection.sql(
            f"WITH result AS ({sql_twins.twin(name)}) {query}"
        ).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after an action on ``df``, this is the executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert dict(actual_df.dtypes) == dict(zip(expected.columns, types))
        assert_same_rows(actual_df.select(expected.columns), expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs are the same multiset of rows, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip_longest(actual, expected, fillvalue=()):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder distinct rows."""
    exact_values = [
        "float" if _is_non_nan_float(value) else repr(value) for value in row
    ]
    return exact_values, [
        float(f"{value:.7e}") for value in row if _is_non_nan_float(value)
    ]


def _is_non_nan_float(value: object) -> bool:
    return isinstance(value, float) and not math.isnan(value)


def _is_close(ours: object, theirs: object) -> bool:
    if _is_non_nan_float(ours) and _is_non_nan_float(theirs):
        return math.isclose(
            ours, theirs, rel_tol=1e-9, abs_tol=0 if ours and theirs else 1e-12
        )
    return repr(ours) == repr(theirs)
