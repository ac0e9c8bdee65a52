"""Helpers for inspecting results and query plans and comparing them with expected output."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shoptrail.plans import get_expected_sql, with_shared_ctes
from shoptrail.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def ask(data_dir, query):
    """Run a DuckDB query with the shared decoding and geolocation CTEs and return its rows."""
    return connect_duckdb(data_dir).execute(with_shared_ctes(query)).fetchall()


def get_physical_plan(df):
    """Return the DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_parquet_files(directory):
    """Return the set of Parquet files under a directory, searching recursively."""
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def remove_checkpoint_commit(checkpoint_dir, batch_id):
    """Delete a batch's commit log entry to simulate a crash between write and commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (Path(checkpoint_dir) / "commits" / name).unlink()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def normalize_rows(result):
    """Convert a DataFrame or list of rows to sorted tuples with timestamps in naive UTC."""
    if isinstance(result, DataFrame):
        result = zip(
            *(column.to_pylist() for column in result.toArrow().columns), strict=True
        )
    return sorted(map(_normalize_value, result), key=_sort_key)


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(a, b, tolerance) for a, b in pairs
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df, job, data_dir):
    """Assert that columns and rows match the job's reference SQL run against ``data_dir``."""
    cursor = connect_duckdb(data_dir).execute(get_expected_sql(job))
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_rows_equal(result_df, cursor.fetchall())
