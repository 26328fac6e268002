"""Assertion helpers that compare Spark results with expected rows or DuckDB query results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from gaugebook.sources.inputs import INPUT_SCHEMAS, input_path

TOLERANCE = 1e-9

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def connect(data_dir):
    """Return a DuckDB connection with the input tables loaded."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_path(str(data_dir), name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(files)])
    return connection


def assert_matches_sql(df, connection, sql):
    relation = connection.sql(sql)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, types, strict=True))
    expected = _sort_table(connection, relation.to_arrow_table())
    actual = _sort_table(connection, df.toArrow())
    assert actual.num_rows == expected.num_rows > 0
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-14, atol=TOLERANCE, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def assert_rows(df, expected, tolerance=TOLERANCE):
    """Assert that ``df`` contains exactly the expected rows, in any order, comparing doubles within ``tolerance``."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def collect_rows(df):
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_table(connection, table):
    """Sort an Arrow table by its non-float columns, then its rounded float columns, similar to ``_sort_key``."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in table.column_names if name not in float_columns]
    order_by = ", ".join(
        [*exact_columns, *(f"floor({name} * 1e5 + pi())" for name in float_columns)]
    )
    return connection.from_arrow(table).order(order_by).to_arrow_table()


def _sort_key(row):
    """Return a sort key with exact values first, so floating-point error can't misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    float_values = [
        repr(round(value + math.pi * 1e-7, 5) + 0.0) if isinstance(value, float) else ""
        for value in row
    ]
    return exact_values, float_values


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-14, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
