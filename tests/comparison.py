"""Helpers for running reference SQL in DuckDB and comparing results regardless of row order."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pytest import approx

from tickloom.sources.inputs import INPUT_SCHEMAS
from tickloom.statements import statement


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement(name)))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, as tuples or as scalars for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns))),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def approx_tuple(numbers: Iterable[float | None], rel_tol: float) -> tuple:
    """Return a tuple that matches numbers within a relative tolerance and nulls exactly."""
    return tuple(None if n is None else approx(n, rel=rel_tol, abs=0) for n in numbers)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both results have the same rows, comparing only the columns of ``expected``."""
    columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    actual_rows, expected_rows = (
        sorted(
            ([row[name] for name in columns] for row in collect_records(result)),
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: (left, right)
            for name, left, right in zip(columns, actual_row, expected_row)
            if not _values_match(left, right, tolerance)
        }
        assert (
            not mismatches
        ), f"{mismatches} in {expected_row}; {len(actual_rows)} rows for {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}"


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return left == right


def _sort_key(row: list) -> tuple:
    """Sort by non-float values first so that floating-point error does not change the row order."""
    exact_values = ["" if isinstance(value, float) else str(value) for value in row]
    floats = [value + 0.0 for value in row if isinstance(value, float)]
    return (
        exact_values,
        [f"{value:.6e}" for value in floats],
        [f"{value:.16e}" for value in floats],
    )
