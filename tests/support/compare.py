"""Comparing a DataFrame with expected rows, or with what DuckDB makes of a statement."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from clientlens.sources.schemas import SCHEMAS

# Two engines may add doubles in a different order; a wrong cent is far outside this.
TOLERANCE = 1e-11


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    """Doubles are compared last and coarsely, so that their noise does not change the order."""
    exact = [(value is None, 0 if isinstance(value, float) else value) for value in row]
    return [exact, [float(f"{value:.9g}") for value in row if isinstance(value, float)]]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return found == expected


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or some of their columns, as sorted tuples with timestamps in UTC."""
    chosen = frame.select(*columns) if columns else frame
    return sorted(_to_tuples(chosen.toArrow()), key=_sort_key)


def _assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    for row, wanted in zip(
        sorted(found, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        same = len(row) == len(wanted) and all(map(_values_match, row, wanted))
        assert same, f"found {row}, expected {wanted}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_rows(frame: DataFrame, expected: Iterable[tuple]) -> None:
    """The frame holds exactly these rows, each as often as listed, in any order."""
    _assert_same_rows(_to_tuples(frame.toArrow()), list(expected))


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    columns, wanted = (
        from_arrow_schema(rows.schema).simpleString() for rows in (found, expected)
    )
    assert columns == wanted, f"found {columns}, expected {wanted}"
    _assert_same_rows(_to_tuples(found), _to_tuples(expected))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """The statement's result over the input tables of a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(statement, data_dir))


def assert_matches_sql(frame: DataFrame, statement: str, data_dir: str) -> None:
    """The frame has the statement's columns, types and rows."""
    assert_same_table(frame.toArrow(), run_sql(statement, data_dir))
