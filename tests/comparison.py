"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from jobflow.sources.schemas import SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as naive UTC datetimes."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(
            *[
                [_strip_timezone(value) for value in column.to_pylist()]
                for column in arrow_table.columns
            ]
        )
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their values, nulls first."""
    return sorted(
        rows,
        key=lambda row: [(value is not None, _to_sortable(value)) for value in row],
    )


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    expected = connect(folder).sql(sql)
    assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in expected_row
        )
        assert (
            actual_row == expected_row or actual_row == approx_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _to_sortable(value):
    if isinstance(value, float):
        return round(value, 6)
    return repr(value) if isinstance(value, dict | list) else value
