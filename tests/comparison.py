"""Helpers for comparing Spark results with DuckDB SQL results over the same input tables."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in an in-process DuckDB database with a view for each input table in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_result(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that the rows match in any order."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=False):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got!r:.500} instead of {wanted!r:.500}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(
            *(
                [_plain(value) for value in column.to_pylist()]
                for column in sorted_table.columns
            ),
            strict=True,
        )
    )


def _plain(value):
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
