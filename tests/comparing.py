"""Assertions that compare Spark results against expected rows or DuckDB queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stargauge.sources.tables import table_file

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob(table_file("*")):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.execute(sql).fetchall()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, allow_empty: bool = False
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    sql_schema = run_sql(f"DESCRIBE FROM ({sql})", data_dir)
    assert result_df.dtypes == [
        (name, _SPARK_TYPES[dtype]) for name, dtype, *_ in sql_schema
    ]
    expected = run_sql(sql, data_dir)
    assert expected or allow_empty, "the tables give this query nothing to show"
    assert_same_rows(result_df, expected)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order. Doubles may differ by one unit in the ninth decimal place."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected, strict=False)
        if not _values_match(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, first {mismatches[:3]}"
    assert len(actual) == len(expected)


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1.5e-9)
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
