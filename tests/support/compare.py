"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from farelake.schemas import INPUT_TABLES
from farelake.sql_definitions import with_shared_ctes


def to_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def select(data_dir: str, query_body: str) -> list[dict]:
    """Run `SELECT <query_body>`, which may reference the shared CTEs."""
    return run_sql(data_dir, with_shared_ctes(f"SELECT {query_body}"))


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that both inputs have the same columns and rows, including duplicates, in any order."""
    actual, expected = (
        sorted(to_records(data) if isinstance(data, DataFrame) else data, key=_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    floats = [
        value for value in values if isinstance(value, float) and not math.isnan(value)
    ]
    exact_key = [
        "number" if isinstance(value, float) and not math.isnan(value) else repr(value)
        for value in values
    ]
    return exact_key, [float(f"{number:.7g}") for number in floats]


def _is_close(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[name], wanted[name]) for name in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
