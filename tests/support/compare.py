"""Order-insensitive row comparison, with a tolerance for floating-point summation order."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.equivalent_sql import equivalent_sql


def to_tuples(result) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(actual: DataFrame, query, data_dir: str) -> None:
    """Assert that column names, types and rows match the equivalent SQL for `query`."""
    actual, expected = actual.toArrow(), run_sql(equivalent_sql(query), data_dir)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame, executed: bool = False) -> str:
    """Return the physical plan. If `executed`, run the query first to get the final AQE plan."""
    if executed:
        df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not _is_finite_float(value)]
    return exact_values, [
        (i, round(v, 4)) for i, v in enumerate(row) if _is_finite_float(v)
    ]


def _values_equal(got, wanted) -> bool:
    if _is_finite_float(got) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted or repr(got) == repr(wanted) == "nan"


def _is_finite_float(value) -> bool:
    return isinstance(value, float) and math.isfinite(value)
