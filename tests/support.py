"""Shared test helpers for loading sample tables, building small DataFrames, running DuckDB SQL and comparing rows."""

import io
import math
import os
import tomllib
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from draftmill import plain_sql
from draftmill.functions.literals import create_local_dataframe
from draftmill.schemas import TABLE_SCHEMAS

RESULT_SHAPES = tomllib.loads(
    (Path(__file__).parent / "result_shapes.toml").read_text()
)


def sample_dir(scale_factor: str = "sf0.01") -> str:
    """Return the directory of the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def read_input_records(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with an input table's schema.

    By default, IDs are sequential, `arrived_at` equals `run_at` and other columns are null.
    """
    columns = [definition.split()[0] for definition in TABLE_SCHEMAS[name].split(",")]
    records = (
        {columns[0]: index, "arrived_at": row.get("run_at"), **row}
        for index, row in enumerate(rows)
    )
    return create_local_dataframe(
        spark,
        [[row.get(column) for column in columns] for row in records],
        TABLE_SCHEMAS[name],
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def run_reference_sql(data_dir: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Run a reference SQL query in DuckDB over the input tables, substituting any given in `overrides`."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            table = (
                overrides[table_name]
                if table_name in overrides
                else pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
            connection.register(table_name, table)
        return connection.sql(plain_sql.build_statement(name)).to_arrow_table()


def assert_declared_shape(name: str, result: pa.Table) -> None:
    """Assert that a query result matches its declared schema and that its key, if declared, is unique."""
    spec = RESULT_SHAPES[name]
    schema = from_arrow_schema(result.schema, prefer_timestamp_ntz=True)
    expected_fields = [column.split() for column in spec["columns"].split(",")]
    assert [
        [field.name, field.dataType.simpleString()] for field in schema
    ] == expected_fields
    assert (
        "key" not in spec
        or result.group_by(spec["key"]).aggregate([]).num_rows == result.num_rows
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point summation error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        expected = expected.to_pylist()
    actual_rows, expected_rows = (
        sorted(
            (tuple(row[name] for name in actual.column_names) for row in rows),
            key=_row_sort_key,
        )
        for rows in (actual.to_pylist(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return (True, tuple(map(_sort_key, value)))
    return (False, 0) if value is None else (True, value)


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key whose ordering is unaffected by floating-point error unless two rows are nearly equal."""
    exact_values = [0.0 if isinstance(value, float) else value for value in row]
    return _sort_key(exact_values), [
        round(value + 1e-7 / 3, 6) for value in row if isinstance(value, float)
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue().split("== Initial Plan ==")[0]


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
