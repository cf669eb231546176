"""Test helpers for building small tables and comparing results."""

import io
import json
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.sources.tables import SCHEMAS, create_small_df, table_path


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dicts using the input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def create_stage_lines_df(
    spark: SparkSession, folder: str, files: dict[str, list], account: str | None = None
) -> DataFrame:
    """Build `stage_lines` from files in arrival order. Lines other than strings or None are serialized as JSON."""
    rows = [
        {
            "file_path": f"{folder}/{file_name}",
            "line_no": line_no,
            "folder": folder,
            "account_name": account,
            "landed_at": datetime(2026, 6, day),
            "line_text": line if isinstance(line, str | None) else json.dumps(line),
        }
        for day, (file_name, lines) in enumerate(files.items(), 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return table(spark, "stage_lines", rows)


def stored(spark: SparkSession, path: Path, *columns: str) -> list[tuple]:
    """Read a Parquet directory directly and return its rows as sorted tuples."""
    return collect_sorted_rows(spark.read.parquet(str(path)), *columns)


def read_input_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate a column expression for each input, preserving input order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return (
        create_small_df(spark, rows, schema).select(expression).toArrow()[0].to_pylist()
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    result_table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(
            *(
                result_table[name].to_pylist()
                for name in columns or result_table.column_names
            )
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: Path, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} should be {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} should be {expected.schema.types}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
    return len(actual)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
