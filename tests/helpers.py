"""Helpers for building test inputs and comparing results."""

import tomllib
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from runsheet.model.mart import CORE_MART
from runsheet.model.stage import (
    EXPORT_LINES,
    MEDICATION_LINES,
    STAGE_TABLES,
    exported_fields,
)
from runsheet.model.table import Table
from runsheet.operators.reshape import conform_to_schema
from runsheet.sources.literals import create_literal_df

T1, T2, T3 = (datetime(2025, 1, day) for day in (1, 2, 3))
RESULT_SCHEMAS = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text()
)


def create_table_df(spark: SparkSession, table: Table, *rows: dict) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns absent from all rows get defaults."""
    provided_columns = [
        name for name in table.columns if any(name in row for row in rows)
    ] or table.columns
    values = [[row.get(name) for name in provided_columns] for row in rows]
    return conform_to_schema(
        create_literal_df(spark, table.pick(*provided_columns), values), table.fields
    )


def write_parquet(path: Path, table: Table, rows: Sequence[dict]) -> None:
    """Write rows of the table as one Parquet file, without Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_tables(folder: Path, rows_by_table: dict[Table, list[dict]]) -> str:
    """Write every input table to the folder. Tables not in ``rows_by_table`` are empty."""
    for table in (*STAGE_TABLES, *CORE_MART, EXPORT_LINES, MEDICATION_LINES):
        write_parquet(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(folder)


def to_row_multiset(rows: Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows(
    result_df: DataFrame, columns: str, expected: Iterable[Sequence]
) -> None:
    """Assert that the space-separated columns contain exactly the expected rows, in any order."""
    assert to_row_multiset(
        result_df.select(*columns.split()).collect()
    ) == to_row_multiset(expected)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over a folder of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_and_validate_query(query: Callable[..., DataFrame], *args: object) -> list[Row]:
    """Run a named query and validate its schema and key uniqueness, where specified."""
    result_df = query(*args)
    schema_spec = RESULT_SCHEMAS.get(query.__name__, {})
    rows = result_df.collect()
    if schema_spec:
        assert [f"{name}:{dtype}" for name, dtype in result_df.dtypes] == schema_spec[
            "columns"
        ].split()
    if "key" in schema_spec:
        assert len(
            {tuple(row[name] for name in schema_spec["key"].split()) for row in rows}
        ) == len(rows)
    return rows


def assert_matches_sql(result: DataFrame | list[Row], folder: str, sql: str) -> None:
    """Assert that the result matches the reference SQL on the columns that the SQL returns."""
    columns, expected = run_sql(folder, sql)
    assert expected, "the tables should give the query something to find"
    rows = result if isinstance(result, list) else result.select(*columns).collect()
    column_indices = (
        [rows[0].__fields__.index(column) for column in columns] if rows else []
    )
    assert to_row_multiset(
        [row[index] for index in column_indices] for row in rows
    ) == to_row_multiset(expected)


def write_csv(path: Path, table: Table, *rows: dict) -> None:
    """Write a CSV export in the table's default layout. Values are written as is, unquoted."""
    columns = [field.name for field in exported_fields(table)]
    lines = [columns, *([str(row.get(name, "")) for name in columns] for row in rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(",".join(line) + "\n" for line in lines))
