"""DataFrames built from literal rows, such as seed data and log entries."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from runsheet.functions.syntax import literal
from runsheet.model.table import Field


def create_literal_df(
    spark: SparkSession, fields: Sequence[Field], rows: Iterable[Sequence[object]] = ()
) -> DataFrame:
    """Create a small DataFrame from inline VALUES so that the optimizer knows its size."""
    tuples = [f"({', '.join(map(literal, row))})" for row in rows]
    values = ", ".join(tuples) or f"({', '.join('NULL' for _ in fields)})"
    columns = ", ".join(
        f"CAST(col{position} AS {field.type_name}) AS {field.name}"
        for position, field in enumerate(fields, start=1)
    )
    return spark.sql(f"SELECT {columns} FROM VALUES {values} LIMIT {len(tuples)}")
