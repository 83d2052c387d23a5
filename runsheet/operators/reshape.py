"""DataFrame reshaping: unpivoting columns, exploding lists and conforming to a schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from runsheet.functions.syntax import literal
from runsheet.functions.text import list_items
from runsheet.model.table import Field


def stack(
    df: DataFrame,
    keep: Sequence[str],
    names: Sequence[str],
    expr_groups: Iterable[Sequence[str]],
) -> DataFrame:
    """Unpivot each row into one row per group, in one scan. A group has one expression per name."""
    row_exprs = [", ".join(group) for group in expr_groups]
    stack_expr = (
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(names)})"
    )
    return df.selectExpr(*keep, stack_expr)


def explode_list(
    df: DataFrame, keep: Sequence[str], column: str, alias: str, delimiters: str = "|"
) -> DataFrame:
    """Explode a delimited list into trimmed, non-empty items with a 1-based ``item_position``."""
    items = df.selectExpr(
        *keep, f"posexplode({list_items(column, delimiters)}) AS (_at, {alias})"
    )
    return items.selectExpr(*keep, "_at + 1 AS item_position", alias)


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select and cast ``fields`` in order. Missing columns get their default; nulls stay null."""
    existing_columns = set(df.columns)
    defaults = [
        f"{literal(field.default)} AS {field.name}"
        for field in fields
        if field.name not in existing_columns and field.default is not None
    ]
    schema = StructType([StructField(field.name, field.type) for field in fields])
    return (df.selectExpr("*", *defaults) if defaults else df).to(schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
