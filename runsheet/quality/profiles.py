"""Column profiles that combine data dictionary metadata with column statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runsheet.functions.sketches import distinct_sketch
from runsheet.functions.syntax import exprs, literal
from runsheet.functions.times import month_of
from runsheet.model.table import BOOLEAN, INT, TEXT, Field, Table
from runsheet.operators.reshape import stack
from runsheet.sources.literals import create_literal_df

_DICTIONARY_FIELDS = (
    Field("column_name", TEXT),
    Field("ordinal", INT),
    Field("data_type", TEXT),
    Field("description", TEXT),
    Field("nemsis_element", TEXT),
    Field("is_undocumented", BOOLEAN),
)


def dictionary(spark: SparkSession, table: Table) -> DataFrame:
    """Return the table's data dictionary, with one row per declared column."""
    entries = [
        (
            f.name,
            ordinal,
            f.type_name,
            f.description,
            f.nemsis_element,
            f.description is None,
        )
        for ordinal, f in enumerate(table.fields, start=1)
    ]
    return create_literal_df(spark, _DICTIONARY_FIELDS, entries)


def profile_completeness(df: DataFrame, table: Table) -> DataFrame:
    """Return the data dictionary with each column's constraints and null count."""
    non_null_count_exprs = (f"count({column}) AS {column}" for column in table.columns)
    column_stats_df = stack(
        df.selectExpr("count(*) AS total", *non_null_count_exprs),
        [],
        ["column_name", "constraints", "total_rows", "null_count"],
        [
            (
                literal(column),
                literal(_describe_constraints(table, column)),
                "total",
                f"total - {column}",
            )
            for column in table.columns
        ],
    )
    profile_df = dictionary(df.sparkSession, table).join(column_stats_df, "column_name")
    return profile_df.selectExpr(f"{literal(table.name)} AS table_name", "*")


def profile_columns_exact(df: DataFrame, table: Table) -> DataFrame:
    """Return the data dictionary with exact null, blank and distinct counts from a single scan."""
    strings_df = df.selectExpr(
        *(f"string({column}) AS {column}" for column in table.columns)
    )
    unpivoted_df = strings_df.unpivot([], None, "column_name", "value")
    value_counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        *exprs("count(*) AS copies")
    )
    column_stats_df = value_counts_df.groupBy("column_name").agg(
        *exprs(
            "sum(copies) AS total_rows",
            "sum(IF(value IS NULL, copies, 0)) AS null_count",
            "sum(IF(trim(value) = '', copies, 0)) AS blank_count",
            "count(value) AS distinct_count",
            "max(length(value)) AS longest",
        )
    )
    return (
        dictionary(df.sparkSession, table)
        .join(column_stats_df, "column_name", "left")
        .fillna(0, ["total_rows", "null_count", "blank_count", "distinct_count"])
        .selectExpr(
            "* EXCEPT (longest)",
            "IF(data_type = 'string', longest, NULL) AS max_length",
        )
    )


def profile_columns_by_month(
    staged_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Return exact null and blank counts and approximate distinct counts by export month and column.

    Only one fixed-size HLL sketch per task, month and column is shuffled, never the raw values.
    """
    agg_exprs = ["count(*) AS total_rows"]
    for field in fields:
        name = field.name
        blank_count_expr = (
            f"count_if(trim({name}) = '')" if field.type == TEXT else "0L"
        )
        agg_exprs += [
            f"count(*) - count({name}) AS {name}_nulls",
            f"{blank_count_expr} AS {name}_blanks",
            f"hll_sketch_estimate({distinct_sketch(name)}) AS {name}_distinct",
        ]
    monthly_stats_df = staged_df.groupBy(
        *exprs("trunc(export_date, 'MONTH') AS month")
    ).agg(*exprs(*agg_exprs))
    return stack(
        monthly_stats_df,
        [f"{month_of('month')} AS export_month"],
        ["column_name", "total_rows", "null_count", "blank_count", "approx_distinct"],
        [
            (
                literal(name),
                "total_rows",
                f"{name}_nulls",
                f"{name}_blanks",
                f"{name}_distinct",
            )
            for name in (field.name for field in fields)
        ],
    )


def _describe_constraints(table: Table, column: str) -> str:
    key_roles = {
        "surrogate_key": column == table.surrogate,
        "natural_key": column in table.key,
    }
    return ", ".join(
        [
            *(role for role, applies in key_roles.items() if applies),
            *(
                f"key_of {key.dimension.name}"
                for key in table.foreign_keys
                if key.column == column
            ),
            *(rule.name for rule in table.rules if rule.column == column),
        ]
    )
