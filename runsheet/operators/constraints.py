"""Checks for constraints that a database would enforce but Parquet does not."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, case_when, literal
from runsheet.model.table import ForeignKey, Rule, Table
from runsheet.operators.joins import lookup_dimension
from runsheet.operators.partitions import repartition_by_key
from runsheet.operators.reshape import stack

VIOLATION_COLUMN = "_problem"

Reader = Callable[[Table], DataFrame]


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a table constraint."""


def with_violations(df: DataFrame, table: Table, read_table: Reader) -> DataFrame:
    """Add ``VIOLATION_COLUMN``, which describes the first table constraint each row violates.

    Merge output is already partitioned by its key, so checking that key for uniqueness needs no
    extra shuffle.
    """
    checks = {
        f"{rule.column} breaks {rule.name}": rule.is_broken for rule in table.rules
    }
    for key in filter(None, [", ".join(table.key), table.surrogate]):
        checks[f"({key}) is not unique"] = f"count(*) OVER (PARTITION BY {key}) > 1"
    df, orphan_checks = _join_foreign_keys(df, table, read_table)
    for foreign_key, check in orphan_checks.items():
        checks[
            f"{foreign_key.column} names no member of {foreign_key.dimension.name}"
        ] = check
    first_violation = case_when(
        (check, literal(message)) for message, check in checks.items()
    )
    return df.selectExpr("*", f"string({first_violation}) AS {VIOLATION_COLUMN}")


def find_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule violation, with the input row as JSON in ``failing_row``."""
    invalid_df = df.filter(" OR ".join(rule.is_broken for rule in rules))
    rule_results = stack(
        invalid_df,
        ["to_json(struct(*)) AS failing_row"],
        ["column_name", "rule", "is_broken"],
        [(literal(rule.column), literal(rule.name), rule.is_broken) for rule in rules],
    )
    return rule_results.filter("is_broken").select("column_name", "rule", "failing_row")


def get_key_uniqueness_stats(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness stats for ``key``. Keys with a null are never duplicates."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
    key_counts = (
        repartition_by_key(df, key).groupBy(*key).agg(*exprs("count(*) AS copies"))
    )
    return key_counts.selectExpr(
        "coalesce(sum(copies), 0) AS total_rows",
        f"coalesce(sum(IF({key_not_null}, 0, copies)), 0) AS null_key_rows",
        f"count_if({key_not_null}) AS distinct_keys",
        f"count_if({key_not_null} AND copies > 1) AS repeated_keys",
        f"coalesce(max(IF({key_not_null}, copies, 0)), 0) AS max_rows_per_key",
    )


def find_orphan_keys(
    table: Table, read_table: Reader, keep: Sequence[str]
) -> DataFrame:
    """Return one row per stored row and orphaned foreign key. Null foreign keys are valid."""
    joined, orphan_checks = _join_foreign_keys(read_table(table), table, read_table)
    orphan_exprs = [
        (literal(foreign_key.column), f"IF({check}, {foreign_key.column}, NULL)")
        for foreign_key, check in orphan_checks.items()
    ]
    keys = stack(joined, keep, ["column_name", "missing_key"], orphan_exprs)
    return keys.filter("missing_key IS NOT NULL")


def _join_foreign_keys(
    df: DataFrame, table: Table, read_table: Reader
) -> tuple[DataFrame, dict[ForeignKey, str]]:
    """Return ``df`` joined to its dimensions, and an orphan predicate for each foreign key."""
    cached_read, orphan_checks = cache(read_table), {}
    for foreign_key in table.foreign_keys:
        column = foreign_key.column
        dimension = foreign_key.dimension
        join_keys = (column, dimension.surrogate)
        df = lookup_dimension(
            df, cached_read(dimension), join_keys, f"true AS _has_{column}"
        )
        orphan_checks[foreign_key] = f"{column} IS NOT NULL AND _has_{column} IS NULL"
    return df, orphan_checks
