"""Warehouse-wide checks of row-level rules, unique keys and foreign keys.

Loads validate only the rows that they write. These checks also cover imported or manually
edited data, and measure how well staged data meets the mart's constraints.
"""

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, literal
from runsheet.model.mart import (
    CORE_MART,
    DIM_DISPOSITION,
    DIM_UNIT,
    DIM_VITAL_TYPE,
    FACT_INCIDENT,
    FACT_VITAL,
)
from runsheet.model.stage import INCIDENTS_STG, PROCEDURES_STG, VITALS_STG
from runsheet.model.table import Table, normalized_code, not_null
from runsheet.operators import constraints
from runsheet.operators.constraints import Reader
from runsheet.operators.reshape import stack, union_all

ROW_RULES = {
    INCIDENTS_STG: (*INCIDENTS_STG.rules, normalized_code("unit_code")),
    VITALS_STG: not_null("pcr_number", "vital_taken_time", "last_modified"),
    **{
        dimension: tuple(rule for rule in dimension.rules if rule.name != "not_null")
        for dimension in (DIM_UNIT, DIM_DISPOSITION, DIM_VITAL_TYPE)
    },
    FACT_INCIDENT: FACT_INCIDENT.rules,
    FACT_VITAL: FACT_VITAL.rules,
}

NATURAL_KEYS = {
    INCIDENTS_STG: ("pcr_number",),
    VITALS_STG: ("pcr_number", "vital_taken_time"),
    PROCEDURES_STG: ("pcr_number", "procedure_code", "procedure_time"),
    **{table: table.key for table in CORE_MART},
}


def find_failing_rows(read: Reader) -> DataFrame:
    """Return each failing row once per rule that it violates."""
    return union_all(
        _with_table_name(table, constraints.find_rule_violations(read(table), rules))
        for table, rules in ROW_RULES.items()
    )


def summarize_rules(read: Reader, failing_df: DataFrame) -> DataFrame:
    """Count rows checked and violations for each rule.

    ``failing_df`` comes from ``find_failing_rows``. The tables are read only for row counts.
    """
    rows_checked_df = union_all(
        stack(
            _with_table_name(table, read(table).selectExpr("count(*) AS total")),
            ["table_name"],
            ["column_name", "rule", "rows_checked"],
            [(literal(rule.column), literal(rule.name), "total") for rule in rules],
        )
        for table, rules in ROW_RULES.items()
    )
    rule_keys = ["table_name", "column_name", "rule"]
    violation_counts_df = failing_df.groupBy(*rule_keys).agg(
        *exprs("count(*) AS violations")
    )
    return rows_checked_df.join(violation_counts_df, rule_keys, "left").fillna(
        0, "violations"
    )


def summarize_key_uniqueness(read: Reader) -> DataFrame:
    """Return natural key uniqueness statistics for each table."""
    return union_all(
        _with_table_name(table, constraints.get_key_uniqueness_stats(read(table), key))
        for table, key in NATURAL_KEYS.items()
    )


def find_missing_members(read: Reader) -> DataFrame:
    """Return fact foreign keys with no matching dimension member, with row and report counts."""
    orphan_keys_df = union_all(
        _with_table_name(
            fact, constraints.find_orphan_keys(fact, read, keep=["pcr_number"])
        )
        for fact in (FACT_INCIDENT, FACT_VITAL)
    )
    return orphan_keys_df.groupBy("table_name", "column_name", "missing_key").agg(
        *exprs("count(*) AS fact_rows", "count(DISTINCT pcr_number) AS reports")
    )


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"{literal(table.name)} AS table_name", "*")
