"""Integrity checks for the crew bridge table and the procedure and medication fact tables."""

from functools import partial

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, literal
from runsheet.functions.text import non_blank
from runsheet.model.mart import (
    CREW_BRIDGE,
    DIM_PROVIDER,
    FACT_INCIDENT,
    FACT_MEDICATION,
    FACT_PROCEDURE,
    UNKNOWN_CODE,
)
from runsheet.model.stage import INCIDENTS_STG
from runsheet.model.table import LONG, TEXT, Field, Table
from runsheet.operators.constraints import Reader
from runsheet.operators.joins import lookup_dimension, enrich_by_salted_key
from runsheet.operators.reshape import stack, union_all
from runsheet.session import run_concurrently
from runsheet.sources.literals import create_literal_df
from runsheet.sources.warehouse import Warehouse

_BRIDGE_RULES = {
    "pending_report": "is_stored IS NULL AND is_staged IS NOT NULL",
    "unknown_report": "is_stored IS NULL AND is_staged IS NULL",
    "unknown_provider": "performer = '' OR is_provider IS NULL",
    "repeated_key": "copies > 1",
}
_FACT_RULES = _BRIDGE_RULES | {
    "unknown_code": "is_coded IS NULL",
    "not_on_crew": "performer != '' AND has_crew IS NOT NULL AND is_on_crew IS NULL",
}
RULES = {
    CREW_BRIDGE: _BRIDGE_RULES,
    FACT_PROCEDURE: _FACT_RULES,
    FACT_MEDICATION: _FACT_RULES,
}

_ROWS_CHECKED_FIELDS = (
    Field("table_name", TEXT),
    Field("rule", TEXT),
    Field("rows_checked", LONG),
)


def check_extended_tables(warehouse: Warehouse) -> DataFrame:
    """Write failing rows to the ``qa`` zone and return violation counts by table and rule."""
    spark, read = warehouse.spark, warehouse.read
    failing_df = union_all(find_failing_rows(table, read) for table in RULES)
    write_task = partial(
        warehouse.publish_result, "qa", "extended_failing_rows", failing_df
    )
    failing_df, *row_counts = run_concurrently(
        spark, [write_task, *(read(table).count for table in RULES)]
    )
    rows_checked = [
        (table.name, rule, n)
        for table, n in zip(RULES, row_counts)
        for rule in RULES[table]
    ]
    rule_keys = ["table_name", "rule"]
    violation_counts_df = failing_df.groupBy(*rule_keys).agg(
        *exprs(
            "count(*) AS violations", "count(DISTINCT pcr_number) AS reports_affected"
        )
    )
    summary_df = create_literal_df(spark, _ROWS_CHECKED_FIELDS, rows_checked).join(
        violation_counts_df, rule_keys, "left"
    )
    return warehouse.publish_result("qa", "extended_summary", summary_df.fillna(0))


def find_failing_rows(table: Table, read: Reader) -> DataFrame:
    """Return one row per source row and violated ``rule``, with the source row as JSON."""
    df = read(table).selectExpr(
        "*",
        f"{non_blank('crew_member_id', '')} AS performer",
        f"count(*) OVER (PARTITION BY {', '.join(table.key)}) AS copies",
    )
    for foreign_key in table.foreign_keys:
        dimension, [code_column] = foreign_key.dimension, foreign_key.dimension.key
        members_df = read(dimension).filter(f"{code_column} != {literal(UNKNOWN_CODE)}")
        df = lookup_dimension(
            df,
            members_df,
            (foreign_key.column, dimension.surrogate),
            "true AS is_coded",
        )
    df = enrich_by_salted_key(
        df, ["pcr_number", "performer"], table.key, partial(_with_reference_flags, read)
    )

    rules = RULES[table]
    rule_results_df = stack(
        df.filter(" OR ".join(rules.values())),
        ["pcr_number", f"to_json(struct({', '.join(table.columns)})) AS failing_row"],
        ["rule", "is_broken"],
        [(literal(rule), condition) for rule, condition in rules.items()],
    )
    table_name_expr = f"{literal(table.name)} AS table_name"
    return rule_results_df.filter("is_broken").selectExpr(
        table_name_expr, "rule", "pcr_number", "failing_row"
    )


def _with_reference_flags(read: Reader, keys_df: DataFrame) -> DataFrame:
    """Add flags for whether each report number and performer exists in the related tables."""
    performer_expr = "crew_member_id AS performer"
    for lookup_df in (
        read(DIM_PROVIDER).selectExpr(performer_expr, "true AS is_provider"),
        read(FACT_INCIDENT).selectExpr("pcr_number", "true AS is_stored"),
        read(INCIDENTS_STG).selectExpr("pcr_number", "true AS is_staged"),
        read(CREW_BRIDGE).selectExpr("pcr_number", "true AS has_crew"),
        read(CREW_BRIDGE).selectExpr(
            "pcr_number", performer_expr, "true AS is_on_crew"
        ),
    ):
        keys_df = keys_df.join(lookup_df.distinct(), lookup_df.columns[:-1], "left")
    return keys_df
