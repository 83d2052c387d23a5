"""Audit logs for per-table load metrics, quality gate results and per-export-date row counts."""

from collections.abc import Iterable, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, literal, is_in
from runsheet.mart.vitals import (
    MEASUREMENT_FIELDS,
    get_keyed_measurements,
    has_measurement,
)
from runsheet.model.etl import EXPORT_LOG, QUALITY_GATE_HISTORY, LOAD_LOG
from runsheet.model.mart import DIM_VITAL_TYPE, FACT_INCIDENT, FACT_VITAL
from runsheet.model.stage import INCIDENTS_STG, VITALS_STG
from runsheet.model.table import Table
from runsheet.operators.merge import insert_missing
from runsheet.sources.literals import create_literal_df
from runsheet.sources.table_folder import Load
from runsheet.sources.warehouse import Warehouse


def log_loads(warehouse: Warehouse, source: str, tables: Iterable[Table]) -> None:
    """Append the source's latest load of each table to the load log, unless already logged.

    Row counts are committed with the data, so a crash between the commit and logging loses no entry.
    """
    entries = [
        (source, table.name, *astuple(receipt))
        for table in tables
        if (receipt := warehouse.snapshot(table).receipts.get(source))
        and receipt.finished_at
    ]
    if entries:
        _insert_missing_log_entries(
            warehouse,
            LOAD_LOG,
            create_literal_df(warehouse.spark, LOAD_LOG.fields, entries),
        )


def log_gate_results(warehouse: Warehouse, load: Load, summary_df: DataFrame) -> None:
    """Append a load's quality gate results to the history table, unless already logged."""
    load_columns = (
        f"{literal(load.source)} AS source",
        f"{load.number}L AS load_number",
    )
    entries_df = summary_df.selectExpr(
        *load_columns, "*", "current_timestamp() AS checked_at"
    )
    _insert_missing_log_entries(warehouse, QUALITY_GATE_HISTORY, entries_df)


def get_audit_trail(warehouse: Warehouse) -> DataFrame:
    """Return all logged fact table loads and post-load quality checks."""
    loads_df = warehouse.read(LOAD_LOG).filter("rows_read IS NOT NULL")
    loads_df = loads_df.selectExpr(
        *("source", "load_number", "'load' AS entry_type", "table_name AS subject"),
        *(
            "rows_read",
            "rows_dropped",
            "rows_inserted AS inserted",
            "rows_changed AS updated",
        ),
        "rows_unchanged AS unchanged",
    )
    checks_df = warehouse.read(QUALITY_GATE_HISTORY).selectExpr(
        *("source", "load_number", "'check' AS entry_type", "check_name AS subject"),
        *("findings", "reports_affected", "passed"),
    )
    return loads_df.unionByName(checks_df, allowMissingColumns=True)


def get_load_summary(warehouse: Warehouse, load: Load) -> DataFrame:
    """Return the logged row counts per table for the given load."""
    load_filter = f"source = {literal(load.source)} AND load_number = {load.number}"
    count_columns = ("rows_before", "rows_inserted", "rows_changed", "rows_after")
    return (
        warehouse.read(LOAD_LOG)
        .filter(load_filter)
        .select("table_name", *count_columns)
    )


def log_staged_exports(warehouse: Warehouse) -> None:
    """Log fact table upsert counts once per staged export date, assuming dates load in order."""
    incidents_df = warehouse.read(INCIDENTS_STG)
    vitals_df = warehouse.read(VITALS_STG)
    incident_stats_df = get_incident_export_stats(
        incidents_df, warehouse.read(FACT_INCIDENT)
    )
    existing_vitals_df = warehouse.read_overlap(FACT_VITAL, vitals_df)
    vital_stats_df = get_vital_export_stats(
        vitals_df, existing_vitals_df, warehouse.read(DIM_VITAL_TYPE)
    )
    entries_df = incident_stats_df.unionByName(vital_stats_df).selectExpr(
        "*", "current_timestamp() AS logged_at"
    )
    warehouse.append(EXPORT_LOG, entries_df, once_per=["table_name", "export_date"])


def get_incident_export_stats(
    incidents_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Count the reports read, inserted, updated and left unchanged per export date."""
    return _get_export_stats(
        FACT_INCIDENT, incidents_df, "true", incidents_df, existing_df
    )


def get_vital_export_stats(
    vitals_df: DataFrame, existing_df: DataFrame, vital_types_df: DataFrame
) -> DataFrame:
    """Count vital sets (read, dropped) and measurements (inserted, updated, unchanged) per export date."""
    measurement_types_df = vital_types_df.filter(
        is_in("vital_type_code", (field.name for field in MEASUREMENT_FIELDS))
    )
    known_codes = measurement_types_df.selectExpr(
        "collect_set(vital_type_code)"
    ).first()[0]
    measurements_df = get_keyed_measurements(
        vitals_df, vital_types_df, keep=["export_date"]
    )
    valid_condition = has_measurement(known_codes)
    return _get_export_stats(
        FACT_VITAL, vitals_df, valid_condition, measurements_df, existing_df
    )


def _insert_missing_log_entries(
    warehouse: Warehouse, log_table: Table, entries_df: DataFrame
) -> None:
    warehouse.merge(
        log_table,
        insert_missing(
            warehouse.read(log_table), entries_df.coalesce(1), log_table.key
        ),
    )


def _get_export_stats(
    fact_table: Table,
    staged_df: DataFrame,
    valid_condition: str,
    incoming_df: DataFrame,
    existing_df: DataFrame,
) -> DataFrame:
    read_counts_df = staged_df.groupBy("export_date").agg(
        *exprs(
            "count(*) AS rows_read", f"count_if(NOT {valid_condition}) AS rows_dropped"
        )
    )
    upsert_counts_df = _replay_daily_upserts(incoming_df, existing_df, fact_table.key)
    stats_df = read_counts_df.join(upsert_counts_df, "export_date", "left").fillna(0)
    return stats_df.selectExpr(f"{literal(fact_table.name)} AS table_name", "*")


def _replay_daily_upserts(
    incoming_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count upsert outcomes per export date, replaying all dates at once with one row per key and date.

    An update requires a newer `last_modified`, so the version in effect before each date is the
    running maximum. The exception is a null initial version, which is never overwritten.
    """
    max_version_or_null = (
        "IF(every(last_modified IS NOT NULL), max(last_modified), NULL)"
    )
    daily_versions_df = incoming_df.groupBy(*key, "export_date").agg(
        *exprs(f"{max_version_or_null} AS version")
    )
    existing_versions_df = existing_df.selectExpr(
        *key, "true AS is_stored", "last_modified AS stored_version"
    )
    prior_dates_window = (
        f"OVER (PARTITION BY {', '.join(key)} ORDER BY export_date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    initial_version = (
        f"IF(is_stored, stored_version, first(version) {prior_dates_window})"
    )
    is_newer = f"version > greatest(stored_version, max(version) {prior_dates_window})"
    outcomes_df = daily_versions_df.join(
        existing_versions_df, list(key), "left"
    ).selectExpr(
        "export_date",
        f"is_stored IS NULL AND count(*) {prior_dates_window} = 0 AS is_insert",
        f"({initial_version} IS NOT NULL AND {is_newer}) IS TRUE AS is_update",
    )
    return outcomes_df.groupBy("export_date").agg(
        *exprs(
            "count_if(is_insert) AS inserted",
            "count_if(is_update) AS updated",
            "count_if(NOT is_insert AND NOT is_update) AS unchanged",
        )
    )
