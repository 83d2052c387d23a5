"""Streaming queries that process a folder of Parquet tables and stop. Each writes to a sandbox."""

from pyspark.sql import DataFrame, SparkSession

from runsheet.mart.incidents import with_member_names
from runsheet.model.etl import FILE_LEDGER
from runsheet.model.mart import DIM_VITAL_TYPE, FACT_INCIDENT, FACT_VITAL
from runsheet.model.stage import INCIDENTS_STG, VITALS_STG
from runsheet.model.table import Table
from runsheet.plans.loads import INCIDENT_DIMENSIONS, read_incident_dimensions
from runsheet.sources.scratch import new_work_folder
from runsheet.sources.tables import create_sandbox, table_path
from runsheet.streaming import loading, monitors
from runsheet.streaming.batches import StreamConfig, read_table_stream


def stream_promote_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming incident exports into the mart, applying corrections of any age."""
    warehouse = create_sandbox(spark, folder, *INCIDENT_DIMENSIONS, FACT_INCIDENT)
    incidents_df = _read_stream(spark, folder, INCIDENTS_STG)
    loading.promote_incident_stream(
        warehouse, incidents_df, _create_stream_config(spark)
    ).awaitTermination()
    return with_member_names(
        warehouse.read(FACT_INCIDENT), read_incident_dimensions(warehouse)
    )


def stream_promote_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming vitals into the measurement fact table, applying corrections of any age."""
    warehouse = create_sandbox(spark, folder, DIM_VITAL_TYPE, FACT_VITAL)
    vitals_df = _read_stream(spark, folder, VITALS_STG)
    loading.promote_vital_stream(
        warehouse, vitals_df, _create_stream_config(spark)
    ).awaitTermination()
    return warehouse.read(FACT_VITAL)


def stream_chronology_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag incoming report versions with out-of-order timestamps, deduplicating resent ones."""
    warehouse = create_sandbox(spark, folder)
    incidents_df = _read_stream(spark, folder, INCIDENTS_STG)
    monitors.flag_chronology(
        warehouse, incidents_df, _create_stream_config(spark)
    ).awaitTermination()
    return warehouse.read(monitors.CHRONOLOGY_FLAGS)


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily counts and response times as corrections move reports between days."""
    warehouse = create_sandbox(spark, folder)
    incidents_df = _read_stream(spark, folder, INCIDENTS_STG)
    monitors.track_daily_volume(
        warehouse, incidents_df, _create_stream_config(spark)
    ).awaitTermination()
    return warehouse.read(monitors.DAILY_VOLUME).drop("response_seconds")


def stream_orphan_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the vitals and incident streams to find vitals with a late or missing report."""
    warehouse = create_sandbox(spark, folder, FACT_INCIDENT)
    stream_dfs = (
        _read_stream(spark, folder, table) for table in (VITALS_STG, INCIDENTS_STG)
    )
    monitors.track_orphan_vitals(
        warehouse, *stream_dfs, _create_stream_config(spark)
    ).awaitTermination()
    return warehouse.read(monitors.ORPHAN_VITALS)


def _read_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return read_table_stream(spark, table_path(folder, table), table)


def _create_stream_config(spark: SparkSession) -> StreamConfig:
    return StreamConfig(new_work_folder(spark))
