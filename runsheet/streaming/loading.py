"""Streaming jobs that load the staging tables and the data mart."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runsheet.mart.incidents import CONTENT_ORDERING, ROLES, count_reports, resolve_keys
from runsheet.mart.vitals import (
    VALUE_ORDER,
    MEASUREMENT_KEY,
    VITAL_SET_KEY,
    count_measurements,
    get_keyed_measurements,
)
from runsheet.model.mart import DIM_VITAL_TYPE, FACT_INCIDENT, FACT_VITAL
from runsheet.model.stage import EXPORT_DATE, INCIDENTS_STG
from runsheet.model.table import Table
from runsheet.operators.merge import upsert_best
from runsheet.operators.ranking import SortOrder
from runsheet.plans.loads import (
    INCIDENT_DIMENSIONS,
    read_incident_dimensions,
    load_incident_dimensions,
)
from runsheet.plans.logs import log_loads
from runsheet.sources.drop_folder import DropFolder
from runsheet.sources.scratch import ScratchFolder
from runsheet.sources.table_folder import Load
from runsheet.sources.warehouse import Warehouse
from runsheet.staging.feeds import STANDARD_FEEDS, Feed
from runsheet.staging.loader import stage_files
from runsheet.streaming.batches import StreamConfig

# Prefer the latest version, then the earliest export. Batch-loaded rows have a null export date,
# so they take precedence in a tie.
VERSION_AND_EXPORT_ORDER = (
    SortOrder("last_modified", descending=True),
    SortOrder("export_date", nulls_first=True),
)

# Streamed rows store their tiebreaker columns so that ranking is consistent across micro-batches.
STREAMED_REPORTS = FACT_INCIDENT.widened(
    *INCIDENTS_STG.pick("shift", "crew_member_id_list"), EXPORT_DATE
)
STREAMED_MEASUREMENTS = FACT_VITAL.widened(EXPORT_DATE)


def watch_drop_folder(
    warehouse: Warehouse,
    folder: DropFolder,
    run: StreamConfig,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
    *,
    by_name: bool = False,
    bytes_per_batch: int | None = None,
    then: Callable[[Warehouse], object] | None = None,
) -> StreamingQuery:
    """Stage each new export in the folder exactly once. Exports must be delivered atomically.

    ``bytes_per_batch`` splits a backlog of single-file exports, so a failure replays one batch.
    ``then`` is called after each batch and must be idempotent, like a promotion.
    """

    def stage_batch(lines_df: DataFrame, _: Load) -> None:
        with ScratchFolder(warehouse.spark) as scratch:
            stage_files(
                warehouse, folder.assemble(lines_df, scratch), feeds, by_name=by_name
            )
        if then:
            then(warehouse)

    return run.start(folder.stream_lines(warehouse.spark, bytes_per_batch), stage_batch)


def promote_incident_stream(
    warehouse: Warehouse, incidents: DataFrame, run: StreamConfig
) -> StreamingQuery:
    """Upsert incoming reports into the dimension and fact tables using the corrected rules.

    The classic rules depend on batch boundaries, so they cannot be used for streaming.
    """

    def promote_batch(batch_df: DataFrame, load: Load) -> None:
        with ScratchFolder(warehouse.spark) as scratch:
            # Spark cannot prune a micro-batch's columns, so scan it once for all dimensions.
            dim_values_df = batch_df.select(
                "destination_name", *(role.text for role in ROLES)
            ).distinct()
            load_incident_dimensions(
                warehouse, scratch.keep(dim_values_df), load, corrected=True
            )
        stored_df = _read_matching_stored_rows(warehouse, STREAMED_REPORTS, batch_df)
        order = (*VERSION_AND_EXPORT_ORDER, *CONTENT_ORDERING)
        upserts_df = upsert_best(stored_df, batch_df, FACT_INCIDENT.key, order)
        changes_df = resolve_keys(
            upserts_df, read_incident_dimensions(warehouse), corrected=True
        )
        warehouse.merge(STREAMED_REPORTS, changes_df, load, count_reports(batch_df))
        log_loads(warehouse, load.source, (*INCIDENT_DIMENSIONS, FACT_INCIDENT))

    return run.start(incidents, promote_batch)


def promote_vital_stream(
    warehouse: Warehouse,
    vitals: DataFrame,
    run: StreamConfig,
    *,
    corrected: bool = False,
) -> StreamingQuery:
    """Score, unpivot and upsert incoming vital sets into the measurement fact table."""

    def promote_batch(batch_df: DataFrame, load: Load) -> None:
        vital_types_df = warehouse.read(DIM_VITAL_TYPE)
        measurements_df = get_keyed_measurements(
            batch_df, vital_types_df, corrected=corrected, keep=["export_date"]
        )
        stored_df = _read_matching_stored_rows(
            warehouse, STREAMED_MEASUREMENTS, batch_df
        )
        order = (*VERSION_AND_EXPORT_ORDER, *VALUE_ORDER)
        changes_df = upsert_best(
            stored_df,
            measurements_df,
            MEASUREMENT_KEY,
            order,
            partitioned_by=VITAL_SET_KEY,
        )
        counts = count_measurements(batch_df, vital_types_df, corrected=corrected)
        warehouse.merge(STREAMED_MEASUREMENTS, changes_df, load, counts)
        log_loads(warehouse, load.source, [FACT_VITAL])

    return run.start(vitals, promote_batch)


def _read_matching_stored_rows(
    warehouse: Warehouse, fact: Table, batch_df: DataFrame
) -> DataFrame:
    """Read the stored fact rows that the batch may update.

    Batch-loaded rows win ties regardless of content, so it is nulled out to reduce shuffle size.
    """
    ranking_columns = (*fact.key, "last_modified", "export_date")
    content_exprs = (
        f"IF(export_date IS NULL, NULL, {column}) AS {column}"
        for column in fact.columns
        if column not in ranking_columns
    )
    return warehouse.read_overlap(fact, batch_df).selectExpr(
        *ranking_columns, *content_exprs
    )
