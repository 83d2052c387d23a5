"""Idempotent warehouse setup. Safe to rerun, including after columns are added to the schemas."""

from functools import partial

from runsheet.mart.dimensions import (
    curated_disposition_changes,
    destination_changes,
    unit_changes,
    vital_type_changes,
)
from runsheet.model.mart import (
    DIM_DESTINATION,
    DIM_DISPOSITION,
    DIM_UNIT,
    DIM_VITAL_TYPE,
    MART,
)
from runsheet.model.stage import INCIDENTS_STG
from runsheet.plans.loads import read_incident_dimensions
from runsheet.session import run_concurrently
from runsheet.sources.literals import create_literal_df
from runsheet.sources.warehouse import Warehouse
from runsheet.staging.feeds import ALL_FEEDS

ALL_STAGE_TABLES = tuple(feed.table for feed in ALL_FEEDS)


def create_and_seed(warehouse: Warehouse) -> None:
    """Create missing tables and columns, and insert missing dimension seed rows."""
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.create, table) for table in (*ALL_STAGE_TABLES, *MART)],
    )
    existing = read_incident_dimensions(warehouse)
    empty_incidents = create_literal_df(warehouse.spark, INCIDENTS_STG.fields)
    seeds = {
        DIM_UNIT: unit_changes(empty_incidents, existing.units),
        DIM_DESTINATION: destination_changes(empty_incidents, existing.destinations),
        DIM_DISPOSITION: curated_disposition_changes(existing.dispositions),
        DIM_VITAL_TYPE: vital_type_changes(
            warehouse.read(DIM_VITAL_TYPE), keep_edits=True
        ),
    }
    run_concurrently(
        warehouse.spark, [partial(warehouse.merge, *seed) for seed in seeds.items()]
    )
