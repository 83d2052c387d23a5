"""Per-table mart loaders that read existing rows, compute the changes and merge them."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from runsheet.mart import dimensions
from runsheet.mart.incidents import (
    Dimensions,
    changed_keys,
    count_reports,
    incident_changes,
    rekey_reports,
)
from runsheet.mart.lists import explode_crew_members, get_report_crews
from runsheet.mart.treatments import (
    TreatmentSpec,
    count_treatments,
    get_treatment_changes,
)
from runsheet.mart.vitals import count_measurements, get_vital_changes
from runsheet.model.mart import (
    CREW_BRIDGE,
    DIM_DESTINATION,
    DIM_DISPOSITION,
    DIM_LOCATION,
    DIM_PROVIDER,
    DIM_UNIT,
    DIM_VITAL_TYPE,
    FACT_INCIDENT,
    FACT_VITAL,
    REPORT_CREW,
)
from runsheet.model.table import TEXT, Field, Table
from runsheet.operators.constraints import find_rule_violations
from runsheet.operators.merge import upsert_newer
from runsheet.session import run_concurrently
from runsheet.sources.scratch import ScratchFolder
from runsheet.sources.table_folder import Load
from runsheet.sources.warehouse import Warehouse

INCIDENT_DIMENSIONS = (DIM_UNIT, DIM_DESTINATION, DIM_DISPOSITION)
INVALID_VITAL_TYPES = Table(
    "qa",
    "invalid_vital_types",
    (
        Field("column_name", TEXT, "The column whose value is not allowed"),
        Field("rule", TEXT, "The rule that it breaks"),
        Field(
            "failing_row", TEXT, "The stored type as JSON, as it was before the refresh"
        ),
    ),
)

log = logging.getLogger(__name__)


def read_incident_dimensions(warehouse: Warehouse) -> Dimensions:
    """Read the current unit, destination and disposition dimensions."""
    return Dimensions(*map(warehouse.read, INCIDENT_DIMENSIONS))


def load_incident_dimensions(
    warehouse: Warehouse,
    incidents: DataFrame,
    load: Load | None = None,
    *,
    corrected: bool = False,
    day_by_day: bool = False,
) -> None:
    """Load the unit, destination and disposition dimensions concurrently."""
    existing = read_incident_dimensions(warehouse)
    changes = {
        DIM_UNIT: dimensions.unit_changes(
            incidents, existing.units, corrected=corrected
        ),
        DIM_DESTINATION: dimensions.destination_changes(
            incidents, existing.destinations, corrected=corrected, day_by_day=day_by_day
        ),
        DIM_DISPOSITION: dimensions.disposition_changes(
            incidents, existing.dispositions
        ),
    }
    merge_tasks = [
        partial(warehouse.merge, table, df, load) for table, df in changes.items()
    ]
    run_concurrently(warehouse.spark, merge_tasks)


def load_vital_types(warehouse: Warehouse, load: Load | None = None) -> None:
    """Validate existing vital types against the current rules, then upsert the standard types.

    All violations are written to ``INVALID_VITAL_TYPES``. Locally defined types are retained even
    if invalid, since measurements may reference them.
    """
    if warehouse.snapshot(DIM_VITAL_TYPE).has_taken(load):
        return
    existing = warehouse.read(DIM_VITAL_TYPE)
    violations = find_rule_violations(existing, DIM_VITAL_TYPE.rules)
    if count := violations.count():
        log.warning(
            "stored measurement types break %d rules: see qa/invalid_vital_types", count
        )
    if count or warehouse.snapshot(INVALID_VITAL_TYPES).parts:
        warehouse.overwrite(INVALID_VITAL_TYPES, violations)
    warehouse.merge(DIM_VITAL_TYPE, dimensions.vital_type_changes(existing), load)


def load_incidents(
    warehouse: Warehouse,
    incidents: DataFrame,
    load: Load | None = None,
    *,
    corrected: bool = False,
) -> None:
    """Upsert staged reports into the incident fact table. Its dimensions must be loaded first."""
    if warehouse.snapshot(FACT_INCIDENT).has_taken(load):
        return
    existing = warehouse.read_overlap(FACT_INCIDENT, incidents)
    incident_dims = read_incident_dimensions(warehouse)
    changes = incident_changes(incidents, existing, incident_dims, corrected=corrected)
    is_bulk = warehouse.is_bulk(FACT_INCIDENT, incidents)
    warehouse.merge(
        FACT_INCIDENT, changes, load, load and count_reports(incidents), bulk=is_bulk
    )


def load_vitals(
    warehouse: Warehouse,
    vitals: DataFrame,
    load: Load | None = None,
    *,
    corrected: bool = False,
) -> None:
    """Upsert staged vital signs into the vital fact table, for the types in ``DIM_VITAL_TYPE``."""
    if warehouse.snapshot(FACT_VITAL).has_taken(load):
        return
    existing = warehouse.read_overlap(FACT_VITAL, vitals)
    type_dim = warehouse.read(DIM_VITAL_TYPE)
    changes = get_vital_changes(vitals, existing, type_dim, corrected=corrected)
    counts = load and count_measurements(vitals, type_dim, corrected=corrected)
    warehouse.merge(
        FACT_VITAL, changes, load, counts, bulk=warehouse.is_bulk(FACT_VITAL, vitals)
    )


def load_treatment_dimension(
    warehouse: Warehouse,
    staged: DataFrame,
    spec: TreatmentSpec,
    load: Load | None = None,
) -> None:
    """Load the procedure or medication dimension."""
    existing = warehouse.read(spec.dimension)
    changes = dimensions.coded_member_changes(staged, existing, spec.code, spec.name)
    warehouse.merge(spec.dimension, changes, load)


def load_treatments(
    warehouse: Warehouse,
    staged: DataFrame,
    spec: TreatmentSpec,
    load: Load | None = None,
) -> None:
    """Load the procedure or medication dimension, then its fact table."""
    load_treatment_dimension(warehouse, staged, spec, load)
    load_treatment_fact(warehouse, staged, spec, load)


def load_treatment_fact(
    warehouse: Warehouse,
    staged: DataFrame,
    spec: TreatmentSpec,
    load: Load | None = None,
    is_ready: str = "true",
) -> None:
    """Upsert staged procedures or medications into their fact table.

    The dimension must be loaded first. Rows that do not satisfy the SQL predicate ``is_ready`` are
    filtered out and logged as dropped.
    """
    ready_rows = staged.filter(is_ready)
    existing = warehouse.read_overlap(spec.fact, ready_rows)
    changes = get_treatment_changes(
        ready_rows, existing, warehouse.read(spec.dimension), spec
    )
    warehouse.merge(
        spec.fact, changes, load, load and count_treatments(staged, spec, is_ready)
    )


def load_providers(
    warehouse: Warehouse,
    incidents: DataFrame,
    procedures: DataFrame,
    load: Load | None = None,
) -> None:
    """Load the provider dimension from crew lists and procedure performers."""
    changes = dimensions.provider_changes(
        incidents, procedures, warehouse.read(DIM_PROVIDER)
    )
    warehouse.merge(DIM_PROVIDER, changes, load)


def load_locations(
    warehouse: Warehouse, reports: DataFrame, load: Load | None = None
) -> None:
    """Load the location dimension from staged or previously loaded reports."""
    changes = dimensions.location_changes(reports, warehouse.read(DIM_LOCATION))
    warehouse.merge(DIM_LOCATION, changes, load)


def load_crews(
    warehouse: Warehouse,
    incidents: DataFrame,
    load: Load | None = None,
    *,
    corrected: bool = False,
) -> None:
    """Load the bridge table between reports and crew members.

    Crews are upserted as one row per report, so a newer version replaces the whole crew and is
    recorded even if its crew list is empty. The bridge table is written first, so a retry after a
    partial failure detects the same changes.
    """
    crews = get_report_crews(incidents, corrected=corrected)
    existing = warehouse.read_overlap(REPORT_CREW, incidents)
    changes = upsert_newer(
        existing, crews, REPORT_CREW.key, undated_is_oldest=corrected
    )
    with ScratchFolder(warehouse.spark) as scratch:
        changes = scratch.keep(changes)
        report_keys = changes.select("pcr_number")
        warehouse.replace_groups(
            CREW_BRIDGE, report_keys, explode_crew_members(changes), load
        )
        warehouse.merge(REPORT_CREW, changes, load)


def repair_keys(warehouse: Warehouse) -> DataFrame:
    """Re-resolve all dimension keys in the incident fact table and return those that changed."""
    rekeyed = rekey_reports(
        warehouse.read(FACT_INCIDENT), read_incident_dimensions(warehouse)
    )
    warehouse.merge(FACT_INCIDENT, rekeyed)
    return changed_keys(rekeyed)
