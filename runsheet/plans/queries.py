"""Load jobs that read a folder of tables, write to a sandbox warehouse and return the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runsheet.functions.syntax import exprs, literal, map_lookup
from runsheet.mart import dimensions
from runsheet.mart.incidents import Dimensions, with_member_names
from runsheet.mart.star import with_type_code
from runsheet.mart.treatments import MEDICATIONS, PROCEDURES, with_codes
from runsheet.model.etl import EXPORT_LOG
from runsheet.model.mart import (
    CORE_MART,
    CREW_BRIDGE,
    DIM_DESTINATION,
    DIM_DISPOSITION,
    DIM_LOCATION,
    DIM_MEDICATION,
    DIM_PROCEDURE,
    DIM_PROVIDER,
    DIM_UNIT,
    DIM_VITAL_TYPE,
    FACT_INCIDENT,
    FACT_MEDICATION,
    FACT_PROCEDURE,
    FACT_VITAL,
)
from runsheet.model.stage import (
    INCIDENTS_STG,
    MEDICATION_LINES,
    MEDICATIONS_STG,
    PROCEDURES_STG,
    STAGE_TABLES,
    VITALS_STG,
)
from runsheet.operators.reshape import union_all
from runsheet.plans import loads
from runsheet.plans.backfill import backfill
from runsheet.plans.daily import promote_and_check, run_daily_load
from runsheet.plans.loads import INCIDENT_DIMENSIONS, read_incident_dimensions
from runsheet.plans.logs import get_audit_trail, get_load_summary, log_staged_exports
from runsheet.plans.medications import load_medications
from runsheet.plans.promotion import (
    CORE_STAGE,
    Promotion,
    load_extended_tables,
    promote,
)
from runsheet.plans.setup import create_and_seed
from runsheet.quality.dictionary import export_dictionary
from runsheet.quality.extended import check_extended_tables
from runsheet.reports.calls import with_dimensions
from runsheet.sources.tables import read_table, read_tables, create_sandbox
from runsheet.sources.warehouse import Warehouse

SECOND_RUN_FROM = date(2025, 4, 1)


def load_audit_trail(
    spark: SparkSession, folder: str, split_date: date = SECOND_RUN_FROM
) -> DataFrame:
    """Load staged data in two runs and return each run's row counts and quality results."""
    warehouse = create_sandbox(spark, folder, *CORE_MART)
    run_numbers = {}
    for run_no, comparison in enumerate(("<", ">="), start=1):
        date_filter = f"export_date {comparison} {literal(split_date)}"
        for table in (*CORE_STAGE, PROCEDURES_STG):
            warehouse.overwrite(
                table, read_table(spark, folder, table).filter(date_filter)
            )
        run_numbers[promote_and_check(warehouse).number] = run_no
    return get_audit_trail(warehouse).selectExpr(
        f"{map_lookup('load_number', run_numbers)} AS run_no",
        "* EXCEPT (source, load_number)",
    )


def promote_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Promote staged data and return reports with dimension attributes and measurement counts."""
    warehouse = create_sandbox(spark, folder, *CORE_STAGE, *CORE_MART)
    promote(warehouse)
    reports = with_dimensions(
        warehouse.read(FACT_INCIDENT), read_incident_dimensions(warehouse)
    )
    vital_stats = (
        warehouse.read(FACT_VITAL)
        .groupBy("pcr_number")
        .agg(
            *exprs(
                "count(*) AS measurements", "max(last_modified) AS vitals_last_modified"
            )
        )
    )
    return reports.join(vital_stats, "pcr_number", "left").selectExpr(
        "pcr_number",
        "incident_number",
        "last_modified",
        "unit_code",
        "service_level",
        "destination_code",
        "destination_name",
        "transport_slug",
        "unit_slug",
        "coalesce(measurements, 0) AS measurements",
        "vitals_last_modified",
    )


def resume_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a promotion before the vital fact load, resume it, and return its row counts."""
    interrupted_warehouse = create_sandbox(spark, folder, *CORE_STAGE, *CORE_MART)
    Promotion(interrupted_warehouse).run(defer=[FACT_VITAL])
    reopened_warehouse = Warehouse(spark, interrupted_warehouse.root)
    return get_load_summary(reopened_warehouse, promote(reopened_warehouse))


def create_and_seed_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a warehouse that has existing dimensions and return their members, flagging new ones."""
    warehouse = create_sandbox(spark, folder, *INCIDENT_DIMENSIONS)
    before = _list_dimension_members(read_incident_dimensions(warehouse))
    create_and_seed(warehouse)
    after = _list_dimension_members(read_incident_dimensions(warehouse))
    flagged_members = _with_is_new(after, before, ["dimension", "member"])
    return flagged_members.select(
        "dimension", "member", "attribute", "is_new", "member_key"
    )


def upsert_dim_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged units into the unit dimension and derive their service levels."""
    warehouse = create_sandbox(spark, folder, DIM_UNIT)
    incidents = read_table(spark, folder, INCIDENTS_STG)
    warehouse.merge(
        DIM_UNIT, dimensions.unit_changes(incidents, warehouse.read(DIM_UNIT))
    )
    return warehouse.read(DIM_UNIT)


def upsert_dim_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged destination facilities, updating existing names but never clearing them."""
    warehouse = create_sandbox(spark, folder, DIM_DESTINATION)
    incidents = read_table(spark, folder, INCIDENTS_STG)
    existing = warehouse.read(DIM_DESTINATION)
    warehouse.merge(
        DIM_DESTINATION, dimensions.destination_changes(incidents, existing)
    )
    return warehouse.read(DIM_DESTINATION)


def upsert_dim_disposition(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new labels into the disposition dimension, leaving curated labels unchanged."""
    warehouse = create_sandbox(spark, folder, DIM_DISPOSITION)
    incidents = read_table(spark, folder, INCIDENTS_STG)
    existing = warehouse.read(DIM_DISPOSITION)
    warehouse.merge(
        DIM_DISPOSITION, dimensions.disposition_changes(incidents, existing)
    )
    return warehouse.read(DIM_DISPOSITION)


def upsert_dim_vital_type(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the standard vital types, preserving existing keys and locally defined types."""
    warehouse = create_sandbox(spark, folder, DIM_VITAL_TYPE)
    loads.load_vital_types(warehouse)
    return warehouse.read(DIM_VITAL_TYPE)


def upsert_dim_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Build the provider dimension from staged crew lists and procedure performers."""
    warehouse = create_sandbox(spark, folder)
    loads.load_providers(
        warehouse, *read_tables(spark, folder, INCIDENTS_STG, PROCEDURES_STG)
    )
    return warehouse.read(DIM_PROVIDER)


def upsert_dim_procedure(
    spark: SparkSession, folder: str, split_date: date = SECOND_RUN_FROM
) -> DataFrame:
    """Build the procedure dimension from exports before ``split_date``, then upsert the rest."""
    warehouse = create_sandbox(spark, folder)
    procedures = read_table(spark, folder, PROCEDURES_STG)
    for comparison in ("<", ">="):
        batch = procedures.filter(f"export_date {comparison} {literal(split_date)}")
        loads.load_treatment_dimension(warehouse, batch, PROCEDURES)
    return warehouse.read(DIM_PROCEDURE)


def upsert_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Build the location dimension from loaded reports, then add and flag new staged locations."""
    warehouse = create_sandbox(spark, folder)
    loads.load_locations(warehouse, read_table(spark, folder, FACT_INCIDENT))
    before = warehouse.read(DIM_LOCATION)
    loads.load_locations(warehouse, read_table(spark, folder, INCIDENTS_STG))
    return _with_is_new(warehouse.read(DIM_LOCATION), before, ["location_key"])


def first_load_fact_incident(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of the incident fact table and its dimensions from staging."""
    return _read_denormalized_reports(
        create_sandbox(spark, folder, INCIDENTS_STG), corrected=False
    )


def upsert_fact_incident(
    spark: SparkSession, folder: str, corrected: bool = False
) -> DataFrame:
    """Upsert staged reports into the existing incident fact table, keeping the latest version."""
    warehouse = create_sandbox(
        spark, folder, INCIDENTS_STG, *INCIDENT_DIMENSIONS, FACT_INCIDENT
    )
    return _read_denormalized_reports(warehouse, corrected=corrected)


def upsert_fact_incident_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged reports using the corrected rules.

    Versions with a null timestamp are treated as the oldest, and lookup keys are trimmed.
    """
    return upsert_fact_incident(spark, folder, corrected=True)


def backfill_incident_exports(
    spark: SparkSession,
    folder: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill incident exports in one pass, producing the same result as daily loads."""
    warehouse = create_sandbox(
        spark, folder, INCIDENTS_STG, *INCIDENT_DIMENSIONS, FACT_INCIDENT
    )
    backfill(warehouse, first, last)
    return with_member_names(
        warehouse.read(FACT_INCIDENT), read_incident_dimensions(warehouse)
    )


def repair_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Re-resolve each report's foreign keys after dimension fixes and return those that changed."""
    return loads.repair_keys(
        create_sandbox(spark, folder, *INCIDENT_DIMENSIONS, FACT_INCIDENT)
    )


def first_load_fact_vital(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the vital type dimension and run the initial vital fact table load from staging."""
    warehouse = create_sandbox(spark, folder)
    loads.load_vital_types(warehouse)
    loads.load_vitals(warehouse, read_table(spark, folder, VITALS_STG))
    return _read_measurements_with_codes(warehouse)


def upsert_fact_vital(
    spark: SparkSession, folder: str, corrected: bool = False
) -> DataFrame:
    """Upsert staged vital signs into the existing vital fact table, keeping the latest value."""
    warehouse = create_sandbox(spark, folder, DIM_VITAL_TYPE, FACT_VITAL)
    loads.load_vitals(
        warehouse, read_table(spark, folder, VITALS_STG), corrected=corrected
    )
    return warehouse.read(FACT_VITAL)


def upsert_fact_vital_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged vitals, leaving unparseable coma scale text unscored to avoid wrong scores."""
    return upsert_fact_vital(spark, folder, corrected=True)


def upsert_fact_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Build the procedure fact table and its dimension from staging, parsing yes/no strings."""
    warehouse = create_sandbox(spark, folder)
    loads.load_treatments(
        warehouse, read_table(spark, folder, PROCEDURES_STG), PROCEDURES
    )
    return with_codes(
        warehouse.read(FACT_PROCEDURE), warehouse.read(DIM_PROCEDURE), PROCEDURES
    )


def check_extended_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Load crews, procedures and medications, then check their referential integrity and keys."""
    tables = (INCIDENTS_STG, PROCEDURES_STG, MEDICATIONS_STG, FACT_INCIDENT)
    warehouse = create_sandbox(spark, folder, *tables)
    load_extended_tables(warehouse)
    return check_extended_tables(warehouse)


def warehouse_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extended tables, then export a staging and mart data dictionary with null counts."""
    warehouse = create_sandbox(spark, folder, *STAGE_TABLES, *CORE_MART)
    loads.load_locations(warehouse, warehouse.read(FACT_INCIDENT))
    load_extended_tables(warehouse)
    return export_dictionary(warehouse)


def crew_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bridge table between staged reports and their crew members."""
    warehouse = create_sandbox(spark, folder)
    loads.load_crews(warehouse, read_table(spark, folder, INCIDENTS_STG))
    return warehouse.read(CREW_BRIDGE)


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log counts of rows read, dropped, inserted, updated and unchanged per staged export date."""
    warehouse = create_sandbox(
        spark, folder, *CORE_STAGE, DIM_VITAL_TYPE, FACT_INCIDENT, FACT_VITAL
    )
    log_staged_exports(warehouse)
    return warehouse.read(EXPORT_LOG).drop("logged_at")


def _read_denormalized_reports(warehouse: Warehouse, *, corrected: bool) -> DataFrame:
    incidents = warehouse.read(INCIDENTS_STG)
    loads.load_incident_dimensions(warehouse, incidents, corrected=corrected)
    loads.load_incidents(warehouse, incidents, corrected=corrected)
    return with_member_names(
        warehouse.read(FACT_INCIDENT), read_incident_dimensions(warehouse)
    )


def _read_measurements_with_codes(warehouse: Warehouse) -> DataFrame:
    measurements = with_type_code(
        warehouse.read(FACT_VITAL), warehouse.read(DIM_VITAL_TYPE)
    )
    return measurements.select("pcr_number", "vital_type_code", *FACT_VITAL.columns[2:])


def _list_dimension_members(stored: Dimensions) -> DataFrame:
    member_dfs = (
        stored.units.selectExpr("'unit'", "unit_code", "service_level", "unit_key"),
        stored.destinations.selectExpr(
            "'destination'", "destination_code", "destination_name", "destination_key"
        ),
        stored.dispositions.selectExpr(
            "concat(source_type, '_disposition')",
            "label_raw",
            "category",
            "disposition_key",
        ),
    )
    column_names = ("dimension", "member", "attribute", "member_key")
    return union_all(df.toDF(*column_names) for df in member_dfs)


def _with_is_new(after: DataFrame, before: DataFrame, key: list[str]) -> DataFrame:
    existing_keys = before.selectExpr(*key, "false AS is_new")
    return after.join(existing_keys, key, "left").fillna(True, "is_new")
