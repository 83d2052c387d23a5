"""Test that incremental, replayed and interrupted loads give the same result as one clean load."""

import json
from datetime import date

import pytest

from runsheet.mart.incidents import with_member_names
from runsheet.mart.treatments import MEDICATIONS, PROCEDURES, with_codes
from runsheet.model import mart
from runsheet.model.etl import EXPORT_LOG, LOAD_LOG, LOADED_EXPORTS
from runsheet.model.stage import INCIDENTS_STG, MEDICATIONS_STG, PROCEDURES_STG
from runsheet.plans import loads, queries, sql
from runsheet.plans.backfill import backfill
from runsheet.plans.logs import get_load_summary, log_staged_exports
from runsheet.plans.medications import PENDING_MEDICATIONS, load_medications
from runsheet.plans.promotion import CORE_STAGE, Promotion, promote
from runsheet.plans.setup import create_and_seed
from runsheet.sources.table_folder import Load
from runsheet.sources.tables import read_table, create_sandbox
from tests.awkward_tables import EXPORT_DATES
from tests.helpers import (
    T1,
    T2,
    T3,
    assert_matches_sql,
    assert_rows,
    create_table_df,
    write_parquet,
)


def test_promotion_resumes_after_crash_and_replay_is_idempotent(
    spark, awkward, crash_before
):
    warehouse = create_sandbox(spark, awkward, *CORE_STAGE, *mart.CORE_MART)
    crash_before(mart.FACT_INCIDENT)
    with pytest.raises(OSError):
        promote(warehouse)
    units_snapshot = warehouse.snapshot(mart.DIM_UNIT)
    assert not warehouse.snapshot(mart.FACT_INCIDENT).receipts
    assert all(warehouse.snapshot(table).parts for table in CORE_STAGE)

    promote(warehouse)
    assert warehouse.snapshot(mart.DIM_UNIT) == units_snapshot
    assert not any(warehouse.snapshot(table).parts for table in CORE_STAGE)
    assert_matches_sql(warehouse.read(LOAD_LOG), awkward, sql.PROMOTION_COUNTS_SQL)

    for table in CORE_STAGE:
        warehouse.append(table, read_table(spark, awkward, table))
    replay_summary = get_load_summary(warehouse, promote(warehouse))
    assert_rows(replay_summary, "rows_inserted rows_changed", [(0, 0)] * 6)


def test_clear_stage_fails_before_promotion(spark, awkward):
    warehouse = create_sandbox(spark, awkward, *CORE_STAGE)
    with pytest.raises(RuntimeError, match="the stage is kept"):
        Promotion(warehouse).clear_stage()
    assert all(warehouse.snapshot(table).parts for table in CORE_STAGE)


def test_backfill_resumes_after_last_loaded_date(spark, awkward):
    tables = (INCIDENTS_STG, *loads.INCIDENT_DIMENSIONS, mart.FACT_INCIDENT)
    warehouse = create_sandbox(spark, awkward, *tables)
    backfill(warehouse, last=EXPORT_DATES[0])
    backfill(warehouse)
    dimensions = loads.read_incident_dimensions(warehouse)
    fact = with_member_names(warehouse.read(mart.FACT_INCIDENT), dimensions)
    assert_matches_sql(fact, awkward, sql.BACKFILLED_REPORT_FACT_SQL)
    assert_rows(
        warehouse.read(LOADED_EXPORTS), "export_date", [(day,) for day in EXPORT_DATES]
    )


def test_backfill_rejects_skipped_or_out_of_order_dates(spark, warehouse):
    def stage_exports(*days):
        reports = ({"pcr_number": "a", "export_date": day} for day in days)
        warehouse.append(INCIDENTS_STG, create_table_df(spark, INCIDENTS_STG, *reports))

    stage_exports(*EXPORT_DATES[1:])
    with pytest.raises(ValueError, match=f"{EXPORT_DATES[1]} would be skipped"):
        backfill(warehouse, first=EXPORT_DATES[2])
    backfill(warehouse, first=EXPORT_DATES[1])
    stage_exports(EXPORT_DATES[0])
    with pytest.raises(ValueError, match=f"{EXPORT_DATES[0]} is older"):
        backfill(warehouse, EXPORT_DATES[0], EXPORT_DATES[0])


def test_all_invalid_vital_types_are_reported(spark, warehouse, tmp_path):
    vital_types = [
        {
            "vital_type_key": key,
            "vital_type_code": f"local{key}",
            "scale_family": family,
        }
        for key, family in enumerate(["boolean", "stars", "colours"])
    ]
    write_parquet(tmp_path / "types", mart.DIM_VITAL_TYPE, vital_types)
    warehouse.adopt(mart.DIM_VITAL_TYPE, str(tmp_path / "types"))
    loads.load_vital_types(warehouse)
    invalid = sorted(
        row.failing_row for row in warehouse.read(loads.INVALID_VITAL_TYPES).collect()
    )
    assert list(map(json.loads, invalid)) == vital_types[1:]
    assert warehouse.read(mart.DIM_VITAL_TYPE).count() == 34


def test_overlapping_procedure_loads_match_single_load(spark, awkward, warehouse):
    staged = read_table(spark, awkward, PROCEDURES_STG)
    for comparison in ("<=", ">="):
        exports = staged.filter(f"export_date {comparison} '{EXPORT_DATES[1]}'")
        loads.load_treatments(warehouse, exports, PROCEDURES)
    tables = map(warehouse.read, (mart.FACT_PROCEDURE, mart.DIM_PROCEDURE))
    assert_matches_sql(with_codes(*tables, PROCEDURES), awkward, sql.PROCEDURE_FACT_SQL)


def test_newer_version_replaces_entire_crew_even_when_empty(spark, warehouse):
    undated_report = {"pcr_number": "z", "crew_member_id_list": "9"}
    loads.load_crews(warehouse, create_table_df(spark, INCIDENTS_STG, undated_report))
    [untouched_folder] = warehouse.folders(mart.CREW_BRIDGE)
    for version, crews in ((T1, ("1|2", "3")), (T3, ("2|4", "")), (T2, ("5", "6"))):
        reports = (
            {"pcr_number": pcr, "crew_member_id_list": crew, "last_modified": version}
            for pcr, crew in zip("ab", crews)
        )
        loads.load_crews(warehouse, create_table_df(spark, INCIDENTS_STG, *reports))
    bridge = warehouse.read(mart.CREW_BRIDGE)
    expected = [("a", "2", 1), ("a", "4", 2), ("z", "9", 1)]
    assert_rows(bridge, "pcr_number crew_member_id crew_position", expected)
    assert untouched_folder in warehouse.folders(mart.CREW_BRIDGE)


@pytest.mark.parametrize(
    "dimension", mart.CORE_DIMENSIONS, ids=lambda table: table.name
)
def test_upsert_preserves_surrogate_keys_and_assigns_higher_new_keys(
    spark, awkward, dimension
):
    def get_surrogate_keys(df):
        members = df.select(dimension.surrogate, *dimension.key).collect()
        return {member[1:]: member[0] for member in members}

    before = get_surrogate_keys(read_table(spark, awkward, dimension))
    after = get_surrogate_keys(
        getattr(queries, f"upsert_{dimension.name}")(spark, awkward)
    )
    assert before.items() < after.items()
    assert len(set(after.values())) == len(after)
    assert min(after[member] for member in after.keys() - before.keys()) > max(
        before.values()
    )


def test_repair_keys_is_idempotent_and_preserves_other_columns(spark, awkward):
    warehouse = create_sandbox(
        spark, awkward, *loads.INCIDENT_DIMENSIONS, mart.FACT_INCIDENT
    )
    fk_columns = [foreign_key.column for foreign_key in mart.FACT_INCIDENT.foreign_keys]
    before = warehouse.read(mart.FACT_INCIDENT).drop(*fk_columns)
    assert not loads.repair_keys(warehouse).isEmpty()
    assert loads.repair_keys(warehouse).isEmpty()
    assert_rows(
        warehouse.read(mart.FACT_INCIDENT), " ".join(before.columns), before.collect()
    )


def test_late_arriving_export_preserves_provider_keys(spark, warehouse):
    def load_export(crew, day):
        incidents = create_table_df(
            spark, INCIDENTS_STG, {"crew_member_id_list": crew, "export_date": day}
        )
        loads.load_providers(
            warehouse, incidents, create_table_df(spark, PROCEDURES_STG)
        )
        return {
            row.crew_member_id: row
            for row in warehouse.read(mart.DIM_PROVIDER).collect()
        }

    before = load_export("01", date(2025, 2, 1))
    after = load_export("01|02", date(2025, 1, 1))
    assert after["01"] == (before["01"].provider_key, "01", date(2025, 1, 1))
    assert after["02"].provider_key > max(row.provider_key for row in before.values())


@pytest.mark.parametrize("next_load", [0, 1], ids=["repeated load", "later load"])
def test_dose_stays_pending_until_report_is_loaded(spark, warehouse, next_load):
    dose = {
        "pcr_number": "a",
        "medication_time": T1,
        "medication_code": " rx1",
        "dose": 1,
    }
    correction = dose | {"dose": 2, "prior_to_ems": "Y", "last_modified": T2}
    doses = [dose, correction, dose | {"medication_time": None}]
    load_medications(
        warehouse, create_table_df(spark, MEDICATIONS_STG, *doses), Load("test", 0)
    )
    assert warehouse.read(mart.FACT_MEDICATION).isEmpty()

    warehouse.overwrite(
        mart.FACT_INCIDENT,
        create_table_df(spark, mart.FACT_INCIDENT, {"pcr_number": "a"}),
    )
    load_medications(
        warehouse, create_table_df(spark, MEDICATIONS_STG), Load("test", next_load)
    )
    tables = map(warehouse.read, (mart.FACT_MEDICATION, mart.DIM_MEDICATION))
    loaded_doses = with_codes(*tables, MEDICATIONS)
    assert_rows(loaded_doses, "medication_code dose prior_to_ems", [("RX1", 2, True)])
    assert warehouse.read(PENDING_MEDICATIONS).isEmpty()


def test_export_date_is_logged_once(spark, warehouse):
    report = {"pcr_number": "a", "export_date": EXPORT_DATES[0]}
    warehouse.append(
        INCIDENTS_STG, create_table_df(spark, INCIDENTS_STG, report, report)
    )
    log_staged_exports(warehouse)
    log_staged_exports(warehouse)
    assert_rows(warehouse.read(EXPORT_LOG), "rows_read inserted unchanged", [(2, 1, 0)])


def test_create_and_seed_is_idempotent(warehouse):
    create_and_seed(warehouse)
    snapshots = list(map(warehouse.snapshot, mart.MART))
    create_and_seed(warehouse)
    assert list(map(warehouse.snapshot, mart.MART)) == snapshots
    canceled = warehouse.read(mart.DIM_DISPOSITION).filter("is_canceled")
    expected = [("canceled_on_scene", True), ("canceled_prior", False)]
    assert_rows(canceled, "slug is_patient_encounter", expected)
    assert warehouse.read(mart.DIM_VITAL_TYPE).count() == 31
