"""Edge-case tests for data quality checks and clinical measures."""

import json
from datetime import timedelta

from runsheet.clinical.heart_and_stroke import evaluate_measures
from runsheet.model import mart
from runsheet.model.stage import INCIDENTS_STG, PROCEDURES_STG
from runsheet.model.table import TEXT, Field
from runsheet.operators.constraints import find_rule_violations
from runsheet.quality import findings, profiles, versions
from tests.helpers import T1, assert_rows, create_table_df


def _timestamp_at(minutes):
    return T1 + timedelta(minutes=minutes)


def test_chronology_check_compares_only_nearest_preceding_milestone(spark):
    minute_offsets = {
        "psap_call_time": 30,
        "unit_dispatch_time": 10,
        "unit_arrival_time": 20,
    }
    incident = {
        name: _timestamp_at(minutes)
        for name, minutes in (minute_offsets | {"unit_cancel_time": 9}).items()
    }
    assert_rows(
        findings.find_chronology_violations(
            create_table_df(spark, mart.FACT_INCIDENT, incident)
        ),
        "milestone previous_milestone seconds_early",
        [
            ("unit_dispatch_time", "psap_call_time", 1_200),
            ("unit_cancel_time", "unit_dispatch_time", 60),
        ],
    )


def test_duplicate_check_distinguishes_same_value_in_different_columns(spark):
    value_pairs = [("ab", None), (None, "ab"), ("a", "b"), ("ab", ""), ("ab", None)]
    rows = (
        {"last_modified": T1, "unit_code": unit, "shift": shift}
        for unit, shift in value_pairs
    )
    duplicates_df = versions.duplicate_incidents(
        create_table_df(spark, INCIDENTS_STG, *rows)
    )
    assert_rows(
        duplicates_df, "staged_rows distinct_contents newest_is_tied", [(5, 4, True)]
    )


def test_failing_row_is_reported_once_per_rule_with_its_content(spark):
    unit = {"unit_key": 1, "unit_code": "a1", "service_level": "CCT"}
    violations = find_rule_violations(
        create_table_df(spark, mart.DIM_UNIT, unit), mart.DIM_UNIT.rules
    ).collect()
    assert sorted(row.rule for row in violations) == ["allowed_values", "normalized"]
    assert all(json.loads(row.failing_row) == unit for row in violations)


def test_profiles_empty_table_and_flags_undocumented_columns(spark):
    table = mart.DIM_UNIT.widened(Field("station", TEXT))
    assert_rows(
        profiles.profile_columns_exact(create_table_df(spark, table), table),
        "column_name is_undocumented total_rows max_length",
        [(column, column == "station", 0, None) for column in table.columns],
    )


def test_evaluates_measures_for_heart_attack_and_stroke_patients(spark):
    base_incident = {
        "transport_disp_key": 1,
        "unit_arrival_time": _timestamp_at(0),
        "unit_pt_contact_time": _timestamp_at(1),
    }
    incidents = [
        base_incident
        | {
            "pcr_number": pcr_number,
            "primary_impression_code": code,
            "unit_left_scene_time": left_scene_time,
        }
        for pcr_number, code, left_scene_time in (
            ("heart", " i21.4", _timestamp_at(16)),
            ("stroke", "I63.9", _timestamp_at(15)),
        )
    ]
    glucose = {
        "pcr_number": "stroke",
        "vital_type_key": 1,
        "vital_taken_time": _timestamp_at(5),
    }
    ecg = {
        "pcr_number": "heart",
        "procedure_time": _timestamp_at(11),
        "procedure_description": "12 Lead ECG",
    }
    vital_type = {"vital_type_key": 1, "vital_type_code": "blood_glucose"}
    measures_df = evaluate_measures(
        create_table_df(spark, mart.FACT_INCIDENT, *incidents),
        create_table_df(spark, mart.FACT_VITAL, glucose),
        create_table_df(spark, PROCEDURES_STG, ecg),
        create_table_df(spark, mart.DIM_VITAL_TYPE, vital_type),
        create_table_df(
            spark, mart.DIM_DISPOSITION, {"disposition_key": 1, "category": "transport"}
        ),
    )
    assert_rows(
        measures_df,
        "pcr_number measure is_met",
        [
            ("heart", "cardiac_12_lead_ecg", True),
            ("heart", "cardiac_12_lead_ecg_in_10_minutes", True),
            ("heart", "heart_attack_scene_in_15_minutes", False),
            ("stroke", "stroke_screen", False),
            ("stroke", "stroke_glucose_check", True),
            ("stroke", "stroke_scene_in_15_minutes", True),
            ("stroke", "stroke_bundle", False),
        ],
    )


def test_ecg_before_patient_contact_fails_timeliness_measure(spark):
    ecgs = [
        ("early", -70),
        ("early and late", -1),
        ("early and late", 11),
        ("at contact", 0),
    ]
    base_incident = {
        "primary_impression_code": "R07",
        "unit_pt_contact_time": _timestamp_at(0),
    }
    procedures = (
        {
            "pcr_number": pcr_number,
            "procedure_time": _timestamp_at(minutes),
            "procedure_description": "12-lead",
        }
        for pcr_number, minutes in ecgs
    )
    measures_df = evaluate_measures(
        create_table_df(
            spark,
            mart.FACT_INCIDENT,
            *(base_incident | {"pcr_number": pcr_number} for pcr_number in dict(ecgs)),
        ),
        create_table_df(spark, mart.FACT_VITAL),
        create_table_df(spark, PROCEDURES_STG, *procedures),
        create_table_df(spark, mart.DIM_VITAL_TYPE),
        create_table_df(spark, mart.DIM_DISPOSITION),
    )
    expected_unmet = [
        (pcr_number, "cardiac_12_lead_ecg_in_10_minutes")
        for pcr_number in ("early", "early and late")
    ]
    assert_rows(measures_df.filter("NOT is_met"), "pcr_number measure", expected_unmet)
