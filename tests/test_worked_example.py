"""Test queries against hand-calculated results for a synthetic dataset of three calls."""

from datetime import timedelta

import pytest

from runsheet.catalog import discover_queries
from runsheet.model import mart, stage
from tests.helpers import T1, T2, T3, assert_rows, write_tables

DAY, MONTH = T1.date(), "2025-01"
GCS_SCORES = {"gcs_eye": 4, "gcs_verbal": 5, "gcs_motor": 6, "gcs_total": 14}
VITAL_TYPES = ["pain_score", "sbp", *GCS_SCORES]


def at(minutes):
    return None if minutes is None else T1 + timedelta(minutes=minutes)


def _build_rows(columns, *rows, **common):
    return [dict(zip(columns.split(), row)) | common for row in rows]


def _build_reports():
    column_values = {
        "pcr_number": "abc",
        "incident_number": ("i1", " i1", "i2"),
        "unit_key": (1, 1, 2),
        "unit_code": ("p1", "P1", "A1"),
        "destination_key": (1, 2, 9),
        "destination_code": ("H1", None, None),
        "transport_disp_key": (1, 1, 3),
        "unit_disp_key": (None, None, 2),
        "primary_impression_code": ("S01", " s01", "R07"),
        "secondary_impression_code_list": ("X|Y", None, None),
        "secondary_impression_desc_list": ("ex", None, None),
        "unit_dispatch_time": map(at, (0, 30, 60)),
        "unit_arrival_time": map(at, (5, 45, 125)),
        "unit_pt_contact_time": map(at, (None, None, 126)),
        "unit_arrive_dest_time": map(at, (30, 60, None)),
        "unit_toc_time": map(at, (40, 100, None)),
        "unit_in_service_time": map(at, (70, 120, None)),
    }
    common = {
        "scene_postal_code": "100",
        "dispatch_reason": "fall",
        "unit_disposition": "x",
    }
    return _build_rows(
        " ".join(column_values),
        *zip(*column_values.values()),
        last_modified=T2,
        **common,
    )


@pytest.fixture(scope="module")
def night(tmp_path_factory):
    readings = [
        ("a", "pain_score", 10, 8),
        ("a", "pain_score", 25, 3),
        ("z", "sbp", 0, 100),
    ]
    readings += [("a", "sbp", 10, 120), ("a", "sbp", 80, 320)]
    readings += [("a", code, 10, value) for code, value in GCS_SCORES.items()]
    tables = {
        mart.DIM_UNIT: _build_rows(
            "unit_key unit_code service_level", (1, "P1", "ALS"), (2, "A1", "BLS")
        ),
        mart.DIM_DESTINATION: _build_rows(
            "destination_key destination_code", (1, "H1"), (2, "H2")
        ),
        mart.DIM_DISPOSITION: _build_rows(
            " ".join(mart.DIM_DISPOSITION.columns),
            (1, "transport", "Carried", "carried", "transport", True, True, False),
            (2, "unit", "Called off", "canceled_prior", "canceled", False, False, True),
            (3, "transport", "Helped", "helped", "other", False, False, False),
        ),
        mart.DIM_VITAL_TYPE: _build_rows(
            "vital_type_key vital_type_code is_pain_score",
            *((key, code, key == 0) for key, code in enumerate(VITAL_TYPES)),
        ),
        mart.FACT_INCIDENT: _build_reports(),
        mart.FACT_VITAL: _build_rows(
            "pcr_number vital_type_key vital_taken_time value_numeric",
            *(
                (pcr_number, VITAL_TYPES.index(code), at(minutes), value)
                for pcr_number, code, minutes, value in readings
            ),
            last_modified=T2,
        ),
        stage.INCIDENTS_STG: _build_rows(
            "pcr_number last_modified incident_number crew_member_id_list incident_validity_score",
            ("a", T1, "i2", "01|02", None),
            ("a", T3, "i1", "01|02", 90),
            ("d", T1, None, "02|03", None),
            export_date=DAY,
        ),
        stage.VITALS_STG: _build_rows(
            "pcr_number vital_taken_time sbp gcs_qualifier_list",
            ("a", at(10), 120, "Sedated| Intubated"),
            ("a", at(10), 125, "Sedated"),
            export_date=DAY,
        ),
        stage.PROCEDURES_STG: _build_rows(
            "pcr_number procedure_code successful attempts crew_member_id complication_list",
            ("a", "iv", "yes", 1, "01", "pain; bleeding"),
            ("d", " IV", "no", 2, "03", None),
            procedure_time=at(15),
            export_date=DAY,
        ),
    }
    return write_tables(tmp_path_factory.mktemp("night"), tables)


# Each key is a query name, optionally followed by the columns to compare (default: all).
EXPECTED_RESULTS = {
    "response_times": [
        ("ALS", "transport", 2, 2, 600, 840),
        ("BLS", "other", 1, 1, 3900, 3900),
    ],
    "rolling_response_trend": [("P1", DAY, 2, 2, 600, 0.5), ("A1", DAY, 1, 1, 3900, 0)],
    "hospital_offload_times": [
        ("H1", MONTH, 1, 0, 600, 600, 2),
        ("H2", MONTH, 1, 1, 2400, 2400, 1),
    ],
    "unit_busy_time": [("P1", DAY, 2, 7200, 1 / 12)],
    "peak_concurrent_reports": [(at(0), 2, 2, at(30)), (at(60), 0, 2, at(60))],
    "transport_outcome": [
        ("a", "transport", "transport"),
        ("b", "transport", "transport"),
        ("c", "canceled", "unit"),
    ],
    "call_volume_rollup service_level reports incidents transports": (
        [("ALS", 2, 1, 2), ("BLS", 1, 1, 0), ("ALL", 3, 2, 2)] * 4
    ),
    "incident_rollup": [
        ("i1", 2, 1, at(0), at(5), at(120), "P1"),
        ("i2", 1, 1, at(60), at(125), None, "A1"),
    ],
    "link_incident_reports": [*((n, "a", 3, 2) for n in "abc"), ("d", "d", 1, 0)],
    "top_impressions_by_location": [
        ("100", 1, "S01", 2, 2 / 3),
        ("100", 2, "R07", 1, 1 / 3),
    ],
    "missing_pain_scores": [("b", "P1", at(30), " s01")],
    "pain_assessment_rate": [(MONTH, "ALS", 2, 1, 0.5)],
    "pain_reassessment": [("P1", 1, 1, 1, -5)],
    "gcs_total_mismatches": [("a", at(10), 4, 5, 6, 14)],
    "implausible_vitals": [("a", "sbp", at(80), 320, "high")],
    "vital_trends pcr_number vital_type_code first_value last_value longest_gap_seconds": [
        ("a", "pain_score", 8, 3, 900),
        ("a", "sbp", 120, 320, 4200),
        ("z", "sbp", 100, 100, None),
        *(("a", code, value, value, None) for code, value in GCS_SCORES.items()),
    ],
    "vital_sets_wide vital_taken_time sbp pain_score measurements": [
        (at(0), 100, None, 1),
        (at(10), 120, 8, 6),
        (at(25), None, 3, 1),
        (at(80), 320, None, 1),
    ],
    "vitals_around_procedures": [
        ("a", "IV", at(15), "pain_score", at(10), 8, at(25), 3),
        ("a", "IV", at(15), "sbp", at(10), 120, None, None),
    ],
    "procedure_success_rates": [("IV", "unknown", 2, 2, 1, 1, 0.5)],
    "provider_scorecard": [
        ("01", 1, 90, 1, 1, 1, 1),
        ("02", 2, 90, 1, 2, 0, 0),
        ("03", 1, None, 0, 1, 1, 0),
    ],
    "procedure_complications item_position complication": [
        (1, "pain"),
        (2, "bleeding"),
    ],
    "secondary_impressions": [("a", 1, "X", "ex"), ("a", 2, "Y", None)],
    "coma_qualifiers": [("a", at(10), "Sedated"), ("a", at(10), "Intubated")],
    "uncurated_dispositions": [("transport", "Helped", "helped", 1, at(60), at(60))],
    "duplicate_vitals": [("a", "sbp", at(10), 2, 2, 1)],
    "reconcile_stage_with_mart pcr_number status": [("a", "newer"), ("d", "new")],
    "report_change_audit": [
        ("a", T3, T1, "incident_number", "changed"),
        ("a", T3, T1, "incident_validity_score", "filled"),
    ],
    "check_foreign_keys": [("fact_incident", "destination_key", 9, 1, 1)],
    "extreme_durations": [("c", "response", 3900, 3600)],
    "missing_required_values": [("c", "unit_in_service_time", "null")],
    "disposition_conflicts": [("b", "missing_destination", "carried", None)],
    "contact_contradictions": [("c", "canceled_prior", True, 0)],
    "vitals_outside_call": [("a", at(80), 1, "after_in_service", 600)],
    "orphan_records": [("fact_vital", "z", 1, False), ("procedures_stg", "d", 1, True)],
    "qa_gate findings passed": [(0, True), (2, False), *[(1, False)] * 7],
}


@pytest.mark.parametrize("case", EXPECTED_RESULTS, ids=lambda case: case.split()[0])
def test_query_matches_hand_calculated_results(spark, night, case):
    name, *columns = case.split()
    result_df = discover_queries()[name](spark, night)
    assert_rows(
        result_df, " ".join(columns or result_df.columns), EXPECTED_RESULTS[case]
    )
