"""Test medications, timelines, audits and data dictionaries against examples and Python references."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import median_low

import pyarrow.parquet as pq
import pytest

from runsheet.clinical.follow_through import INDICATIONS
from runsheet.clinical.queries import care_timeline, treatment_follow_through
from runsheet.mart.treatments import PROCEDURES
from runsheet.model import mart, stage
from runsheet.plans import queries as plans
from runsheet.plans.loads import load_treatments
from runsheet.plans.logs import get_audit_trail, log_loads
from runsheet.plans.medications import load_medications
from runsheet.quality.extended import find_failing_rows
from runsheet.sources.table_folder import Load
from tests.helpers import (
    T1,
    T2,
    assert_rows,
    to_row_multiset,
    run_and_validate_query,
    create_table_df,
    write_tables,
)

SECOND = timedelta(seconds=1)
MARCH, APRIL = ({"export_date": date(2025, month, 1)} for month in (3, 4))


def _read_table(folder, table):
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def _code(text):
    return (text or "").strip(" ").upper() or "_UNK"


def _build_export_lines(name, *lines):
    return [
        {"file_name": name, "line_no": 10 * n, "line_text": t}
        for n, t in enumerate(lines)
    ]


def _deduplicate_doses(folder):
    def sort_key(row):
        age = T1 - (row["last_modified"] or row["medication_time"])
        return (
            age,
            row["export_date"],
            *((value is None, value) for value in row.values()),
        )

    valid_rows = [
        row
        for row in _read_table(folder, stage.MEDICATIONS_STG)
        if row["medication_time"]
    ]
    return {
        (row["pcr_number"], _code(row["medication_code"]), row["medication_time"]): row
        for row in sorted(valid_rows, key=sort_key, reverse=True)
    }


@pytest.mark.parametrize("tables", ["awkward", "small_sample"])
def test_care_timeline_matches_python_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    events = defaultdict(set)
    expected = []
    for row in _read_table(folder, mart.FACT_VITAL):
        events[row["pcr_number"]].add((row["vital_taken_time"], 20, "set", "vitals"))
    for rank, kind in enumerate(["procedure", "medication"], start=21):
        for row in _read_table(folder, getattr(stage, f"{kind.upper()}S_STG")):
            event = (row[f"{kind}_time"], rank, _code(row[f"{kind}_code"]), kind)
            events[row["pcr_number"]].add(event)
    for report in _read_table(folder, mart.FACT_INCIDENT):
        pcr, phase, prev_time = report["pcr_number"], None, None
        timeline = [
            (report[name], n, name, "milestone")
            for n, name in enumerate(stage.MILESTONES)
        ]
        timeline = sorted(event for event in (*timeline, *events[pcr]) if event[0])
        for position, (time, _, item, kind) in enumerate(timeline, start=1):
            phase = item if kind == "milestone" else phase
            gap_seconds = prev_time and (time - prev_time) // SECOND
            prev_time = time
            expected.append((pcr, position, time, kind, item, phase, gap_seconds))
    assert to_row_multiset(
        run_and_validate_query(care_timeline, spark, folder)
    ) == to_row_multiset(expected)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_treatment_follow_up_matches_python_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    readings = defaultdict(list)
    doses = defaultdict(list)
    vital_codes = {
        r["vital_type_key"]: r["vital_type_code"]
        for r in _read_table(folder, mart.DIM_VITAL_TYPE)
    }
    service_levels = {
        row["unit_key"]: row["service_level"]
        for row in _read_table(folder, mart.DIM_UNIT)
    }
    for pcr, type_key, time, value, *_ in map(
        dict.values, _read_table(folder, mart.FACT_VITAL)
    ):
        readings[pcr, vital_codes.get(type_key)] += (
            [] if value is None else [(time, value)]
        )
    for (pcr, code, time), row in _deduplicate_doses(folder).items():
        if (row["prior_to_ems"] or "").strip(" ").lower() not in (
            "true",
            "t",
            "1",
            "y",
            "yes",
        ):
            doses[pcr, code].append(time)

    cases = defaultdict(list)
    for pcr, unit_key, *_ in map(dict.values, _read_table(folder, mart.FACT_INCIDENT)):
        for indication, (
            vital_code,
            medication_codes,
            low,
            high,
        ) in INDICATIONS.items():
            vitals = readings[pcr, vital_code]
            abnormal_times = (
                t for t, value in vitals if (value < low if low else value > high)
            )
            if onset := min(abnormal_times, default=None):
                dose_times = [
                    t
                    for code in medication_codes
                    for t in doses[pcr, code]
                    if t >= onset
                ]
                outcome = dose_times and (
                    (min(dose_times) - onset) // SECOND,
                    max(vitals)[0] > min(dose_times),
                )
                cases[indication, service_levels.get(unit_key, "UNKNOWN")].append(
                    outcome
                )
    expected = []
    for group, outcomes in cases.items():
        delays, rechecks = (
            [outcome[n] for outcome in outcomes if outcome] for n in (0, 1)
        )
        counts = (len(outcomes), len(delays), sum(rechecks))
        expected.append((*group, *counts, median_low(delays) if delays else None))
    assert any(rechecked for *_, rechecked, _ in expected)
    assert to_row_multiset(
        run_and_validate_query(treatment_follow_through, spark, folder)
    ) == to_row_multiset(expected)


def test_treatment_loads_log_row_counts(spark, warehouse):
    def create_staging_df(table, kind, *rows):
        columns = ("pcr_number", f"{kind}_code", f"{kind}_time", "last_modified")
        return create_table_df(
            spark, table, *(MARCH | dict(zip(columns, row)) for row in rows)
        )

    warehouse.overwrite(
        mart.FACT_INCIDENT,
        create_table_df(spark, mart.FACT_INCIDENT, {"pcr_number": "a"}),
    )
    first_batch = [
        ("a", "x", T1, T1),
        ("a", " X", T1, T1),
        ("a", "y", T1, T1),
        ("a", "x", None, T1),
    ]
    second_batch = [("a", "x", T1, T2), ("a", "y", T1, T1), (None, "y", T1, T1)]
    for load_number, rows in enumerate([first_batch, second_batch], start=1):
        procedures = create_staging_df(stage.PROCEDURES_STG, "procedure", *rows)
        load_treatments(warehouse, procedures, PROCEDURES, Load("test", load_number))
        log_loads(warehouse, "test", [mart.FACT_PROCEDURE])
    doses = create_staging_df(
        stage.MEDICATIONS_STG, "medication", *first_batch, ("not stored", "x", T1, T1)
    )
    load_medications(warehouse, doses, Load("test", 1))
    log_loads(warehouse, "test", [mart.FACT_MEDICATION])
    assert_rows(
        get_audit_trail(warehouse),
        "subject load_number rows_read rows_dropped inserted updated unchanged",
        [
            ("fact_procedure", 1, 4, 1, 2, 0, 0),
            ("fact_procedure", 2, 3, 1, 0, 1, 1),
            ("fact_medication", 1, 5, 2, 2, 0, 0),
        ],
    )


def test_extended_quality_rules_flag_expected_rows(spark, tmp_path):
    crews = {"stored": "01|02", "pending": "03"}
    procedures = [("stored", "x", " 01 "), ("stored", None, "03"), ("pending", "x", "")]
    procedures.append(("unheard of", "x", "9"))
    tables = {
        mart.FACT_INCIDENT: [{"pcr_number": "stored"}],
        stage.INCIDENTS_STG: [
            MARCH | {"pcr_number": pcr, "crew_member_id_list": crew}
            for pcr, crew in crews.items()
        ],
    }
    for kind, rows in {
        "procedure": procedures,
        "medication": [("stored", "y", "8"), procedures[2]],
    }.items():
        columns = ("pcr_number", f"{kind}_code", "crew_member_id", f"{kind}_time")
        staged = [MARCH | dict(zip(columns, (*row, T1))) for row in rows]
        tables[getattr(stage, f"{kind.upper()}S_STG")] = staged
    rows = run_and_validate_query(
        plans.check_extended_mart, spark, write_tables(tmp_path, tables)
    )
    rule_counts = {
        ("crew_bridge", 3): 4,
        ("fact_procedure", 4): 6,
        ("fact_medication", 1): 6,
    }
    assert Counter((row.table_name, row.rows_checked) for row in rows) == rule_counts
    failing_rules = {
        "crew_bridge": "pending_report",
        "fact_procedure": "pending_report unknown_report unknown_provider unknown_code not_on_crew",
        "fact_medication": "unknown_provider not_on_crew",
    }
    assert all(
        row[3:] == (row.rule in failing_rules[row.table_name].split(),) * 2
        for row in rows
    )


def test_duplicate_key_flags_both_rows(spark):
    def fake_read(table):
        copies = 2 if table == mart.CREW_BRIDGE else 1
        return create_table_df(
            spark, table, *[{"pcr_number": "a", "crew_member_id": "1"}] * copies
        )

    assert_rows(
        find_failing_rows(mart.CREW_BRIDGE, fake_read), "rule", [("repeated_key",)] * 2
    )


def test_data_dictionary_covers_seventeen_tables(spark, awkward):
    rows = run_and_validate_query(plans.warehouse_dictionary, spark, awkward)
    row_counts = {row.table_name: row.total_rows for row in rows}
    assert len(row_counts) == 17
    assert all(
        row.description and (row.is_nullable or not row.null_count) for row in rows
    )
    for table in (*stage.STAGE_TABLES, *mart.CORE_MART):
        stored = pq.read_table(f"{awkward}/{table.name}.parquet")
        expected = {
            name: (len(stored), stored[name].null_count) for name in stored.column_names
        }
        assert {
            r.column_name: r[-2:] for r in rows if r.table_name == table.name
        } == expected
    pcr_numbers = {
        row["pcr_number"] for row in _read_table(awkward, mart.FACT_INCIDENT)
    }
    assert row_counts["fact_medication"] == sum(
        key[0] in pcr_numbers for key in _deduplicate_doses(awkward)
    )


def test_audit_trail_records_counts_per_run(spark, tmp_path):
    vital_set = {"pcr_number": "a", "vital_taken_time": T1, "sbp": 120}
    versions = [(MARCH, "a", T1), (MARCH, "a", T1), (MARCH, "b", T2), (APRIL, "a", T2)]
    tables = {
        stage.INCIDENTS_STG: [
            export | {"pcr_number": pcr, "last_modified": version}
            for export, pcr, version in [*versions, (APRIL, "b", T1)]
        ],
        stage.VITALS_STG: [
            MARCH | vital_set | {"dbp": 80},
            MARCH | vital_set | {"pcr_number": None},
            APRIL | vital_set | {"last_modified": T2},
            APRIL | vital_set | {"dbp": 70, "spo2": 99},
            APRIL | vital_set | {"sbp": None, "avpu": " "},
        ],
        stage.PROCEDURES_STG: [MARCH | {"pcr_number": "unknown"}],
    }
    rows = run_and_validate_query(
        plans.load_audit_trail, spark, write_tables(tmp_path, tables)
    )
    entries = {
        (row.run_no, row.subject): [x for x in row[3:] if x is not None] for row in rows
    }
    expected = {
        "fact_incident": ([3, 0, 2, 0, 0], [2, 0, 0, 1, 1]),
        "fact_vital": ([2, 1, 2, 0, 0], [3, 1, 1, 1, 1]),
        "duplicate_incidents": ([1, 1, False], [0, 0, True]),
        "duplicate_vitals": ([0, 0, True], [1, 1, False]),
        "orphan_records": ([1, 1, False], [0, 0, True]),
    }
    assert len(entries) == 22
    assert {name: (entries[1, name], entries[2, name]) for name in expected} == expected
