"""Example-based tests of the merge rules in classic and corrected modes."""

from collections import Counter
from datetime import date
from itertools import product

import pytest

from runsheet.mart import dimensions
from runsheet.mart.incidents import Dimensions, backlog_changes, incident_changes
from runsheet.mart.vitals import (
    MEASUREMENT_FIELDS,
    unpivot_measurements,
    get_vital_changes,
)
from runsheet.model import mart
from runsheet.model.stage import INCIDENTS_STG, STROKE_SCALE_SCORE, VITALS_STG
from runsheet.model.table import INT
from runsheet.plans.logs import get_incident_export_stats
from runsheet.sources.tables import read_tables
from tests.helpers import (
    T1,
    T2,
    T3,
    assert_rows,
    to_row_multiset,
    create_table_df,
    write_parquet,
)


def _create_df(spark, table, columns, rows):
    return create_table_df(
        spark, table, *(dict(zip(columns.split(), row)) for row in rows)
    )


@pytest.fixture(scope="module")
def members(spark):
    labels = [
        (5, "transport", "_UNK"),
        (6, "unit", "_UNK"),
        (7, "transport", "No Transport"),
    ]
    facilities = [(3, "_UNK"), (4, "H1")]
    return Dimensions(
        _create_df(
            spark, mart.DIM_UNIT, "unit_key unit_code", [(1, "_UNK"), (2, "P500")]
        ),
        _create_df(
            spark, mart.DIM_DESTINATION, "destination_key destination_code", facilities
        ),
        _create_df(
            spark, mart.DIM_DISPOSITION, "disposition_key source_type label_raw", labels
        ),
    )


@pytest.mark.parametrize(
    ("corrected", "written"),
    [
        (
            False,
            [
                ("new", T3, "I1", None),
                ("newer", T2, "I1", None),
                ("undated", None, "I1", None),
            ],
        ),
        (
            True,
            [
                ("new", T3, "I1", None),
                ("newer", T2, "I2", None),
                ("undated", T3, "I2", None),
                ("undated rival", T3, "I2", None),
                ("stored undated", T3, "I2", None),
            ],
        ),
    ],
)
def test_incident_merge_selects_expected_report_versions(
    spark, members, corrected, written
):
    columns = "pcr_number last_modified incident_number incident_status"
    stored = {
        "older": T2,
        "equal": T2,
        "newer": T1,
        "undated rival": T1,
        "stored undated": None,
    }
    staged = [
        *(("new", version, "I1") for version in (T1, T3, T2)),
        *((name, T3, "I2") for name in ("undated", "undated rival", "stored undated")),
        *((name, None, "I1") for name in ("undated", "undated rival")),
        ("older", T1, "I2"),
        ("equal", T2, "I2"),
        ("newer", T2, "I2"),
    ]
    fact_df = _create_df(
        spark, mart.FACT_INCIDENT, columns, [(*s, "I1", "Open") for s in stored.items()]
    )
    incidents_df = _create_df(spark, INCIDENTS_STG, columns, staged)
    assert_rows(
        incident_changes(incidents_df, fact_df, members, corrected=corrected),
        columns,
        written,
    )


@pytest.mark.parametrize(
    ("corrected", "padded", "empty"),
    [
        (False, (2, 3, None, None), (1, 3, None, None)),
        (True, (2, 4, 7, 6), (1, 3, 5, 6)),
    ],
)
def test_dimension_key_lookup_for_padded_and_null_values(
    spark, members, corrected, padded, empty
):
    columns = (
        "pcr_number unit_code destination_code transport_disposition unit_disposition"
    )
    staged = [("a", " p500 ", "h1", " No Transport ", "No Transport"), ("b",)]
    incidents_df = _create_df(spark, INCIDENTS_STG, columns, staged)
    fact_df = create_table_df(spark, mart.FACT_INCIDENT)
    assert_rows(
        incident_changes(incidents_df, fact_df, members, corrected=corrected),
        "unit_code unit_key destination_key transport_disp_key unit_disp_key",
        [(" p500 ", *padded), (None, *empty)],
    )


@pytest.mark.parametrize(
    ("corrected", "blank"), [(False, [(None, "", "UNKNOWN", None)]), (True, [])]
)
def test_unit_upsert_overwrites_service_level_and_preserves_key_and_notes(
    spark, corrected, blank
):
    columns = "unit_key unit_code service_level notes"
    target_df = _create_df(
        spark, mart.DIM_UNIT, columns, [(1, "_UNK", "BLS"), (9, "A103", "ALS", "note")]
    )
    incidents_df = _create_df(
        spark, INCIDENTS_STG, "unit_code", [(" a103 ",), ("  ",), (None,)]
    )
    changes_df = dimensions.unit_changes(incidents_df, target_df, corrected=corrected)
    assert_rows(changes_df, columns, [(9, "A103", "BLS", "note"), *blank])


@pytest.mark.parametrize(("day_by_day", "name"), [(False, "Zeta"), (True, "Alpha")])
def test_destination_uses_max_name_from_latest_batch(spark, day_by_day, name):
    columns = "destination_code destination_name"
    target_df = _create_df(
        spark, mart.DIM_DESTINATION, columns, [("H1", "Zz"), ("H2", "Kept")]
    )
    staged = [
        ("h1", "Zeta", T1),
        ("H1", "Alpha", T2),
        ("H1", None, T3),
        ("H2", "  ", T3),
    ]
    incidents_df = _create_df(spark, INCIDENTS_STG, f"{columns} export_date", staged)
    changes_df = dimensions.destination_changes(
        incidents_df, target_df, day_by_day=day_by_day
    )
    assert_rows(changes_df, columns, [("H1", name), ("_UNK", "UNKNOWN")])


def test_full_vital_set_unpivots_to_29_measurements(spark):
    values = {
        field.name: 1 if field.type == INT else "yes" for field in MEASUREMENT_FIELDS
    }
    full_row = values | {"pcr_number": "a", "vital_taken_time": T1}
    null_key_rows = (
        full_row | {key: None} for key in ("pcr_number", "vital_taken_time")
    )
    vitals_df = create_table_df(spark, VITALS_STG, full_row, *null_key_rows)
    assert_rows(
        unpivot_measurements(vitals_df), "pcr_number last_modified", [("a", T1)] * 29
    )


def test_unpivot_includes_stroke_scale_score_with_extended_schema(spark):
    row = {"pcr_number": "a", "vital_taken_time": T1, "stroke_scale_score": 3}
    vitals_df = create_table_df(spark, VITALS_STG.widened(STROKE_SCALE_SCORE), row)
    expected = [("stroke_scale_score", 3)]
    assert_rows(
        unpivot_measurements(vitals_df), "vital_type_code value_numeric", expected
    )


def test_measurements_are_deduplicated_per_vital_type(spark):
    vital_sets = [
        {"last_modified": T1, "sbp": 120, "dbp": 80, "heart_rate": 100, "spo2": 97},
        {"last_modified": T1, "heart_rate": 99},
        {"last_modified": T2, "sbp": 130},
    ]
    key = {"pcr_number": "a", "vital_taken_time": T1}
    vitals_df = create_table_df(
        spark, VITALS_STG, *(key | values for values in vital_sets)
    )
    vital_type_rows = enumerate(["sbp", "dbp", "heart_rate"])
    vital_types_df = _create_df(
        spark, mart.DIM_VITAL_TYPE, "vital_type_key vital_type_code", vital_type_rows
    )
    assert_rows(
        get_vital_changes(
            vitals_df, create_table_df(spark, mart.FACT_VITAL), vital_types_df
        ),
        "vital_type_key value_numeric value_text unit last_modified",
        [
            (0, 130, "130", "mmHg", T2),
            (1, 80, "80", "mmHg", T1),
            (2, 99, "99", "bpm", T1),
        ],
    )


def test_backlog_load_matches_daily_loads_for_all_three_day_histories(
    spark, members, tmp_path
):
    absent = object()
    days = [date(2025, 2, day) for day in (1, 2, 3)]
    stored = []
    staged = []
    expected_changes = {}
    action_counts = Counter()
    for n, (current_version, *history) in enumerate(
        product([absent, None, T1, T2, T3], repeat=4)
    ):
        pcr_number, incident_number = str(n), "stored"
        if current_version is not absent:
            row = {"pcr_number": pcr_number, "last_modified": current_version}
            stored.append(row | {"incident_number": incident_number})
        for day, version in zip(days, history):
            if version is absent:
                continue
            row = {
                "pcr_number": pcr_number,
                "last_modified": version,
                "export_date": day,
            }
            staged.append(row | {"incident_number": str(day)})
            if current_version is absent:
                action, incident_number = "inserted", str(day)
            else:
                action = (
                    "updated"
                    if current_version and version and version > current_version
                    else "unchanged"
                )
            if action != "unchanged":
                current_version, expected_changes[pcr_number] = version, (
                    pcr_number,
                    day,
                    incident_number,
                )
            action_counts[day, action] += 1

    for table, rows in ((INCIDENTS_STG, staged), (mart.FACT_INCIDENT, stored)):
        write_parquet(tmp_path / f"{table.name}.parquet", table, rows)
    incidents_df, fact_df = read_tables(
        spark, str(tmp_path), INCIDENTS_STG, mart.FACT_INCIDENT
    )
    changes_df = backlog_changes(incidents_df, fact_df, members)
    assert_rows(
        changes_df, "pcr_number export_date incident_number", expected_changes.values()
    )
    action_names = ("inserted", "updated", "unchanged")
    expected_counts = [
        (day, *(action_counts[day, name] for name in action_names)) for day in days
    ]
    assert_rows(
        get_incident_export_stats(incidents_df, fact_df),
        f"export_date {' '.join(action_names)}",
        expected_counts,
    )


def test_merge_is_independent_of_duplicates_row_order_and_partitioning(
    spark, awkward, members
):
    def collect_changes(transform):
        incidents_df, vitals_df = map(
            transform, read_tables(spark, awkward, INCIDENTS_STG, VITALS_STG)
        )
        reports_df, *vital_mart_dfs = read_tables(
            spark, awkward, mart.FACT_INCIDENT, mart.FACT_VITAL, mart.DIM_VITAL_TYPE
        )
        report_changes_df = incident_changes(incidents_df, reports_df, members).drop(
            "export_date"
        )
        return to_row_multiset(report_changes_df.collect()), to_row_multiset(
            get_vital_changes(vitals_df, *vital_mart_dfs).collect()
        )

    assert collect_changes(lambda df: df) == collect_changes(
        lambda df: df.union(df).repartition(5)
    )
