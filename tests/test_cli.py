"""End-to-end CLI tests for setting up, loading and querying a new warehouse."""

import re
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq

from runsheet.catalog import discover_queries
from runsheet.cli import main
from runsheet.model import mart, stage
from runsheet.model.etl import LOAD_LOG, QUARANTINE
from tests.helpers import T1, T2, assert_rows, write_csv, write_parquet


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(discover_queries())


def test_csv_load_to_report_end_to_end(spark, warehouse, tmp_path, capsys):
    incident = {"unit_code": "p1", "unit_dispatch_time": T1, "unit_arrival_time": T2}
    exports = {
        stage.INCIDENTS_STG: incident
        | {"crew_member_id_list": "01|02", "scene_postal_code": "00100"},
        stage.VITALS_STG: {"vital_taken_time": T2, "sbp": 120, "gcs_eye": "to pain"},
        stage.PROCEDURES_STG: {"procedure_time": T2, "procedure_code": "x1"},
        stage.MEDICATIONS_STG: {
            "medication_time": T2,
            "medication_code": "y1",
            "dose": "2.5",
        },
    }
    landing_dir = tmp_path / "drop"
    output_path = str(tmp_path / "report")
    for table, row in exports.items():
        write_csv(
            landing_dir / f"{table.name}_2025-01-03.csv",
            table,
            {"pcr_number": "a"} | row,
        )

    assert (
        main(
            [
                "daily-load",
                str(landing_dir),
                warehouse.root,
                "--extended",
                "--corrected",
            ]
        )
        == 0
    )
    insert_counts = dict(
        warehouse.read(LOAD_LOG).select("table_name", "rows_inserted").collect()
    )
    assert insert_counts.keys() == {table.name for table in mart.MART} - {"crew_bridge"}
    fact_tables = ("fact_incident", "fact_vital", "fact_procedure", "fact_medication")
    assert [insert_counts[name] for name in fact_tables] == [1, 2, 1, 1]
    assert not any(warehouse.snapshot(table).parts for table in exports)

    assert (
        main(["query", "response_times", warehouse.root, "--output", output_path]) == 0
    )
    assert_rows(
        spark.read.parquet(output_path), "service_level mean_seconds", [("ALS", 86_400)]
    )
    assert main(["gate", warehouse.root]) == 1
    assert "extreme_durations" in capsys.readouterr().out
    assert main(["audit", warehouse.root]) == 0
    audit_output = capsys.readouterr().out
    assert audit_output.count("promotion") == 13
    assert (
        audit_output.count("fact_procedure")
        == audit_output.count("fact_medication")
        == 1
    )


def test_adopts_existing_mart(warehouse, tmp_path):
    incident = {
        "pcr_number": "a",
        "unit_code": "A1",
        "unit_key": 77,
        "unit_dispatch_time": T1,
    }
    existing_rows = {
        mart.DIM_UNIT: {"unit_key": 5, "unit_code": "A1", "service_level": "BLS"},
        mart.FACT_INCIDENT: incident,
    }
    for table, row in existing_rows.items():
        write_parquet(tmp_path / table.name, table, [row])
        main(["adopt", warehouse.root, table.name, str(tmp_path / table.name)])
    main(["setup", warehouse.root])
    main(["repair-keys", warehouse.root])
    assert_rows(warehouse.read(mart.FACT_INCIDENT), "pcr_number unit_key", [("a", 5)])

    main(["dictionary", warehouse.root])
    dictionary_page = Path(warehouse.root, "docs", "fact_incident.md").read_text()
    assert "| unit_key | bigint | True | foreign key |" in dictionary_page


def test_salted_load_writes_no_plaintext_identifiers(warehouse, tmp_path):
    # The names, IDs and salt are synthetic test data.
    base_procedure = {
        "pcr_number": "a",
        "crew_member_id": "C-77",
        "authorizing_physician": " Dr. Quill ",
    }
    landing_dir = tmp_path / "drop"
    salt_file = tmp_path / "salt"
    incident = {"pcr_number": "a", "crew_member_id_list": "C-77| |C-78"}
    write_csv(landing_dir / "incidents_1.csv", stage.INCIDENTS_STG, incident)
    procedures = [
        base_procedure | {"procedure_time": T2},
        base_procedure | {"attempts": "Dr. Quill"},
    ]
    write_csv(landing_dir / "procedures_1.csv", stage.PROCEDURES_STG, *procedures)
    salt_file.write_text("pepper:\n")

    main(
        [
            "daily-load",
            str(landing_dir),
            warehouse.root,
            "--extended",
            "--salt-file",
            str(salt_file),
        ]
    )
    expected_hashes = [
        (sha256(f"pepper:C-{number}".encode()).hexdigest(),) for number in (77, 78)
    ]
    assert_rows(warehouse.read(mart.CREW_BRIDGE), "crew_member_id", expected_hashes)
    assert_rows(
        warehouse.read(mart.FACT_PROCEDURE), "crew_member_id", expected_hashes[:1]
    )
    assert_rows(warehouse.read(QUARANTINE), "line_text reason", [(None, "bad_value")])
    for file in Path(warehouse.root).rglob("*.parquet"):
        assert not re.search(
            "Quill|C-7|pepper", str(pq.ParquetFile(file).read().to_pylist())
        )
