"""Small edge-case tables covering ties, nulls, blanks, DST transitions and malformed files.

All data, including the corrupted CSV records, is synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from runsheet.model import mart, seeds, stage
from runsheet.model.table import Table
from tests.helpers import write_parquet

PCR_NUMBERS = [f"r{n:02d}" for n in range(60)] + ["", " r01", "R01"]
# Just before the DST gap, the DST overlap, midnight and a year boundary.
BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 11, 3, 0, 55),
    datetime(2024, 5, 31, 23, 30),
    datetime(2024, 12, 31, 23, 59, 59, 500_000),
]
TIME_OFFSETS_SECONDS = [
    0,
    0,
    0.4,
    60,
    600,
    600.7,
    1_800,
    1_801,
    3_600,
    7_201,
    -0.5,
    -90,
    40_000,
]
LAST_MODIFIED_VALUES = [
    None,
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 0, 0, 1),
    datetime(2025, 2, 1, 12),
]
EXPORT_DATES = [date(2025, 3, 30), date(2025, 3, 31), date(2025, 4, 1)]
FLAG_VALUES = [None, " YES ", "n", "1", "False", "yes\t", "maybe", ""]
LABELS = [
    None,
    "",
    "No Transport",
    " No Transport",
    "Carried",
    "No Patient Found",
    "¿?",
    "_UNK",
]
GCS_TEXT_VALUES = [
    *(None, "", " ", "2 out of 4", "7 a", "3 then 99999999999", "0", " 2\n", "３"),
    *(
        "Disoriented",
        "extension",
        "é_pain",
        "épain",
        "SPEECH, pain",
        "Flexion withdrawal",
    ),
]
VALUES_BY_COLUMN = {
    "last_modified": LAST_MODIFIED_VALUES,
    "export_date": EXPORT_DATES,
    "incident_number": [None, "", " ", " i1", *(f"i{n}" for n in range(400))],
    "unit_code": [
        None,
        " ",
        "a1",
        " A1 ",
        "P2",
        "ems1",
        "EMS100",
        "équipe",
        "p2\t",
        "R9",
    ],
    "crew_member_id_list": [
        None,
        "",
        "01|02",
        "02| 01 |02",
        "|03||01|",
        "1|01|04|05",
        "_UNK|06",
    ],
    "crew_member_id": [None, " ", "01", " 02 ", "07|08"],
    "destination_code": [None, "", " ", "H1", "h1", " H2", "H3", "low", "_unk"],
    "destination_name": [
        None,
        " ",
        "Zeta",
        "alpha",
        ' "St. Ann", \\east\r\nwing ',
        "Ünter",
    ],
    "transport_disposition": LABELS,
    "unit_disposition": LABELS,
    "primary_impression_code": [
        None,
        " ",
        " s01",
        "T2",
        "\tS3",
        "I21.8",
        "r07",
        "I63",
        "G45.8",
    ],
    "secondary_impression_code_list": [None, "", "a| |b", "a|b|c|"],
    "secondary_impression_desc_list": [None, "x, y|z", "|||| w "],
    "scene_postal_code": [None, " ", "00100", " 00100", "00100-1", "_UNK"],
    "dispatch_reason": [None, " ", "ALL", "unknown", " fall", "Fall"],
    "procedure_code": [None, "", "lx1", " LX1", "007", "_unk"],
    "medication_code": [None, "", "mx0100", " MX0100", "008405", "MX0206", "MX9"],
    "procedure_description": [None, " ", "12-lead ECG", "Splint"],
    "complication_list": [None, "", "a;b,,c| d ", "\t|a|a"],
    "gcs_qualifier_list": [None, "", "Sedated| Intubated |Sedated"],
    "unit_key": [None, 1, 2, 2, 4, 900],
    "destination_key": [None, 1, 2, 3, 700],
    "transport_disp_key": [None, 1, 1, 1, 2, 3, 5, 300],
    "unit_disp_key": [None, 1, 3, 4, 5, 6, 301],
    **dict.fromkeys(("obtained_prior_care", "successful", "prior_to_ems"), FLAG_VALUES),
    **dict.fromkeys(("gcs_eye", "gcs_verbal", "gcs_motor"), GCS_TEXT_VALUES),
}
VALUES_BY_TYPE = {
    "string": [None, None, "", " ", "a", " a", "B", "twelve leads"],
    "int": [None, None, -1, 0, 1, 99, 100, 2_147_483_647],
    "decimal(18,4)": [None, *map(Decimal, ("-1", "0", "1", "3", "2.5", "301"))],
}
VITAL_CODES = (
    "sbp spo2 pain_score gcs_eye gcs_verbal gcs_motor gcs_total avpu ecg_type blood_glucose "
    "stroke_scale_result obtained_prior_care local_pain"
).split()


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    """Write all twelve tables to the folder. The stored dimensions omit most unknown members."""
    rng = random.Random(seed)
    incidents = [
        _generate_report(
            rng, stage.INCIDENTS_STG, _choose_skewed_value(rng, PCR_NUMBERS[10:])
        )
        for _ in range(200)
    ]
    vitals = [
        _generate_event(rng, stage.VITALS_STG, "vital_taken_time") for _ in range(250)
    ]
    procedures = [
        _generate_event(rng, stage.PROCEDURES_STG, "procedure_time") for _ in range(250)
    ]
    pcrs_without_vitals = [f"u{n:02d}" for n in range(40)]
    reports = [
        _generate_report(rng, mart.FACT_INCIDENT, pcr_number)
        for pcr_number in PCR_NUMBERS[:45] + pcrs_without_vitals
    ]
    rows_by_table = {
        stage.INCIDENTS_STG: incidents + incidents[:20],
        stage.VITALS_STG: vitals + vitals[:20],
        stage.PROCEDURES_STG: procedures + procedures[:20],
        mart.FACT_INCIDENT: reports,
        mart.FACT_VITAL: _generate_measurements(rng),
        **_build_dimensions(),
    }
    rows_by_table[stage.EXPORT_LINES] = _generate_export_lines(
        rng, rows_by_table, stage.STAGE_TABLES[:3]
    )
    medications = [
        _generate_event(rng, stage.MEDICATIONS_STG, "medication_time")
        for _ in range(250)
    ]
    rows_by_table[stage.MEDICATIONS_STG] = medications + medications[:20]
    rows_by_table[stage.MEDICATION_LINES] = _generate_export_lines(
        rng, rows_by_table, stage.STAGE_TABLES[3:]
    )
    for table, rows in rows_by_table.items():
        write_parquet(folder / f"{table.name}.parquet", table, rows)


def _choose_skewed_value(rng: random.Random, values: list) -> object:
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_row(rng: random.Random, table: Table) -> dict:
    return {
        field.name: rng.choice(
            VALUES_BY_COLUMN.get(field.name)
            or VALUES_BY_TYPE.get(field.type_name, [None])
        )
        for field in table.fields
    }


def _generate_report(rng: random.Random, table: Table, pcr_number: str) -> dict:
    row = _generate_row(rng, table) | {"pcr_number": pcr_number}
    timestamp = rng.choice(BASE_TIMESTAMPS)
    for milestone in stage.MILESTONES:
        timestamp += timedelta(seconds=rng.choice(TIME_OFFSETS_SECONDS))
        row[milestone] = timestamp if rng.random() < 0.85 else None
    return row


def _generate_event(rng: random.Random, table: Table, time_column: str) -> dict:
    timestamp = rng.choice(BASE_TIMESTAMPS) + timedelta(
        seconds=rng.choice(TIME_OFFSETS_SECONDS)
    )
    keys = {
        "pcr_number": _choose_skewed_value(rng, [*PCR_NUMBERS, None]),
        time_column: _choose_skewed_value(rng, [timestamp] * 9 + [None]),
    }
    return _generate_row(rng, table) | keys


def _generate_measurements(rng: random.Random) -> list[dict]:
    rows_by_key = {}
    for _ in range(200):
        event = _generate_event(rng, mart.FACT_VITAL, "vital_taken_time")
        for type_key in rng.sample(range(1, len(VITAL_CODES) + 2), 11):
            key = (event["pcr_number"], type_key, event["vital_taken_time"])
            row = _generate_row(rng, mart.FACT_VITAL) | {
                "last_modified": rng.choice(LAST_MODIFIED_VALUES[1:])
            }
            if None not in key:
                rows_by_key[key] = row | dict(zip(mart.FACT_VITAL.key, key))
    return list(rows_by_key.values())


def _build_dimensions() -> dict[Table, list[dict]]:
    members = {
        mart.DIM_UNIT: [
            (1, "A1", "ALS", "edited"),
            (2, "R9", "BLS", None),
            (4, "_UNK", "BLS", ""),
        ],
        mart.DIM_DESTINATION: [
            (1, "H1", "Old", "kept"),
            (2, "", None, None),
            (3, "low", "l"),
        ],
        mart.DIM_DISPOSITION: [
            (1, "transport", "Carried", "carried", "transport", True, True, False),
            (2, *seeds.DISPOSITIONS[7]),
            (3, *seeds.DISPOSITIONS[10]),
            (4, *seeds.DISPOSITIONS[12]),
            (5, "transport", "Helped", "helped", "other", False, False, False),
            (6, "unit", "Helped", "helped", "other", False, False, False),
        ],
        mart.DIM_VITAL_TYPE: [
            (
                key,
                code,
                None,
                None,
                "pain" in code or None,
                None,
                "local" if key > 12 else None,
            )
            for key, code in enumerate(VITAL_CODES, start=1)
        ],
    }
    return {
        table: [dict(zip(table.columns, row)) for row in rows]
        for table, rows in members.items()
    }


def _format_csv_field(value: object) -> str:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"'
    return "" if value is None else f" {value}"


def _generate_export_lines(
    rng: random.Random,
    rows_by_table: dict[Table, list[dict]],
    export_tables: tuple[Table, ...],
) -> list[dict]:
    files = {
        "notes, 100% +more.txt": ["header", "a line"],
        "vitals_header_only.csv": ["sbp"],
    }
    for table in export_tables:
        default_columns = table.columns[:-1]
        layouts = {
            "usual": default_columns,
            "reversed": default_columns[::-1],
            "short": default_columns[:-2],
            "long": [*default_columns, "stroke_scale_score", "pcr_number"],
        }
        feed = table.name.removesuffix("_stg")
        for name, columns in layouts.items():
            rows = [
                row | {"stroke_scale_score": 3}
                for row in rng.sample(rows_by_table[table], 25)
            ]
            records = [
                ",".join(_format_csv_field(row[column]) for column in columns)
                for row in rows
            ]
            files[f"{feed}_2025-07-01_{name}.csv"] = [
                "\ufeff" + ",".join(columns),
                *records,
            ]
        valid_lines = files[f"{feed}_resent.csv"] = files[
            f"{feed}_2025-07-01_usual.csv"
        ]
        empty_record = "," * (len(default_columns) - 1)
        bad_records = {
            "keyless": empty_record,
            "unclosed": f'"r01{empty_record}',
            "blank_line": "",
            "no_such_day": ",".join("2025-02-30 00:00:00" for _ in default_columns),
            "fraction": ",".join(
                "99.4" if f.type_name == "int" else "" for f in table.fields[:-1]
            ),
            "quoted_empty": ",".join('""' for _ in default_columns),
        }
        for name, record in bad_records.items():
            files[f"{feed}_{name}.csv"] = [*valid_lines[:3], record, *valid_lines[3:9]]
        # A standard CSV parser would read these three records as one with a valid field count.
        files[f"{feed}_paired_quotes.csv"] = [
            valid_lines[0],
            '"cut short',
            f"g2{empty_record}",
            f'g3"{empty_record}',
        ]
    return [
        {"file_name": name, "line_no": 5 + 3 * index, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]
