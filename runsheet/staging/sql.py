"""Staging stated in plain DuckDB SQL, which the tests compare the queries with."""

from runsheet.model.stage import exported_fields
from runsheet.staging.feeds import (
    INCIDENT_FEED,
    PROCEDURE_FEED,
    STANDARD_FEEDS,
    STROKE_SCORED_VITAL_FEED,
    VITAL_FEED,
    Feed,
)

_TYPE_PARSING_RULES = {
    "string": ("(?s).*", "VARCHAR"),
    "int": (r" *[-+]?\d+ *", "INT"),
    "decimal(18,4)": (r" *[-+]?(\d+\.?\d*|\.\d+) *", "DECIMAL(18, 4)"),
    "timestamp_ntz": (
        r" *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *",
        "TIMESTAMP",
    ),
}

DATA_RECORDS_SQL = """
    SELECT *, ltrim(arg_min(line_text, line_no) OVER (PARTITION BY file_name), chr(65279)) AS header
    FROM export_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)"""


def _fields(line: str) -> str:
    return f"""[CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
                FOR f IN regexp_extract_all({line} || ',', '((?:[^",]|"[^"]*")*),', 1)]"""


def build_validated_records_sql(feed: Feed, by_name: bool) -> str:
    """The feed's records, typed, with the reason and column of each bad one."""
    typed, faults = [], []
    for place, field in enumerate(exported_fields(feed.table), start=1):
        shape, sql_type = _TYPE_PARSING_RULES[field.type_name]
        named = f"nullif(cells[list_position(names, '{field.name}')], '')"
        text = named if by_name else f"cells[{place}]"
        typed.append(
            f"CASE WHEN regexp_full_match({text}, '{shape}') "
            f'THEN try_cast({text} AS {sql_type}) END AS "{field.name}"'
        )
        faults.append(
            f"""WHEN {text} IS NOT NULL AND "{field.name}" IS NULL THEN '{field.name}'"""
        )
    return f"""
        SELECT file_name, line_no, line_text, {", ".join(typed)},
               CASE {" ".join(faults)} END AS bad_column,
               CASE WHEN len(string_split(line_text, '"')) % 2 = 0
                      OR len(cells) != {"len(names)" if by_name else len(typed)} THEN 'malformed'
                    WHEN {feed == INCIDENT_FEED} AND pcr_number IS NULL THEN 'missing_key'
                    WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
        FROM (SELECT *, {_fields("line_text")} AS cells, {_fields("header")} AS names
              FROM ({DATA_RECORDS_SQL}) WHERE starts_with(file_name, '{feed.name}_'))"""


def build_staged_rows_sql(feed: Feed, by_name: bool) -> str:
    """The rows of the feed's files that have no bad record."""
    return f"""
        SELECT * EXCLUDE (line_no, line_text, bad_column, reason)
        FROM ({build_validated_records_sql(feed, by_name)})
        QUALIFY count(reason) OVER (PARTITION BY file_name) = 0"""


INCIDENTS_BY_POSITION_SQL = build_staged_rows_sql(INCIDENT_FEED, by_name=False)
VITALS_BY_POSITION_SQL = build_staged_rows_sql(VITAL_FEED, by_name=False)
INCIDENTS_BY_NAME_SQL = build_staged_rows_sql(INCIDENT_FEED, by_name=True)
PROCEDURES_BY_NAME_SQL = build_staged_rows_sql(PROCEDURE_FEED, by_name=True)

WIDENED_VITALS_SQL = f"""
    SELECT * EXCLUDE (export_date), NULL::INT AS stroke_scale_score FROM vitals_stg
    UNION ALL BY NAME ({build_staged_rows_sql(STROKE_SCORED_VITAL_FEED, by_name=True)})"""


def build_validation_results_sql(by_name: bool) -> str:
    """Every data record of the standard feeds with its reason and column, null if it is good."""
    return " UNION ALL ".join(
        f"""SELECT file_name, line_no, line_text, reason,
                   CASE WHEN reason = 'bad_value' THEN bad_column END AS column_name
            FROM ({build_validated_records_sql(feed, by_name)})"""
        for feed in STANDARD_FEEDS
    )


QUARANTINE_SQL = f"""
    SELECT * FROM ({build_validation_results_sql(by_name=True)}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT file_name, line_no, line_text, 'unknown_feed', NULL FROM ({DATA_RECORDS_SQL})
    WHERE NOT regexp_matches(file_name, '^(incidents|vitals|procedures)_')"""
