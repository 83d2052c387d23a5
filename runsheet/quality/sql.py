"""The quality checks stated in plain DuckDB SQL, which the tests compare the queries with."""

from runsheet.clinical.sql import MISSING_PAIN_SCORES_SQL
from runsheet.mart.sql import gcs_score, measurements, latest_reports, seconds
from runsheet.model.mart import CORE_MART
from runsheet.model.stage import (
    CALL_SEQUENCE,
    INCIDENTS_STG,
    REPORT_CONTENT,
    VITALS_STG,
)
from runsheet.reports.sql import CALL_DURATIONS


def chronology_violations_sql(reports: str) -> str:
    """The out-of-order milestones of every row of a table of reports."""
    return f"""
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM {reports})
        SELECT *, {seconds("milestone_time", "previous_time")} AS seconds_early FROM (
            SELECT pcr_number, last_modified, milestone,
                   lag(milestone) OVER call AS previous_milestone, milestone_time,
                   lag(milestone_time) OVER call AS previous_time
            FROM (UNPIVOT numbered ON {", ".join(CALL_SEQUENCE)}
                  INTO NAME milestone VALUE milestone_time)
            WINDOW call AS (PARTITION BY id
                            ORDER BY list_position({list(CALL_SEQUENCE)}, milestone))
            UNION ALL
            SELECT pcr_number, last_modified, 'unit_cancel_time', 'unit_dispatch_time',
                   unit_cancel_time, unit_dispatch_time FROM numbered)
        WHERE milestone_time < previous_time"""


CHRONOLOGY_VIOLATIONS_SQL = f"SELECT * EXCLUDE (last_modified) FROM ({chronology_violations_sql('fact_incident')})"

EXTREME_DURATIONS_SQL = f"""
    SELECT pcr_number, interval_name, duration_seconds,
           CASE interval_name WHEN 'turnout' THEN 600 WHEN 'response' THEN 3600
                WHEN 'total' THEN 43200 ELSE 7200 END::BIGINT AS limit_seconds
    FROM ({CALL_DURATIONS}) WHERE duration_seconds > limit_seconds"""

MISSING_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT pcr_number, '{column}' AS column_name,
               if({column} IS NULL, 'null', 'blank') AS problem
        FROM fact_incident WHERE coalesce(trim({column}::VARCHAR, ' '), '') = ''"""
    for column in """incident_number unit_code unit_dispatch_time unit_in_service_time
                     unit_disposition scene_postal_code last_modified""".split()
)

DISPOSITION_CONFLICTS_SQL = """
    SELECT pcr_number,
           CASE WHEN is_transport_expected AND coalesce(trim(destination_code, ' '), '') = ''
                THEN 'missing_destination'
                WHEN NOT is_transport_expected AND trim(destination_code, ' ') != ''
                THEN 'unexpected_destination' END AS conflict,
           slug AS transport_slug, destination_code
    FROM fact_incident JOIN dim_disposition ON transport_disp_key = disposition_key
    WHERE category != 'other' AND conflict IS NOT NULL"""

CONTACT_CONTRADICTIONS_SQL = """
    SELECT * FROM (
        SELECT pcr_number, slug AS unit_slug, unit_pt_contact_time IS NOT NULL AS has_contact_time,
               (SELECT count(*) FROM fact_vital v WHERE v.pcr_number = f.pcr_number) AS measurements
        FROM fact_incident f JOIN dim_disposition ON unit_disp_key = disposition_key
        WHERE slug IN ('no_patient_contact', 'no_patient_found', 'canceled_prior'))
    WHERE has_contact_time OR measurements > 0"""

VITALS_OUTSIDE_CALL_SQL = f"""
    SELECT pcr_number, vital_taken_time, count(*) AS measurements,
           if(early > 300, 'before_dispatch', 'after_in_service') AS problem,
           if(early > 300, early, late) AS seconds_outside
    FROM (SELECT pcr_number, vital_taken_time,
                 {seconds("vital_taken_time", "unit_dispatch_time")} AS early,
                 {seconds("unit_in_service_time", "vital_taken_time")} AS late
          FROM fact_vital JOIN fact_incident USING (pcr_number))
    WHERE early > 300 OR late > 300 GROUP BY ALL"""

GCS_SCORE_MISMATCHES_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS text, count(*) AS staged_sets,
               {gcs_score(column, False)} AS classic_score,
               {gcs_score(column, True)} AS corrected_score
        FROM vitals_stg GROUP BY {column} HAVING classic_score IS DISTINCT FROM corrected_score"""
    for column in ("gcs_eye", "gcs_verbal", "gcs_motor")
)

RESENT_FILES_SQL = """
    SELECT file_name, min(file_name) OVER (PARTITION BY content) AS first_sent_as, records
    FROM (SELECT file_name, list(line_text ORDER BY line_text) AS content, count(*) - 1 AS records
          FROM export_lines GROUP BY file_name)
    WHERE records > 0 QUALIFY file_name != first_sent_as"""

UNCURATED_DISPOSITIONS_SQL = """
    SELECT source_type, label_raw, slug, count(pcr_number) AS reports,
           min(unit_dispatch_time) AS first_used, max(unit_dispatch_time) AS last_used
    FROM dim_disposition LEFT JOIN fact_incident
        ON disposition_key = if(source_type = 'transport', transport_disp_key, unit_disp_key)
    WHERE category = 'other'
      AND slug NOT IN ('unknown', 'patient_contact_made', 'no_patient_contact') GROUP BY ALL"""

ORPHAN_RECORDS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, pcr_number, count(*) AS child_rows,
               pcr_number IN (SELECT pcr_number FROM incidents_stg) AS is_pending
        FROM {child} ANTI JOIN fact_incident USING (pcr_number)
        WHERE pcr_number IS NOT NULL GROUP BY pcr_number"""
    for child in ("fact_vital", "vitals_stg", "procedures_stg")
)

DUPLICATE_INCIDENTS_SQL = f"""
    SELECT pcr_number, count(*) AS staged_rows, count(DISTINCT content) AS distinct_contents,
           count(DISTINCT last_modified) AS distinct_versions,
           bool_or(last_modified IS NULL) AS has_null_version,
           count(DISTINCT content) FILTER (last_modified = newest) > 1 AS newest_is_tied
    FROM (SELECT *, row(last_modified, {", ".join(REPORT_CONTENT)}) AS content,
                 max(last_modified) OVER (PARTITION BY pcr_number) AS newest FROM incidents_stg)
    GROUP BY pcr_number HAVING count(*) > 1"""

DUPLICATE_VITALS_SQL = f"""
    SELECT pcr_number, vital_type_code, vital_taken_time, count(*) AS entries,
           count(DISTINCT value_text) AS distinct_values,
           count(DISTINCT last_modified) AS distinct_versions
    FROM ({measurements()}) GROUP BY ALL HAVING count(*) > 1"""

_DIFFERING_COLUMN_COUNT = " + ".join(
    f"(s.{column} IS DISTINCT FROM f.{column})::INT"
    for column in REPORT_CONTENT
    if column not in ("shift", "crew_member_id_list")
)
RECONCILIATION_SQL = f"""
    SELECT s.pcr_number, s.last_modified AS staged_version, f.last_modified AS stored_version,
           CASE WHEN f.pcr_number IS NULL THEN 'new'
                WHEN s.last_modified > f.last_modified THEN 'newer'
                WHEN s.last_modified < f.last_modified THEN 'stale'
                WHEN s.last_modified = f.last_modified THEN if({_DIFFERING_COLUMN_COUNT} > 0, 'conflict', 'same')
                ELSE 'blocked' END AS status,
           if(f.pcr_number IS NULL, NULL, {_DIFFERING_COLUMN_COUNT}) AS differing_columns
    FROM ({latest_reports()}) s LEFT JOIN fact_incident f ON s.pcr_number = f.pcr_number"""

CHANGE_AUDIT_SQL = f"""
    SELECT pcr_number, last_modified, lag(last_modified) OVER history AS previous_modified,
           column_name, CASE WHEN cell IS NULL THEN 'cleared'
                             WHEN lag(cell) OVER history IS NULL THEN 'filled'
                             ELSE 'changed' END AS change_type
    FROM (SELECT pcr_number, last_modified, unnest({list(REPORT_CONTENT)}) AS column_name,
                 unnest([{", ".join(f"{column}::VARCHAR" for column in REPORT_CONTENT)}]) AS cell
          FROM ({latest_reports(per="pcr_number, last_modified")}) WHERE last_modified IS NOT NULL)
    WINDOW history AS (PARTITION BY pcr_number, column_name ORDER BY last_modified)
    QUALIFY previous_modified IS NOT NULL AND cell IS DISTINCT FROM lag(cell) OVER history"""

_CATEGORIES = "transport no_transport canceled standby transfer other"
_ROW_RULES = [
    *(
        (table, column, "not_null", "IS NULL")
        for table, columns in {
            "incidents_stg": "pcr_number",
            "fact_incident": "pcr_number",
            "vitals_stg": "pcr_number vital_taken_time last_modified",
            "fact_vital": "pcr_number vital_type_key vital_taken_time last_modified",
        }.items()
        for column in columns.split()
    ),
    ("incidents_stg", "unit_code", "normalized", "!= upper(trim(unit_code, ' '))"),
    ("dim_unit", "unit_code", "normalized", "!= upper(trim(unit_code, ' '))"),
    *(
        (table, column, "allowed_values", f"NOT IN {tuple(values.split())}")
        for table, column, values in (
            ("dim_unit", "service_level", "ALS BLS UNKNOWN"),
            ("dim_disposition", "source_type", "transport unit"),
            ("dim_disposition", "category", _CATEGORIES),
            ("dim_vital_type", "scale_family", "numeric faces ordinal text boolean"),
        )
    ),
]
RULE_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
               count(*) AS rows_checked, count(*) FILTER ({column} {fails}) AS violations
        FROM {table}""" for table, column, rule, fails in _ROW_RULES
)

KEY_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS total_rows,
               ((SELECT count(*) FROM {table}) - coalesce(sum(n), 0))::BIGINT AS null_key_rows,
               count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
               coalesce(max(n), 0) AS max_rows_per_key
        FROM (SELECT count(*) AS n FROM (SELECT {key} FROM {table})
              WHERE COLUMNS(*) IS NOT NULL GROUP BY {key})"""
    for table, key in {
        "incidents_stg": "pcr_number",
        "vitals_stg": "pcr_number, vital_taken_time",
        "procedures_stg": "pcr_number, procedure_code, procedure_time",
        "dim_unit": "unit_code",
        "dim_destination": "destination_code",
        "dim_disposition": "source_type, label_raw",
        "dim_vital_type": "vital_type_code",
        "fact_incident": "pcr_number",
        "fact_vital": "pcr_number, vital_type_key, vital_taken_time",
    }.items()
)

MISSING_MEMBERS_SQL = " UNION ALL ".join(
    f"""SELECT '{fact}' AS table_name, '{column}' AS column_name, {column} AS missing_key,
               count(*) AS fact_rows, count(DISTINCT pcr_number) AS reports
        FROM {fact}
        WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {subject}_key FROM dim_{subject})
        GROUP BY {column}"""
    for fact, column, subject in (
        ("fact_incident", "unit_key", "unit"),
        ("fact_incident", "destination_key", "destination"),
        ("fact_incident", "transport_disp_key", "disposition"),
        ("fact_incident", "unit_disp_key", "disposition"),
        ("fact_vital", "vital_type_key", "vital_type"),
    )
)

GATE_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS findings,
               count(DISTINCT pcr_number) AS reports_affected,
               count(DISTINCT pcr_number) * 50 <= (SELECT count(*) FROM fact_incident) AS passed
        FROM ({found})"""
    for name, found in {
        "chronology_violations": CHRONOLOGY_VIOLATIONS_SQL,
        "missing_pain_scores": MISSING_PAIN_SCORES_SQL,
        "duplicate_vitals": DUPLICATE_VITALS_SQL,
        "duplicate_incidents": DUPLICATE_INCIDENTS_SQL,
        "disposition_conflicts": DISPOSITION_CONFLICTS_SQL,
        "contact_contradictions": CONTACT_CONTRADICTIONS_SQL,
        "orphan_records": ORPHAN_RECORDS_SQL,
        "missing_required_values": MISSING_VALUES_SQL,
        "extreme_durations": EXTREME_DURATIONS_SQL,
    }.items()
)


def _column_counts(column: str) -> str:
    return f"""count(*) AS total_rows, count(*) FILTER ("{column}" IS NULL) AS null_count,
               count(*) FILTER (trim("{column}"::VARCHAR, ' ') = '') AS blank_count,
               count(DISTINCT "{column}") AS distinct_count"""


INCIDENT_COLUMN_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {place} AS ordinal, {_column_counts(field.name)},
               {f"max(length({field.name}))" if field.type_name == "string" else "NULL"}::INT
                   AS max_length
        FROM incidents_stg"""
    for place, field in enumerate(INCIDENTS_STG.fields, start=1)
)

MONTHLY_VITAL_COLUMN_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT strftime(export_date, '%Y-%m') AS export_month, '{column}' AS column_name,
               {_column_counts(column)} FROM vitals_stg GROUP BY 1"""
    for column in VITALS_STG.columns[:-1]
)

MART_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
               count(*) FILTER ({column} IS NULL) AS null_count FROM {table.name}"""
    for table in CORE_MART
    for column in table.columns
)
